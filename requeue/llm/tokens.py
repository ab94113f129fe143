"""Token ids of whole texts, looked up word by word.

The vocabulary's normaliser and splitter never join or depend on text across ASCII
white space, so a text's ids are those of its words in a row. Each worker encodes a
word once; words are told apart by 64-bit hashes and their ids joined by array indexing.
"""

from __future__ import annotations

import os
import re

import numpy as np

from requeue.llm import text

#: Words whose ids a worker keeps, at about 50 bytes each; the rest are encoded again
#: when they return.
KEPT_WORDS = 1_000_000
#: Bytes of text looked up together; a longer text is looked up alone.
GROUP_BYTES = 1 << 20
#: A letter before an ASCII sign: the splitter always cuts there, so the word before it is
#: looked up without the sign. Letters are a-z and those of Latin-1 in UTF-8, which no
#: normalisation takes apart.
_BEFORE_SIGN = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])(?=[!-/:-@\[-`{-~])")


class WordTokens:
    """Ids, as little-endian unsigned 32-bit bytes, of texts under one tokenizer file."""

    _open: dict[str, WordTokens] = {}

    @classmethod
    def of(cls, tokenizer_file: str) -> WordTokens:
        """The worker's tokens for a file, with the words that earlier tasks looked up."""
        if tokenizer_file not in cls._open:
            cls._open[tokenizer_file] = cls(tokenizer_file)
        return cls._open[tokenizer_file]

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Sorted word hashes, and where each word's ids start and how many there are.
        self.known = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL has none."""
        out, group, size = [], [], 0
        for body in texts:
            raw = _BEFORE_SIGN.sub(rb"\g<0> ", (body or "").encode("utf-8", "replace").lower())
            if group and size + len(raw) > GROUP_BYTES:
                out += self._encode(group)
                group, size = [], 0
            group.append(raw)
            size += len(raw) + 1
        return out + self._encode(group)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        joined = b"\n".join(texts)
        hashes, starts, ends = text.hashed_words(np.frombuffer(joined, np.uint8))
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        known, ids = self.known, self.ids
        at = np.searchsorted(known[0], words)
        fresh = np.ones(len(words), bool)
        inside = at < len(known[0])
        fresh[inside] = known[0][at[inside]] != words[inside]
        if fresh.any():
            bodies = [joined[starts[i] : ends[i]].decode() for i in first[fresh]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(bodies, add_special_tokens=False)]
            sizes = np.array([len(x) for x in found])
            rows = words[fresh], len(ids) + np.cumsum(sizes) - sizes, sizes
            ids = np.concatenate([ids, np.array([i for x in found for i in x], "<u4")])
            known = tuple(np.insert(old, at[fresh], new) for old, new in zip(known, rows, strict=True))
            if len(known[0]) <= KEPT_WORDS:
                self.known, self.ids = known, ids
            at = np.searchsorted(known[0], words)
        begin, size = known[1][at][place], known[2][at][place]
        after = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(begin - after[:-1], size) + np.arange(after[-1])]
        # A text's words start at or after its first byte.
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cuts = after[np.searchsorted(starts, bounds)]
        return [flat[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
