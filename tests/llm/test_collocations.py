"""Phrase collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from requeue.llm import collocations

# Made-up texts: odd white space, other scripts, line ends, repeated words and rows.
WORDS = ["the", "The", "new", "york", "É", "ß x", "a", "b", "\x00", "한국"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    out = [(None, "en", "clash"), ("", "en", None), (" \t\n.,", None, "x"), ("one", "fr", "x")]
    for i in range(120):
        words = draw.choices(WORDS, k=draw.randrange(1, 60))
        text = "".join(w + draw.choice([" ", " ", "  ", "\t", ". ", "\n", " , ", "\x0b"]) for w in words)
        text += "deep blue sea again and again" if i % 3 else ""
        out.append((text, draw.choice(["en", "en", "fr", None, "und"]), "x"))
    return out + [("a b " * 5000, "en", "x")] + out[10:14]


def expected(rows, least, longest, top):
    n, counts = Counter(), Counter()
    for text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    hidden = {
        (p[0], *p[i : i + size])
        for p, a in frequent.items()
        for size in range(2, len(p) - 1)
        for i in range(1, len(p) - size + 1)
        if a >= counts[(p[0], *p[i : i + size])]
    }
    ranked = {}
    for p, a in frequent.items():
        if p not in hidden:
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1000 * a * n[p[0]] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], start=1)
    ]


@pytest.mark.parametrize("shard_bytes", [collocations.SHARD_BYTES, 700])
@pytest.mark.parametrize("least, longest, top", [(6, 5, 40), (3, 3, 9999), (2, 2, 7)])
def test_collocations_match_a_plain_count(spark, rows, monkeypatch, shard_bytes, least, longest, top):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame(rows, "text string, lang string, n string").repartition(3)
    found = collocations.collocations(docs, least, longest, top).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected(rows, least, longest, top))


def test_no_rows_and_nothing_frequent(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, n string")
    assert collocations.collocations(docs.where("false")).count() == 0
    assert collocations.collocations(docs.limit(4)).count() == 0


def test_phrases_grow_alike_at_either_end():
    text = np.concatenate([[0], np.random.default_rng(3).integers(0, 4, 300), [0]]).astype(np.int32)
    sizes = np.bincount(text, minlength=4)
    first = (np.cumsum(sizes) - sizes)[1:]
    pairs = Counter(zip(text[:-1].tolist(), text[1:].tolist()))
    for leftwards in (True, False):
        bwt = collocations.transform(text if leftwards else text[::-1], 2)
        grown, other, _, _, count = collocations.grow(bwt, first, first, sizes[1:])
        ends = (other, grown) if leftwards else (grown, other)
        assert {(a + 1, b + 1): n for a, b, n in zip(*[e.tolist() for e in ends], count.tolist())} == {
            p: n for p, n in pairs.items() if 0 not in p
        }
