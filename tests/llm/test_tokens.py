"""Token ids of texts agree with the tokenizer's own, whatever the texts hold."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from requeue.llm import tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")

#: Made-up pieces where letters, marks and signs meet.
PIECES = ["ALİ", ".", ",", "é", "é", "×", "ÿ", "'s", "'", "≮", "ΑΣ", "क़", "12", "a", "Word", " ", "\n", " ", "$$", "_", "\x1c"]


def by_tokenizer(texts):
    coder = tokens.WordTokens.of(FILE).tokenizer
    return [np.array(coder.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES)).map("".join), st.text()), max_size=4))
def test_ids_equal_the_tokenizers(texts):
    texts = [t and t.encode("utf-8", "replace").decode() for t in texts]
    assert tokens.WordTokens.of(FILE).encode(texts) == by_tokenizer(texts)


def test_full_table_and_long_texts_change_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 3)
    monkeypatch.setattr(tokens, "GROUP_BYTES", 20)
    texts = ["one two, three.", "", None, "four five six seven one " * 9, "two ALİ. one"]
    coder = tokens.WordTokens(FILE)
    assert coder.encode(texts) == by_tokenizer(texts) == coder.encode(texts)
