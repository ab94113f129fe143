"""Hash trees of texts against a plain comparison of their parts."""

import random

import pytest
from pyspark.sql import functions as F

from requeue.llm import merkle


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with line ends, long words, other scripts and emoji."""
    draw = random.Random(1)
    words = ["tree", "of", "hashes", "é", "木", "😀", "x" * 130, "a,", "b.", "c\n", "\n\n", " ", "\x00", "d!?"]
    out = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 5, 30, 400, 5000)]
    return out + ["", None, " ", "\n", "木" * 500, "same. " * 300]


def test_paragraphs_and_sections_cover_the_text(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select(
        "text",
        merkle.paragraphs(F.col("text")).alias("parts"),
        merkle.section_texts(F.col("text")).alias("sections"),
        F.size(F.split(merkle.fingerprint(F.col("text")), " ")).alias("n"),
    ).collect()
    for r in found:
        assert "".join(r.parts) == "".join(r.sections) == (r.text or "")
        assert "" not in r.parts and len(r.sections) == r.n - 1
        assert all(len(p.rstrip()) <= 90 for p in r.parts)


def test_equal_texts_only_have_equal_roots(spark, texts):
    rows = spark.createDataFrame([(t,) for t in [*texts, *texts]], "text string")
    found = rows.select("text", merkle.fingerprint(F.col("text")).alias("f")).distinct().collect()
    assert len({r.f for r in found}) == len({r.f[:32] for r in found}) == len(set(texts) - {None})


def test_an_edit_is_found_where_it_is(spark):
    draw = random.Random(2)
    lines = [" ".join(f"w{draw.randrange(9999)}" for _ in range(5)) + ".\n" for _ in range(300)]
    edited = lines[:150] + ["A new line.\n"] + lines[150:]
    pairs = [("".join(lines), "".join(edited)), ("".join(lines), "".join(lines)), ("", "a"), ("a", None), (None, "")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    found = rows.select(
        merkle.likeness(a, b).alias("likeness"),
        merkle.changed_sections(b, a).alias("changed"),
        merkle.section_texts(F.col("b")).alias("sections"),
    ).collect()
    assert found[0].likeness == pytest.approx(600 / 601)
    assert len(found[0].changed) <= 2
    assert any("A new line." in found[0].sections[i] for i in found[0].changed)
    assert [(r.likeness, r.changed) for r in found[1:]] == [(1, []), (0, [0]), (0, []), (1, [])]
