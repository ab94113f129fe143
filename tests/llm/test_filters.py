"""What the corpus filters keep, on made-up documents with clashing column names."""

import hashlib
import random
import re

import pytest

from requeue.llm import host_rules, minmax, phrases

SCHEMA = "doc_id long, text string, source string, n_chars int, _row string, cut string, id string, run string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(99, 120)
    texts = [prose(i, 150) for i in range(6)]
    texts += [texts[1], texts[2] + " end", shared + " " + prose(7, 90), prose(8, 90) + " " + shared, "short", None]
    rows = [(i, t, "h", len(t or ""), "r", "c", "i", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, prose(50, 80), "h", 1, "r", "c", "i", "n")], SCHEMA)


def split(text: str) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return [w for w in re.split(r"[\x00-/:-`{-\x7f]+", lower) if w]


def kept(table):
    rows = table.collect()
    assert all((r._row, r.cut, r.id, r.run) == ("r", "c", "i", "n") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_filters_keep_clean_documents_whatever_the_scans(spark, docs):
    everything = kept(docs)
    items = spark.createDataFrame([("x", everything[3][70:250])], "item_id string, text string")
    for run, gone in [
        (host_rules.drop_rejected, {10, 11}),
        (minmax.drop_near_duplicates, {6, 7}),
        (lambda d: phrases.drop_contaminated(d, items), {3}),
    ]:
        found = run(docs)
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        try:
            assert kept(found) == {i: t for i, t in everything.items() if i not in gone}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)


def test_phrases_match_a_plain_scan_of_unicode_texts(spark):
    draw = random.Random(4)
    words = ["ΑΣ", "Β", "γδ", "ΣΑΣ", "İx", "Straße", "ÉCOLE", "a", "B2", "木"]
    drawn = [draw.choices(words, k=draw.randrange(0, 40)) for _ in range(150)]
    texts = ["".join(w + draw.choice([" ", ".", "\n", " - "]) for w in ws) for ws in drawn]
    items = ["ΑΣ.Β γδ", "İx", "", *[t[draw.randrange(10) :][:60] for t in texts[:12]]]
    found = phrases.contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(f"i{k}", t) for k, t in enumerate(items)], "item_id string, text string"),
        window=4,
    )
    for r in found.collect():
        body, hit, which = split(texts[r.doc_id]), set(), set()
        for k, item in enumerate(map(split, items)):
            size = min(4, len(item))
            for at in range(len(item) - size + 1 if item else 0):
                for p in range(len(body) - size + 1):
                    if body[p : p + size] == item[at : at + size]:
                        hit |= set(range(p, p + size))
                        which.add(f"i{k}")
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(body), len(hit), len(which), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(which)).encode()).hexdigest()
