"""Corpus operators on small built rows, against brute force, round trips or held-out rows."""

import gzip
import os
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from requeue.llm import host_rules, language, licenses, minmax, packing, passages, phrases, shards, similar, warc
from requeue.llm.components import connected_components

# Made-up prose: numbered words, so that every text is distinct unless copied on purpose.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


def prose(start: int, n: int) -> str:
    return " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(0, 120)
    texts = [base, base, base.replace("worda0 ", "other "), prose(1000, 90), prose(2000, 30) + " " + prose(1000, 70)]
    texts += [None, "", " \n ", "One", prose(5000, 20_000), "É È ñ ß " * 20, "Buy " * 80]
    rows = [(i, t, "en", "host" if i % 3 else None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_components_match_a_walk(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_component_rounds_keep_the_planned_size_small(spark, capsys):
    """The planner's size estimate fills the driver's memory if every round multiplies it."""
    edges = spark.createDataFrame([(i * 37 % 80, (i + 1) * 37 % 80) for i in range(79)], "a long, b long")
    found = connected_components(edges)
    assert {r.component for r in found.collect()} == {0}
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^ ]+ \w+)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[\d.]+ ([KM]i)?B", size) for size in sizes), sizes


def test_near_duplicates_match_all_pairs(docs, none):
    rows = {r.doc_id: (r.text or "").lower().split() for r in docs.collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in rows.items()}
    first = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            first[b] = min(first[b], first[a])
    found = minmax.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), first[i], first[i] == i) for i, s in sets.items()
    }
    assert minmax.near_duplicates(none).count() == 0


def test_copies_that_miss_their_centre_still_meet(spark):
    """1 and 2 lack different ends of 0, too much to match it, but match each other."""
    sets = {0: range(100), 1: range(79), 2: range(1, 79), 3: range(100), 4: range(99), 5: range(500, 600)}
    rows = [(i, len(s), sum(s), [7, 8] if i in (0, 3, 4) else [7]) for i, s in sets.items()]
    signed = spark.createDataFrame(rows, "id long, d1 long, d2 long, bands array<long>")
    tokens = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, tokens array<long>")
    found = similar.components_of_similar(signed, lambda ids: similar.rows_of(tokens, ids, "id"), 80)
    assert dict(found.collect()) == {0: 0, 3: 0, 4: 0, 1: 1, 2: 1, 5: 5}


def test_near_copies_that_are_not_alike_are_not_compared_pair_by_pair(spark, monkeypatch):
    """A template with many edits of its own in each copy; only two copies are alike."""
    shared = list(range(100))
    sets = {k: [shared[(7 * k + j) % 100] for j in range(88)] + list(range(1000 * k, 1000 * k + 12)) for k in range(1, 61)}
    sets[61] = sets[60][:-4] + list(range(61_000, 61_004))
    sets[62] = shared
    signed = spark.createDataFrame([(k, k, k, [7]) for k in sets], "id long, d1 long, d2 long, bands array<long>").checkpoint()
    tokens = spark.createDataFrame(list(sets.items()), "id long, tokens array<long>")
    compared, links = [], similar._links

    def counted(pairs, *rest):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(similar, "_links", counted)
    found = similar.components_of_similar(signed, lambda ids: similar.rows_of(tokens, ids, "id"), 85)
    assert {r.id: r.component for r in found.collect()} == {k: min(k, 60) if k != 62 else 62 for k in sets}
    assert sum(compared) <= 2 * len(sets), compared


def test_a_wide_broadcast_is_bounded_by_its_values(spark, monkeypatch, capsys):
    monkeypatch.setattr(similar, "BROADCAST_VALUES", 10)
    rows = spark.createDataFrame([(k, [k] * 5) for k in range(4)], "id long, held array<long>")
    for values, kind in ((None, "BroadcastHashJoin"), (F.size("held"), "SortMergeJoin")):
        spark.range(9).join(similar.bounded(rows, values), "id").explain()
        assert kind in capsys.readouterr().out


def test_host_rules_count_words_and_repeats(docs, none):
    assert host_rules.measure("a b c a b c\nx|\nx|\n\n")[:5] == (8, 10, 2, 1, 6)
    found = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    assert found[0].kept and not found[5].kept and found[11].base_failed
    assert host_rules.judge_documents(none).count() == 0


def test_shards_are_contiguous_and_even(docs, none):
    rows = sorted(shards.byte_balanced_shards(docs, 3).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    for shard in {r.shard for r in rows}:
        slots = [r.slot for r in rows if r.shard == shard]
        assert slots == list(range(len(slots)))
    assert shards.byte_balanced_shards(none, 3).count() == 0


def test_phrases_match_a_scan(spark, docs, none):
    items = [(1, prose(30, 15).upper()), (2, "É È"), (3, None), (4, "absent words only"), (1, prose(30, 15).upper())]
    tests = spark.createDataFrame(items, "item_id long, text string")
    gap = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in phrases.contamination(docs, tests).collect()}
    words = {r.doc_id: len(gap.findall(r.text or "")) for r in docs.collect()}
    hits = {0: (15, 1), 1: (15, 1), 2: (15, 1), 10: (40, 1)}
    assert found == {i: (n, *hits.get(i, (0, 0))) for i, n in words.items()}
    assert phrases.contamination(none, tests).count() == 0


def test_short_items_drop_only_their_own_text(spark):
    texts = [prose(0, 30), "Worda0 wordb1!", prose(100, 30), prose(200, 30), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").checkpoint()
    items = spark.createDataFrame([(1, "worda0 wordb1"), (2, prose(105, 12))], "item_id long, text string")
    assert {r.doc_id for r in phrases.drop_contaminated(docs, items).collect()} == {0, 3, 4}


def test_packing_is_a_gapless_round_trip(docs, none):
    tokenizer = packing.word_tokenizer()
    pieces = packing.pack_documents(docs, tokenizer, capacity=256).collect()
    bins = {}
    for r in pieces:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}
    assert packing.pack_documents(none, tokenizer).count() == 0


def test_crossover_keeps_every_document_once():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 90, 200)
    one, two = (packing.best_fit([], rng.permutation(200).tolist(), lengths, 100) for _ in range(2))
    child = packing.crossover(one, two, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(200))
    assert max(lengths[b].sum() for b in child) <= 100


def test_quality_gradient_and_held_out_rows():
    rng = np.random.default_rng(1)
    texts = [(prose(i * 50, 80), 1) if i % 2 else ("SPAM!! $$$ " * int(rng.integers(9, 60)), 0) for i in range(80)]
    bags, labels = [passages.encode(t) for t, _ in texts], np.array([y for _, y in texts], float)
    model = passages.train(bags[:60], labels[:60], steps=150)
    assert ((model.score(bags[60:]) > 0.5) == labels[60:]).all()
    assert passages.encode(None).shape == passages.encode(" ").shape == (1, passages.FEATURES)


def test_forward_sums_every_segmentation():
    pieces = language.Pieces.of([" ", "a", "b", "ab", " a"])
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.05]])
    total = 0.1 * 0.2 * 0.3 + 0.1 * 0.15 + 0.05 * 0.3
    assert np.isclose(np.exp(language.word_scores(pieces, chances, ["ab"]))[0, 0], total)


def test_languages_of_odd_texts(spark, docs):
    rows = [("the thing with the other", "en"), ("der die und nicht", "de")] * 4
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), model_file)
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, model, model_file).collect()}
    assert {found[5], found[6], found[7]} == {"und"} and found[8] in ("en", "de")


def test_license_versions_differ(spark):
    text = "x\nReleased under the MIT License.\nlicensed under the GNU General Public License, version 3.\nno licence here"
    found = licenses.license_notices(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    assert {(r.line, r.license) for r in found.collect()} == {(1, "MIT"), (2, "GPL-3.0")}


def test_wrapped_and_related_licenses(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
    end = "THIS SOFTWARE IS PROVIDED AS IS"
    long = f"{prose(0, 40)} and all of it is released under the MIT License as {prose(50, 40)}"
    texts = [gpl, "x\n\n" + mpl, long, "Licensed under the GNU Lesser General Public License, version 3."]
    texts += [bsd + end, bsd + "Neither the name of the owner may be used.\n" + end, bsd, "MIT staff said the license was late."]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.line, r.license) for r in found.collect()) == [
        (0, 0, "GPL-3.0"), (1, 2, "MPL-2.0"), (2, 0, "MIT"), (3, 0, "LGPL-3.0"),
        (4, 0, "BSD-2-Clause"), (5, 0, "BSD-3-Clause"), (6, 0, licenses.BSD),
    ]


def test_warc_records_link_to_their_response(spark):
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>a &amp; b<script>x</script>"
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://made.up/\r\n\r\n"
    rows = [(bytearray((head + body).encode()),), (None,), (bytearray(b"junk"),)]
    found = {r.record_type: r for r in warc.derive_records(spark.createDataFrame(rows, "record binary")).collect()}
    assert set(found) == {"metadata", "conversion"} and found["conversion"].refers_to == "<urn:uuid:1>"
    _, headers, block = warc.headers_and_rest(bytes(found["conversion"].record))
    assert headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-block-digest"] == warc.digest(block[:-4])


def test_encoded_bodies_give_their_text():
    page = b"<p>made up for this test</p>"
    packed = gzip.compress(page)
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:], b""))
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nHTTP/1.1 200 OK\r\n"
    chunked, zipped = b"Transfer-Encoding: chunked\r\n", b"Content-Encoding: gzip\r\n"
    plain_chunks = b"5\r\n" + page[:5] + b"\r\n%x\r\n" % len(page[5:]) + page[5:] + b"\r\n0\r\n\r\n"
    for headers, body in ((chunked, plain_chunks), (zipped, packed), (chunked + zipped, chunks), (chunked + zipped, page)):
        _, conversion = warc.derivatives(head + headers + b"\r\n" + body)
        assert conversion[9] == "made up for this test"
