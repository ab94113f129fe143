"""One cycle over hand-written rows that each show one rule.

All rows here are made up for the test. Statuses are written without their
``CREATION_`` prefix in the table below and expanded when the rows are built.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from requeue.functions.text import normalized_text
from requeue.operators.events import audit_sample
from requeue.operators.dead_letters import probe_dead_letters, exhausted_requests
from requeue.operators.events import event_messages
from requeue.operators.reconcile import merge_conflicts, resolve
from requeue.plans.cycle import cycle_frame, dead_letter_batch, new_queue
from requeue.plans.runner import CycleStore, run_cycle
from requeue.schemas import DEAD_LETTER_SCHEMA, PROFILE_SCHEMA, QUEUE_SCHEMA

T = datetime(2024, 1, 23, 5, 0, tzinfo=timezone.utc)
NAIVE_T = T.replace(tzinfo=None)

# iden_no, event_id, status, retry, force -> new status, new retry, stamp, event, dead letter
CASES = [
    ("A", "e1", "PENDING", 0, False, "SUCCESS", 0, "T+7h", None, False),
    ("A", "e2", "SUCCESS", 2, False, "SUCCESS", 2, "T+7h", None, False),
    ("A", "e3", "PENDING", 5, True, "SUCCESS", 5, "T+7h", None, False),
    ("A", None, "PENDING", 1, False, "PENDING", 2, "T", "profile.create", False),
    ("C", "e5", "PENDING", 0, False, "PENDING", 1, "T", "profile.create", False),
    ("D", "e6", "PENDING", 4, True, "PENDING", 5, "T", "profile.force_create", False),
    ("E", "e7", "PENDING", 5, False, "PENDING", 5, "-", None, True),
    ("F", "e8", "PENDING", 5, True, "PENDING", 5, "-", None, False),
    ("E", "e8", "PENDING", 5, None, "PENDING", 5, "-", None, True),
    ("G", "e10", "PENDING", 6, False, "PENDING", 6, "-", None, False),
    ("H", "e11", "PENDING", None, False, "PENDING", None, "-", None, False),
    ("I", "e12", "PENDING", 1, None, "PENDING", 2, "T", None, False),
    (None, "e13", "PENDING", 5, False, "PENDING", 5, "-", None, True),
    ("J", "e14", None, 0, False, None, 0, "-", None, False),
    ("K", "e15", "PENDING", -1, False, "PENDING", 0, "T", "profile.create", False),
    ("L", "e16", "PENDING", 5, False, "PENDING", 5, "-", None, True),
    ("L", "e16", "PENDING", 5, False, "PENDING", 5, "-", None, True),
    ("M", "e18", "SUCCESS", 0, False, "SUCCESS", 0, "-", None, False),
]
OLD = datetime(2023, 12, 23, 5, 0)


def _status(short):
    return None if short is None else f"CREATION_{short}"


def _queue(spark):
    rows = [
        (iden, eid, "grade.update", "c", "PASSPORT", None, None, "Sam", None, None, _status(st), rc, fc, OLD)
        for iden, eid, st, rc, fc, *_ in CASES
    ]
    return spark.createDataFrame(rows, QUEUE_SCHEMA)


def _profiles(spark, extra=()):
    rows = [(i, iden, "PASSPORT", OLD) for i, iden in enumerate(["A", "Z", None, *extra])]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def _dead_letters(spark):
    keys = [("F", "e8"), ("F", "e7"), (None, "e13"), ("Y", "e99")]
    rows = [
        (i, e, "grade.update", None, None, None, None, None, None, None, "CREATION_FAILED", 5, False, OLD, OLD)
        for i, e in keys
    ]
    return spark.createDataFrame(rows, DEAD_LETTER_SCHEMA)


def test_new_queue(spark):
    frame = cycle_frame(_queue(spark), _profiles(spark), T)
    got = sorted(
        (r.iden_no or "", r.event_id or "", r.profile_status or "", -99 if r.retry_count is None else r.retry_count, r.updated_at)
        for r in new_queue(frame, T).collect()
    )
    stamps = {"T+7h": NAIVE_T + timedelta(hours=7), "T": NAIVE_T, "-": OLD}
    want = sorted(
        (iden or "", eid or "", _status(new_st) or "", -99 if new_rc is None else new_rc, stamps[stamp])
        for iden, eid, _, _, _, new_st, new_rc, stamp, _, _ in CASES
    )
    assert got == want


def test_messages_and_payloads(spark):
    frame = cycle_frame(_queue(spark), _profiles(spark), T)
    messages = [json.loads(r.payload) for r in event_messages(frame, T).collect()]
    assert sorted(m["event_name"] for m in messages) == sorted(c[8] for c in CASES if c[8])
    by_id = {m["event_id"]: m for m in messages}
    assert by_id["None"] == {
        "event_id": "None",
        "event_name": "profile.create",
        "event_timestamp": "2024-01-23T12:00:00+07:00",
        "x_correlation_id": "c",
        "event_parameter": {"profile_value": "A", "profile_type": "PASSPORT"},
    }
    assert by_id["e6"] == {
        "event_id": "e6",
        "event_name": "profile.force_create",
        "event_timestamp": "2024-01-23T12:00:00+07:00",
        "x_correlation_id": "c",
        "event_parameter": {
            "profile_value": "D",
            "profile_type": "PASSPORT",
            "profile_subtype": None,
            "profile_force_create_info": {"title": None, "first_name": "Sam", "last_name": None, "birth_date": None},
        },
    }
    assert list(json.loads(event_messages(frame, T).where(F.col("event_id") == "e6").first().payload)) == [
        "event_id",
        "event_name",
        "event_timestamp",
        "x_correlation_id",
        "event_parameter",
    ]


def test_dead_letters(spark):
    frame = cycle_frame(_queue(spark), _profiles(spark), T)
    batch = dead_letter_batch(frame, _dead_letters(spark), T).collect()
    want = sorted((c[0] or "", c[1] or "") for c in CASES if c[9])
    assert sorted((r.iden_no or "", r.event_id or "") for r in batch) == want
    assert all(r.profile_status == "CREATION_FAILED" and r.max_retry_count == 5 for r in batch)
    assert all(r.created_at == NAIVE_T and r.updated_at == NAIVE_T for r in batch)


def test_probe_is_coarse(spark):
    resolved = resolve(_queue(spark), _profiles(spark), T)
    keys = probe_dead_letters(_dead_letters(spark), exhausted_requests(resolved)).collect()
    assert sorted(map(tuple, keys)) == [("F", "e7"), ("F", "e8")]


def test_second_cycle(spark):
    frame = cycle_frame(_queue(spark), _profiles(spark), T)
    after = new_queue(frame, T)
    dead = _dead_letters(spark).unionByName(dead_letter_batch(frame, _dead_letters(spark), T))
    later = T + timedelta(days=31)
    frame2 = cycle_frame(after, _profiles(spark), later)
    published = sorted((r.event_id) for r in event_messages(frame2, later).collect())
    assert published == ["None", "e15", "e5"]
    second = sorted((r.iden_no or "", r.event_id) for r in dead_letter_batch(frame2, dead, later).collect())
    assert second == [("", "e13"), ("D", "e6")]


def test_repeated_profile_conflicts(spark):
    conflicts = merge_conflicts(_queue(spark), _profiles(spark, extra=["A"])).collect()
    assert sorted((r.iden_no, r.event_id, r.n) for r in conflicts) == [("A", "e1", 2), ("A", "e2", 2), ("A", "e3", 2)]
    assert merge_conflicts(_queue(spark), _profiles(spark)).count() == 0


def test_durable_cycle(spark, tmp_path):
    store = CycleStore(spark, str(tmp_path / "state"))
    _dead_letters(spark).write.parquet(store.dead_letters.location)
    result = run_cycle(spark, _queue(spark), _profiles(spark), store, "edge-1", T)
    assert result.report["published"] == 4
    assert result.report["rejected"] == 1
    assert result.report["exhausted"] == 6
    assert result.report["dead_lettered"] == 5
    assert result.report["already_recorded"] == 1
    assert store.dead_letters.read().count() == 4 + 5
    again = run_cycle(spark, _queue(spark), _profiles(spark), store, "edge-1", T)
    assert again.skipped and again.snapshot == result.snapshot
    assert store.dead_letters.read().count() == 4 + 5


def test_no_exhausted_rows_creates_no_table(spark, tmp_path):
    store = CycleStore(spark, str(tmp_path / "state"))
    queue = _queue(spark).where(F.col("retry_count") != 5)
    run_cycle(spark, queue, _profiles(spark), store, "quiet-1", T)
    assert not store.dead_letters.exists()


def test_strict_resolution_refuses_conflicts(spark, tmp_path):
    from requeue.plans.jobs import MergeConflictError, strictly_resolved_requests

    tables = tmp_path / "tables"
    _queue(spark).write.parquet(str(tables / "profile_requests.parquet"))
    _profiles(spark, extra=["A"]).write.parquet(str(tables / "known_profiles.parquet"))
    with pytest.raises(MergeConflictError, match="3 request keys"):
        strictly_resolved_requests(spark, str(tables), T)


def test_equal_messages_are_sampled_one_by_one(spark):
    rows = spark.range(20_000).selectExpr("cast(id % 10 as string) event_id", "'same' payload")
    kept = audit_sample(rows, fraction=0.3).count()
    assert 5600 < kept < 6400


def test_normalised_identifier_loses_a_final_newline(spark):
    rows = spark.createDataFrame([("ab1\n",), ("\tab1 ",), (" ab1",)], "iden_no string")
    assert {r.norm for r in rows.withColumn("norm", normalized_text(F.col("iden_no"))).collect()} == {"AB1"}
