"""Cycles in a row store the queue once, and leave it as cycles that each match it anew."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from requeue.operators.history import ALIKE, dated_matches, queue_after, rows_alike
from requeue.plans.cycle import cycle_counts, cycle_frame, unrecorded_keys
from requeue.plans.runner import CycleStore, add_months, run_cycles
from requeue.schemas import PROFILE_SCHEMA, QUEUE_SCHEMA
from requeue.settings import DEFAULT_RUN_CLOCK, DEFAULT_SETTINGS

START = datetime(2024, 1, 5, tzinfo=timezone.utc)


def _requests(spark):
    """Made-up requests of every status and retry count, some with a NULL in their key."""
    states = [("CREATION_PENDING", r) for r in (0, 3, 5, 6, None)] + [("CREATION_SUCCESS", 2), ("CREATION_FAILED", 1), (None, 0)]
    keys = [("a", "x"), ("late", "x"), ("b", "y"), ("b", "y"), (None, "x"), ("a", None)]
    rows = [
        (iden, event, *[None] * 8, status, retry, k % 2 == 0, START)
        for k, (iden, event) in enumerate(keys)
        for status, retry in states
    ]
    return spark.createDataFrame(rows, QUEUE_SCHEMA)


def _profiles(spark):
    """Made-up profiles: one from the start, one created after two cycles, one at an unknown time."""
    dates = [("a", START), ("late", add_months(START, 2)), ("b", None)]
    return spark.createDataFrame([(k, iden, None, at) for k, (iden, at) in enumerate(dates)], PROFILE_SCHEMA)


def test_cycles_in_a_row_store_the_queue_once(spark, tmp_path):
    store = CycleStore(spark, str(tmp_path))
    run_cycles(spark, _requests(spark), _profiles(spark), store, DEFAULT_RUN_CLOCK, 3)
    files = [str(f) for part in ("queue", "rows", "runs/*/frame") for f in tmp_path.glob(f"{part}/**/*.parquet")]
    assert spark.read.parquet(*files).count() == _requests(spark).count()


def test_counts_of_a_cycle_follow_from_kinds_of_rows(spark):
    clocks = [add_months(START, k) for k in range(8)]
    requests = _requests(spark).unionByName(_requests(spark))
    rows = dated_matches(requests, _profiles(spark), clocks).cache()
    kinds = rows_alike(rows).cache()
    assert kinds.agg(F.sum(ALIKE)).first()[0] == requests.count() > kinds.count()

    def counts(queue, now):
        frame = cycle_frame(queue, _profiles(spark), now)
        return frame.agg(*cycle_counts(frame), unrecorded_keys(frame)).first()

    whole = kinds.withColumns({c: F.lit(None) for c in rows.columns if c not in kinds.columns})
    for n in (0, 2, 6):
        assert counts(queue_after(whole, clocks[:n], DEFAULT_SETTINGS, ALIKE), clocks[n]) == counts(queue_after(rows, clocks[:n]), clocks[n])
