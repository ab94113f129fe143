"""Salting hot identifiers changes the plan, never the result."""

from __future__ import annotations

from dataclasses import replace

import pytest

from requeue.operators.reconcile import (
    identifier_type_mismatches,
    late_resolved_dead_letters,
    match_profiles,
    resolve,
)
from requeue.plans.cycle import cycle_frame, new_queue
from requeue.settings import DEFAULT_RUN_CLOCK, DEFAULT_SETTINGS
from requeue.sources.tables import TableSet


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def shuffled_joins(spark):
    # Force shuffle joins so the salted keys actually partition the data.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_salting_keeps_results(spark, request, which, shuffled_joins):
    t = TableSet(spark, request.getfixturevalue(which))
    plain = replace(DEFAULT_SETTINGS, hot_identifiers=())
    hot_ids = ("0000000000000", "5073685513644")
    salted = replace(DEFAULT_SETTINGS, hot_identifiers=hot_ids, salt_buckets=7)
    now = DEFAULT_RUN_CLOCK
    assert _rows(resolve(t.requests(), t.profiles(), now, plain)) == _rows(
        resolve(t.requests(), t.profiles(), now, salted)
    )
    assert _rows(match_profiles(t.requests(), t.profiles(), plain)) == _rows(
        match_profiles(t.requests(), t.profiles(), salted)
    )
    assert _rows(identifier_type_mismatches(t.requests(), t.profiles(), plain)) == _rows(
        identifier_type_mismatches(t.requests(), t.profiles(), salted)
    )
    assert _rows(late_resolved_dead_letters(t.dead_letters(), t.profiles(), plain)) == _rows(
        late_resolved_dead_letters(t.dead_letters(), t.profiles(), salted)
    )
    frame = cycle_frame(t.requests(), t.profiles(), now, salted)
    assert _rows(new_queue(frame, now, salted)) == _rows(
        new_queue(cycle_frame(t.requests(), t.profiles(), now, plain), now, plain)
    )
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_null_identifiers_spread_over_tasks(spark, shuffled_joins):
    from pyspark.sql import functions as F

    from requeue.operators.reconcile import salted_identifier_join

    # NULL identifiers the optimizer cannot fold away, all in one input task.
    left = spark.range(2000, numPartitions=1).select(
        F.when(F.col("id") < 0, F.lit("x")).alias("iden_no"),
        F.col("id").cast("string").alias("event_id"),
        F.lit(0).cast("bigint").alias("retry_count"),
    )
    right = spark.createDataFrame([("a",), ("b",)], "_key string")
    plain = replace(DEFAULT_SETTINGS, hot_identifiers=())
    joined = salted_identifier_join(left, right, "_key", "left", plain)
    # Keep the shuffle's partitions apart so placement is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert joined.count() == 2000
    assert joined.where(F.col("_key").isNotNull()).count() == 0
    assert tasks > 1


def test_salting_candidates_on_built_rows(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from requeue.operators.reconcile import salting_candidates
    from requeue.schemas import QUEUE_SCHEMA

    ids = ["hot"] * 10 + ["edge"] * 2 + ["small"] * 1 + [None] * 30 + [f"x{i}" for i in range(157)]
    rows = [
        (iden, f"e{i}", "EV", None, "ID", None, None, None, None, None, "CREATION_PENDING", 0, False, None)
        for i, iden in enumerate(ids)
    ]
    queue = spark.createDataFrame(rows, QUEUE_SCHEMA)
    settings = replace(DEFAULT_SETTINGS, hot_identifiers=("hot",))
    got = {
        r["iden_no"]: (r["queued_rows"], r["share"], r["salted"])
        for r in salting_candidates(queue, settings, min_share=0.01).collect()
    }
    total = len(ids)
    counts = Counter(i for i in ids if i is not None)
    want = {
        i: (n, n / total, i == "hot") for i, n in counts.items() if n >= 0.01 * total
    }
    assert got == want
    assert set(got) == {"hot", "edge"}
    assert queue.where(F.col("iden_no").isNull()).count() == 30
