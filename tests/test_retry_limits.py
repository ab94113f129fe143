"""Outcomes under other retry limits against real cycles."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

import pytest
from requeue.operators.retry_limits import replay_retry_limits
from requeue.schemas import ARRIVAL_SCHEMA, PROFILE_SCHEMA

CLOCKS = [datetime(2024, month, 23, tzinfo=timezone.utc) for month in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up deliveries: every month, with and without profile, event id and creation mode."""
    rows = []
    for month in range(1, 6):
        for iden, event, force in [("a", "x", True), ("b", "y", False), ("c", None, False), (None, "z", None)]:
            at = datetime(2024, month, 23 if iden == "a" else 5, tzinfo=timezone.utc)
            rows.append((len(rows), at, iden, event and f"{event}{month // 2}", *[None] * 8, force))
    created = {"a": 3, "b": 2, "c": 1}
    profiles = [(m, iden, None, datetime(2024, m, 20, tzinfo=timezone.utc)) for iden, m in created.items()]
    profiles += [(9, "b", None, datetime(2024, 4, 1, tzinfo=timezone.utc)), (10, "a", None, None)]
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA), spark.createDataFrame(profiles, PROFILE_SCHEMA)


def test_no_deliveries_still_give_every_limit(spark, deliveries):
    arrivals, profiles = deliveries
    found = replay_retry_limits(arrivals.where("false"), profiles, CLOCKS, [1, 5]).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 0, 0, 0, 0), (5, 0, 0, 0, 0, 0)]
