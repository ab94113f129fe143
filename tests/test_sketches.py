"""Approximate summaries stay within their promised error."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from requeue.plans import jobs


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_distinct_pending_identifiers(spark, request, which):
    tables = request.getfixturevalue(which)
    req = pd.read_parquet(f"{tables}/profile_requests.parquet")
    pending = req[req.profile_status == "CREATION_PENDING"]
    exact = pending.groupby(pending.iden_type.fillna("<null>"), dropna=False).iden_no.nunique()
    got = {
        (r.iden_type if r.iden_type is not None else "<null>"): r.approx_identifiers
        for r in jobs.pending_identifier_estimate(spark, tables).collect()
    }
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n + 2


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_hot_identifiers(spark, request, which):
    tables = request.getfixturevalue(which)
    req = pd.read_parquet(f"{tables}/profile_requests.parquet")
    n = len(req)
    counts = req.iden_no.value_counts()
    got = {r.iden_no: r.approx_rows for r in jobs.hot_queue_identifiers(spark, tables).collect()}
    assert "0000000000000" in got
    for iden, c in counts.items():
        if c >= 0.01 * n:
            assert iden in got
    for iden, approx in got.items():
        assert counts[iden] >= 0.009 * n
        assert abs(approx - counts[iden]) <= 0.001 * n


def test_age_quantiles(spark, sf001):
    due = jobs.due_requests(spark, sf001).toPandas()
    clock = pd.Timestamp("2025-01-23 05:00:00")
    ages = sorted(((clock - due.updated_at.dropna()).dt.total_seconds() / 3600).tolist())
    n = len(ages)
    for row in jobs.due_age_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, a in enumerate(ages) if abs(a - row.approx_age_hours) < 1e-6]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_message_sample(spark, sf001):
    messages = jobs.cycle_messages(spark, sf001).select("event_id", "payload")
    n = messages.count()
    p = 0.05
    first = jobs.message_sample(spark, sf001, fraction=p, seed=7)
    rows = sorted(map(tuple, first.collect()))
    assert abs(len(rows) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert rows == sorted(map(tuple, jobs.message_sample(spark, sf001, fraction=p, seed=7).collect()))
    assert not set(rows) - {tuple(r) for r in messages.collect()}
    repartitioned = jobs.cycle_messages(spark, sf001).repartition(3)
    from requeue.operators.events import audit_sample

    assert rows == sorted(map(tuple, audit_sample(repartitioned, p, 7).collect()))
