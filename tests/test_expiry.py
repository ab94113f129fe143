"""Expired cycles leave the queue and everything not theirs as it was."""

from __future__ import annotations

import pytest

from requeue.plans.expiry import expire_runs
from requeue.plans.runner import CycleStore, run_cycle, run_cycles
from requeue.settings import DEFAULT_RUN_CLOCK
from requeue.sources.storage import list_children
from requeue.sources.tables import TableSet
from tests.conftest import spark_rows


def test_only_old_cycles_of_the_run_expire(spark, sf0001, tmp_path):
    t = TableSet(spark, sf0001)
    store = CycleStore(spark, str(tmp_path))
    before = run_cycle(spark, t.requests(), t.profiles(), store, "other", DEFAULT_RUN_CLOCK.replace(month=1, year=2024))
    results = run_cycles(spark, t.requests(), t.profiles(), store, DEFAULT_RUN_CLOCK, 3)
    newest = spark_rows(store.snapshots.read_latest())
    letters = store.dead_letters.read().count()

    assert expire_runs(store, results, keep=1) == [r.run_id for r in results[:2]]
    assert expire_runs(store, results, keep=1) == []
    assert [s.run_id for s in store.snapshots.committed()] == [before.run_id, results[2].run_id]
    assert {name for name, _ in list_children(spark, store.outbox.root)} == {"run_id=other", f"run_id={results[2].run_id}"}
    assert spark_rows(store.snapshots.read_latest()) == newest
    assert store.dead_letters.read().count() == letters

    again = run_cycle(spark, t.requests(), t.profiles(), store, results[0].run_id, DEFAULT_RUN_CLOCK)
    assert again.skipped and again.report == results[0].report
    with pytest.raises(ValueError):
        expire_runs(store, results, keep=0)
