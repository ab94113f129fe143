"""Streams stopped after part of their input resume from the checkpoint
without losing or repeating a micro-batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from requeue.operators.reconcile import resolve
from requeue.settings import DEFAULT_RUN_CLOCK
from requeue.sources.snapshots import QueueSnapshots
from requeue.sources.tables import TableSet
from requeue.streaming.profile_arrival import start_profile_arrival


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_profile_arrival_resume(spark, sf0001, tmp_path):
    t = TableSet(spark, sf0001)
    profiles = t.profiles()
    folder = tmp_path / "profiles"
    profiles.where(F.col("profile_id") % 2 == 0).write.parquet(str(folder / "a"))
    snaps = QueueSnapshots(spark, str(tmp_path / "queue"))

    def run():
        q = start_profile_arrival(spark, str(folder / "*"), t.requests(), snaps, str(tmp_path / "ck"))
        q.awaitTermination()
        return snaps.read_latest()

    half = run()
    assert len(snaps.committed()) == 1
    profiles.where(F.col("profile_id") % 2 == 1).write.parquet(str(folder / "b"))
    full = run()
    assert len(snaps.committed()) == 2
    want = resolve(t.requests(), profiles, DEFAULT_RUN_CLOCK).drop("updated_at")
    assert _rows(full.drop("updated_at")) == _rows(want)
    assert half.where(F.col("profile_status") == "CREATION_SUCCESS").count() <= full.where(
        F.col("profile_status") == "CREATION_SUCCESS"
    ).count()
