"""Resolve queued requests as new profiles arrive on a stream.

Each micro-batch of profile rows resolves the current queue snapshot against
the batch's distinct identifiers and commits the result as the next snapshot,
with the stream's own id and the batch number in its run id. A request resolves as soon as any
profile with its identifier has been seen, so the final queue does not depend
on arrival order or batch sizes; a replayed batch whose snapshot is already
committed is skipped. The stamp is the batch's processing instant plus the
resolution shift.

Every batch rewrites the queue, so at scale the trigger interval should be
long enough (minutes to hours) that each rewrite carries many profiles.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from requeue.operators.reconcile import resolve
from requeue.schemas import PROFILE_SCHEMA
from requeue.settings import DEFAULT_SETTINGS, CycleSettings
from requeue.sources.snapshots import QueueSnapshots
from requeue.streaming.sources import read_stream


def start_profile_arrival(
    spark: SparkSession,
    profile_path: str,
    initial_requests: DataFrame,
    snapshots: QueueSnapshots,
    checkpoint: str,
    settings: CycleSettings = DEFAULT_SETTINGS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start resolving the queue from every profile file available now."""

    def resolve_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's id is kept in its checkpoint, so a new checkpoint starts new run ids.
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"profiles-{stream_id}-{batch_id}"
        if snapshots.find(run_id) is not None:
            return
        latest = snapshots.latest()
        queue = initial_requests if latest is None else snapshots.read(latest)
        now = datetime.now(timezone.utc)
        snapshots.commit(resolve(queue, batch, now, settings), run_id)

    stream = read_stream(spark, profile_path, PROFILE_SCHEMA, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(resolve_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
