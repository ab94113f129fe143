"""Streaming count of accepted and ignored trigger bodies per local day.

The aggregation keeps one state row per day in the checkpointed state store;
there is no watermark, so a body whose ts is days older than the ones before
it still counts in its own day. Each micro-batch writes the complete result to
the next numbered folder; readers take the newest complete one. A restarted query
resumes from its checkpoint; a batch that it replays is written again in full, so
no row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from requeue.operators.triggers import trigger_counts_by_day
from requeue.schemas import TRIGGER_SCHEMA
from requeue.settings import DEFAULT_SETTINGS, CycleSettings
from requeue.sources.storage import exists, list_children
from requeue.streaming.sources import read_stream


_RESULT = "result-"


def _results(spark: SparkSession, output: str) -> list[str]:
    """Names of the result folders, finished or not, oldest first."""
    return sorted(name for name, is_dir in list_children(spark, output) if is_dir and name.startswith(_RESULT))


def start_trigger_day_counts(
    spark: SparkSession,
    trigger_path: str,
    output: str,
    checkpoint: str,
    settings: CycleSettings = DEFAULT_SETTINGS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the monitor over every trigger file available now."""
    counts = trigger_counts_by_day(read_stream(spark, trigger_path, TRIGGER_SCHEMA, max_files_per_trigger), settings)

    def write_epoch(batch: DataFrame, batch_id: int) -> None:
        done = _results(spark, output)
        place = int(done[-1].removeprefix(_RESULT)) + 1 if done else 0
        batch.write.parquet(f"{output}/{_RESULT}{place:010d}")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_trigger_day_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result written by :func:`start_trigger_day_counts`."""
    for name in reversed(_results(spark, output)):
        if exists(spark, f"{output}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{output}/{name}")
    raise FileNotFoundError(f"no complete result under {output}")
