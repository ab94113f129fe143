"""Laws a cycle must keep, checked on its inputs and committed outputs.

Rows have no identity beyond their content, so the per-key law compares key
groups (``iden_no``, ``event_id`` with NULL parts as values) and the
dead-letter law compares whole-row multiplicities. Every law reduces to a few
numbers computed by distributed aggregations; only those numbers reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.operators.retry import is_due, is_exhausted, is_retryable
from requeue.schemas import DEAD_LETTER_COLUMNS
from requeue.settings import DEFAULT_SETTINGS, KEY, CycleSettings

LAWS = (
    "row_count_kept",
    "success_never_reverts",
    "no_count_past_limit",
    "attempts_counted_once",
    "due_split",
    "dead_letters_appended_only",
)


def cycle_invariants(
    spark: SparkSession,
    before: DataFrame,
    resolved: DataFrame,
    after: DataFrame,
    dead_letters_before: DataFrame,
    dead_letters_after: DataFrame,
    messages: DataFrame,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One row per law: ``law``, ``holds`` and ``detail`` (0 when it holds).

    ``before`` is the input queue, ``resolved`` the same queue after
    resolution (it fixes which rows were due), ``after`` the committed queue,
    and ``messages`` the cycle's committed outbox.
    """
    limit = settings.max_retries
    success = F.coalesce(F.col("profile_status") == F.lit(settings.success_status), F.lit(False))
    over = F.coalesce(F.col("retry_count") > limit, F.lit(False))

    def totals(df: DataFrame) -> dict:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(over, 1)).alias("over"),
            F.coalesce(F.sum(F.coalesce("retry_count", F.lit(0))), F.lit(0)).alias("sum"),
        ).first().asDict()

    b, a = totals(before), totals(after)
    routed = resolved.agg(
        F.count(F.when(is_due(settings), 1)).alias("due"),
        F.count(F.when(is_retryable(settings), 1)).alias("retryable"),
        F.count(F.when(is_retryable(settings) & F.col("force_create").isNull(), 1)).alias("rejected"),
        F.count(F.when(is_exhausted(settings), 1)).alias("exhausted"),
    ).first().asDict()
    n_messages = messages.count()

    def shrunk_groups(first: DataFrame, second: DataFrame, columns, weight) -> int:
        """Groups of ``columns`` whose weighted row count is lower in ``second``
        than in ``first``: one aggregation over both sides, signed +/-,
        map-side combined, with NULLs grouped together."""
        return (
            first.select(*columns, weight.cast("bigint").alias("_d"))
            .unionByName(second.select(*columns, (-weight).cast("bigint").alias("_d")))
            .groupBy(*columns)
            .agg(F.sum("_d").alias("_d"))
            .where(F.col("_d") > 0)
            .count()
        )

    reverted = shrunk_groups(before, after, list(KEY), F.when(success, 1).otherwise(0))
    lost = shrunk_groups(dead_letters_before, dead_letters_after, list(DEAD_LETTER_COLUMNS), F.lit(1))

    details = {
        "row_count_kept": abs(a["rows"] - b["rows"]),
        "success_never_reverts": reverted,
        "no_count_past_limit": abs(a["over"] - b["over"]),
        "attempts_counted_once": abs(a["sum"] - b["sum"] - routed["retryable"]),
        "due_split": abs(routed["due"] - n_messages - routed["rejected"] - routed["exhausted"]),
        "dead_letters_appended_only": lost,
    }
    rows = [(law, details[law] == 0, int(details[law])) for law in LAWS]
    return spark.createDataFrame(rows, "law string, holds boolean, detail bigint")
