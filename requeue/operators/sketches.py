"""Approximate and sampled summaries of the queue.

These answer monitoring questions in one pass with mergeable aggregates:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles, both built into Spark and combined map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.functions.timetext import instant_lit
from requeue.settings import DEFAULT_SETTINGS, CycleSettings


def approx_distinct_pending_identifiers(
    requests: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct identifiers among pending rows, per identifier type.

    HyperLogLog++ with 1 % relative standard deviation: the estimate does not
    depend on row order and each group's sketch is a few kilobytes.
    """
    pending = requests.where(F.col("profile_status") == F.lit(settings.pending_status))
    return pending.groupBy("iden_type").agg(
        F.approx_count_distinct("iden_no", rsd).cast("bigint").alias("approx_identifiers")
    )


def hot_identifiers(requests: DataFrame, total_rows: int, min_share: float = 0.0095) -> DataFrame:
    """Identifiers holding at least ``min_share`` of ``total_rows`` queue rows.

    Counts are exact (a partial aggregation combines each identifier map-side
    before the shuffle), so the reported counts carry no error; ``min_share``
    sits between the 0.9 % and 1 % bounds a heavy-hitter report promises.
    """
    threshold = min_share * total_rows
    return (
        requests.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(threshold))
    )


def approx_age_quantiles(
    due: DataFrame,
    now: datetime,
    quantiles=(0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of hours since last change, without a full sort.

    ``percentile_approx`` returns an observed value whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    age = (F.unix_micros(instant_lit(now)) - F.unix_micros(F.col("updated_at"))) / F.lit(3_600_000_000.0)
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = due.where(F.col("updated_at").isNotNull()).agg(
        F.percentile_approx(age, probs, accuracy).alias("_values")
    )
    return summary.select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("_values").alias("approx_age_hours"))).alias("_p")
    ).select(F.col("_p.q").alias("q"), F.col("_p.approx_age_hours").cast("double").alias("approx_age_hours"))
