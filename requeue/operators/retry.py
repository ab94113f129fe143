"""Selection, routing and counting of requests that still wait for a profile.

All steps here are narrow (per-row) transformations of the resolved queue,
except the top-k report, which pre-aggregates per identifier before ranking.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requeue.functions.timetext import instant_lit
from requeue.settings import DEFAULT_SETTINGS, CycleSettings

ROUTE = "route"
EXHAUSTED = "exhausted"
RETRYABLE = "retryable"

MODE_CREATE = "create"
MODE_FORCE = "force_create"
MODE_REJECTED = "rejected"


def _true(cond: Column) -> Column:
    """Three-valued predicate as a two-valued one (NULL counts as false)."""
    return F.coalesce(cond, F.lit(False))


# The predicates below are three-valued (NULL when a compared column is NULL),
# which ``where`` and ``when`` treat as false. Kept that way, Catalyst can push
# the retry-count test into the Parquet scan; negate them only through ``_true``.


def is_pending(settings: CycleSettings = DEFAULT_SETTINGS) -> Column:
    """Status exactly the pending label: no trimming, case matters."""
    return F.col("profile_status") == F.lit(settings.pending_status)


def is_due(settings: CycleSettings = DEFAULT_SETTINGS) -> Column:
    """Pending with a retry count at or below the limit."""
    return is_pending(settings) & (F.col("retry_count") <= F.lit(settings.max_retries))


def is_retryable(settings: CycleSettings = DEFAULT_SETTINGS) -> Column:
    """Pending with a retry count below the limit: this cycle publishes it."""
    return is_pending(settings) & (F.col("retry_count") < F.lit(settings.max_retries))


def is_exhausted(settings: CycleSettings = DEFAULT_SETTINGS) -> Column:
    """Pending with a retry count exactly at the limit: dead-lettered, not published."""
    return is_pending(settings) & (F.col("retry_count") == F.lit(settings.max_retries))


def mode_of(force_create: Column) -> Column:
    """Event shape for a retryable row: plain, forced, or rejected when NULL."""
    return (
        F.when(force_create.isNull(), F.lit(MODE_REJECTED))
        .when(force_create, F.lit(MODE_FORCE))
        .otherwise(F.lit(MODE_CREATE))
    )


def select_due(resolved: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests still waiting and within the retry limit. Both predicates reach
    the Parquet scan when the input is read directly."""
    return resolved.where(is_due(settings))


def route_by_retry(due: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Due rows with ``route``: ``exhausted`` at the limit, else ``retryable``."""
    route = F.when(F.col("retry_count") == F.lit(settings.max_retries), F.lit(EXHAUSTED)).otherwise(
        F.lit(RETRYABLE)
    )
    return due.withColumn(ROUTE, route)


def route_by_mode(retryable: DataFrame) -> DataFrame:
    """Retryable rows with ``mode``: create, force_create or rejected."""
    return retryable.withColumn("mode", mode_of(F.col("force_create")))


def count_attempt(
    resolved: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add one attempt to every pending row below the limit and stamp it ``now``.

    Both columns are set in one projection, so both test the count from before
    the change. The attempt counts whether the event was sent, rejected or
    failed.
    """
    hit = is_retryable(settings)
    return resolved.withColumns(
        {
            "retry_count": F.when(hit, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
            "updated_at": F.when(hit, instant_lit(now)).otherwise(F.col("updated_at")),
        }
    )


def cycles_to_dead_letter(due: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For each due row: the cycle (this one is 1) in which it is routed as
    exhausted if no profile arrives, and the messages still to be sent."""
    limit = F.lit(settings.max_retries)
    return due.select(
        "iden_no",
        "event_id",
        "retry_count",
        (limit + 1 - F.col("retry_count")).alias("cycles"),
        F.when(F.col("force_create").isNotNull(), limit - F.col("retry_count"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("will_publish"),
    )


def stuck_requests(resolved: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows no future cycle will publish, dead-letter or resolve by itself,
    with the first reason that applies."""
    status = F.col("profile_status")
    not_success = ~_true(status == F.lit(settings.success_status))
    reason = (
        F.when(status.isNull(), F.lit("null_status"))
        .when(status != F.lit(settings.pending_status), F.lit("unknown_status"))
        .when(F.col("retry_count").isNull(), F.lit("null_retry"))
        .when(F.col("retry_count") > F.lit(settings.max_retries), F.lit("over_limit"))
    )
    return resolved.where(not_success & ~_true(is_due(settings))).select(
        "iden_no", "event_id", "profile_status", "retry_count", reason.alias("reason")
    )


def stale_pending_requests(
    resolved: DataFrame,
    now: datetime,
    max_age_days: int = 180,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pending rows whose last change is older than ``max_age_days`` days."""
    clock = instant_lit(now)
    age_micros = F.unix_micros(clock) - F.unix_micros(F.col("updated_at"))
    day = 86_400 * 1_000_000
    return resolved.where(
        is_pending(settings)
        & F.col("updated_at").isNotNull()
        & (age_micros > F.lit(max_age_days * day))
    ).select(
        "iden_no",
        "event_id",
        "retry_count",
        "updated_at",
        F.floor(age_micros / F.lit(day)).cast("bigint").alias("age_days"),
    )


def top_pending_identifiers(
    due: DataFrame, k: int = 20, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The ``k`` identifiers with the most due rows, ranked; ties by identifier.

    Counting is a partial aggregation, so a placeholder identifier holding a
    large share of the queue collapses to one row per map task. The ranking
    runs on at most ``k`` rows after a distributed top-k.
    """
    counts = (
        due.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(
            F.count(F.lit(1)).alias("due_rows"),
            F.count(F.when(F.col("retry_count") == F.lit(settings.max_retries), 1)).alias(
                "exhausted_rows"
            ),
        )
    )
    top = counts.orderBy(F.col("due_rows").desc(), F.col("iden_no").asc()).limit(k)
    order = Window.orderBy(F.col("due_rows").desc(), F.col("iden_no").asc())
    return top.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        "iden_no",
        "due_rows",
        "exhausted_rows",
    )


def retry_funnel(frame: DataFrame) -> DataFrame:
    """Due rows by retry count and by what this cycle does with them
    (``create``, ``force_create``, ``rejected`` or ``exhausted``), from the
    cycle frame's ``route`` column. A partial aggregation: one shuffle of
    a few rows per task."""
    return (
        frame.where(F.col(ROUTE).isNotNull())
        .groupBy("retry_count", F.col(ROUTE).alias("action"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
