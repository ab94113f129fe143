"""One reconcile cycle as pure DataFrame composition.

``cycle_frame`` is the resolved queue plus two helper columns: ``resolves``
(the row matched a profile) and ``route`` (what this cycle does with a due
row: ``create``, ``force_create``, ``rejected`` or ``exhausted``). Routing uses
the retry count from before the attempt is counted. Every output of the cycle
(messages, dead letters, the new queue and the report) is a narrow projection
of this frame, except the dead-letter anti-join, so the frame is computed once
and reused.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.operators.dead_letters import dead_letter_rows, drop_recorded
from requeue.operators.history import ALIKE, EXHAUSTED_BEFORE, numbered_matches
from requeue.operators.reconcile import RESOLVES, apply_resolution, flag_resolving
from requeue.operators.retry import (
    EXHAUSTED,
    MODE_CREATE,
    MODE_FORCE,
    MODE_REJECTED,
    ROUTE,
    count_attempt,
    is_due,
    is_exhausted,
    is_retryable,
    mode_of,
)
from requeue.schemas import QUEUE_COLUMNS
from requeue.settings import DEFAULT_SETTINGS, CycleSettings

REPORT_OUTCOMES = (
    "resolved",
    "published",
    "publish_failed",
    "rejected",
    "exhausted",
    "dead_lettered",
    "already_recorded",
)


def cycle_frame(
    requests: DataFrame,
    profiles: DataFrame,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The queue after resolution, with ``resolves`` and ``route``. Requests that have a
    ``resolves`` column were matched with these profiles before and aren't joined again."""
    flagged = requests if RESOLVES in requests.columns else flag_resolving(requests, profiles, settings)
    resolved = apply_resolution(flagged, now, settings)
    route = F.when(is_exhausted(settings), F.lit(EXHAUSTED)).when(
        is_retryable(settings), mode_of(F.col("force_create"))
    )
    return resolved.withColumn(ROUTE, route)


def matched_rows(requests: DataFrame, profiles: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The queue matched with ``profiles``, as rows from which the queue after any number of cycles follows."""
    return numbered_matches(flag_resolving(requests, profiles, settings))


def new_queue(frame: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS, *more: str) -> DataFrame:
    """The queue a cycle commits: attempts counted, the queue's 14 columns and ``more`` of the frame's."""
    return count_attempt(frame, now, settings).select(*QUEUE_COLUMNS, *more)


def _rows_where(frame: DataFrame, condition: Column) -> Column:
    """How many rows fulfil ``condition``; a row with an ``alike`` column counts as that many."""
    return F.coalesce(F.sum(F.when(condition, F.col(ALIKE) if ALIKE in frame.columns else F.lit(1))), F.lit(0))


def cycle_counts(frame: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> list:
    """Aggregate expressions for the report, evaluated in one pass."""
    route = F.col(ROUTE)
    conditions = {
        "resolved": F.col(RESOLVES),
        "due": is_due(settings),
        "published": route.isin(MODE_CREATE, MODE_FORCE),
        "rejected": route == F.lit(MODE_REJECTED),
        "exhausted": route == F.lit(EXHAUSTED),
    }
    return [_rows_where(frame, condition).alias(name) for name, condition in conditions.items()]


def request_transitions(
    requests: DataFrame,
    profiles: DataFrame,
    dead_letters: DataFrame,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For every queued row: status and count before and after, and what the
    cycle did with it.

    One pass: the resolved frame is left-joined to the stored keys on
    (iden_no, event_id, spread), and only exhausted rows may match. ``spread``
    is 0 for exhausted rows with both key parts, and a hash of the row
    otherwise, so rows that can never match (NULL key parts, or not exhausted)
    do not clump in the task of a shared key pair.
    """
    before = requests.withColumns(
        {"status_before": F.col("profile_status"), "retry_before": F.col("retry_count")}
    )
    frame = cycle_frame(before, profiles, now, settings)
    route = F.col(ROUTE)
    exhausted = F.coalesce(route == F.lit(EXHAUSTED), F.lit(False))
    matchable = exhausted & F.col("iden_no").isNotNull() & F.col("event_id").isNotNull()
    spread = F.when(matchable, F.lit(0)).otherwise(
        F.pmod(
            F.xxhash64("iden_no", "event_id", "status_before", "retry_before", "x_correlation_id"),
            F.lit(settings.salt_buckets),
        )
    )
    after = count_attempt(frame, now, settings).withColumns(
        {
            "status_after": F.col("profile_status"),
            "retry_after": F.col("retry_count"),
            "_exhausted": exhausted,
            "_spread": spread.cast("int"),
        }
    )
    stored = (
        dead_letters.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())
        .select(F.col("iden_no").alias("_s_iden_no"), F.col("event_id").alias("_s_event_id"))
        .distinct()
        # Generated, not a literal, so it stays a join key.
        .withColumn("_s_spread", F.explode(F.array(F.lit(0))))
    )
    cond = (
        (after["iden_no"] == stored["_s_iden_no"])
        & (after["event_id"] == stored["_s_event_id"])
        & (after["_spread"] == stored["_s_spread"])
        & after["_exhausted"]
    )
    joined = after.join(stored, cond, "left")
    outcome = (
        F.when(F.col(RESOLVES), F.lit("resolved"))
        .when(route == F.lit(MODE_CREATE), F.lit("published_create"))
        .when(route == F.lit(MODE_FORCE), F.lit("published_force_create"))
        .when(route == F.lit(MODE_REJECTED), F.lit("rejected"))
        .when(F.col("_exhausted") & F.col("_s_spread").isNotNull(), F.lit("already_recorded"))
        .when(F.col("_exhausted"), F.lit("dead_lettered"))
        .otherwise(F.lit("untouched"))
    )
    return joined.select(
        "iden_no", "event_id", "status_before", "retry_before", "status_after", "retry_after",
        outcome.alias("outcome"),
    )


def report_frame(spark, counts: dict) -> DataFrame:
    """The seven-outcome report as a DataFrame (``n`` is 0 when none)."""
    rows = [(name, int(counts.get(name, 0))) for name in REPORT_OUTCOMES]
    return spark.createDataFrame(rows, "outcome string, n bigint")


def unrecorded_keys(frame: DataFrame) -> Column:
    """How many exhausted rows have a whole key that no earlier cycle on the same matches recorded."""
    new = (F.col(ROUTE) == F.lit(EXHAUSTED)) & F.col("iden_no").isNotNull() & F.col("event_id").isNotNull()
    return _rows_where(frame, new & ~F.col(EXHAUSTED_BEFORE) if EXHAUSTED_BEFORE in frame.columns else new)


def dead_letter_batch(
    frame: DataFrame,
    dead_letters: DataFrame | None,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """This cycle's new dead letters: exhausted rows not stored yet. What an earlier cycle
    recorded is left out before the join, by the frame's ``exhausted_before`` if it has one;
    records with a NULL in their key equal none and are stored again. Without
    :func:`unrecorded_keys` only these are left, and ``dead_letters`` may be None."""
    exhausted = frame.where(F.col(ROUTE) == F.lit(EXHAUSTED))
    if EXHAUSTED_BEFORE in frame.columns:
        exhausted = exhausted.where(~F.col(EXHAUSTED_BEFORE) | F.col("iden_no").isNull() | F.col("event_id").isNull())
    rows = dead_letter_rows(exhausted, now, settings)
    return rows if dead_letters is None else drop_recorded(rows, dead_letters)
