"""The queue after some cycles, worked out from its rows and the cycles' run clocks.

A cycle changes a request in two ways only: one that has a profile is marked successful
and stamped, and any other pending one below the retry limit counts an attempt. So rows
that were matched with profiles once need not be written again by every cycle: with the
number of the cycle that first saw them (``enters_in``) and of the one that first found
their profile (``found_in``, NULL for none), later states follow from the list of clocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.timetext import epoch_micros, instant_lit
from requeue.operators.reconcile import RESOLVES, salted_identifier_join
from requeue.operators.retry import is_retryable
from requeue.schemas import QUEUE_COLUMNS
from requeue.settings import DEFAULT_SETTINGS, KEY, CycleSettings

ENTERS = "enters_in"
FOUND = "found_in"
#: Whether an earlier cycle found the request out of attempts already.
EXHAUSTED_BEFORE = "exhausted_before"
#: How many rows a row of :func:`rows_alike` stands for.
ALIKE = "alike"


def _clock_array(clocks: Sequence[datetime]) -> Column:
    return F.expr(f"array({', '.join(f'timestamp_micros({epoch_micros(c)}L)' for c in clocks)})")


def first_cycle_from(instant: Column, clocks: Sequence[datetime]) -> Column:
    """Number of the first cycle whose clock isn't before ``instant``, one past the last if all are."""
    return F.size(F.filter(_clock_array(clocks), lambda c: c < instant)) + 1


def numbered_matches(flagged: DataFrame, cycle: int = 1) -> DataFrame:
    """Queue rows with a ``resolves`` flag, as rows that enter in ``cycle`` and find their profile there or never."""
    return flagged.select(
        *QUEUE_COLUMNS, F.lit(cycle).alias(ENTERS), F.when(F.col(RESOLVES), F.lit(cycle)).alias(FOUND)
    )


def dated_matches(
    requests: DataFrame,
    profiles: DataFrame,
    clocks: Sequence[datetime],
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Queue rows that enter in the cycle of their ``enters_in``, by default the first, and find
    their profile in the first cycle from then on whose clock isn't before its ``created_at``.
    ``clocks`` are ascending, those of cycle 1 and on."""
    first = (
        profiles.where("iden_no is not null and created_at is not null")
        .groupBy(F.col("iden_no").alias("_known"))
        .agg(F.min("created_at").alias("created_at"))
        .select("_known", first_cycle_from(F.col("created_at"), clocks).alias("_found"))
        .where(F.col("_found") <= len(clocks))
    )
    joined = salted_identifier_join(requests, first, "_known", "left", settings)
    enters = F.col(ENTERS) if ENTERS in requests.columns else F.lit(1)
    found = F.when(F.col("_found").isNotNull() & F.col("event_id").isNotNull(), F.greatest("_found", enters))
    return joined.select(*QUEUE_COLUMNS, enters.alias(ENTERS), found.alias(FOUND))


def rows_alike(rows: DataFrame) -> DataFrame:
    """How many of the matched ``rows`` every cycle treats alike, as one row for each kind with
    their number ``alike``. Of a key, only whether its parts are NULL plays a part."""
    kind = [F.when(F.col(c).isNotNull(), F.lit("")).alias(c) for c in KEY]
    kind += [F.col(c) for c in ("profile_status", "retry_count", "force_create", ENTERS, FOUND)]
    return rows.groupBy(*kind).agg(F.count("*").alias(ALIKE))


def queue_after(
    rows: DataFrame, clocks: Sequence[datetime], settings: CycleSettings = DEFAULT_SETTINGS, *more: str
) -> DataFrame:
    """The queue after the cycles at ``clocks``, with what the next one needs to know:
    ``resolves``, whether it finds a profile, and ``exhausted_before``; and ``more`` columns of ``rows``."""
    n, limit = len(clocks), F.lit(settings.max_retries)
    found = F.coalesce(F.col(FOUND) <= n, F.lit(False))
    waited = F.when(found, F.col(FOUND) - 1).otherwise(F.lit(n)) - F.col(ENTERS) + 1
    attempts = F.when(is_retryable(settings), F.least(waited, limit - F.col("retry_count"))).otherwise(F.lit(0))
    changed = {}
    if n:
        # The attempt counted last was that of this cycle.
        last = F.element_at(_clock_array(clocks), (F.col(ENTERS) - 1 + attempts).cast("int"))
        changed = {
            "profile_status": F.when(found, F.lit(settings.success_status)).otherwise(F.col("profile_status")),
            "retry_count": F.col("retry_count") + attempts,
            "updated_at": F.when(found, instant_lit(clocks[-1] + settings.resolve_shift))
            .when(attempts > 0, last)
            .otherwise(F.col("updated_at")),
        }
    return rows.select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in QUEUE_COLUMNS],
        F.coalesce(F.col(FOUND) <= n + 1, F.lit(False)).alias(RESOLVES),
        F.coalesce(waited > limit - F.col("retry_count"), F.lit(False)).alias(EXHAUSTED_BEFORE),
        *more,
    )
