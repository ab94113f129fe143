"""Dead letters: requests that ran out of attempts, stored once per key.

A stored key suppresses a new record only when both parts are equal; a NULL
part equals nothing, so records with a NULL in their key are appended again
every cycle. The anti-join uses plain equality for exactly that reason (a
null-safe comparison, ``subtract`` or ``exceptAll`` would treat NULLs as
equal). Both sides are keyed on the *pair*, so an identifier that holds a
large share of the queue spreads over many partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.functions.timetext import instant_lit, local_month_text
from requeue.operators.reconcile import salted_identifier_join
from requeue.operators.retry import is_exhausted
from requeue.schemas import DEAD_LETTER_COLUMNS
from requeue.settings import DEFAULT_SETTINGS, KEY, CycleSettings

COPIED = (
    "iden_no",
    "event_id",
    "event_name",
    "x_correlation_id",
    "iden_type",
    "iden_subtype",
    "title",
    "first_name",
    "last_name",
    "birth_date",
)


def exhausted_requests(resolved: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pending rows exactly at the retry limit."""
    return resolved.where(is_exhausted(settings))


def dead_letter_rows(
    exhausted: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One dead-letter record per exhausted row, in the declared column order.

    Text is copied unchanged; the status becomes the failed label, the limit is
    recorded, and both audit columns get the run clock.
    """
    clock = instant_lit(now)
    return exhausted.select(
        *COPIED,
        F.lit(settings.failed_status).alias("profile_status"),
        F.lit(settings.max_retries).cast("bigint").alias("max_retry_count"),
        "force_create",
        clock.alias("created_at"),
        clock.alias("updated_at"),
    )


def recorded_keys(dead_letters: DataFrame) -> DataFrame:
    """Distinct stored (iden_no, event_id) pairs, NULL parts grouped as values."""
    return dead_letters.select(*KEY).distinct()


def probe_dead_letters(dead_letters: DataFrame, exhausted: DataFrame) -> DataFrame:
    """Stored pairs whose identifier and whose event id each occur somewhere
    among the exhausted rows (two separate tests, so a superset of the true
    pairs). Both lookup lists are deduplicated before the semi-joins."""
    ids = exhausted.where(F.col("iden_no").isNotNull()).select("iden_no").distinct()
    events = exhausted.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    stored = dead_letters.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())
    ids = ids.withColumnRenamed("iden_no", "_exhausted_iden_no")
    return (
        salted_identifier_join(stored.select(*KEY).distinct(), ids, "_exhausted_iden_no", "left_semi")
        .join(events, "event_id", "left_semi")
        .select(*KEY)
    )


# Buckets over which rows with a NULL key part are spread in the anti-join.
NULL_KEY_SPREAD = 64


def drop_recorded(rows: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Rows whose exact key pair is not stored yet; rows with a NULL key part
    are always kept, and repeated rows are all kept."""
    stored = (
        dead_letters.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())
        .select(F.col("iden_no").alias("_dl_iden_no"), F.col("event_id").alias("_dl_event_id"))
        # Generated, not a literal, so it stays a join key (see below). Keys made distinct
        # with it are where the join needs them, so they move once.
        .withColumn("_dl_spread", F.explode(F.array(F.lit(0))))
        .distinct()
    )
    # Rows with a NULL key part never match, but hashing would send all rows
    # sharing the non-NULL part (or all with both parts NULL) to one task; a
    # third join key taken from a hash of the whole row spreads them.
    has_key = F.col("iden_no").isNotNull() & F.col("event_id").isNotNull()
    spread = F.when(has_key, F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(NULL_KEY_SPREAD))
    )
    spread_rows = rows.withColumn("_spread", spread.cast("int"))
    cond = (
        (spread_rows["iden_no"] == stored["_dl_iden_no"])
        & (spread_rows["event_id"] == stored["_dl_event_id"])
        & (spread_rows["_spread"] == stored["_dl_spread"])
    )
    return spread_rows.join(stored, cond, "left_anti").drop("_spread")


def new_dead_letters(
    resolved: DataFrame,
    dead_letters: DataFrame,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The dead-letter records of this cycle whose key is not stored yet."""
    return drop_recorded(dead_letter_rows(exhausted_requests(resolved, settings), now, settings), dead_letters)


def _whole_row_groups(df: DataFrame, columns) -> DataFrame:
    """Distinct whole rows (NULLs equal) with their multiplicity ``_copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def rows_of_repeated_keys(df: DataFrame) -> DataFrame:
    """Rows whose (iden_no, event_id) occurs more than once, NULL parts as values.

    Keys are counted first (a narrow, map-side combined aggregation of two
    columns); only rows of repeated keys then take part in any whole-row
    grouping. The repeated-key set is usually small, so adaptive execution can
    filter the table through a broadcast instead of shuffling every row.
    """
    repeated = (
        df.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(F.col("iden_no").alias("_k_iden_no"), F.col("event_id").alias("_k_event_id"))
    )
    cond = df["iden_no"].eqNullSafe(repeated["_k_iden_no"]) & df["event_id"].eqNullSafe(
        repeated["_k_event_id"]
    )
    return df.join(repeated, cond, "left_semi")


def dead_letter_duplicates(dead_letters: DataFrame) -> DataFrame:
    """Keys stored more than once, with row and distinct-row counts.

    Only rows of repeated keys are grouped; whole rows are grouped first (a
    partial aggregation), then keys, so no key group is ever collected into
    one task.
    """
    rows = _whole_row_groups(rows_of_repeated_keys(dead_letters), DEAD_LETTER_COLUMNS)
    return (
        rows.groupBy(*KEY)
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("n_rows") >= 2)
    )


def compact_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """One record per key: the earliest (NULL created_at counts as latest),
    with ``n_records``, the key's row count.

    ``min`` over a struct that starts with the ordering fields picks the
    earliest whole row in a mergeable aggregate, so hot keys are combined
    map-side instead of being sorted in one task.
    """
    others = [c for c in DEAD_LETTER_COLUMNS if c not in KEY]
    pick = F.min(
        F.struct(
            F.col("created_at").isNull().alias("_late"),
            F.col("created_at").alias("_created"),
            *[F.col(c) for c in others],
        )
    ).alias("_first")
    grouped = dead_letters.groupBy(*KEY).agg(pick, F.count(F.lit(1)).alias("n_records"))
    return grouped.select(
        *[F.col(c) if c in KEY else F.col(f"_first.{c}").alias(c) for c in DEAD_LETTER_COLUMNS],
        "n_records",
    )


def dead_letter_gaps(
    resolved: DataFrame,
    requests: DataFrame,
    dead_letters: DataFrame,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Exhausted keys not yet stored (``unrecorded``) and stored keys with no
    queue row (``orphan``). Keys with a NULL part equal nothing."""
    stored = recorded_keys(dead_letters)
    queued = requests.select(*KEY).distinct()
    exhausted = exhausted_requests(resolved, settings).select(*KEY).distinct()

    def missing_from(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull()).select(
            F.col("iden_no").alias("_r_iden_no"), F.col("event_id").alias("_r_event_id")
        )
        cond = (left["iden_no"] == r["_r_iden_no"]) & (left["event_id"] == r["_r_event_id"])
        return left.join(r, cond, "left_anti")

    unrecorded = missing_from(exhausted, stored).withColumn("kind", F.lit("unrecorded"))
    orphan = missing_from(stored, queued).withColumn("kind", F.lit("orphan"))
    return unrecorded.unionByName(orphan)


def dead_letters_by_month(dead_letters: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly volume per originating event, months in local time."""
    keyed = (
        dead_letters.withColumn("month", local_month_text(F.col("created_at"), settings.zone))
        .groupBy("month", "event_name", *KEY)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return keyed.groupBy("month", "event_name").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
    )
