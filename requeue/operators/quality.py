"""Data-quality reports on the queue as stored, before a cycle runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.functions.text import strip_space
from requeue.operators.dead_letters import rows_of_repeated_keys
from requeue.schemas import QUEUE_COLUMNS
from requeue.settings import DEFAULT_SETTINGS, KEY, CycleSettings

# The columns that the flags look at; the scan reads no others.
_CHECKED = ("iden_no", "event_id", "profile_status", "retry_count", "force_create", "birth_date")
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def queue_status_summary(requests: DataFrame) -> DataFrame:
    """Rows, distinct keys and update range per (status, retry count) as stored.

    Keys are counted by grouping (status, count, key) first, so NULL key parts
    count as values and the distinct count is a mergeable aggregation.
    """
    per_key = requests.groupBy("profile_status", "retry_count", *KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("updated_at").alias("_oldest"),
        F.max("updated_at").alias("_newest"),
    )
    return per_key.groupBy("profile_status", "retry_count").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.min("_oldest").alias("oldest_update"),
        F.max("_newest").alias("newest_update"),
    )


def _valid_birth_date(col):
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    return (
        col.rlike(_DATE_TEXT)
        & parsed.isNotNull()
        & F.year(parsed).between(1900, 2030)
    )


def queue_quality_flags(requests: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per queued request with never-NULL quality flags.

    ``repeated_key`` comes from a per-key count joined back to the queue rather
    than a window over the key, so adaptive execution can split a hot key.
    """
    iden, eid = F.col("iden_no"), F.col("event_id")
    repeated = (
        requests.where(iden.isNotNull() & eid.isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(F.col("iden_no").alias("_r_iden_no"), F.col("event_id").alias("_r_event_id"))
        # Generated, not a literal, so it stays a join key.
        .withColumn("_r_spread", F.explode(F.array(F.lit(0))))
    )
    # Rows with a NULL key part match nothing; a hash of the row spreads them
    # instead of sending every such row sharing the other part to one task.
    spread = F.when(iden.isNotNull() & eid.isNotNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*_CHECKED), F.lit(settings.salt_buckets))
    )
    spread_requests = requests.withColumn("_spread", spread.cast("int"))
    cond = (
        (spread_requests["iden_no"] == repeated["_r_iden_no"])
        & (spread_requests["event_id"] == repeated["_r_event_id"])
        & (spread_requests["_spread"] == repeated["_r_spread"])
    )
    joined = spread_requests.join(repeated, cond, "left")
    status = F.col("profile_status")
    retry = F.col("retry_count")
    birth = F.col("birth_date")

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    return joined.select(
        "iden_no",
        "event_id",
        flag(iden.isNull() | eid.isNull()).alias("null_key"),
        flag(iden.isNotNull() & (strip_space(iden) != iden)).alias("padded_iden"),
        flag(
            status.isNull()
            | ~status.isin(settings.pending_status, settings.success_status)
        ).alias("bad_status"),
        flag(retry.isNull() | (retry < 0) | (retry > settings.max_retries)).alias("bad_retry"),
        flag(F.col("force_create").isNull()).alias("null_force"),
        flag(birth.isNotNull() & ~flag(_valid_birth_date(birth))).alias("bad_birth_date"),
        flag(F.col("_r_iden_no").isNotNull()).alias("repeated_key"),
    )


def duplicate_request_keys(requests: DataFrame) -> DataFrame:
    """Keys queued more than once: row count, distinct whole rows, and the
    distinct statuses joined by ``|`` in byte order.

    Only rows of repeated keys are grouped as whole rows (see
    :func:`requeue.operators.dead_letters.rows_of_repeated_keys`).
    """
    rows = rows_of_repeated_keys(requests).groupBy(*QUEUE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        rows.groupBy(*KEY)
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.array_join(F.array_sort(F.collect_set("profile_status")), "|").alias("statuses"),
        )
        .where(F.col("n_rows") >= 2)
    )


def event_id_reuse(requests: DataFrame) -> DataFrame:
    """Event ids queued with two or more distinct identifiers."""
    per_pair = (
        requests.where(F.col("event_id").isNotNull())
        .groupBy("event_id", "iden_no")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_pair.groupBy("event_id")
        .agg(
            F.count("iden_no").alias("n_identifiers"),
            F.sum("_rows").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_identifiers") >= 2)
    )
