"""Resolution of queued requests against the profile lookup.

A request resolves when its event_id is not NULL and its identifier equals,
exactly, the identifier of at least one profile. Resolution is written as one
left join of the queue to the *distinct* profile identifiers, so several
profiles for one identifier never multiply queue rows. The distinct runs as a
partial (map-side) aggregation, and its output is already hash-partitioned on
``iden_no``, so the join shuffles the queue once. Adaptive execution picks a
broadcast when the identifier set turns out small at run time and splits a
skewed identifier (such as a placeholder holding a large share of the queue)
across several tasks otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.text import normalized_text, strip_space
from requeue.functions.timetext import instant_lit, local_month_text
from requeue.schemas import QUEUE_COLUMNS
from requeue.settings import DEFAULT_SETTINGS, CycleSettings

RESOLVES = "resolves"
_PROFILE_KEY = "_profile_iden_no"


def profile_identifiers(profiles: DataFrame) -> DataFrame:
    """Distinct non-NULL identifiers that have a profile."""
    return (
        profiles.where(F.col("iden_no").isNotNull())
        .select(F.col("iden_no").alias(_PROFILE_KEY))
        .distinct()
    )


_SALT = "_salt"
_SALT_SOURCE = ("event_id", "retry_count")


def salted_identifier_join(
    left: DataFrame,
    right: DataFrame,
    right_key: str,
    how: str,
    settings: CycleSettings = DEFAULT_SETTINGS,
    salt_source: tuple[str, ...] = _SALT_SOURCE,
) -> DataFrame:
    """Join ``left.iden_no == right[right_key]``, spreading hot identifiers.

    Rows of ``left`` whose identifier is listed in ``settings.hot_identifiers``
    get a salt from a hash of ``salt_source``, by default event id and retry
    count (columns every step reads anyway, so column pruning is kept), so one identifier's rows
    land in up to ``salt_buckets`` partitions; the matching ``right`` rows (a
    handful per hot identifier) are repeated once per salt value. Rows with a
    NULL identifier match nothing, but a hash partitioning would still send
    all of them to one task, so they are salted the same way (``right`` never
    holds a NULL key, so nothing is repeated for them). Other identifiers
    keep salt 0. Which bucket a row lands in never changes the result: it is
    the plain equi-join's result.
    """
    hot = list(settings.hot_identifiers)
    n = settings.salt_buckets
    spread = F.col("iden_no").isNull()
    if hot:
        spread = spread | F.col("iden_no").isin(*hot)
    salt = F.when(
        spread,
        F.pmod(F.xxhash64(*[F.col(c) for c in salt_source if c in left.columns]), F.lit(n)),
    ).otherwise(F.lit(0))
    salted_left = left.withColumn(_SALT, salt.cast("int"))
    # Generated, not a literal, so the salt stays a join key and partitions
    # the shuffle.
    replicas = F.array(F.lit(0))
    if hot:
        replicas = F.when(
            F.col(right_key).isin(*hot), F.sequence(F.lit(0), F.lit(n - 1))
        ).otherwise(replicas)
    salted_right = right.withColumn("_r_salt", F.explode(replicas))
    cond = (salted_left["iden_no"] == salted_right[right_key]) & (
        salted_left[_SALT] == salted_right["_r_salt"]
    )
    return salted_left.join(salted_right, cond, how).drop(_SALT, "_r_salt")


def salting_candidates(
    requests: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS, min_share: float = 0.01
) -> DataFrame:
    """Identifiers holding at least ``min_share`` of the queue's rows, with
    their row count, their share and whether joins on ``iden_no`` salt them.

    Every join on the identifier hash-partitions the queue, so an unsalted
    identifier's rows all go to one task; once its share is well above one
    partition's worth it makes that task a straggler, and listing it in
    ``CycleSettings.hot_identifiers`` spreads it over ``salt_buckets`` tasks.
    The per-identifier count is a partial aggregation; only the queue's total
    row count reaches the driver, to turn the share into a row threshold.
    NULL identifiers are left out: they are always spread.
    """
    total = requests.count()
    hot = list(settings.hot_identifiers)
    salted = F.col("iden_no").isin(*hot) if hot else F.lit(False)
    return (
        requests.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(F.count(F.lit(1)).alias("queued_rows"))
        .where(F.col("queued_rows") >= F.lit(min_share * total))
        .select(
            "iden_no",
            "queued_rows",
            (F.col("queued_rows") / F.lit(float(total))).alias("share"),
            salted.alias("salted"),
        )
    )


def flag_resolving(
    requests: DataFrame, profiles: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The queue with a boolean ``resolves`` column; rows are never added or lost."""
    ids = profile_identifiers(profiles)
    joined = salted_identifier_join(requests, ids, _PROFILE_KEY, "left", settings)
    resolves = F.col(_PROFILE_KEY).isNotNull() & F.col("event_id").isNotNull()
    return joined.withColumn(RESOLVES, resolves).drop(_PROFILE_KEY)


def apply_resolution(
    flagged: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mark flagged rows successful and stamp them ``now + resolve_shift``."""
    hit = F.col(RESOLVES)
    return flagged.withColumns(
        {
            "profile_status": F.when(hit, F.lit(settings.success_status)).otherwise(
                F.col("profile_status")
            ),
            "updated_at": F.when(hit, instant_lit(now + settings.resolve_shift)).otherwise(
                F.col("updated_at")
            ),
        }
    )


class MergeConflictError(RuntimeError):
    """Resolution would match a request key from several source rows."""


def resolve(
    requests: DataFrame,
    profiles: DataFrame,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """The queue after resolution, with its own columns only.

    Already successful rows and rows at the retry limit resolve as well; a
    NULL event_id never resolves. Nothing is inserted or deleted. Several
    profiles for one identifier, or repeated request keys, resolve by
    existence. With ``strict`` the call first counts such conflicts (see
    :func:`merge_conflicts`) and raises :class:`MergeConflictError` if any
    exist, as a standard MERGE would.
    """
    if strict:
        n = merge_conflicts(requests, profiles).count()
        if n:
            raise MergeConflictError(f"{n} request keys are matched by more than one source row")
    resolved = apply_resolution(flag_resolving(requests, profiles, settings), now, settings)
    return resolved.select(*QUEUE_COLUMNS)


def match_profiles(
    requests: DataFrame, profiles: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every (request, profile row) pair with exactly equal identifiers.

    Yields the request's key, status and ``updated_at``; ``iden_type`` is not
    compared.
    """
    prof = profiles.where(F.col("iden_no").isNotNull()).select(
        F.col("iden_no").alias(_PROFILE_KEY)
    )
    req = requests.select("iden_no", "event_id", "profile_status", "updated_at")
    return salted_identifier_join(req, prof, _PROFILE_KEY, "inner", settings).select(
        "iden_no", "event_id", "profile_status", "updated_at"
    )


def merge_conflicts(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Request keys that resolution would match from more than one source row.

    The number of source rows of a key is (request rows with that key) times
    (profile rows with its identifier). Both counts are aggregated before the
    join, so a hot key never expands into its pairs, and a hot identifier's keys
    are spread over several tasks.
    """
    keyed = (
        requests.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())
        .groupBy("iden_no", "event_id")
        .agg(F.count(F.lit(1)).alias("_requests"))
    )
    per_id = (
        profiles.where(F.col("iden_no").isNotNull())
        .groupBy(F.col("iden_no").alias(_PROFILE_KEY))
        .agg(F.count(F.lit(1)).alias("_profiles"))
    )
    return (
        salted_identifier_join(keyed, per_id, _PROFILE_KEY, "inner")
        .select("iden_no", "event_id", (F.col("_requests") * F.col("_profiles")).alias("n"))
        .where(F.col("n") > 1)
    )


def profile_duplicates(profiles: DataFrame) -> DataFrame:
    """Identifiers carried by two or more profile rows."""
    return (
        profiles.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(
            F.count(F.lit(1)).alias("n_profiles"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("n_profiles") >= 2)
    )


def _type_key(col: Column) -> Column:
    return F.upper(strip_space(col))


def identifier_type_mismatches(
    requests: DataFrame, profiles: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """(request, profile) pairs on the same identifier whose identifier types
    disagree once white space and case are ignored."""
    req = requests.where(F.col("iden_no").isNotNull() & F.col("iden_type").isNotNull()).select(
        "iden_no", "event_id", F.col("iden_type").alias("request_type")
    )
    prof = profiles.where(F.col("iden_no").isNotNull() & F.col("iden_type").isNotNull()).select(
        F.col("iden_no").alias(_PROFILE_KEY),
        F.col("iden_type").alias("profile_type"),
        "profile_id",
    )
    pairs = salted_identifier_join(req, prof, _PROFILE_KEY, "inner", settings)
    return pairs.where(_type_key(F.col("request_type")) != _type_key(F.col("profile_type"))).select(
        "iden_no", "event_id", "request_type", "profile_type", "profile_id"
    )


def near_miss_identifiers(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Queue identifiers with no exact profile match that would match after
    trimming white space, Unicode NFC normalisation and upper-casing.

    Counting happens first, so normalisation runs once per distinct identifier
    rather than once per row.
    """
    queued = (
        requests.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    per_profile_id = (
        profiles.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    unmatched = queued.join(per_profile_id.select("iden_no"), "iden_no", "left_anti")
    by_norm = (
        per_profile_id.withColumn("_norm", normalized_text(F.col("iden_no")))
        .groupBy("_norm")
        .agg(F.sum("_rows").alias("n_profiles"))
    )
    return (
        unmatched.withColumn("_norm", normalized_text(F.col("iden_no")))
        .join(by_norm, "_norm")
        .select("iden_no", "n_requests", F.col("n_profiles").cast("bigint"))
    )


def late_resolved_dead_letters(
    dead_letters: DataFrame, profiles: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dead-letter keys whose identifier has since gained a profile."""
    recorded = (
        dead_letters.where(F.col("iden_no").isNotNull())
        .groupBy("iden_no", "event_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("created_at").alias("first_recorded"),
        )
    )
    per_id = (
        profiles.where(F.col("iden_no").isNotNull())
        .groupBy(F.col("iden_no").alias(_PROFILE_KEY))
        .agg(F.count(F.lit(1)).alias("n_profiles"))
    )
    return salted_identifier_join(recorded, per_id, _PROFILE_KEY, "inner", settings).select(
        "iden_no", "event_id", "n_records", "first_recorded", "n_profiles"
    )


def resolution_by_type(flagged_resolved: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per identifier type: rows, rows that resolve, rows successful afterwards."""
    success = F.col("profile_status") == F.lit(settings.success_status)
    return (
        flagged_resolved.groupBy("iden_type")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col(RESOLVES), 1)).alias("n_resolved"),
            F.count(F.when(success, 1)).alias("n_success_after"),
        )
        .withColumn("share_resolved", F.col("n_resolved") / F.col("n_rows"))
    )


def dead_letter_recovery_by_month(
    dead_letters: DataFrame, profiles: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per local month of first recording: dead-letter keys, and how many of
    them now have a profile for their identifier.

    Keys are grouped first (earliest ``created_at`` per key), then joined to
    the distinct profile identifiers with a marker, so each key counts once.
    """
    keys = dead_letters.groupBy("iden_no", "event_id").agg(F.min("created_at").alias("_first"))
    ids = profile_identifiers(profiles).withColumn("_has_profile", F.lit(True))
    marked = salted_identifier_join(keys, ids, _PROFILE_KEY, "left", settings)
    return (
        marked.withColumn("month", local_month_text(F.col("_first"), settings.zone))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count(F.when(F.col("_has_profile"), 1)).alias("n_with_profile"),
        )
        .withColumn("share_with_profile", F.col("n_with_profile") / F.col("n_keys"))
    )
