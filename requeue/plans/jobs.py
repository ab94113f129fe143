"""Jobs over a folder of input tables, each a function of (spark, tables_dir).

``tables_dir`` holds ``profile_requests.parquet``, ``known_profiles.parquet``,
``dead_letters.parquet``, ``cycle_triggers.parquet`` and, for intake,
``request_arrivals.parquet``. Jobs that only read
return a lazy DataFrame. Jobs that write (a cycle, a compaction, dead-letter
appends) work in a fresh folder under the session's ``spark.checkpoint.dir``,
never on the input, and return the rows they committed, read back.

The run clock defaults to the scheduled run of 23 January 2025 (12:00 in
Bangkok); every job takes ``now`` to run at another instant.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.functions.timetext import local_iso_text
from requeue.operators import dead_letters as dl
from requeue.operators import events, intake, people, quality, reconcile, retry, retry_limits, sketches, triggers
from requeue.plans import cycle, invariants
from requeue.plans.expiry import expire_runs
from requeue.plans.intake import RequestIntake
from requeue.plans.runner import CycleStore, add_months, run_cycle, run_cycles, run_id_for
from requeue.schemas import DEAD_LETTER_SCHEMA, QUEUE_COLUMNS
from requeue.settings import DEFAULT_RUN_CLOCK, DEFAULT_SETTINGS, CycleSettings
from requeue.sources.dead_letter_table import DeadLetterTable
from requeue.sources.snapshots import QueueSnapshots
from requeue.sources.storage import new_work_dir
from requeue.sources.tables import TableSet

MergeConflictError = reconcile.MergeConflictError


def _resolved(spark: SparkSession, tables_dir: str, now: datetime, settings: CycleSettings) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reconcile.resolve(t.requests(), t.profiles(), now, settings)


def _pending(spark: SparkSession, tables_dir: str, now: datetime, settings: CycleSettings) -> DataFrame:
    """The requests that stay pending after resolution or leave it now. Resolution only
    ever sets the success status, so other rows are dropped before the join."""
    t = TableSet(spark, tables_dir)
    return reconcile.resolve(t.requests().where(retry.is_pending(settings)), t.profiles(), now, settings)


def _frame(spark: SparkSession, tables_dir: str, now: datetime, settings: CycleSettings) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return cycle.cycle_frame(t.requests(), t.profiles(), now, settings)


# --- triggers -----------------------------------------------------------------


def trigger_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event name read from every posted body (NULL unless strict JSON)."""
    return triggers.trigger_event_names(TableSet(spark, tables_dir).triggers())


def accepted_triggers(spark: SparkSession, tables_dir: str, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Posted bodies that start a cycle."""
    return triggers.accept_triggers(TableSet(spark, tables_dir).triggers(), settings)


def repeated_runs(spark: SparkSession, tables_dir: str, window_minutes: int = 60) -> DataFrame:
    """Accepted triggers arriving soon after the previous accepted one."""
    accepted = triggers.accept_triggers(TableSet(spark, tables_dir).triggers())
    return triggers.repeated_trigger_runs(accepted, window_minutes)


def daily_trigger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and ignored bodies per local day (batch form)."""
    return triggers.trigger_counts_by_day(TableSet(spark, tables_dir).triggers())


# --- resolution ---------------------------------------------------------------


def profile_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (request, profile) pair on an exactly equal identifier."""
    t = TableSet(spark, tables_dir)
    return reconcile.match_profiles(t.requests(), t.profiles())


def resolved_requests(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The queue after resolution, committed as a new queue version."""
    store = QueueSnapshots(spark, f"{new_work_dir(spark, 'resolve')}/queue")
    snap = store.commit(_resolved(spark, tables_dir, now, settings), run_id_for(now, "resolve"))
    return store.read(snap)


def strictly_resolved_requests(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """As :func:`resolved_requests`, but fails before writing anything when a
    request key would be matched by more than one source row."""
    t = TableSet(spark, tables_dir)
    resolved = reconcile.resolve(t.requests(), t.profiles(), now, settings, strict=True)
    store = QueueSnapshots(spark, f"{new_work_dir(spark, 'resolve-strict')}/queue")
    return store.read(store.commit(resolved, run_id_for(now, "resolve")))


def conflicting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request keys resolution would match from several source rows."""
    t = TableSet(spark, tables_dir)
    return reconcile.merge_conflicts(t.requests(), t.profiles())


def repeated_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers with two or more profile rows."""
    return reconcile.profile_duplicates(TableSet(spark, tables_dir).profiles())


def type_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request/profile pairs whose identifier types disagree."""
    t = TableSet(spark, tables_dir)
    return reconcile.identifier_type_mismatches(t.requests(), t.profiles())


def near_miss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers that would match a profile after normalisation only."""
    t = TableSet(spark, tables_dir)
    return reconcile.near_miss_identifiers(t.requests(), t.profiles())


def dead_letters_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter keys whose identifier has since gained a profile."""
    t = TableSet(spark, tables_dir)
    return reconcile.late_resolved_dead_letters(t.dead_letters(), t.profiles())


def resolution_shares(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per identifier type, how much of the queue resolves this cycle."""
    return reconcile.resolution_by_type(_frame(spark, tables_dir, now, settings), settings)


# --- retry and routing ----------------------------------------------------------


def due_requests(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Requests still waiting and within the retry limit, after resolution."""
    return retry.select_due(_pending(spark, tables_dir, now, settings), settings)


def retry_routes(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Due requests split into retryable and exhausted."""
    due = due_requests(spark, tables_dir, now, settings)
    return retry.route_by_retry(due, settings).select(
        "iden_no", "event_id", "retry_count", "force_create", retry.ROUTE
    )


def event_modes(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Event shape of each retryable request."""
    resolved = _pending(spark, tables_dir, now, settings)
    retryable = resolved.where(retry.is_retryable(settings))
    return retry.route_by_mode(retryable).select("iden_no", "event_id", "retry_count", "force_create", "mode")


def counted_attempts(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The queue after resolution and this cycle's attempt count."""
    return retry.count_attempt(_resolved(spark, tables_dir, now, settings), now, settings).select(*QUEUE_COLUMNS)


def retry_funnel(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Due requests by retry count and by what this cycle does with them."""
    return retry.retry_funnel(_frame(spark, tables_dir, now, settings))


def dead_letter_recovery(spark: SparkSession, tables_dir: str, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per month of first recording, dead-letter keys that now have a profile."""
    t = TableSet(spark, tables_dir)
    return reconcile.dead_letter_recovery_by_month(t.dead_letters(), t.profiles(), settings)


def cycles_left(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cycles until each due request is exhausted, and messages still to send."""
    return retry.cycles_to_dead_letter(due_requests(spark, tables_dir, now, settings), settings)


def unreachable_requests(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Requests no future cycle will touch, with the reason."""
    return retry.stuck_requests(_resolved(spark, tables_dir, now, settings), settings)


def stale_requests(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    max_age_days: int = 180,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pending requests untouched for more than ``max_age_days`` days."""
    return retry.stale_pending_requests(_resolved(spark, tables_dir, now, settings), now, max_age_days, settings)


def top_identifiers(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    k: int = 20,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The identifiers with the most due requests this cycle."""
    return retry.top_pending_identifiers(due_requests(spark, tables_dir, now, settings), k, settings)


def identifier_salting(
    spark: SparkSession,
    tables_dir: str,
    settings: CycleSettings = DEFAULT_SETTINGS,
    min_share: float = 0.01,
) -> DataFrame:
    """Identifiers large enough to skew the joins on ``iden_no``, and whether
    they are salted."""
    return reconcile.salting_candidates(TableSet(spark, tables_dir).requests(), settings, min_share)


# --- events -----------------------------------------------------------------------


def plain_events(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """``profile.create`` events of this cycle, flattened."""
    resolved = _pending(spark, tables_dir, now, settings)
    return events.create_events(events.plain_requests(resolved, settings), now, settings)


def forced_events(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """``profile.force_create`` events of this cycle, flattened."""
    resolved = _pending(spark, tables_dir, now, settings)
    return events.force_create_events(events.forced_requests(resolved, settings), now, settings)


def cycle_messages(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The UTF-8 JSON messages this cycle publishes."""
    return events.event_messages(_pending(spark, tables_dir, now, settings), now, settings)


def oversized_messages(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    limit_bytes: int = 4096,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Messages longer than ``limit_bytes`` bytes."""
    return events.oversize_messages(_pending(spark, tables_dir, now, settings), now, limit_bytes, settings)


def incomplete_forced_requests(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forced requests that would be sent with blank personal fields."""
    resolved = _pending(spark, tables_dir, now, settings)
    return events.incomplete_force_requests(events.forced_requests(resolved, settings))


def message_sample(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    fraction: float = 0.01,
    seed: int = 17,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """A reproducible sample of this cycle's messages for review."""
    return events.audit_sample(cycle_messages(spark, tables_dir, now, settings), fraction, seed)


def local_update_times(spark: SparkSession, tables_dir: str, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``updated_at`` of every request as ISO-8601 local time."""
    req = TableSet(spark, tables_dir).requests()
    return req.select(
        "iden_no", "event_id", "updated_at", local_iso_text(F.col("updated_at"), settings.zone).alias("local_text")
    )


# --- dead letters ---------------------------------------------------------------


def exhausted_dead_letter_rows(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """A dead-letter record for every exhausted request of this cycle."""
    resolved = _pending(spark, tables_dir, now, settings)
    return dl.dead_letter_rows(dl.exhausted_requests(resolved, settings), now, settings)


def stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys already stored as dead letters."""
    return dl.recorded_keys(TableSet(spark, tables_dir).dead_letters())


def probed_dead_letter_keys(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Coarse lookup of stored keys that may belong to exhausted requests."""
    t = TableSet(spark, tables_dir)
    resolved = _pending(spark, tables_dir, now, settings)
    return dl.probe_dead_letters(t.dead_letters(), dl.exhausted_requests(resolved, settings))


def unrecorded_dead_letters(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """This cycle's dead-letter records whose key is not stored yet."""
    t = TableSet(spark, tables_dir)
    resolved = _pending(spark, tables_dir, now, settings)
    return dl.new_dead_letters(resolved, t.dead_letters(), now, settings)


def repeated_dead_letter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter keys stored more than once."""
    return dl.dead_letter_duplicates(TableSet(spark, tables_dir).dead_letters())


def compacted_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table rewritten with one (earliest) row per key, written
    to a new location and read back."""
    path = f"{new_work_dir(spark, 'compact')}/dead_letters"
    dl.compact_dead_letters(TableSet(spark, tables_dir).dead_letters()).write.parquet(path)
    return spark.read.parquet(path)


def queue_dead_letter_gaps(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Exhausted keys not stored yet, and stored keys with no queue row."""
    t = TableSet(spark, tables_dir)
    requests = t.requests()
    resolved = _pending(spark, tables_dir, now, settings)
    return dl.dead_letter_gaps(resolved, requests, t.dead_letters(), settings)


def monthly_dead_letters(spark: SparkSession, tables_dir: str, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Dead letters per local month and originating event."""
    return dl.dead_letters_by_month(TableSet(spark, tables_dir).dead_letters(), settings)


def _copied_dead_letter_table(spark: SparkSession, tables_dir: str, work: str) -> DeadLetterTable:
    table = DeadLetterTable(spark, f"{work}/dead_letters")
    TableSet(spark, tables_dir).dead_letters().write.parquet(table.location)
    return table


def dead_letter_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the dead-letter table after making sure it exists.

    The stored table is copied to a new location, the step leaves it alone
    (it exists), and the columns are read back from the files.
    """
    table = _copied_dead_letter_table(spark, tables_dir, new_work_dir(spark, "ensure"))
    table.ensure()
    return table.describe()


def record_dead_letters(
    spark: SparkSession,
    requests: DataFrame,
    profiles: DataFrame,
    table: DeadLetterTable,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame | None, int]:
    """Append this cycle's new dead letters to ``table``; returns the rows
    appended (materialised before the append) and their count. With no
    exhausted request nothing is written and the table is not created."""
    resolved = reconcile.resolve(requests, profiles, now, settings)
    exhausted = dl.exhausted_requests(resolved, settings)
    if exhausted.isEmpty():
        return None, 0
    table.ensure()
    batch = dl.drop_recorded(dl.dead_letter_rows(exhausted, now, settings), table.read())
    stage = new_work_dir(spark, "dead-letter-batch")
    batch.write.parquet(stage)
    staged = spark.read.schema(DEAD_LETTER_SCHEMA).parquet(stage)
    n = staged.count()
    if n:
        table.append(staged)
    return staged, n


def recorded_dead_letters(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Record this cycle's dead letters in a copy of the table; the rows appended."""
    work = new_work_dir(spark, "record")
    table = _copied_dead_letter_table(spark, tables_dir, work)
    t = TableSet(spark, tables_dir)
    staged, _ = record_dead_letters(spark, t.requests(), t.profiles(), table, now, settings)
    if staged is None:
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return staged


def twice_recorded_dead_letters(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The table after recording the same cycle twice: only records with a
    NULL key part are stored again."""
    work = new_work_dir(spark, "idempotence")
    table = _copied_dead_letter_table(spark, tables_dir, work)
    t = TableSet(spark, tables_dir)
    for _ in range(2):
        record_dead_letters(spark, t.requests(), t.profiles(), table, now, settings)
    return table.read()


# --- queue quality ----------------------------------------------------------------


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue by status and retry count, as stored."""
    return quality.queue_status_summary(TableSet(spark, tables_dir).requests())


def quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality flags on every queued request."""
    return quality.queue_quality_flags(TableSet(spark, tables_dir).requests())


def repeated_request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request keys queued more than once."""
    return quality.duplicate_request_keys(TableSet(spark, tables_dir).requests())


def reused_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids queued with more than one identifier."""
    return quality.event_id_reuse(TableSet(spark, tables_dir).requests())


# --- sketches --------------------------------------------------------------------


def pending_identifier_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pending identifiers per identifier type."""
    return sketches.approx_distinct_pending_identifiers(TableSet(spark, tables_dir).requests())


def hot_queue_identifiers(spark: SparkSession, tables_dir: str, min_share: float = 0.0095) -> DataFrame:
    """Identifiers holding about 1 % or more of the queue."""
    requests = TableSet(spark, tables_dir).requests()
    return sketches.hot_identifiers(requests, requests.count(), min_share)


def due_age_quantiles(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of due requests' age in hours."""
    return sketches.approx_age_quantiles(due_requests(spark, tables_dir, now, settings), now)


# --- whole cycles ----------------------------------------------------------------


def _store_with_copied_dead_letters(spark: SparkSession, tables_dir: str, purpose: str) -> CycleStore:
    work = new_work_dir(spark, purpose)
    store = CycleStore(spark, work)
    TableSet(spark, tables_dir).dead_letters().write.parquet(store.dead_letters.location)
    return store


def run_one_cycle(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
):
    """One durable cycle on the input tables in a fresh store (dead letters
    copied into it). Returns (store, result)."""
    store = _store_with_copied_dead_letters(spark, tables_dir, "cycle")
    t = TableSet(spark, tables_dir)
    result = run_cycle(spark, t.requests(), t.profiles(), store, run_id_for(now), now, settings)
    return store, result


def cycle_queue(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The queue committed by one full cycle."""
    store, result = run_one_cycle(spark, tables_dir, now, settings)
    return store.snapshots.read(result.snapshot)


def committed_snapshot(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One cycle committed as a snapshot, run a second time with the same run
    id (which changes nothing), and read back."""
    store, result = run_one_cycle(spark, tables_dir, now, settings)
    t = TableSet(spark, tables_dir)
    again = run_cycle(spark, t.requests(), t.profiles(), store, result.run_id, now, settings)
    return store.snapshots.read(again.snapshot)


def queue_with_arrivals(
    spark: SparkSession, tables_dir: str, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The queue after every delivered request was taken in once."""
    t = TableSet(spark, tables_dir)
    store = CycleStore(spark, new_work_dir(spark, "intake"))
    snapshot = RequestIntake(store, t.requests(), settings).take_in(t.arrivals(), "intake")
    return t.requests() if snapshot is None else store.snapshots.read(snapshot)


def recovered_identifiers(
    spark: SparkSession, tables_dir: str, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Requests under the placeholder, with the identifier that the same person uses elsewhere."""
    t = TableSet(spark, tables_dir)
    return people.recover_identifiers(t.requests(), t.profiles(), settings=settings)


def retry_limit_outcomes(
    spark: SparkSession,
    tables_dir: str,
    first_clock: datetime = datetime(2023, 1, 23, 5, tzinfo=timezone.utc),
    cycles: int = 25,
    limits: Iterable[int] = range(1, 13),
) -> DataFrame:
    """What ``cycles`` monthly cycles would have done to the delivered requests under each retry limit."""
    t = TableSet(spark, tables_dir)
    clocks = [add_months(first_clock, k) for k in range(cycles)]
    return retry_limits.replay_retry_limits(t.arrivals(), t.profiles(), clocks, limits)


def redriven_queue(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The queue after dead-lettered requests without a profile got a fresh set of attempts."""
    t = TableSet(spark, tables_dir)
    snapshots = QueueSnapshots(spark, f"{new_work_dir(spark, 'redrive')}/queue")
    queue = intake.redrive(t.requests(), t.dead_letters(), t.profiles(), now, settings)
    return snapshots.read(snapshots.commit(queue, run_id_for(now, "redrive")))


def cycle_outcome_counts(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """What one cycle did: the seven-outcome report."""
    _, result = run_one_cycle(spark, tables_dir, now, settings)
    return cycle.report_frame(spark, result.report)


def transitions(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """What one cycle does to every queued request."""
    t = TableSet(spark, tables_dir)
    return cycle.request_transitions(t.requests(), t.profiles(), t.dead_letters(), now, settings)


def _cycles_frame(spark: SparkSession, results) -> DataFrame:
    rows = [
        (
            i + 1,
            datetime.fromisoformat(r.report["clock"]),
            r.report["resolved"],
            r.report["due"],
            r.report["published"],
            r.report["rejected"],
            r.report["exhausted"],
            r.report["dead_lettered"],
        )
        for i, r in enumerate(results)
    ]
    schema = (
        "cycle bigint, clock timestamp, resolved bigint, due bigint, published bigint, "
        "rejected bigint, exhausted bigint, new_dead_letters bigint"
    )
    return spark.createDataFrame(rows, schema)


def caught_up_queue(
    spark: SparkSession,
    tables_dir: str,
    cycles: int = 6,
    first_clock: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The queue after ``cycles`` missed monthly cycles run back to back."""
    store = _store_with_copied_dead_letters(spark, tables_dir, "catch-up")
    t = TableSet(spark, tables_dir)
    run_cycles(spark, t.requests(), t.profiles(), store, first_clock, cycles, settings)
    return store.snapshots.read_latest()


def cycles_after_expiry(
    spark: SparkSession,
    tables_dir: str,
    cycles: int = 6,
    keep: int = 2,
    first_clock: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per caught-up cycle, the queue rows and messages that are still stored after all but
    the newest ``keep`` have expired; NULL for those removed."""
    store = _store_with_copied_dead_letters(spark, tables_dir, "expiry")
    t = TableSet(spark, tables_dir)
    results = run_cycles(spark, t.requests(), t.profiles(), store, first_clock, cycles, settings)
    expire_runs(store, results, keep)
    rows = []
    for number, result in enumerate(results, start=1):
        snap = store.snapshots.find(result.run_id)
        sent = store.outbox.committed_path(result.run_id)
        rows.append(
            (
                number,
                None if snap is None else store.snapshots.read(snap).count(),
                None if sent is None else store.outbox.read_run(result.run_id).count(),
            )
        )
    return spark.createDataFrame(rows, "cycle bigint, queue_rows bigint, messages bigint")


def drained_cycles(
    spark: SparkSession,
    tables_dir: str,
    first_clock: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Monthly cycles until one publishes nothing; one report row per cycle."""
    store = _store_with_copied_dead_letters(spark, tables_dir, "drain")
    t = TableSet(spark, tables_dir)
    results = run_cycles(spark, t.requests(), t.profiles(), store, first_clock, None, settings, until_quiet=True)
    return _cycles_frame(spark, results)


def invariant_checks(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_RUN_CLOCK,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run one durable cycle and check its six laws against its inputs."""
    store, result = run_one_cycle(spark, tables_dir, now, settings)
    t = TableSet(spark, tables_dir)
    return invariants.cycle_invariants(
        spark,
        before=t.requests(),
        resolved=reconcile.resolve(t.requests(), t.profiles(), now, settings),
        after=store.snapshots.read(result.snapshot),
        dead_letters_before=t.dead_letters(),
        dead_letters_after=store.dead_letters.read(),
        messages=store.outbox.read_run(result.run_id),
        settings=settings,
    )
