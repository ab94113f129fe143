"""The durable cycle: outbox, dead letters and a committed queue snapshot.

Order of effects for one run id:

1. The queue's rows are matched with the profiles and stored once, under ``rows/``. The
   cycle's one shuffle join runs only here. Every later step reads these rows with its
   own filters and columns, so the join is never re-evaluated, and a resumed run finishes
   with exactly the matches its first attempt used, even if profiles changed in between.
   A cycle that follows another on the same matches stores no rows, only a marker that
   names the snapshot it starts from, for a resumed run.
2. The messages go to the outbox under the run id (skipped when the run's
   outbox is already committed). With a broker client factory, the committed outbox is then
   offered to the broker in portions, and the per-message outcomes of each are stored.
3. When there are exhausted rows, the dead-letter table is created if missing,
   the new dead letters are staged under the run's folder (a durable copy, so
   the anti-join is never re-evaluated after the append), then appended once;
   a marker records the append.
4. The report is stored, then the new queue is committed as the next snapshot: the
   matched rows and the clocks of the cycles they have been through (see
   :mod:`requeue.operators.history`). That is the commit point: a run id with a
   committed snapshot is skipped entirely when run again.

A run stopped anywhere before step 4 is finished by running it again with the
same run id: the outbox is not duplicated, and dead letters with non-NULL keys
are not appended twice (the stage is compared with the table key by key).
Broker delivery stays at-least-once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requeue.operators.events import event_messages
from requeue.plans.cycle import cycle_counts, cycle_frame, dead_letter_batch, matched_rows, new_queue, unrecorded_keys
from requeue.operators.history import ALIKE, dated_matches, rows_alike
from requeue.operators.reconcile import RESOLVES
from requeue.operators.retry import ROUTE
from requeue.schemas import DEAD_LETTER_COLUMNS, DEAD_LETTER_SCHEMA, QUEUE_SCHEMA
from requeue.settings import DEFAULT_SETTINGS, KEY, CycleSettings
from requeue.sources.dead_letter_table import DeadLetterTable
from requeue.sources.deliveries import DeliveryLog
from requeue.sources.outbox import Outbox
from requeue.sources.snapshots import MATCHED_SCHEMA, MatchedQueue, QueueSnapshots, Snapshot, check_run_id
from requeue.sources.storage import (
    committed_attempt,
    exists,
    read_text,
    touch,
    write_once,
)

# A resolved queue staged under a run's folder, as earlier versions left it when they stopped.
FRAME_SCHEMA = T.StructType(list(QUEUE_SCHEMA.fields)).add(RESOLVES, T.BooleanType()).add(ROUTE, T.StringType())

KIND_SCHEMA = T.StructType(list(MATCHED_SCHEMA.fields)).add(ALIKE, T.LongType())


@dataclass(frozen=True)
class CycleStore:
    """Where one queue's durable state lives, all under ``root``: ``queue/`` snapshots, the ``rows/``
    they name with small ``extracts/`` of them, ``outbox/``, ``dead_letters/`` and ``runs/``."""

    spark: SparkSession
    root: str
    dead_letter_location: str | None = None
    dead_letter_name: str | None = None

    @property
    def snapshots(self) -> QueueSnapshots:
        return QueueSnapshots(self.spark, f"{self.root}/queue")

    @property
    def outbox(self) -> Outbox:
        return Outbox(self.spark, f"{self.root}/outbox")

    @property
    def dead_letters(self) -> DeadLetterTable:
        location = self.dead_letter_location or f"{self.root}/dead_letters"
        return DeadLetterTable(self.spark, location, self.dead_letter_name)

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{check_run_id(run_id)}"

    def rows_dir(self, run_id: str) -> str:
        """Folder of the matched rows that a run stored; snapshots of later runs may name them."""
        return f"{self.root}/rows/{check_run_id(run_id)}"

    def extracts_dir(self, queue: MatchedQueue) -> str:
        """Folder of the small tables drawn from a queue's matched rows, which its cycles read instead."""
        rows = queue.paths[-1].removeprefix(f"{self.root}/rows/")
        return f"{self.root}/extracts/{rows}/{len(queue.paths)}"

    def deliveries(self, run_id: str) -> DeliveryLog:
        return DeliveryLog(self.spark, f"{self.run_dir(run_id)}/outcomes")

    def expiry_marker(self, run_id: str) -> str:
        return f"{self.run_dir(run_id)}/EXPIRED"

    def finished(self, run_id: str) -> bool:
        """Whether the run is complete, its snapshot kept or expired."""
        return self.snapshots.find(run_id) is not None or exists(self.spark, self.expiry_marker(run_id))

    def report(self, run_id: str) -> dict | None:
        path = f"{self.run_dir(run_id)}/report.json"
        if not exists(self.spark, path):
            return None
        return json.loads(read_text(self.spark, path))


@dataclass
class CycleResult:
    run_id: str
    snapshot: Snapshot | None  # None when a skipped run's snapshot has expired.
    report: dict
    skipped: bool = False
    messages_path: str | None = None
    goes_on: bool = False  # Whether the next cycle may take over the snapshot's matches.


# Copies of one identical row emitted per task when a resumed append has to
# add many copies of it, so a row repeated throughout a batch never lands in
# a single task.
COPIES_PER_CHUNK = 4096


def missing_copies(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``staged`` that ``stored`` does not hold yet, as a multiset:
    a row staged n times and stored m times (m <= n) is returned n - m times.

    The balance is one map-side combined aggregation over whole rows (NULLs
    group together); the missing copies are then generated in chunks of
    :data:`COPIES_PER_CHUNK` spread over tasks by (row, chunk).
    """
    cols = list(DEAD_LETTER_COLUMNS)
    size = F.lit(COPIES_PER_CHUNK).cast("bigint")
    balance = (
        staged.select(*cols, F.lit(1).cast("bigint").alias("_n"))
        .unionByName(stored.select(*cols, F.lit(-1).cast("bigint").alias("_n")))
        .groupBy(*cols)
        .agg(F.sum("_n").alias("_need"))
        .where(F.col("_need") > 0)
    )
    chunks = balance.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_need") - 1) / size)))
    ).repartition(F.xxhash64(*cols, "_chunk"))
    copies = F.least(size, F.col("_need") - F.col("_chunk") * size)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).select(*cols)


def _append_staged(table: DeadLetterTable, staged: DataFrame, fresh: bool) -> None:
    """Append a staged batch, leaving out non-NULL-key rows the table already
    holds from an earlier, interrupted append of the same run.

    Keys in a batch were absent from the table when the batch was staged, so
    every stored row with such a key came from this run, and the rows still
    to append are the staged multiset minus the stored one.
    """
    if fresh:
        table.append(staged)
        return
    has_key = F.col("iden_no").isNotNull() & F.col("event_id").isNotNull()
    keyed = staged.where(has_key)
    present = table.read().join(keyed.select(*KEY).distinct(), list(KEY), "left_semi")
    if present.isEmpty():
        table.append(staged)
        return
    table.append(missing_copies(keyed, present).unionByName(staged.where(~has_key)))


def _next_run_seq(store: CycleStore) -> int:
    """One more than the run sequence of the newest committed cycle; snapshots of
    intakes carry no report and are passed over."""
    for snap in reversed(store.snapshots.committed()):
        previous = store.report(snap.run_id)
        if previous and "run_seq" in previous:
            return int(previous["run_seq"]) + 1
    return 1


def match_queue(
    spark: SparkSession,
    requests: DataFrame,
    profiles: DataFrame,
    store: CycleStore,
    run_id: str,
    settings: CycleSettings = DEFAULT_SETTINGS,
    clocks: Sequence[datetime] | None = None,
) -> tuple[MatchedQueue, bool]:
    """Store the queue matched with ``profiles`` once per run id; returns it and whether it was written now."""
    rows = dated_matches(requests, profiles, clocks, settings) if clocks else matched_rows(requests, profiles, settings)
    path, written = write_once(spark, rows, store.rows_dir(run_id))
    return MatchedQueue((path,), settings=settings), written


def _kinds(spark: SparkSession, store: CycleStore, queue: MatchedQueue) -> DataFrame:
    """The queue's state as one row for each kind of rows that are alike; all its rows are read once, not in every cycle."""
    path, _ = write_once(spark, rows_alike(queue.rows(spark)), f"{store.extracts_dir(queue)}/kinds")
    return queue.state_of(spark.read.schema(KIND_SCHEMA).parquet(path), ALIKE)


def _keyless(spark: SparkSession, store: CycleStore, queue: MatchedQueue) -> DataFrame:
    """The queue's rows with a NULL in their key, which are recorded again in every cycle after their last attempt."""
    rows = queue.rows(spark).where("iden_no is null or event_id is null")
    path, _ = write_once(spark, rows, f"{store.extracts_dir(queue)}/keyless")
    return queue.state_of(spark.read.schema(MATCHED_SCHEMA).parquet(path))


def _stopped_run(spark: SparkSession, store: CycleStore, run_id: str) -> MatchedQueue | None:
    """The matched queue that the run's first attempt took over from a snapshot, if any."""
    marker = f"{store.run_dir(run_id)}/MATCHED_QUEUE"
    return store.snapshots.matched(read_text(spark, marker)) if exists(spark, marker) else None


def run_cycle(
    spark: SparkSession,
    requests: DataFrame,
    profiles: DataFrame,
    store: CycleStore,
    run_id: str,
    now: datetime,
    settings: CycleSettings = DEFAULT_SETTINGS,
    client_factory=None,
    matched: Snapshot | None = None,
    clocks: Sequence[datetime] | None = None,
) -> CycleResult:
    """Run (or finish, or skip) one cycle for ``run_id`` at run clock ``now``.

    With ``client_factory`` (see :func:`requeue.sources.outbox.publish`) the
    committed outbox is also delivered to a broker, once per run id, and
    failed sends are reported as ``publish_failed``; the attempt counts
    either way. Without it the outbox is the sink. ``matched`` is the snapshot that
    ``requests`` come from, if it has their matches with the same ``profiles``. With ``clocks``,
    those of this cycle and of all that will go on with its matches, a profile exists from its
    ``created_at`` on; without, all profiles do.
    """
    check_run_id(run_id)
    snapshots = store.snapshots
    if store.finished(run_id):
        return CycleResult(run_id, snapshots.find(run_id), store.report(run_id) or {}, skipped=True)

    staged, resumed = committed_attempt(spark, f"{store.run_dir(run_id)}/frame"), False
    if staged is not None:
        queue, frame = None, spark.read.schema(FRAME_SCHEMA).parquet(staged)
    else:
        queue = _stopped_run(spark, store, run_id)
        resumed = queue is not None
        if queue is None and matched is not None and committed_attempt(spark, store.rows_dir(run_id)) is None:
            queue = snapshots.matched(matched.path)
            touch(spark, f"{store.run_dir(run_id)}/MATCHED_QUEUE", matched.path)
        if queue is None:
            queue, written = match_queue(spark, requests, profiles, store, run_id, settings, clocks)
            resumed = not written
        frame = cycle_frame(queue.read(spark), profiles, now, settings)
    counted = frame if queue is None else cycle_frame(_kinds(spark, store, queue), profiles, now, settings)
    counts = counted.agg(*cycle_counts(counted, settings), unrecorded_keys(counted).alias("new_keys")).first().asDict()
    messages = event_messages(frame, now, settings)
    if not counts["published"]:
        messages = spark.createDataFrame([], messages.schema)  # An empty outbox needs no pass over the queue.
    messages_path, _ = store.outbox.write(messages, run_id)

    publish_failed = 0
    if client_factory is not None and counts["published"]:
        publish_failed = store.deliveries(run_id).deliver(store.outbox.read_run(run_id), client_factory)

    run_dir = store.run_dir(run_id)
    table = store.dead_letters
    new_rows = 0
    if counts["exhausted"] > 0:
        # Without a table every exhausted row is new, so the table only
        # needs creating when the batch has rows.
        stage_base = f"{run_dir}/dead_letters"
        stage_path = committed_attempt(spark, stage_base)
        fresh = stage_path is None
        if fresh:
            staged_count = Observation(f"dead-letters-{run_id}-{uuid.uuid4().hex[:8]}")
            if counts["new_keys"]:
                batch = dead_letter_batch(frame, table.read_or_empty(), now, settings)
            else:
                keyless = frame if queue is None else cycle_frame(_keyless(spark, store, queue), profiles, now, settings)
                batch = dead_letter_batch(keyless, None, now, settings)
            stage_path, _ = write_once(
                spark, batch.observe(staged_count, F.count(F.lit(1)).alias("n")), stage_base
            )
            new_rows = int(staged_count.get["n"])
        staged = spark.read.schema(DEAD_LETTER_SCHEMA).parquet(stage_path)
        if not fresh:
            new_rows = staged.count()
        marker = f"{run_dir}/DEAD_LETTERS_APPENDED"
        if new_rows and not exists(spark, marker):
            table.ensure()
            _append_staged(table, staged, fresh)
            touch(spark, marker, str(new_rows))

    report = {
        "run_id": run_id,
        "clock": now.astimezone(timezone.utc).isoformat(),
        "resolved": int(counts["resolved"]),
        "due": int(counts["due"]),
        "published": int(counts["published"]) - publish_failed,
        "publish_failed": publish_failed,
        "rejected": int(counts["rejected"]),
        "exhausted": int(counts["exhausted"]),
        "dead_lettered": new_rows,
        "already_recorded": int(counts["exhausted"]) - new_rows,
        "run_seq": _next_run_seq(store),
    }
    touch(spark, f"{run_dir}/report.json", json.dumps(report))
    done = new_queue(frame, now, settings) if queue is None else queue.after(now)
    snapshot = snapshots.commit(done, run_id)
    # A resumed run's matches may have been made for other cycles than those that follow now.
    return CycleResult(run_id, snapshot, report, messages_path=messages_path, goes_on=queue is not None and not resumed)


def run_id_for(now: datetime, prefix: str = "cycle") -> str:
    """A run id derived from the run clock, e.g. ``cycle-20250123T050000Z``."""
    return f"{prefix}-{now.astimezone(timezone.utc).strftime('%Y%m%dT%H%M%S%fZ')}"


def add_months(instant: datetime, months: int) -> datetime:
    """Same day and time ``months`` calendar months later (clamped to the
    month's last day)."""
    month0 = instant.month - 1 + months
    year, month = instant.year + month0 // 12, month0 % 12 + 1
    for day in (instant.day, 30, 29, 28):
        try:
            return instant.replace(year=year, month=month, day=min(day, instant.day))
        except ValueError:
            continue
    raise ValueError(instant)


def run_cycles(
    spark: SparkSession,
    initial_requests: DataFrame,
    profiles: DataFrame,
    store: CycleStore,
    first_clock: datetime,
    cycles: int | None,
    settings: CycleSettings = DEFAULT_SETTINGS,
    until_quiet: bool = False,
    client_factory=None,
) -> list[CycleResult]:
    """Monthly cycles back to back, each on the queue the one before committed.

    With ``until_quiet`` the loop ends after the first cycle that publishes no
    message (that cycle included); otherwise it runs ``cycles`` cycles.
    Lineage is cut at every cycle, since each reads the committed snapshot. ``profiles``
    stay the same, so the queue is joined with them once and later cycles keep the matches.
    """
    results: list[CycleResult] = []
    i, matched = 0, None
    while cycles is None or i < cycles:
        now = add_months(first_clock, i)
        latest = store.snapshots.latest()
        queue = initial_requests if (i == 0 and latest is None) else store.snapshots.read(latest)
        result = run_cycle(spark, queue, profiles, store, run_id_for(now), now, settings, client_factory, matched)
        matched = result.snapshot if result.goes_on else None
        results.append(result)
        i += 1
        sent = result.report.get("published", 0) + result.report.get("publish_failed", 0)
        if until_quiet and sent == 0:
            break
    return results
