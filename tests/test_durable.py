"""Durable behaviour: snapshots, outbox, appends, replays and restarts."""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import functions as F

from requeue.plans import cycle, jobs
from requeue.plans.cycle import cycle_frame, dead_letter_batch
from requeue.plans.runner import CycleStore, add_months, run_cycle, run_cycles
from requeue.settings import DEFAULT_RUN_CLOCK
from requeue.sources.snapshots import QueueSnapshots
from requeue.sources.storage import touch, write_once
from requeue.sources.tables import TableSet


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _unfinished_write(spark, df, path):
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(key, "false")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(key)


def test_reader_skips_unfinished_snapshot(spark, sf0001, tmp_path):
    snaps = QueueSnapshots(spark, str(tmp_path / "queue"))
    requests = TableSet(spark, sf0001).requests()
    first = snaps.commit(requests, "a")
    _unfinished_write(spark, requests.limit(3), f"{snaps.root}/{snaps.next_seq():08d}-b")
    assert snaps.latest() == first
    assert snaps.read_latest().count() == requests.count()
    second = snaps.commit(requests.where(F.col("retry_count") == 0), "c")
    assert second.seq == 3 and snaps.latest() == second
    assert snaps.commit(requests, "c") == second


def test_resumed_run_appends_each_key_once(spark, sf0001, tmp_path):
    t = TableSet(spark, sf0001)
    store = CycleStore(spark, str(tmp_path / "state"))
    t.dead_letters().write.parquet(store.dead_letters.location)
    now, run_id = DEFAULT_RUN_CLOCK, "resume-1"
    frame = cycle_frame(t.requests(), t.profiles(), now)
    batch = dead_letter_batch(frame, store.dead_letters.read(), now)
    stage, _ = write_once(spark, batch, f"{store.run_dir(run_id)}/dead_letters")
    staged = spark.read.parquet(stage)
    store.dead_letters.append(staged.where(F.xxhash64(*staged.columns) % 2 == 0))

    result = run_cycle(spark, t.requests(), t.profiles(), store, run_id, now)
    table = store.dead_letters.read()
    before = t.dead_letters()
    added = table.exceptAll(before)
    keyed = staged.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())
    assert _rows(added.where(F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())) == _rows(keyed)
    uninterrupted = jobs.cycle_queue(spark, sf0001, now)
    assert _rows(store.snapshots.read(result.snapshot)) == _rows(uninterrupted)


def test_resumed_run_keeps_its_first_resolution(spark, sf0001, tmp_path):
    t = TableSet(spark, sf0001)
    store = CycleStore(spark, str(tmp_path / "state"))
    now, run_id = DEFAULT_RUN_CLOCK, "resume-2"
    frame = cycle_frame(t.requests(), t.profiles(), now)
    write_once(spark, frame, f"{store.run_dir(run_id)}/frame")
    # Profiles vanish before the resume: the staged resolution still holds.
    result = run_cycle(spark, t.requests(), t.profiles().limit(0), store, run_id, now)
    assert _rows(store.snapshots.read(result.snapshot)) == _rows(jobs.cycle_queue(spark, sf0001, now))
    assert _rows(store.outbox.read_run(run_id)) == _rows(
        jobs.cycle_messages(spark, sf0001).select("event_id", "payload", "value")
    )
    assert result.report["resolved"] == frame.where(F.col("resolves")).count()


def test_fresh_run_removes_its_frame_stage(spark, sf0001, tmp_path):
    from requeue.sources.storage import committed_attempt

    t = TableSet(spark, sf0001)
    store = CycleStore(spark, str(tmp_path / "state"))
    run_cycle(spark, t.requests(), t.profiles(), store, "fresh-1", DEFAULT_RUN_CLOCK)
    assert committed_attempt(spark, f"{store.run_dir('fresh-1')}/frame") is None


def test_catch_up_keeps_the_laws(spark, sf0001):
    before = TableSet(spark, sf0001).requests()
    after = jobs.caught_up_queue(spark, sf0001, cycles=6)
    assert after.count() == before.count()
    assert after.where(F.col("retry_count") > 5).count() == before.where(F.col("retry_count") > 5).count()
    fifth = DEFAULT_RUN_CLOCK.replace(month=5, tzinfo=None)
    key = ["iden_no", "event_id"]
    zero = before.where(
        (F.col("profile_status") == "CREATION_PENDING") & (F.col("retry_count") == 0) & F.col("event_id").isNotNull()
    ).select(*key)
    ends = after.join(zero, key, "left_semi").where(F.col("profile_status") == "CREATION_PENDING")
    assert ends.where((F.col("retry_count") != 5) | (F.col("updated_at") != fifth)).count() == 0


def test_drain_stops_after_the_first_quiet_cycle(spark, sf0001):
    cycles = jobs.drained_cycles(spark, sf0001).orderBy("cycle").collect()
    assert cycles[-1].published == 0 and all(c.published > 0 for c in cycles[:-1])
    resolved = jobs.due_requests(spark, sf0001)
    lowest = resolved.where((F.col("retry_count") < 5) & F.col("force_create").isNotNull()).agg(F.min("retry_count")).first()[0]
    assert len(cycles) == 6 - lowest
    for c in cycles:
        assert c.due == c.published + c.rejected + c.exhausted
        assert c.new_dead_letters <= c.exhausted


def test_cycle_delivers_through_a_client_once(spark, sf0001, tmp_path):
    def factory():
        import json

        class RefusingClient:
            def send(self, value):
                if json.loads(value)["event_id"].endswith("7"):
                    raise RuntimeError("refused")

        return RefusingClient()

    t = TableSet(spark, sf0001)
    store = CycleStore(spark, str(tmp_path / "state"))
    result = run_cycle(spark, t.requests(), t.profiles(), store, "deliver-1", DEFAULT_RUN_CLOCK, client_factory=factory)
    messages = jobs.cycle_messages(spark, sf0001)
    refused = messages.where(F.col("event_id").endswith("7")).count()
    assert refused > 0
    assert result.report["publish_failed"] == refused
    assert result.report["published"] == messages.count() - refused
    assert store.deliveries("deliver-1").outcomes(1).count() == messages.count()


def test_dead_letter_table_created_once_and_registered(spark, sf0001, tmp_path):
    from requeue.schemas import DEAD_LETTER_SCHEMA
    from requeue.sources.dead_letter_table import DeadLetterTable

    table = DeadLetterTable(spark, str(tmp_path / "dl"), name="dead_letters_under_test")
    assert not table.exists()
    assert table.ensure() is True
    assert spark.catalog.tableExists("dead_letters_under_test")
    assert table.read().schema == DEAD_LETTER_SCHEMA and table.read().count() == 0
    rows = TableSet(spark, sf0001).dead_letters()
    table.append(rows)
    again = DeadLetterTable(spark, str(tmp_path / "dl"), name="dead_letters_under_test")
    assert again.ensure() is False
    assert again.read().count() == rows.count()
    assert spark.table("dead_letters_under_test").count() == rows.count()
    assert [r.column_name for r in again.describe().collect()] == DEAD_LETTER_SCHEMA.fieldNames()
    spark.sql("DROP TABLE dead_letters_under_test")


def test_missing_copies_is_a_multiset_difference(spark):
    from collections import Counter
    from datetime import datetime

    from requeue.plans.runner import COPIES_PER_CHUNK, missing_copies
    from requeue.schemas import DEAD_LETTER_SCHEMA

    at = datetime(2025, 1, 23, 5, 0)

    def row(iden, event, first=None, forced=None):
        return (iden, event, "EV", None, "ID", None, None, first, None, None, "CREATION_FAILED", 5, forced, at, at)

    hot = row("000", "e-hot")
    staged_rows = (
        [hot] * (2 * COPIES_PER_CHUNK + 7)
        + [row("a", "e1", "x")] * 3
        + [row("a", "e1", None)] * 2
        + [row("b", "e2", None, True)]
        + [row("c", "e3")]
    )
    stored_rows = [hot] * 5 + [row("a", "e1", "x")] + [row("a", "e1", None)] * 2 + [row("c", "e3")]
    staged = spark.createDataFrame(staged_rows, DEAD_LETTER_SCHEMA)
    stored = spark.createDataFrame(stored_rows, DEAD_LETTER_SCHEMA)
    got = Counter(tuple(r) for r in missing_copies(staged, stored).collect())
    want = Counter(staged_rows) - Counter(stored_rows)
    assert got == want
    assert got[hot] == 2 * COPIES_PER_CHUNK + 2


def test_invariants_report_broken_laws(spark, sf0001):
    from requeue.operators import reconcile
    from requeue.plans.invariants import cycle_invariants
    from requeue.plans.jobs import run_one_cycle

    now = DEFAULT_RUN_CLOCK
    store, result = run_one_cycle(spark, sf0001, now)
    t = TableSet(spark, sf0001)
    after = store.snapshots.read(result.snapshot)
    table = store.dead_letters.read()
    success = F.col("profile_status") == "CREATION_SUCCESS"
    reverted_keys = (
        t.requests()
        .where(success & F.col("iden_no").isNotNull() & F.col("event_id").isNotNull())
        .select("iden_no", "event_id")
        .distinct()
        .orderBy("iden_no", "event_id")
        .limit(3)
    )
    # Tamper with the committed outputs: three successful keys go back to
    # pending, and every stored dead letter with a NULL identifier is dropped.
    tampered_after = after.join(reverted_keys.withColumn("_hit", F.lit(True)), ["iden_no", "event_id"], "left")
    tampered_after = tampered_after.withColumn(
        "profile_status",
        F.when(F.col("_hit"), F.lit("CREATION_PENDING")).otherwise(F.col("profile_status")),
    ).drop("_hit")
    dropped = t.dead_letters().where(F.col("iden_no").isNull())
    laws = {
        r["law"]: (r["holds"], r["detail"])
        for r in cycle_invariants(
            spark,
            before=t.requests(),
            resolved=reconcile.resolve(t.requests(), t.profiles(), now),
            after=tampered_after,
            dead_letters_before=t.dead_letters(),
            dead_letters_after=table.where(F.col("iden_no").isNotNull()),
            messages=store.outbox.read_run(result.run_id),
        ).collect()
    }
    reverted = reverted_keys.count()
    lost_groups = dropped.distinct().count()
    assert laws["success_never_reverts"] == (reverted == 0, reverted)
    assert laws["dead_letters_appended_only"] == (lost_groups == 0, lost_groups)
    assert laws["row_count_kept"] == (True, 0)
    assert reverted == 3 and lost_groups > 0


def test_later_cycles_keep_the_matches(spark, sf0001, tmp_path, monkeypatch):
    """Profiles are joined in the first cycle only; a resumed cycle keeps its matches, too."""
    t, joins, match = TableSet(spark, sf0001), [], cycle.flag_resolving
    monkeypatch.setattr(cycle, "flag_resolving", lambda *a: joins.append(1) or match(*a))
    chained = CycleStore(spark, str(tmp_path / "chained"))
    results = run_cycles(spark, t.requests(), t.profiles(), chained, DEFAULT_RUN_CLOCK, 3)
    assert len(joins) == 1
    single, queue = CycleStore(spark, str(tmp_path / "single")), t.requests()
    for k, done in enumerate(results[:2]):
        now = add_months(DEFAULT_RUN_CLOCK, k)
        result = run_cycle(spark, queue, t.profiles(), single, done.run_id, now)
        queue = single.snapshots.read(result.snapshot)
        assert result.report == done.report
        assert _rows(queue) == _rows(chained.snapshots.read(done.snapshot))
    touch(spark, f"{single.run_dir('again')}/MATCHED_QUEUE", result.snapshot.path)
    resumed = run_cycle(spark, queue, t.profiles().limit(0), single, "again", add_months(DEFAULT_RUN_CLOCK, 2))
    assert _rows(single.snapshots.read(resumed.snapshot)) == _rows(chained.snapshots.read_latest())
