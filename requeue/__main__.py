"""Command line: run a cycle, the trigger stream, or any report job.

    python -m requeue cycle   --tables DIR --state DIR [--dead-letters DIR] [--run-clock ISO] [--run-id ID] [--live] [--client MODULE:NAME]
    python -m requeue stream  --tables DIR --state DIR --checkpoint DIR [--dead-letters DIR] [--live] [--client MODULE:NAME]
    python -m requeue report  NAME --tables DIR --out DIR [--run-clock ISO]

``cycle`` runs one durable cycle on the newest committed queue under
``--state`` (the input queue for the first one) and prints its report.
``stream`` runs one cycle per accepted trigger found in the trigger log.
With ``--live`` both first take the requests of ``request_arrivals`` that were
delivered by the run's clock into the queue, each once; the stream's cycles then
also see only the profiles created by then. ``--client`` names a function without
arguments that opens a broker client; each cycle then delivers its messages through it. ``report`` runs a job of :mod:`requeue.plans.jobs` and writes its rows as
Parquet to ``--out``. Submit with ``spark-submit -m requeue`` or run under a
local Python with PySpark installed; ``spark.checkpoint.dir`` should name a
folder shared by the executors.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from requeue.functions.timetext import instant_lit
from requeue.plans import jobs
from requeue.plans.intake import RequestIntake
from requeue.plans.runner import CycleStore, run_cycle, run_id_for
from requeue.session import build_session
from requeue.sources.tables import TRIGGER_TABLE, TableSet
from requeue.streaming.triggered import TriggeredCycles


def _clock(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def _client_factory(name: str):
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="requeue")
    sub = parser.add_subparsers(dest="command", required=True)
    cycle = sub.add_parser("cycle", help="run one durable cycle")
    cycle.add_argument("--tables", required=True)
    cycle.add_argument("--state", required=True)
    cycle.add_argument("--run-clock")
    cycle.add_argument("--run-id")
    cycle.add_argument("--dead-letters", help="location of the dead-letter table")
    cycle.add_argument("--live", action="store_true", help="take in delivered requests first")
    stream = sub.add_parser("stream", help="run one cycle per accepted trigger")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--dead-letters", help="location of the dead-letter table")
    stream.add_argument("--live", action="store_true", help="take in delivered requests before each cycle")
    for command in (cycle, stream):
        command.add_argument("--client", type=_client_factory, help="MODULE:NAME of a function that opens a broker client")
    report = sub.add_parser("report", help="run a report job and write its rows")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--run-clock")
    args = parser.parse_args(argv)

    spark = build_session()
    tables = TableSet(spark, args.tables)
    if args.command == "cycle":
        now = _clock(args.run_clock)
        store = CycleStore(spark, args.state, dead_letter_location=args.dead_letters)
        run_id = args.run_id or run_id_for(now)
        if args.live and store.snapshots.find(run_id) is None:
            delivered = tables.arrivals().where(F.col("arrived_at") <= instant_lit(now))
            RequestIntake(store, tables.requests()).take_in(delivered, f"intake-{run_id}")
        latest = store.snapshots.latest()
        queue = tables.requests() if latest is None else store.snapshots.read(latest)
        result = run_cycle(spark, queue, tables.profiles(), store, run_id, now, client_factory=args.client)
        print(json.dumps({"snapshot": result.snapshot.path, "skipped": result.skipped, **result.report}))
    elif args.command == "stream":
        store = CycleStore(spark, args.state, dead_letter_location=args.dead_letters)
        arrivals = tables.arrivals() if args.live else None
        cycles = TriggeredCycles(
            spark,
            tables.requests(),
            tables.profiles(),
            store,
            arrivals=arrivals,
            dated_profiles=args.live,
            client_factory=args.client,
        )
        cycles.start(tables.path(TRIGGER_TABLE), args.checkpoint).awaitTermination()
        latest = store.snapshots.latest()
        print(json.dumps({"snapshot": latest.path if latest else None}))
    else:
        job = getattr(jobs, args.name, None)
        if job is None or not callable(job) or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        kwargs = {}
        if "now" in inspect.signature(job).parameters:
            kwargs["now"] = _clock(args.run_clock)
        job(spark, args.tables, **kwargs).write.parquet(args.out)


if __name__ == "__main__":
    main()
