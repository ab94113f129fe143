"""Versioned queue snapshots: the commit point of a cycle.

Parquet has no MERGE or UPDATE, and overwriting a path that is being read
deletes its files before the new ones exist. So each cycle writes its new queue
to a fresh folder ``<seq>-<run_id>`` under the store's root. Spark writes the
``_SUCCESS`` marker only after the job has committed every file, so a folder
without it is a run that never finished; readers take the highest-numbered
folder that has the marker. The input is never touched, and a run id that is
already committed is not written again. One writer per store is assumed.

A snapshot holds the queue's rows, or names stored rows that were matched with profiles
and the clocks of the cycles that they have been through since (:class:`MatchedQueue`).
Its readers work the queue out from both, so cycles that follow each other don't each write all of it.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requeue.operators.history import ENTERS, FOUND, queue_after
from requeue.schemas import QUEUE_COLUMNS, QUEUE_SCHEMA
from requeue.settings import DEFAULT_SETTINGS, CycleSettings
from requeue.sources.storage import exists, list_children, read_text, touch

MATCHED_SCHEMA = T.StructType(list(QUEUE_SCHEMA.fields)).add(ENTERS, T.IntegerType()).add(FOUND, T.IntegerType())

_NAME = re.compile(r"^(\d{8})-(.+)$")
_MATCHED = "_matched.json"
_SAFE_RUN_ID = re.compile(r"^[A-Za-z0-9_.:+-]+$")


def check_run_id(run_id: str) -> str:
    """Run ids name folders, so they are limited to a safe alphabet."""
    if not _SAFE_RUN_ID.match(run_id):
        raise ValueError(f"run id {run_id!r} may only use letters, digits and _.:+-")
    return run_id


@dataclass(frozen=True)
class Snapshot:
    seq: int
    run_id: str
    path: str


@dataclass(frozen=True)
class MatchedQueue:
    """Stored rows matched with profiles, and the clocks of the cycles they have been through."""

    paths: tuple[str, ...]
    clocks: tuple[datetime, ...] = ()
    settings: CycleSettings = DEFAULT_SETTINGS
    entered: int | None = None  # Rows that enter in a later cycle aren't in the queue yet.

    def after(self, now: datetime) -> MatchedQueue:
        """The queue after one more cycle."""
        return replace(self, clocks=(*self.clocks, now.astimezone(timezone.utc)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The queue's rows with what the next cycle needs, see :func:`~requeue.operators.history.queue_after`."""
        return self.state_of(self.rows(spark))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows as stored, those included that enter later."""
        return spark.read.schema(MATCHED_SCHEMA).parquet(*self.paths)

    def state_of(self, rows: DataFrame, *more: str) -> DataFrame:
        """As :meth:`read`, for ``rows`` taken from the stored ones; ``more`` of their columns stay."""
        if self.entered is not None:
            rows = rows.where(F.col(ENTERS) <= self.entered)
        return queue_after(rows, self.clocks, self.settings, *more)

    def to_json(self) -> str:
        s = self.settings
        return json.dumps(
            {
                "paths": self.paths,
                "clocks": [c.isoformat() for c in self.clocks],
                "max_retries": s.max_retries,
                "pending_status": s.pending_status,
                "success_status": s.success_status,
                "resolve_shift": s.resolve_shift / timedelta(microseconds=1),
                "entered": self.entered,
            }
        )

    @staticmethod
    def from_json(text: str) -> MatchedQueue:
        d = json.loads(text)
        paths, clocks = tuple(d.pop("paths")), tuple(map(datetime.fromisoformat, d.pop("clocks")))
        entered = d.pop("entered", None)
        d["resolve_shift"] = timedelta(microseconds=d["resolve_shift"])
        return MatchedQueue(paths, clocks, replace(DEFAULT_SETTINGS, **d), entered)


@dataclass(frozen=True)
class QueueSnapshots:
    """The snapshots of one queue under ``root``."""

    spark: SparkSession
    root: str

    def _entries(self) -> list[Snapshot]:
        """Every snapshot folder, finished or not, oldest first (one listing)."""
        found = []
        for name, is_dir in list_children(self.spark, self.root):
            m = _NAME.match(name)
            if is_dir and m:
                found.append(Snapshot(int(m.group(1)), m.group(2), f"{self.root}/{name}"))
        return sorted(found, key=lambda snap: snap.seq)

    def _complete(self, snap: Snapshot) -> bool:
        return exists(self.spark, f"{snap.path}/_SUCCESS")

    def committed(self) -> list[Snapshot]:
        """Complete snapshots, oldest first."""
        return [snap for snap in self._entries() if self._complete(snap)]

    def latest(self) -> Snapshot | None:
        """The newest complete snapshot, or None; checks markers from the
        newest folder down, so the cost does not grow with history."""
        for snap in reversed(self._entries()):
            if self._complete(snap):
                return snap
        return None

    def find(self, run_id: str) -> Snapshot | None:
        """The complete snapshot written by ``run_id``, if any."""
        for snap in self._entries():
            if snap.run_id == run_id and self._complete(snap):
                return snap
        return None

    def next_seq(self) -> int:
        """One past the highest sequence number in use, finished or not."""
        entries = self._entries()
        return entries[-1].seq + 1 if entries else 1

    def commit(self, queue: DataFrame | MatchedQueue, run_id: str) -> Snapshot:
        """Write ``queue`` as a new snapshot, unless ``run_id`` is committed."""
        check_run_id(run_id)
        done = self.find(run_id)
        if done is not None:
            return done
        seq = self.next_seq()
        path = f"{self.root}/{seq:08d}-{run_id}"
        if isinstance(queue, MatchedQueue):
            touch(self.spark, f"{path}/{_MATCHED}", queue.to_json())
            touch(self.spark, f"{path}/_SUCCESS")
        else:
            queue.write.mode("errorifexists").parquet(path)
        return Snapshot(seq, run_id, path)

    def matched(self, path: str) -> MatchedQueue | None:
        """What the snapshot at ``path`` names, or None when it holds rows itself."""
        file = f"{path}/{_MATCHED}"
        return MatchedQueue.from_json(read_text(self.spark, file)) if exists(self.spark, file) else None

    def read(self, snap: Snapshot) -> DataFrame:
        matched = self.matched(snap.path)
        if matched is not None:
            return matched.read(self.spark).select(*QUEUE_COLUMNS)
        return self.spark.read.schema(QUEUE_SCHEMA).parquet(snap.path)

    def read_latest(self) -> DataFrame:
        """Rows of the newest complete snapshot."""
        snap = self.latest()
        if snap is None:
            raise FileNotFoundError(f"no complete queue snapshot under {self.root}")
        return self.read(snap)
