"""Removal of what finished cycles leave behind."""

from __future__ import annotations

from collections.abc import Collection

from requeue.plans.runner import CycleResult, CycleStore
from requeue.sources.storage import exists, list_children, remove_written, touch


def expire_runs(store: CycleStore, results: Collection[CycleResult], keep: int = 2) -> list[str]:
    """Remove the queue snapshots of the given cycles, with their outboxes and working
    files, except for the newest ``keep`` snapshots of the store; returns their run ids.

    ``results`` are what :func:`~requeue.plans.runner.run_cycles` has just returned: only
    folders that those calls wrote are removed, never those of other runs, and never a
    table. An outbox with refused messages stays, as does its cycle. The reports stay,
    and an expired run id isn't run again. A removal that stopped is finished by the next.
    """
    if keep < 1:
        raise ValueError("the newest snapshot is the queue and can't be removed")
    spark = store.spark
    old = {snap.run_id: snap for snap in store.snapshots.committed()[:-keep]}
    removed = []
    for result in results:
        snap = old.get(result.run_id)
        if snap is None or result.skipped or result.report["publish_failed"]:
            continue
        touch(spark, store.expiry_marker(result.run_id))
        work = store.run_dir(result.run_id)
        folders = [f"{work}/{name}" for name, is_folder in list_children(spark, work) if is_folder]
        # The snapshot goes last: as long as it is there, the rest can still be found.
        for path in (*folders, store.outbox.run_dir(result.run_id), snap.path):
            if exists(spark, path):
                remove_written(spark, path)
        removed.append(result.run_id)
    # Matched rows stay for as long as a snapshot names them.
    kept = [store.snapshots.matched(snap.path) for snap in store.snapshots.committed()]
    named = {path for queue in kept if queue is not None for path in queue.paths}
    for result in results:
        rows = store.rows_dir(result.run_id)
        if not result.skipped and exists(spark, rows) and not any(path.startswith(f"{rows}/") for path in named):
            remove_written(spark, rows)
            remove_written(spark, f"{store.root}/extracts/{result.run_id}")
    return removed
