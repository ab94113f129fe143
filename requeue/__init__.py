"""requeue: reconcile a queue of pending profile-creation requests on Spark.

Each monthly cycle marks requests whose identifier now has a profile, emits a
JSON creation event for every request that needs another attempt, counts the
attempt, and records requests that ran out of attempts in a dead-letter table
without storing a key twice. Every step is a DataFrame transformation; the
durable runner in :mod:`requeue.plans.runner` adds the writes.
"""

from requeue.settings import DEFAULT_RUN_CLOCK, DEFAULT_SETTINGS, KEY, CycleSettings

__all__ = ["CycleSettings", "DEFAULT_SETTINGS", "DEFAULT_RUN_CLOCK", "KEY"]
