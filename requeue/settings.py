"""Settings shared by every step of a reconcile-and-retry cycle.

The values default to those the monthly profile-creation job has always used:
five publish attempts, Bangkok local time in events, and a resolution stamp
seven hours after the run clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

# Logical key of a queued request; it is not enforced by the data.
KEY = ("iden_no", "event_id")

# Run clock used when a job is not given one: the scheduled run of
# 23 January 2025, 12:00 in Bangkok (05:00 UTC).
DEFAULT_RUN_CLOCK = datetime(2025, 1, 23, 5, 0, 0, tzinfo=timezone.utc)


# Stands for a person whose identifier is unknown.
PLACEHOLDER_IDENTIFIER = "0000000000000"


@dataclass(frozen=True)
class CycleSettings:
    """Knobs of one cycle. Every field has the production default."""

    max_retries: int = 5
    pending_status: str = "CREATION_PENDING"
    success_status: str = "CREATION_SUCCESS"
    failed_status: str = "CREATION_FAILED"
    zone: str = "Asia/Bangkok"
    resolve_shift: timedelta = field(default=timedelta(hours=7))
    create_event_name: str = "profile.create"
    force_create_event_name: str = "profile.force_create"
    trigger_event_name: str = "COMPAREGRADE"
    # Identifiers known to hold a large share of the queue (placeholders used
    # upstream for unknown people). Joins on iden_no spread their rows over
    # ``salt_buckets`` tasks; results do not depend on this list.
    hot_identifiers: tuple[str, ...] = (PLACEHOLDER_IDENTIFIER,)
    salt_buckets: int = 64


DEFAULT_SETTINGS = CycleSettings()
