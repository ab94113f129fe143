"""Instants rendered as ISO-8601 local time, independent of the session zone.

Events and dead letters carry local time in the zone of the business (UTC+7 by
default) as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+HH:MM``; the fraction appears only
when it is not zero.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(instant: datetime) -> int:
    """Microseconds since the epoch of an aware datetime (naive means UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(instant: datetime) -> Column:
    """A TIMESTAMP literal for ``instant`` that does not depend on the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def local_iso_literal(instant: datetime, zone: str) -> str:
    """``instant`` as ISO-8601 text in ``zone``, computed once on the driver."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(ZoneInfo(zone)).isoformat()


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The wall clock of an instant in ``zone``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_iso_text(ts: Column, zone: str) -> Column:
    """``ts`` as ISO-8601 local time in ``zone``; NULL stays NULL."""
    utc_ntz = utc_wall_clock(ts)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    offset_min = F.timestamp_diff("MINUTE", utc_ntz, local)
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.format_string(
        "%s%02d:%02d", sign, F.floor(F.abs(offset_min) / 60).cast("int"), (F.abs(offset_min) % 60).cast("int")
    )
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), fraction, offset),
    )


def local_month_text(ts: Column, zone: str) -> Column:
    """Calendar month of ``ts`` in ``zone`` as ``YYYY-MM``."""
    return F.date_format(local_wall_clock(ts, zone), "yyyy-MM")


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of ``ts`` in ``zone``."""
    return F.to_date(local_wall_clock(ts, zone))


# From this year on a birth date counts years of the Buddhist era.
_BUDDHIST_FROM, _BUDDHIST_SHIFT = 2400, 543


def birth_day(text: Column) -> Column:
    """The date that ``YYYY-MM-DD`` or ``DD/MM/YYYY`` names, in either calendar; NULL for
    any other text and for days that don't exist."""
    iso = F.regexp_replace(text, r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
    year = F.substring(iso, 1, 4).try_cast("int")
    western = F.when(year >= _BUDDHIST_FROM, year - _BUDDHIST_SHIFT).otherwise(year)
    day = F.concat(F.lpad(western.cast("string"), 4, "0"), F.substring(iso, 5, 6))
    return F.when(iso.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), day.try_cast("date"))
