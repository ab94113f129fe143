"""People found again by name and birth date. All names and identifiers are made up."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from requeue.functions.timetext import birth_day
from requeue.operators.people import recover_identifiers
from requeue.schemas import PROFILE_SCHEMA, QUEUE_SCHEMA
from requeue.settings import PLACEHOLDER_IDENTIFIER as UNKNOWN


def _queue(spark, *rows):
    """Requests of (iden_no, event_id, first_name, last_name, birth_date)."""
    return spark.createDataFrame([(i, e, *[None] * 5, f, s, b, *[None] * 4) for i, e, f, s, b in rows], QUEUE_SCHEMA)


def test_birth_dates_in_every_notation(spark):
    texts = {
        "1990-02-03": date(1990, 2, 3),
        "03/02/1990": date(1990, 2, 3),
        "2533-02-03": date(1990, 2, 3),
        "03/02/2533": date(1990, 2, 3),
        "29/02/2543": date(2000, 2, 29),
        "2399-01-01": date(2399, 1, 1),
        "2400-01-01": date(1857, 1, 1),
        **dict.fromkeys(["1990-02-30", "1990-2-3", " 1990-02-03", "1990-02-03\n", "03-02-1990", "", None, "๑๙๙๐-๐๒-๐๓"]),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", birth_day(F.col("t")).alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


def test_recovery_takes_the_only_identifier(spark):
    queue = _queue(
        spark,
        (UNKNOWN, "one", "José", "Li", "1990-02-03"),
        ("ab1 ", "x", " JOSÉ", "li\t", "03/02/2533"),
        (" ", "x", "José", "Li", "1990-02-03"),
        (None, "x", "José", "Li", "1990-02-03"),
        (UNKNOWN, "two", "Ann", "Li", "1990-02-03"),
        ("A", "x", "Ann", "Li", "1990-02-03"),
        ("B", "x", "Ann", "Li", "1990-02-03"),
        (UNKNOWN, "blank", " ", "Li", "1990-02-03"),
        ("C", "x", " ", "Li", "1990-02-03"),
        (UNKNOWN, None, "No", "Date", "soon"),
        ("D", "x", "No", "Date", "soon"),
        *[(UNKNOWN, "many", "Common", "Name", "2000-01-01")] * 50,
        ("e", "x", "Common", "Name", "2000-01-01"),
    )
    profiles = spark.createDataFrame(
        [(i, iden, None, datetime(2024, 1, 1, tzinfo=timezone.utc)) for i, iden in enumerate(["AB1", "AB1", "e", None])],
        PROFILE_SCHEMA,
    )
    found = [tuple(r) for r in recover_identifiers(queue, profiles).collect()]
    assert sorted(found, key=str) == sorted(
        [
            ("one", 1, "AB1", True),
            ("two", 2, None, False),
            ("blank", 0, None, False),
            (None, 0, None, False),
            *[("many", 1, "E", False)] * 50,
        ],
        key=str,
    )
