"""Column helpers: local time text, identifier normalisation, blanks."""

from __future__ import annotations

import unicodedata
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from requeue.functions.text import is_blank, normalized_text, strip_space
from requeue.functions.timetext import instant_lit, local_iso_literal, local_iso_text, local_month_text


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_local_text_ignores_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = [
            datetime(2024, 6, 23, 5, 0, 0, 120, tzinfo=timezone.utc),
            datetime(2024, 12, 31, 17, 30, tzinfo=timezone.utc),
            datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
        ]
        df = spark.range(1).select(*[instant_lit(t).alias(f"t{i}") for i, t in enumerate(instants)])
        row = df.select(
            *[local_iso_text(F.col(f"t{i}"), "Asia/Bangkok").alias(f"s{i}") for i in range(len(instants))],
            local_month_text(F.col("t1"), "Asia/Bangkok").alias("month"),
        ).first()
        assert row.s0 == "2024-06-23T12:00:00.000120+07:00"
        assert row.s1 == "2025-01-01T00:30:00+07:00"
        assert row.s2 == "1970-01-01T06:59:59.999999+07:00"
        assert row.month == "2025-01"
        assert [row[f"s{i}"] for i in range(len(instants))] == [local_iso_literal(t, "Asia/Bangkok") for t in instants]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_normalized_identifiers(spark):
    # Made-up identifiers: padded, lower case, decomposed accents, NULL.
    values = ["ab1234567", " AB1234567 ", "éx", "éX", "　ab　", None]
    df = spark.createDataFrame([(v,) for v in values], "iden_no string")
    got = dict((r.iden_no, r.norm) for r in df.withColumn("norm", normalized_text(F.col("iden_no"))).collect())
    assert set(got) == set(values)
    for v in values:
        want = None if v is None else unicodedata.normalize("NFC", v.strip()).upper()
        assert got[v] == want


def test_blank_and_strip(spark):
    df = spark.createDataFrame([(" x ",), ("",), ("  ",), (None,), ("\tx\n",)], "v string")
    rows = df.select("v", strip_space(F.col("v")).alias("s"), is_blank(F.col("v")).alias("b")).collect()
    assert [(r.s, r.b) for r in rows] == [("x", False), ("", True), ("", True), (None, True), ("x", False)]
