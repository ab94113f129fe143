"""Shared fixtures: a local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("profile_requests", "known_profiles", "dead_letters", "cycle_triggers", "request_arrivals")
SQL_DIR = Path(__file__).resolve().parent.parent / "requeue" / "plans" / "sql"


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("requeue-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000) if v.microsecond == 0 else (
            int((v - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()) * 1_000_000 + v.microsecond
        )
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm_value(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    cols = df.columns
    out = Counter()
    for r in rows:
        out[tuple(_norm_value(r[c]) for c in cols)] += 1
    return cols, out


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(tables_dir)
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of_pandas(pdf)


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    cols, got = spark_rows(df)
    exp_cols, want = duck_rows(tables_dir, sql)
    assert cols == exp_cols, (cols, exp_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}, extra e.g. {list(extra)[:2]}"
    )
