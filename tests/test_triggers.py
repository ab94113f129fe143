"""Trigger parsing and trigger reports against a plain-Python reading of the log."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from requeue.functions.json_body import trigger_event_name
from requeue.plans import jobs


def _strict_name(body):
    if body is None:
        return None

    def no_constants(_):
        raise ValueError

    try:
        doc = json.loads(body, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    value = doc.get("event_name")
    return value if isinstance(value, str) else None


# Bodies made up for the test, one per way a posted body can go wrong.
BODIES = [
    ('{"event_name":"COMPAREGRADE"}', "COMPAREGRADE"),
    ('{"event_name":"x","event_name":"COMPAREGRADE"}', "COMPAREGRADE"),
    ('{"event_name":"COMPAREGRADE","event_name":"HEALTHCHECK"}', "HEALTHCHECK"),
    ('{"event_name":"comparegrade"}', "comparegrade"),
    ('{"event_name":"COMPAREGRADE "}', "COMPAREGRADE "),
    ('{"event_name":"\\u0043OMPAREGRADE"}', "COMPAREGRADE"),
    ('  {"event_name":"COMPAREGRADE"}\n', "COMPAREGRADE"),
    ('{"event_name":"COMPAREGRADE","note":"x"}', "COMPAREGRADE"),
    ('{"event_name":"ＣＯＭＰＡＲＥＧＲＡＤＥ"}', "ＣＯＭＰＡＲＥＧＲＡＤＥ"),
    ('{"event_name":', None),
    ('{"event_name":"COMPAREGRADE"} trailing', None),
    ('{"event_name":"COMPAREGRADE"}{"x":1}', None),
    ("{'event_name':'COMPAREGRADE'}", None),
    ('[{"event_name":"COMPAREGRADE"}]', None),
    ('"COMPAREGRADE"', None),
    ("null", None),
    ("", None),
    (None, None),
    ("{}", None),
    ('{"event_name":null}', None),
    ('{"event_name":123}', None),
    ('{"event_name":["COMPAREGRADE"]}', None),
    ('{"event":{"event_name":"COMPAREGRADE"}}', None),
    ('{"EVENT_NAME":"COMPAREGRADE"}', None),
    ('{"event_name":"COMPAREGRADE","n":NaN}', None),
]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_names_match_python_json(spark, request, which):
    tables = request.getfixturevalue(which)
    log = pd.read_parquet(f"{tables}/cycle_triggers.parquet")
    want = {r.trigger_id: _strict_name(r.body) for r in log.itertuples()}
    got = {r.trigger_id: r.event_name for r in jobs.trigger_names(spark, tables).collect()}
    assert got == want


def test_repeated_runs_match_a_sequential_scan(spark, sf0001):
    log = pd.read_parquet(f"{sf0001}/cycle_triggers.parquet")
    log = log[[_strict_name(b) == "COMPAREGRADE" for b in log.body]].sort_values(["ts", "trigger_id"])
    want, prev = [], None
    for row in log.itertuples():
        if prev is not None and (row.ts - prev.ts).total_seconds() <= 3600:
            want.append((row.trigger_id, prev.trigger_id, round((row.ts - prev.ts).total_seconds(), 6)))
        prev = row
    got = [
        (r.trigger_id, r.prev_trigger_id, round(r.gap_seconds, 6))
        for r in jobs.repeated_runs(spark, sf0001).collect()
    ]
    assert sorted(got) == sorted(want)


def test_long_numbers_and_deep_nesting_are_read(spark):
    # Made-up bodies at sizes that Python's own JSON reader refuses.
    deep = '{"a":' * 100_000 + "1" + "}" * 100_000
    bodies = [
        '{"event_name":"COMPAREGRADE","n":' + "7" * 5000 + "}",
        '{"event_name":"COMPAREGRADE","n":' + deep + "}",
        '{"event_name":"first","n":' + deep + ',"event_name":"COMPAREGRADE"} ',
        "[" * 100_000,
        '{"event_name":"COMPAREGRADE","n":' + deep + "}x",
        '{"event_name":"COMPAREGRADE","n":' + deep,
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    found = dict(rows.select("i", trigger_event_name(F.col("body"))).collect())
    assert found == {**dict.fromkeys(range(3), "COMPAREGRADE"), **dict.fromkeys(range(3, 6))}
