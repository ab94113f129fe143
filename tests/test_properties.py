"""Random small queues, checked row by row against a plain-Python model of
one cycle. All rows are generated for the test."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from requeue.operators.events import event_messages
from requeue.plans.cycle import cycle_frame, dead_letter_batch, new_queue
from requeue.schemas import DEAD_LETTER_SCHEMA, PROFILE_SCHEMA, QUEUE_SCHEMA

T = datetime(2024, 6, 23, 5, 0, 0, 120, tzinfo=timezone.utc)
NAIVE_T = T.replace(tzinfo=None)
OLD = datetime(2024, 1, 1)

ids = st.sampled_from(["A", "B", "C", " A", "a", None])
events = st.sampled_from(["e1", "e2", "e3", None])
statuses = st.sampled_from(
    ["CREATION_PENDING", "CREATION_SUCCESS", "creation_pending", "CREATION_PENDING ", "PENDING", None]
)
counts = st.sampled_from([-1, 0, 1, 3, 4, 5, 6, None])
flags = st.sampled_from([True, False, None])
queue_rows = st.lists(st.tuples(ids, events, statuses, counts, flags), min_size=0, max_size=25)
profile_ids = st.lists(ids, max_size=5)
stored_keys = st.lists(st.tuples(ids, events), max_size=5)


def model(rows, profiles, stored):
    """Expected (new queue rows, message ids, dead-letter keys) of one cycle."""
    have = {p for p in profiles if p is not None}
    stored_pairs = {(i, e) for i, e in stored if i is not None and e is not None}
    out, msgs, dead = [], Counter(), Counter()
    for n, (iden, eid, status, rc, fc) in enumerate(rows):
        stamp = OLD
        if eid is not None and iden in have:
            status, stamp = "CREATION_SUCCESS", NAIVE_T + timedelta(hours=7)
        pending = status == "CREATION_PENDING"
        if pending and rc is not None and rc < 5:
            if fc is not None:
                msgs[eid if eid is not None else "None"] += 1
            out.append((f"r{n}", status, rc + 1, NAIVE_T))
            continue
        if pending and rc == 5 and not (iden is not None and eid is not None and (iden, eid) in stored_pairs):
            dead[(iden, eid)] += 1
        out.append((f"r{n}", status, rc, stamp))
    return sorted(out, key=repr), msgs, dead


@settings(max_examples=12, deadline=None)
@given(rows=queue_rows, profiles=profile_ids, stored=stored_keys)
def test_cycle_matches_model(spark, rows, profiles, stored):
    queue = spark.createDataFrame(
        [(i, e, "grade.update", f"r{n}", "NATIONAL_ID", None, None, None, None, None, s, rc, fc, OLD)
         for n, (i, e, s, rc, fc) in enumerate(rows)],
        QUEUE_SCHEMA,
    )
    prof = spark.createDataFrame([(n, p, None, OLD) for n, p in enumerate(profiles)], PROFILE_SCHEMA)
    dead = spark.createDataFrame(
        [(i, e, None, None, None, None, None, None, None, None, "CREATION_FAILED", 5, False, OLD, OLD)
         for i, e in stored],
        DEAD_LETTER_SCHEMA,
    )
    want_queue, want_msgs, want_dead = model(rows, profiles, stored)
    frame = cycle_frame(queue, prof, T)
    got_queue = sorted(
        ((r.x_correlation_id, r.profile_status, r.retry_count, r.updated_at) for r in new_queue(frame, T).collect()),
        key=repr,
    )
    assert got_queue == want_queue
    payloads = [json.loads(r.payload) for r in event_messages(frame, T).collect()]
    assert Counter(p["event_id"] for p in payloads) == want_msgs
    assert all(p["event_timestamp"] == "2024-06-23T12:00:00.000120+07:00" for p in payloads)
    got_dead = Counter((r.iden_no, r.event_id) for r in dead_letter_batch(frame, dead, T).collect())
    assert got_dead == want_dead
