"""Declared schemas of the tables a cycle reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# The request queue: one row per queued event for a person with no profile.
QUEUE_SCHEMA = T.StructType(
    [
        T.StructField("iden_no", _S),
        T.StructField("event_id", _S),
        T.StructField("event_name", _S),
        T.StructField("x_correlation_id", _S),
        T.StructField("iden_type", _S),
        T.StructField("iden_subtype", _S),
        T.StructField("title", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("birth_date", _S),
        T.StructField("profile_status", _S),
        T.StructField("retry_count", T.LongType()),
        T.StructField("force_create", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
QUEUE_COLUMNS = tuple(QUEUE_SCHEMA.fieldNames())

# Identifiers that already have a profile; only iden_no links to the queue.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("iden_no", _S),
        T.StructField("iden_type", _S),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The dead-letter table: fifteen nullable columns in this order.
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("iden_no", _S),
        T.StructField("event_id", _S),
        T.StructField("event_name", _S),
        T.StructField("x_correlation_id", _S),
        T.StructField("iden_type", _S),
        T.StructField("iden_subtype", _S),
        T.StructField("title", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("birth_date", _S),
        T.StructField("profile_status", _S),
        T.StructField("max_retry_count", T.LongType()),
        T.StructField("force_create", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
DEAD_LETTER_COLUMNS = tuple(DEAD_LETTER_SCHEMA.fieldNames())

# Deliveries of new requests: an id, an instant, then the request itself.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        *[f for f in QUEUE_SCHEMA.fields if f.name not in ("profile_status", "retry_count", "updated_at")],
    ]
)

# Bodies posted to start a cycle.
TRIGGER_SCHEMA = T.StructType(
    [
        T.StructField("trigger_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("body", _S),
    ]
)

# The broker messages of one cycle, as written to the outbox.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _S),
        T.StructField("payload", _S),
        T.StructField("value", T.BinaryType()),
    ]
)
