"""Creation events for retryable requests and their serialised messages.

Two event shapes share one envelope: ``profile.create`` carries the identifier
and its type; ``profile.force_create`` adds the sub-type and the person's
title, names and birth date. A NULL event_id or correlation id becomes the
text ``None``; every other NULL stays JSON ``null``. The event timestamp is the
run clock in local time, formatted once on the driver.

Serialisation is one narrow projection: each row picks its shape's JSON text
with ``when``, so the two shapes never need a union (and the resolved queue is
scanned once).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.json_body import json_text, utf8
from requeue.functions.text import id_text, is_blank
from requeue.functions.timetext import local_iso_literal
from requeue.operators.retry import is_retryable
from requeue.settings import DEFAULT_SETTINGS, CycleSettings

PERSONAL_FIELDS = ("iden_subtype", "title", "first_name", "last_name", "birth_date")


def _envelope(event_name: str, now: datetime, settings: CycleSettings) -> list[Column]:
    return [
        id_text(F.col("event_id")).alias("event_id"),
        F.lit(event_name).alias("event_name"),
        F.lit(local_iso_literal(now, settings.zone)).alias("event_timestamp"),
        id_text(F.col("x_correlation_id")).alias("x_correlation_id"),
    ]


def create_events(
    plain: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flat ``profile.create`` events, one per row of ``plain``."""
    return plain.select(
        *_envelope(settings.create_event_name, now, settings),
        F.col("iden_no").alias("profile_value"),
        F.col("iden_type").alias("profile_type"),
    )


def force_create_events(
    forced: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flat ``profile.force_create`` events, one per row of ``forced``."""
    return forced.select(
        *_envelope(settings.force_create_event_name, now, settings),
        F.col("iden_no").alias("profile_value"),
        F.col("iden_type").alias("profile_type"),
        F.col("iden_subtype").alias("profile_subtype"),
        "title",
        "first_name",
        "last_name",
        "birth_date",
    )


def plain_requests(resolved: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Retryable rows that do not force creation."""
    return resolved.where(is_retryable(settings) & (F.col("force_create") == F.lit(False)))


def forced_requests(resolved: DataFrame, settings: CycleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Retryable rows that force creation."""
    return resolved.where(is_retryable(settings) & (F.col("force_create") == F.lit(True)))


def _payload(now: datetime, settings: CycleSettings) -> Column:
    ts = F.lit(local_iso_literal(now, settings.zone))
    eid = id_text(F.col("event_id"))
    cid = id_text(F.col("x_correlation_id"))
    plain = F.struct(
        eid.alias("event_id"),
        F.lit(settings.create_event_name).alias("event_name"),
        ts.alias("event_timestamp"),
        cid.alias("x_correlation_id"),
        F.struct(
            F.col("iden_no").alias("profile_value"),
            F.col("iden_type").alias("profile_type"),
        ).alias("event_parameter"),
    )
    forced = F.struct(
        eid.alias("event_id"),
        F.lit(settings.force_create_event_name).alias("event_name"),
        ts.alias("event_timestamp"),
        cid.alias("x_correlation_id"),
        F.struct(
            F.col("iden_no").alias("profile_value"),
            F.col("iden_type").alias("profile_type"),
            F.col("iden_subtype").alias("profile_subtype"),
            F.struct("title", "first_name", "last_name", "birth_date").alias(
                "profile_force_create_info"
            ),
        ).alias("event_parameter"),
    )
    return F.when(F.col("force_create"), json_text(forced)).otherwise(json_text(plain))


def event_messages(
    resolved: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The messages a cycle publishes: ``event_id``, JSON ``payload`` and its
    UTF-8 bytes ``value``. Rejected (NULL flag) and exhausted rows send none."""
    sendable = resolved.where(is_retryable(settings) & F.col("force_create").isNotNull())
    return sendable.select(
        id_text(F.col("event_id")).alias("event_id"),
        _payload(now, settings).alias("payload"),
    ).withColumn("value", utf8(F.col("payload")))


def event_messages_with_name(
    resolved: DataFrame, now: datetime, settings: CycleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """As :func:`event_messages`, plus the event name of each message."""
    name = F.when(F.col("force_create"), F.lit(settings.force_create_event_name)).otherwise(
        F.lit(settings.create_event_name)
    )
    sendable = resolved.where(is_retryable(settings) & F.col("force_create").isNotNull())
    return sendable.select(
        id_text(F.col("event_id")).alias("event_id"),
        name.alias("event_name"),
        _payload(now, settings).alias("payload"),
    )


def oversize_messages(
    resolved: DataFrame,
    now: datetime,
    limit_bytes: int = 4096,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Messages whose compact UTF-8 JSON is longer than ``limit_bytes``."""
    sized = event_messages_with_name(resolved, now, settings).withColumn(
        "n_bytes", F.octet_length("payload").cast("bigint")
    )
    return sized.where(F.col("n_bytes") > F.lit(limit_bytes)).select(
        "event_id", "event_name", "n_bytes"
    )


def incomplete_force_requests(forced: DataFrame) -> DataFrame:
    """Forced requests that would be sent with blank personal fields."""
    missing = {name: is_blank(F.col(name)) for name in PERSONAL_FIELDS}
    n_missing = sum((F.when(flag, 1).otherwise(0) for flag in missing.values()), F.lit(0))
    names = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in missing.items()])
    return forced.select(
        "iden_no",
        "event_id",
        names.alias("missing_fields"),
        n_missing.cast("bigint").alias("n_missing"),
    ).where(F.col("n_missing") > 0)


def audit_sample(messages: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of messages for manual review.

    Equal messages are counted and numbered, and each copy is kept when a seeded
    64-bit hash of its content and number falls below ``fraction``. The choice
    never depends on partitioning or row order, so reruns and retried tasks
    draw the same sample.
    """
    scale = 1 << 40
    copies = messages.groupBy("event_id", "payload").agg(F.count("*").alias("copies"))
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "event_id", "payload", "copy"), F.lit(scale))
    return numbered.where(bucket < F.lit(int(fraction * scale))).select("event_id", "payload")
