"""Scans of the input tables with their declared schemas.

Reading with an explicit schema means no inference pass over the files and a
stable column order; Catalyst still prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from requeue.schemas import ARRIVAL_SCHEMA, DEAD_LETTER_SCHEMA, PROFILE_SCHEMA, QUEUE_SCHEMA, TRIGGER_SCHEMA

QUEUE_TABLE = "profile_requests"
PROFILE_TABLE = "known_profiles"
DEAD_LETTER_TABLE = "dead_letters"
TRIGGER_TABLE = "cycle_triggers"
ARRIVAL_TABLE = "request_arrivals"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request queue at ``path`` (a Parquet file or directory)."""
    return spark.read.schema(QUEUE_SCHEMA).parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profile lookup at ``path``."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """The dead-letter table at ``path``."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path)


def read_triggers(spark: SparkSession, path: str) -> DataFrame:
    """The log of bodies posted to start a cycle."""
    return spark.read.schema(TRIGGER_SCHEMA).parquet(path)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The deliveries of new requests."""
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(path)


@dataclass(frozen=True)
class TableSet:
    """The input tables of a cycle, stored side by side under one folder
    as ``<name>.parquet``."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path(QUEUE_TABLE))

    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.path(PROFILE_TABLE))

    def dead_letters(self) -> DataFrame:
        return read_dead_letters(self.spark, self.path(DEAD_LETTER_TABLE))

    def triggers(self) -> DataFrame:
        return read_triggers(self.spark, self.path(TRIGGER_TABLE))

    def arrivals(self) -> DataFrame:
        return read_arrivals(self.spark, self.path(ARRIVAL_TABLE))
