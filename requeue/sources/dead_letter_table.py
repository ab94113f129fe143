"""The dead-letter table: created when first needed, then only appended to.

The table lives at an explicit location, so its rows outlive the session's
catalog; when a name is given it is also registered in the catalog. A lookup
that fails for any reason other than "not there" raises instead of being taken
as a missing table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from requeue.schemas import DEAD_LETTER_COLUMNS, DEAD_LETTER_SCHEMA
from requeue.sources.storage import exists


@dataclass(frozen=True)
class DeadLetterTable:
    spark: SparkSession
    location: str
    name: str | None = None

    def exists(self) -> bool:
        if self.name and self.spark.catalog.tableExists(self.name):
            return True
        return exists(self.spark, self.location)

    def ensure(self) -> bool:
        """Create the fifteen-column table when missing; True when created.
        An existing table keeps its rows and schema."""
        created = False
        if not exists(self.spark, self.location):
            empty = self.spark.createDataFrame([], DEAD_LETTER_SCHEMA)
            empty.write.mode("errorifexists").parquet(self.location)
            created = True
        if self.name and not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(
                self.name, path=self.location, source="parquet", schema=DEAD_LETTER_SCHEMA
            )
        return created

    def read(self) -> DataFrame:
        return self.spark.read.schema(DEAD_LETTER_SCHEMA).parquet(self.location)

    def read_or_empty(self) -> DataFrame:
        if self.exists():
            return self.read()
        return self.spark.createDataFrame([], DEAD_LETTER_SCHEMA)

    def append(self, rows: DataFrame) -> None:
        rows.select(*DEAD_LETTER_COLUMNS).write.mode("append").parquet(self.location)
        if self.name and self.spark.catalog.tableExists(self.name):
            # The catalog caches the table's file listing; make the new files visible.
            self.spark.catalog.refreshTable(self.name)

    def describe(self) -> DataFrame:
        """One row per column as stored: position, name, type, nullable."""
        fields = self.spark.read.parquet(self.location).schema.fields
        rows = [
            (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(fields)
        ]
        return self.spark.createDataFrame(
            rows, "position bigint, column_name string, data_type string, nullable boolean"
        )

