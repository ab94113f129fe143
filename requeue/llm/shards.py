"""Cut a corpus into contiguous shards of nearly equal bytes.

Rows are put in id order over range partitions. The totals of those partitions
give each its offset in the whole corpus, so every row learns its global byte
position without passing through one task; shards are cut at equal targets of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes each row costs beside its text.
ROW_BYTES = 8


def byte_balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Shards 0 to ``shards - 1`` follow each other in id order and differ from the
    mean size by less than the largest row; ``slot`` counts 0, 1, ... within a
    shard. A row belongs to the shard that holds its middle byte. A NULL text has no
    bytes and the CRC of an empty one. Rows with equal ids keep their storage
    order; NULL ids come first. Empty input gives no rows.
    """
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("place"),
    )
    # Range bounds come from a sample, so the partitions are stored before their numbers are used.
    parts = rows.repartitionByRange("id", "place").checkpoint().withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("part")
        .agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    within = Window.partitionBy("part").orderBy("id", "place")
    start = F.col("bytes_before") + F.sum("size").over(within) - F.col("size")
    placed = (
        # One row per partition: its size is that of the partition list, not of the data.
        parts.join(F.broadcast(offsets), "part")
        .withColumn("start", start)
        .withColumn("rank", F.col("rows_before") + F.row_number().over(within) - 1)
        .withColumn("shard", F.expr(f"cast((2 * start + size) * {shards} div (2 * total) as int)"))
        .select("id", "size", "text_crc32", "shard", "rank")
        .checkpoint()
    )
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return byte_balanced_shards(docs, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
