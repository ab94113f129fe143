"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.sources.storage import new_work_dir, remove_written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named
    by its smallest node.

    Alternates two star operations (Kiveris et al., 2014): each node links its
    larger neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds is logarithmic in the longest path. Edges and the per-node
    minima are stored in every round, so lineage stays short, a lost executor costs one round at
    most, and adaptive execution can split the join on a node with very many
    neighbours. Joins sort: broadcast tables of finished rounds would pile up in the driver.
    Edges go to Parquet, whose size is known. A checkpoint keeps the planner's estimate, which
    joins multiply, so over the rounds it would become a number that fills the driver's memory.
    Edges with a NULL end are ignored; no edges give no rows.
    """
    spark, folder, done = edges.sparkSession, new_work_dir(edges.sparkSession, "components"), 0
    links = _tidy(edges.select(F.col(a).alias("u"), F.col(b).alias("v")))
    links, seen = _store(links, f"{folder}/{done}")
    while seen[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m")).checkpoint()
        large = _tidy(
            both.join(least.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        small = large.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, now = _store(_tidy(small.unionByName(least.select("u", F.col("m").alias("v")))), f"{folder}/{done + 1}")
        remove_written(spark, f"{folder}/{done}")
        done += 1
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct edges that run from the larger to the smaller node."""
    return (
        links.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _store(links: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The edges as stored at ``path`` and a digest that tells when they stop changing."""
    links.write.parquet(path)
    links = links.sparkSession.read.schema(links.schema).parquet(path)
    digest = links.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
    ).first()
    return links, tuple(digest)
