"""What other retry limits would have done to past deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.timetext import instant_lit
from requeue.operators.intake import first_deliveries


def _first_cycle(instant: Column, clocks: Sequence[datetime]) -> Column:
    """Number, from 0, of the first cycle at or after ``instant``; their count if none is."""
    return F.size(F.filter(F.array(*map(instant_lit, clocks)), lambda clock: clock < instant))


def replay_retry_limits(
    arrivals: DataFrame, profiles: DataFrame, clocks: Sequence[datetime], limits: Iterable[int]
) -> DataFrame:
    """Per retry limit, what cycles at ``clocks`` (in order) would have done to a queue fed
    by ``arrivals`` alone: ``messages`` sent, and how many requests resolved ``in_time``,
    were ``exhausted``, ``recovered`` after that, or are still ``waiting``.

    No cycle is run. A request is pending from its first cycle to the one that finds its
    profile, and the number of cycles between decides its fate under every limit. Requests
    are counted by identifier and first cycle before they meet the profiles, so one
    identifier with very many requests is a few rows by then.
    """
    last = len(clocks)
    entered = (
        first_deliveries(arrivals)
        .select(
            F.when(F.col("event_id").isNotNull(), F.col("iden_no")).alias("iden_no"),
            _first_cycle(F.col("arrived_at"), clocks).alias("entry"),
            F.col("force_create").isNotNull().alias("sends"),
        )
        .where(F.col("entry") < last)
        .groupBy("iden_no", "entry", "sends")
        .agg(F.count("*").alias("n"))
    )
    created = profiles.where("iden_no is not null").groupBy("iden_no").agg(F.min("created_at").alias("created_at"))
    found = F.coalesce(_first_cycle(F.col("created_at"), clocks), F.lit(last))
    fates = (
        entered.join(created, "iden_no", "left")
        .withColumn("found", F.when(F.col("created_at").isNull(), last).otherwise(found))
        .select(
            "sends",
            "n",
            (F.col("found") < last).alias("resolves"),
            (F.greatest("found", "entry") - F.col("entry")).alias("waited"),
        )
        .groupBy("sends", "resolves", "waited")
        .agg(F.sum("n").alias("n"))
    )
    # Limits appear even when nothing arrived.
    nothing = arrivals.sparkSession.range(1).selectExpr("false sends", "false resolves", "0 waited", "0L n")
    limit = F.explode(F.array(*[F.lit(m).cast("long") for m in limits])).alias("max_retries")
    fates = fates.unionByName(nothing).select("*", limit)
    late = F.col("waited") > F.col("max_retries")

    def total(rows: Column, each: Column | int = 1) -> Column:
        return F.sum(F.when(rows, F.col("n") * each).otherwise(0)).cast("long")

    return fates.groupBy("max_retries").agg(
        total(F.col("sends"), F.least(F.col("waited").cast("long"), F.col("max_retries"))).alias("messages"),
        total(F.col("resolves") & ~late).alias("in_time"),
        total(late).alias("exhausted"),
        total(F.col("resolves") & late).alias("recovered"),
        total(~F.col("resolves") & ~late).alias("waiting"),
    )
