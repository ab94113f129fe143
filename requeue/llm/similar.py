"""Link near-equal token sets through shared bucket keys, without listing all pairs.

Input is one row per set: an id, two digests of the set and an array of bucket
keys (bands of a MinHash signature). Equal sets become one class. Each bucket
compares its most central member with the rest, which connects most of what belongs
together. Members of buckets that still hold several components are then compared
across components, but only where their rarest tokens leave room for enough tokens in
common (prefix and positional filtering, Xiao et al., 2008). Both filters are exact, so
no link is lost, and sets that only have a common passage are never compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.llm.components import connected_components

#: Values broadcast to a scan at most; their number is counted first. The driver holds them all.
BROADCAST_VALUES = 200_000


def components_of_similar(signed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``(id, component)`` for every row of ``signed`` with a non-empty set.

    ``signed`` has ``id, d1, d2, bands`` and should be checkpointed.
    ``sets_of(ids)`` returns ``(id, tokens)`` for those ids, tokens an array of
    distinct longs. Two sets that share a bucket are linked when
    ``100 * |intersection| >= percent * |union|``. A component is named by its
    smallest id. Rows with a NULL id are left out.
    """
    known = signed.where(F.col("id").isNotNull() & (F.size("bands") > 0))
    classes = _classes(known)
    # An id that occurs on several rows ties their classes together.
    shared = (
        known.groupBy("id")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .join(known.select("id", "d1", "d2"), "id")
        .join(classes.select("d1", "d2", "rep"), ["d1", "d2"])
        .select("id", F.col("rep").alias("centre"))
    )
    found = _class_components(classes, sets_of, percent, shared)
    return known.select("id", "d1", "d2").join(found, ["d1", "d2"]).select("id", "component")


def components_of_sets(signed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``(d1, d2, component)``: like :func:`components_of_similar`, with one row per
    distinct set instead of one per id. Ids must be unique, or repeat with equal sets."""
    return _class_components(_classes(signed.where(F.col("id").isNotNull() & (F.size("bands") > 0))), sets_of, percent)


def _classes(known: DataFrame) -> DataFrame:
    """Classes of equal sets, each with a representative."""
    return (
        known.groupBy("d1", "d2")
        .agg(F.min(F.struct("id", "bands")).alias("first"), F.count("*").alias("members"))
        .select("d1", "d2", F.col("first.id").alias("rep"), F.col("first.bands").alias("bands"), "members")
        .checkpoint()
    )


def _class_components(
    classes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, links: DataFrame | None = None
) -> DataFrame:
    """Components over ``links`` and all links found in buckets."""
    buckets = _shared_buckets(classes)
    sets = sets_of(buckets.select("id")).checkpoint()
    buckets = _ranked(buckets, sets)
    near = _links(_centre_pairs(buckets, percent), sets, percent).select("id", "centre")
    found = connected_components(near if links is None else near.unionByName(links), "id", "centre")
    found = found.withColumnRenamed("node", "id").checkpoint()
    across = _links(_rare_token_pairs(_open_members(buckets, found), sets, percent), sets, percent)
    # Few components are left to join, so only their names take part.
    joined = bounded(connected_components(across, "component", "centre_component"))
    named = classes.join(found.withColumnRenamed("id", "rep").hint("merge"), "rep", "left").select(
        "d1", "d2", F.coalesce("component", "rep").alias("node")
    )
    return named.join(joined, "node", "left").select("d1", "d2", F.coalesce("component", "node").alias("component"))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``(key, id, members, size)`` for buckets of two classes or more."""
    buckets = classes.select(F.col("rep").alias("id"), "members", F.explode("bands").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return buckets.join(sizes.hint("merge"), "key").checkpoint()


def _ranked(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``(key, id, n, rank)``, ``n`` the size of the set. The member that shares the most
    bucket places with others ranks highest; among those, the one with the most equal copies."""
    weights = buckets.groupBy("id", "members").agg(F.sum("size").alias("weight"))
    ranks = weights.join(sets.select("id", F.size("tokens").alias("n")).hint("merge"), "id").select(
        "id", "n", F.struct("weight", "members", "id", "n").alias("rank")
    )
    return buckets.select("key", "id").join(ranks.hint("merge"), "id").checkpoint()


def _centre_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """``(id, centre)``: the members of each bucket with its highest-ranked one. Sets of too
    different sizes can't be alike, so those pairs go before any tokens move."""
    centres = buckets.groupBy("key").agg(F.max("rank").alias("top"))
    return (
        buckets.join(centres.hint("merge"), "key")
        .where(F.col("id") != F.col("top.id"))
        .where(_alike(F.least("n", "top.n"), F.greatest("n", "top.n"), percent))
        .select("id", F.col("top.id").alias("centre"))
        .distinct()
    )


def _open_members(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """``(id, component)`` for members of buckets that hold several components of ``found``."""
    named = (
        buckets.select("key", "id")
        .join(found.hint("merge"), "id", "left")
        .select("key", "id", F.coalesce("component", "id").alias("component"))
        .checkpoint()
    )
    mixed = named.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    return named.join(mixed.select("key").hint("merge"), "key", "left_semi").select("id", "component").distinct()


def _rare_token_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(id, centre, component, centre_component)``: the pairs of ``members`` from different
    components that may be alike by the places of a common token.

    Alike sets of ``n`` and ``m`` tokens have ``percent * (n + m) / (100 + percent)`` or more
    in common. With all tokens in one order, the rarest first, neither set can have more
    left than that from their first common token on. Members with many tokens of their
    own have no such token among their first ones and meet nobody.
    """
    held = members.join(sets.hint("merge"), "id").select(
        "id", "component", F.size("tokens").alias("n"), F.explode("tokens").alias("key")
    )
    counts = held.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    listed = held.join(counts.hint("merge"), "key").groupBy("id", "component", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "key"))).alias("shared")
    )
    # Tokens without another holder come first in the order; ``rest`` counts a token and all after it.
    rare = (
        listed.select("id", "component", "n", F.size("shared").alias("left"), F.posexplode("shared").alias("at", "x"))
        .select("id", "component", "n", (F.col("left") - F.col("at")).alias("rest"), F.col("x.key").alias("key"))
        .where(_alike(F.col("rest"), F.col("n"), percent))
        .checkpoint()
    )
    others = rare.select(
        "key",
        F.col("id").alias("centre"),
        F.col("component").alias("centre_component"),
        F.col("n").alias("m"),
        F.col("rest").alias("centre_rest"),
    )
    common = F.least("rest", "centre_rest")
    return (
        rare.join(others.hint("merge"), "key")
        .where("component != centre_component and (n < m or n = m and id < centre)")
        .where(_alike(common, F.col("n") + F.col("m") - common, percent))
        .select("id", "centre", "component", "centre_component")
        .distinct()
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike."""
    both = pairs.join(sets.hint("merge"), "id").join(
        sets.select(F.col("id").alias("centre"), F.col("tokens").alias("centre_tokens")).hint("merge"), "centre"
    )
    common = F.size(F.array_intersect("tokens", "centre_tokens"))
    union = F.size("tokens") + F.size("centre_tokens") - common
    return both.where(_alike(common, union, percent)).select(*pairs.columns)


def _alike(common: Column, union: Column, percent: int) -> Column:
    return F.lit(100) * common.cast("long") >= F.lit(percent) * union.cast("long")


def rows_of(table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` is among ``ids.id``."""
    return table.join(bounded(ids.select(F.col("id").alias(column)).distinct()), column, "left_semi")


def bounded(table: DataFrame, values: Column | None = None) -> DataFrame:
    """The stored table, marked for broadcast only if it has at most :data:`BROADCAST_VALUES`
    rows, or ``values`` summed over its rows; beyond that a join with it shuffles both sides."""
    table = table.checkpoint()
    held = table.agg(F.count("*") if values is None else F.coalesce(F.sum(values), F.lit(0))).first()[0]
    return F.broadcast(table) if held <= BROADCAST_VALUES else table.hint("merge")
