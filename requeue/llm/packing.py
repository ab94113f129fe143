"""Pack tokenised documents into fixed-length sequences with a grouping genetic
algorithm.

An individual is a whole packing; its genes are bins. Crossover injects another
packing's well-filled bins, drops the bins that now hold repeated documents, and
puts the displaced ones back by best fit (Falkenauer, 1996). Documents are dealt into
blocks of bounded size. Several islands evolve packings of each block in separate
tasks and pass their elite on between epochs; the best one is kept.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm.tokens import WordTokens

END_OF_TEXT = 1
BLOCK_PIECES, ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4000, 3, 2, 8, 4
#: A bin filled to this share is worth injecting.
WELL_FILLED = 0.995

Packing = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_column: str = "doc_id") -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each document's ids and END_OF_TEXT,
    cut only where they exceed ``capacity``. A NULL text counts as empty, so every
    row gives at least one piece."""
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens.of(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, out = batch.iloc[at : at + 256], []
                for key, ids in zip(part["id"], tokens.encode(list(part["text"])), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        out.append((key, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_column).alias("id"), "text")
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(bins: Packing, items: list[int], lengths: np.ndarray, capacity: int) -> Packing:
    """``bins`` with ``items`` added in the given order, each to the fullest bin that takes it."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - int(lengths[b].sum()), i) for i, b in enumerate(bins))
    for item in items:
        size = int(lengths[item])
        at = bisect_left(room, (size, -1))
        if at == len(room):
            left, place = capacity, len(bins)
            bins.append([])
        else:
            left, place = room.pop(at)
        bins[place].append(item)
        insort(room, (left - size, place))
    return bins


def fitness(bins: Packing, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones."""
    return -len(bins), float(sum((int(lengths[b].sum()) / capacity) ** 2 for b in bins))


def crossover(mother: Packing, father: Packing, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """``mother`` with a random half of ``father``'s well-filled bins injected."""
    good = [b for b in father if lengths[b].sum() >= WELL_FILLED * capacity and rng.random() < 0.5]
    taken = {item for b in good for item in b}
    kept = [b for b in mother if taken.isdisjoint(b)]
    held = taken.union(*kept)
    displaced = [item for item in range(len(lengths)) if item not in held]
    return best_fit(good + kept, sorted(displaced, key=lambda i: -lengths[i]), lengths, capacity)


def evolve(lengths: np.ndarray, capacity: int, elite: list[Packing], seed: int) -> Packing:
    """The best packing after GENERATIONS, from ``elite`` and fresh best-fit ones. It
    stops as soon as no packing can have fewer bins."""
    rng, fewest = np.random.default_rng(seed), -(-int(lengths.sum()) // capacity)
    people = list(elite)
    while len(people) < POPULATION:
        order = np.argsort(-lengths * rng.uniform(1 - 0.1 * len(people), 1, len(lengths)), kind="stable")
        people.append(best_fit([], order.tolist(), lengths, capacity))
        if len(people[-1]) == fewest:
            return people[-1]
    rate = lambda bins: fitness(bins, lengths, capacity)
    people.sort(key=rate, reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0]) == fewest:
            break
        mother, father = rng.choice(len(people), 2, replace=False)
        people.append(crossover(people[mother], people[father], lengths, capacity, rng))
        people.sort(key=rate, reverse=True)
        people.pop()
    return people[0]


def _numbered(bins: Packing, size: int) -> np.ndarray:
    out = np.zeros(size, np.int32)
    for place, items in enumerate(bins):
        out[items] = place
    return out


def _bins(numbers: np.ndarray) -> Packing:
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths, np.int64)
                elite = [_bins(np.asarray(e)) for e in row.elite]
                best = evolve(lengths, capacity, elite, row.block * 1009 + row.island * 31 + epoch)
                done = len(best) == -(-int(lengths.sum()) // capacity)
                packed = [_numbered(best, len(lengths))]
                yield pd.DataFrame(
                    {"block": [row.block], "island": [row.island], "bins": [len(best)], "done": [done], "elite": [packed]}
                )

    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    ``pieces`` has a ``length`` of 1 to ``capacity`` and should be checkpointed. Full
    pieces take a sequence each. The others are dealt evenly into blocks of about
    BLOCK_PIECES whatever their ids, and sequences never cross blocks, which costs
    at most one partly filled sequence per block.
    """
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    whole = numbered.where(F.col("length") == capacity)
    parts = numbered.where(F.col("length") < capacity)
    blocks = max(1, round(parts.count() / BLOCK_PIECES))
    # Row numbers start anew in each partition; hashing them spreads equal rows, too.
    blocked = parts.withColumn("block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    items = (
        blocked.groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("_row", *pieces.columns))).alias("items"))
        .checkpoint()
    )
    islands = items.select(
        "block", F.col("items.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    )
    state = islands.withColumn("elite", F.expr("cast(array() as array<array<int>>)"))
    schema = "block long, island int, bins int, done boolean, elite array<array<int>>"
    best = None
    for epoch in range(EPOCHS):
        ended = state.repartition("block", "island").mapInPandas(_epoch(capacity, epoch), schema).checkpoint()
        best = ended if best is None else best.unionByName(ended)
        # Each island goes on with its own elite and its neighbour's, unless its block is solved.
        moved = ended.withColumn("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int"))
        elite = ended.unionByName(moved).groupBy("block", "island").agg(F.flatten(F.collect_list("elite")).alias("elite"))
        unsolved = ended.groupBy("block").agg(F.bool_or("done").alias("solved")).where("not solved").select("block")
        state = islands.join(unsolved, "block").join(elite, ["block", "island"])
    winner = best.groupBy("block").agg(F.min_by(F.col("elite")[0], F.struct("bins", "island")).alias("packed"))
    # A bin holds at most ``capacity`` pieces, so its offsets are summed within the bin's own list.
    bins = (
        items.join(winner, "block")
        .select("block", F.explode(F.arrays_zip("items", "packed")).alias("x"))
        .groupBy("block", F.col("x.packed").alias("bin"))
        .agg(F.sort_array(F.collect_list("x.items")).alias("items"))
        .withColumn("sequence_id", F.col("bin").cast("long") * F.lit(blocks) + F.col("block"))
    )
    sums = F.aggregate(
        "items.length",
        F.expr("cast(array(0) as array<bigint>)"),
        lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)),
    )
    packed = (
        bins.select("sequence_id", "items", sums.alias("offsets"))
        .select("sequence_id", "offsets", F.posexplode("items").alias("at", "item"))
        .select("item.*", "sequence_id", F.col("offsets")[F.col("at")].alias("offset"))
    )
    alone = whole.withColumn("sequence_id", -F.col("_row") - 1).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone).drop("_row")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, id_column: str = "doc_id") -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    pieces = token_pieces(docs, tokenizer_file, capacity, id_column).checkpoint()
    return pack(pieces, capacity).withColumnRenamed("id", id_column)


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_tokenizer())
