"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingle set yields two signature values, its
minimum and its maximum, so a signature of a given length costs half the hash
evaluations of MinHash and estimates Jaccard similarity without bias and with
lower variance (Ji et al., 2013). Bands of values propose candidates; full sets
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm import text
from requeue.llm.similar import components_of_similar, rows_of

#: 40 permutations give 80 values in 20 bands of 4. A pair at similarity 0.85
#: shares no band with probability 4e-7, a pair at 0.8 with 3e-5.
PERMUTATIONS, BAND_ROWS = 40, 4
_BLOCK = 4096


def min_max(tokens: np.ndarray, permutations: int = PERMUTATIONS) -> tuple[np.ndarray, np.ndarray]:
    """The minimum and the maximum of ``tokens`` under each permutation."""
    factors = text.seeds(permutations, 2)
    low = np.full(permutations, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(permutations, np.uint64)
    for at in range(0, len(tokens), _BLOCK):
        values = factors[:, None] * tokens[None, at : at + _BLOCK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return low, high


def band_keys(low: np.ndarray, high: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One key per band; minima and maxima never share a band."""
    values = np.concatenate([low, high]).reshape(-1, rows)
    keys = np.arange(1, len(values) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = text.mix(keys ^ values[:, k])
    return keys


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for body in rows["text"]:
                tokens = np.unique(text.shingles(text.word_hashes(body), shingle_words))
                bands = band_keys(*min_max(tokens)) if len(tokens) else tokens
                digest = [tokens.sum(dtype=np.uint64), text.mix(tokens ^ np.uint64(7)).sum(dtype=np.uint64)]
                out.append((len(tokens), *text.signed(np.array(digest, np.uint64)), text.signed(bands)))
            made = pd.DataFrame(out, columns=["n_shingles", "d1", "d2", "bands"])
            yield made.assign(id=rows["id"].to_numpy())[["id", "n_shingles", "d1", "d2", "bands"]]

    return sign


def _token_sets(shingle_words: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            tokens = [text.signed(np.unique(text.shingles(text.word_hashes(t), shingle_words))) for t in rows["text"]]
            yield pd.DataFrame({"id": rows["id"], "tokens": tokens})

    return sets


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets of word shingles (A-Z lower-cased)
    have a Jaccard similarity of ``percent`` hundredths or more. ``component_id``
    is the smallest id reachable over links; ``kept`` marks its holder. A NULL
    or wordless text has an empty set and is linked with nothing. A row with a
    NULL id gets a NULL component and is kept. Rows that share an id share a
    component. The id must be a long; other columns play no part.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = source.mapInPandas(
        _signatures(shingle_words), "id long, n_shingles long, d1 long, d2 long, bands array<long>"
    ).checkpoint()

    def sets_of(ids: DataFrame) -> DataFrame:
        rows = rows_of(source, ids, "id")
        return rows.mapInPandas(_token_sets(shingle_words), "id long, tokens array<long>")

    found = components_of_similar(signed, sets_of, percent).groupBy("id").agg(F.min("component").alias("component_id"))
    return signed.join(found, "id", "left").select(
        "id",
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies (three-word shingles,
    similarity 0.85 or more) and whether it is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = near_duplicates(docs, shingle_words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies (five-word
    shingles, similarity 0.8 or more): that of the lowest ``doc_id``, which must be
    unique. Documents without words or without an id all stay."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
