"""Whitening of embedding vectors by shifted CholeskyQR.

The centred vectors are a tall matrix spread over the cluster. Each pass sums its Gram
matrix, takes the Cholesky factor R and solves the rows against it, which makes the
columns more nearly orthogonal; the first factor is shifted so that it exists for any
input (Fukaya et al., 2020). The product of all factors has the singular values and
right singular vectors of the whole matrix, without the loss of squaring it once.
Only sums of as many rows and columns as a vector has entries reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Directions whose deviation is this small beside the largest are rounding noise.
NOISE = 1e-9


@dataclass(frozen=True)
class Whitening:
    """``mean`` of the ``rows`` vectors, ``axes`` with one column per component, scaled
    to unit variance, and each component's share of the variance, ``explained``."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(matrix of vectors)``, itself a matrix, over all of ``vectors``."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"][:1], "row": [np.sum(rows["row"].tolist(), axis=0)]})

    schema = "i int, row array<double>"
    rows = vectors.mapInArrow(sums, schema).groupBy("i").applyInPandas(add, schema).collect()
    return np.array([r["row"] for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Up to ``components`` principal axes of the only column of ``vectors``, arrays of
    doubles without NULLs and of equal length. Directions without variance are left out.
    None if there are no vectors."""
    sizes = vectors.select(F.size(vectors.columns[0]).alias("d")).agg(F.count("*"), F.min("d"), F.max("d")).first()
    rows, width = sizes[0], sizes[2]
    if not rows or not width:
        return None
    if sizes[1] != width:
        raise ValueError(f"vectors have between {sizes[1]} and {width} entries")
    mean = _total(vectors, lambda x: x.sum(axis=0, keepdims=True))[0] / rows

    def gram(factor: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            solved = np.linalg.solve(factor.T, (x - mean).T)
            return solved @ solved.T

        return _total(vectors, part)

    factor = np.eye(width)
    unit = np.finfo(float).eps / 2
    for entries in (rows * width, width):
        found = gram(factor)
        shift = 11 * (entries + width * (width + 1)) * unit * np.trace(found)
        if not shift:
            return Whitening(rows, mean, np.empty((width, 0)), np.empty(0))
        factor = np.linalg.cholesky(found + shift * np.eye(width)).T @ factor
    # The last factor is a root that also exists where vectors span fewer dimensions.
    squares, turned = np.linalg.eigh(gram(factor))
    factor = np.sqrt(np.maximum(squares, 0))[:, None] * turned.T @ factor
    _, deviations, axes = np.linalg.svd(factor)
    kept = np.flatnonzero(deviations > NOISE * deviations[0])[:components]
    return Whitening(
        rows,
        mean,
        axes[kept].T * (np.sqrt(rows) / deviations[kept]),
        deviations[kept] ** 2 / np.sum(deviations**2),
    )


def whiten(table: DataFrame, components: int = 32, column: str = "vector") -> DataFrame:
    """``table`` with ``component, whitened, explained, identity_error`` in place of
    ``column``: one row for each of its rows and each of up to ``components`` components.

    Components are the principal axes of all vectors, numbered from 1 by falling variance.
    ``whitened`` has mean 0 and variance 1 in each and no correlation between them;
    ``identity_error`` is the largest entry by which its measured covariance misses that.
    Rows with a NULL vector, or one with NULL, NaN or infinite entries, are left out.
    Repeated rows count again; vectors of unequal length are refused. An empty table, or
    one whose vectors are all equal, gives no rows. Other columns are kept, but for those
    that have the name of a new one.
    """
    rows = table.where(finite(column)).withColumn(column, F.col(column).cast("array<double>"))
    vectors = rows.select(column)
    added = "component int, whitened double, explained double, identity_error double"
    kept = [c for c in table.columns if c not in (column, *added.replace(",", "").split()[::2])]
    model = fit_whitening(vectors, components)
    if model is None or not len(model.explained):
        empty = ", ".join(f"cast(null as {t.split()[1]}) as {t.split()[0]}" for t in added.split(", "))
        return rows.where("false").selectExpr(*[f"`{c}`" for c in kept], *empty.split(", "))
    mean, axes, n = model.mean, model.axes, model.rows

    def moments(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ axes
        return np.vstack([z.sum(axis=0), z.T @ z])

    first, *second = _total(vectors, moments) / n
    error = float(np.abs(second - np.outer(first, first) - np.eye(len(first))).max())

    @F.pandas_udf("array<double>")
    def project(values: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(values) - mean) @ axes)) if len(values) else values

    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select(*kept, F.posexplode(project(column)).alias("component", "whitened")).select(
        *kept,
        (F.col("component") + 1).alias("component"),
        "whitened",
        shares[F.col("component")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def finite(column: str):
    """Whether the array ``column`` is there and all its entries are numbers."""
    return F.col(column).isNotNull() & F.forall(
        column, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their 32 strongest components, in steps of 1/64, with each
    vector's squared distance from the centre in exact whole numbers."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = table.select("vec_id", steps.alias("x"))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    sums = rows.agg(F.lit(0), *[F.sum(F.col("x")[i]) for i in range(width)]).first()[1:]
    centre = F.array(*[F.lit(s).cast("long") for s in sums]).cast("array<long>")
    gaps = F.zip_with("x", centre, lambda x, s: (n * x - s) * (n * x - s))
    rows = rows.select("vec_id", F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), "x")
    return whiten(rows, 32, "x").select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    )
