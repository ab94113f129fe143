"""Quality rules judged per document and per host.

Every text is measured once and held against fixed rules. Failures are added up
per host; each host's failure rate is shrunk towards the corpus mean with a beta
prior fitted to all hosts, so a host with few pages isn't condemned by chance.
Hosts whose shrunk rate stays high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm import text

#: A host is rejected when more than this share of its documents is expected to fail.
HOST_LIMIT = 0.5
#: Pseudo-documents of the prior at least and at most, for hosts that hardly or hugely differ.
PRIOR_WEIGHT = (2.0, 1e6)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LETTER = _UPPER | np.isin(np.arange(256), list(range(97, 123)))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters"]


def measure(body: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` for one whole text; NULL counts as empty."""
    raw = (body or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    words = text.word_hashes(body, fold_case=False)
    starts, ends = text.word_bounds(data)
    gaps = np.isin(data, (9, 10, 11, 12, 13, 32)).sum()
    points = len(data) - gaps - ((data & 0xC0) == 0x80).sum()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    covered = np.zeros(len(words), bool)
    if len(words) >= 3:
        _, group, times = np.unique(text.shingles(words, 3), return_inverse=True, return_counts=True)
        again = times[group] > 1
        for k in range(3):
            covered[k : len(words) - 2 + k] |= again
    return (
        len(starts),
        int(points),
        int(_SYMBOL[data].sum()),
        len(lines) - len(set(lines)),
        int(covered.sum()),
        len(lines),
        int(_UPPER[data].sum()),
        int(_LETTER[data].sum()),
    )


def _measure_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        counts = pd.DataFrame([measure(t) for t in rows["text"]], columns=_COUNTS)
        yield pd.concat([rows.drop(columns="text").reset_index(drop=True), counts], axis=1)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``(host, host_docs, host_rate, host_rejected)``, one row per non-NULL host.

    The prior's mean is the mean rate of the hosts, its weight follows from how
    much their rates differ beyond sampling noise (method of moments).
    """
    hosts = (
        measured.where("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("host_docs"), F.count_if("failed").alias("fails"))
        .checkpoint()
    )
    rate = F.col("fails") / F.col("host_docs")
    prior = hosts.agg(
        F.avg(rate).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("host_docs")).alias("noise"),
    )
    even = F.col("mean") * (1 - F.col("mean"))
    excess = F.greatest(F.col("spread") - even * F.col("noise"), F.lit(1e-12))
    weight = F.least(F.greatest(even / excess - 1, F.lit(PRIOR_WEIGHT[0])), F.lit(PRIOR_WEIGHT[1]))
    shrunk = (F.col("fails") + F.col("mean") * F.col("weight")) / (F.col("host_docs") + F.col("weight"))
    return (
        hosts.crossJoin(F.broadcast(prior.select("mean", weight.alias("weight"))))  # the prior is one row
        .select("host", "host_docs", shrunk.alias("host_rate"))
        .withColumn("host_rejected", F.col("host_rate") > HOST_LIMIT)
        .checkpoint()
    )


def judge_documents(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``failed``, the
    host's shrunk rate and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``failed`` adds: a symbol for every tenth word or more,
    more than two repeated lines that are over 30 % of all, or over 30 % capitals. ``kept`` is false for a
    failed document and for every document of a rejected host. A NULL text
    counts as empty and fails; a NULL host is never rejected.
    """
    source = docs.select(
        F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col("text").alias("text")
    )
    fields = ", ".join(f"{c} long" for c in _COUNTS)
    id_type = source.schema["id"].dataType.simpleString()
    measured = (
        source.mapInPandas(_measure_rows, f"id {id_type}, host string, {fields}")
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn(
            "failed",
            F.expr(
                "base_failed or 10 * n_symbols >= n_words or n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"
                " or 10 * n_upper > 3 * n_letters"
            ),
        )
        .checkpoint()
    )
    hosts = host_verdicts(measured)
    return (
        measured.join(hosts, "host", "left")
        .withColumn("kept", ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False)))
        .select(
            F.col("id").alias(id_column),
            *_COUNTS[:5],
            "base_failed",
            "kept",
            "failed",
            "host_rate",
            F.coalesce("host_rejected", F.lit(False)).alias("host_rejected"),
        )
    )


def document_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with its source as the host."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, by their unique ``doc_id``;
    rows without one stay."""
    rejected = judge_documents(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
