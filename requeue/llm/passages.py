"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage of the whole text is encoded, gated
attention (Ilse et al., 2018) weighs the passages, and the weighted sum of their
encodings gives the document's score. Only documents carry labels; which passages
matter is learnt from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm import text

PASSAGE_WORDS = 64
#: Labelled documents the fit reads, about, and passages it takes of each at most
#: (spread over the whole text). Scoring always uses every passage.
FIT_DOCUMENTS, FIT_PASSAGES = 6000, 24
HIDDEN, STEPS, BATCH, RATE = 16, 1200, 128, 0.01

#: Byte classes: white space, newline, lower case, upper case, digit, sentence
#: marks, other ASCII signs, non-ASCII.
_CLASS = np.full(256, 7, np.int64)
_CLASS[:128] = 6
_CLASS[[9, 11, 12, 13, 32]], _CLASS[10] = 0, 1
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 2, 3, 4
_CLASS[list(b".,;:?'\"()-")] = 5
FEATURES = 64 + 4


def encode(body: str | None) -> np.ndarray:
    """One row of features per passage of PASSAGE_WORDS words: shares of byte-class
    pairs, word length, distinct words, words seen earlier in the text and fill. A text
    without words is one empty passage."""
    words = text.word_hashes(body)
    if not len(words):
        return np.zeros((1, FEATURES), np.float32)
    data = np.frombuffer(body.encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = text.word_bounds(data)
    count = -(-len(words) // PASSAGE_WORDS)
    cuts = starts[::PASSAGE_WORDS].copy()
    cuts[0] = 0
    kinds = _CLASS[data]
    passage = np.repeat(np.arange(count), np.diff(np.append(cuts, len(data))))
    pairs = np.bincount(passage[:-1] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=count * 64).reshape(count, 64)
    of_word = np.arange(len(words)) // PASSAGE_WORDS
    size = np.bincount(of_word)
    _, first, group = np.unique(words, return_index=True, return_inverse=True)
    seen = np.bincount(of_word, first[group] < np.arange(len(words)))
    both = np.unique(of_word * len(first) + group)
    distinct = np.bincount(both // len(first), minlength=count)
    length = np.bincount(of_word, np.minimum(ends - starts, 40))
    rest = np.stack([length / size / 10, distinct / size, seen / size, size / PASSAGE_WORDS], axis=1)
    return np.hstack([np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1)), rest]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``w``, attention ``v`` gated by ``u`` with weights ``a``, and output ``c``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _pass(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Forward pass over passages; ``starts`` holds each document's first one."""
        p = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["w"] + p["wb"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = (t * g) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        alpha = e / np.add.reduceat(e, starts)[doc]
        z = np.add.reduceat(alpha[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "doc": doc, "alpha": alpha, "z": z, "y": _sigmoid(z @ p["c"] + p["cb"])}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each bag of passage features."""
        sizes = np.array([len(b) for b in bags])
        return self._pass(np.concatenate(bags), np.cumsum(sizes) - sizes)["y"]

    def gradient(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy."""
        p, f = self.weights, self._pass(x, starts)
        out = (f["y"] - labels) / len(labels)
        to_z = out[:, None] * p["c"]
        to_alpha = (to_z[f["doc"]] * f["h"]).sum(axis=1)
        to_e = f["alpha"] * (to_alpha - np.add.reduceat(f["alpha"] * to_alpha, starts)[f["doc"]])
        to_t = to_e[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        to_g = to_e[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        to_h = f["alpha"][:, None] * to_z[f["doc"]] + to_t @ p["v"].T + to_g @ p["u"].T
        to_w = to_h * (1 - f["h"] ** 2)
        return {
            "w": f["x"].T @ to_w, "wb": to_w.sum(axis=0), "v": f["h"].T @ to_t, "u": f["h"].T @ to_g,
            "a": (f["t"] * f["g"]).T @ to_e, "c": f["z"].T @ out, "cb": out.sum(),
        }


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> AttentionModel:
    """Fit by Adam on random batches of documents, from a fixed seed."""
    rng, every = np.random.default_rng(11), np.concatenate(bags)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = AttentionModel(
        every.mean(axis=0),
        every.std(axis=0) + 0.05,
        {
            "w": draw(FEATURES, HIDDEN), "wb": np.zeros(HIDDEN), "v": draw(HIDDEN, HIDDEN), "u": draw(HIDDEN, HIDDEN),
            "a": draw(HIDDEN), "c": draw(HIDDEN), "cb": np.zeros(()),
        },
    )
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(bags), min(BATCH, len(bags)))
        sizes = np.array([len(bags[i]) for i in batch])
        slope = model.gradient(np.concatenate([bags[i] for i in batch]), np.cumsum(sizes) - sizes, labels[batch])
        for k, g in slope.items():
            g = g + 1e-4 * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            model.weights[k] = model.weights[k] - RATE * (1 - step / (steps + 1)) * change
    return model


def fit(labelled: DataFrame, label_column: str = "quality") -> AttentionModel | None:
    """Fit on about FIT_DOCUMENTS rows with a text and a label of 0 or 1, drawn at
    random from a fixed seed. None without labelled rows."""
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col(label_column).cast("double").alias("label")
    )
    share = min(1.0, FIT_DOCUMENTS / max(rows.count(), 1))
    picked = rows.sample(share, seed=11)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [encode(t) for t in batch["text"]]
            made = [b[np.linspace(0, len(b) - 1, min(len(b), FIT_PASSAGES)).astype(int)] for b in made]
            yield pd.DataFrame({"label": batch["label"], "bag": [b.astype(np.float32).tobytes() for b in made]})

    found = picked.mapInPandas(bags, "label double, bag binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["label", "bag"], ignore_index=True)
    return train([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found["bag"]], found["label"].to_numpy())


def score_documents(docs: DataFrame, model: AttentionModel | None, id_column: str = "doc_id") -> DataFrame:
    """``(id, score)`` for every row of ``docs``, from all passages of its text. NULL
    counts as empty. Without a model every score is 0.5."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                scores = model.score([encode(t) for t in part["text"]]) if model else 0.5
                yield pd.DataFrame({"id": part["id"], "score": scores})

    source = docs.select(F.col(id_column).alias("id"), "text")
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(score, f"id {id_type}, score double").withColumnRenamed("id", id_column)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; rows whose ``crc32(doc_id) mod 5`` is 0
    are held out from the fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").where("quality in (0, 1)")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    # Labels are drawn first: about FIT_DOCUMENTS of them are broadcast, and no text is shuffled.
    known = labels.where(~held_out)
    drawn = known.sample(min(1.0, FIT_DOCUMENTS / max(known.count(), 1)), seed=7)
    model = fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
