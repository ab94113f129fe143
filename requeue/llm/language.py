"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of one fixed vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward
pass; a text is scored by the product over its words. The piece probabilities
come from a few expectation-maximisation rounds over the same lattices.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm import text

#: Labelled documents per language that the fit reads, about; the only bounded part.
FIT_DOCUMENTS = 1500
ROUNDS = 3
#: Longest piece in characters; longer words are scored in stretches of WORD_CHARS.
PIECE_CHARS, WORD_CHARS = 6, 24
#: Words whose scores a task keeps before it starts afresh.
CACHED_WORDS = 300_000
_FLOOR = 1e-9
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(body: str | None) -> list[str]:
    """Lower-cased runs of letters, cut into stretches of WORD_CHARS at most."""
    words = _LETTERS.findall((body or "").lower())
    if max(map(len, words), default=0) <= WORD_CHARS:
        return words
    return [w[i : i + WORD_CHARS] for w in words for i in range(0, len(w), WORD_CHARS)]


def vocabulary(model_file: str) -> list[str]:
    """Lower-cased letter pieces of a public SentencePiece vocabulary, word starts
    marked by a space; at most PIECE_CHARS long."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower().replace("▁", " ") for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= PIECE_CHARS and p.replace(" ", "", 1).isalpha() or p == " ")


@dataclass
class Pieces:
    """Piece lookup by hashed characters; unknown characters share one entry."""

    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, pieces: list[str]) -> Pieces:
        rolled = np.array([_roll(_codes([p], len(p)), len(p))[0, 0] for p in pieces], np.uint64)
        order = np.argsort(rolled)
        return cls(rolled[order], order)

    def lattice(self, words: list[str]) -> list[np.ndarray]:
        """For each length k from 1, an array (word, start) of piece numbers; -1 where
        no piece fits. A single character without a piece gets the last number."""
        size = max(map(len, words)) + 1
        codes = _codes([f" {w}" for w in words], size)
        length = np.array([len(w) + 1 for w in words])
        out = []
        for k in range(1, min(PIECE_CHARS, size) + 1):
            rolled = _roll(codes, k)
            at = np.minimum(np.searchsorted(self.keys, rolled), len(self.keys) - 1)
            inside = np.arange(rolled.shape[1]) + k <= length[:, None]
            missing = len(self.keys) if k == 1 else -1
            out.append(np.where(inside, np.where(self.keys[at] == rolled, self.places[at], missing), -1))
        return out


def _codes(words: list[str], size: int) -> np.ndarray:
    """Code points, one row per word, padded with zeros."""
    joined = "".join(w.ljust(size, "\0") for w in words)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size).astype(np.uint64)


def _roll(codes: np.ndarray, k: int) -> np.ndarray:
    out = codes[:, : codes.shape[1] - k + 1] + np.uint64(k)
    for i in range(1, k):
        out = out * np.uint64(0xD1342543DE82EF95) + codes[:, i : codes.shape[1] - k + 1 + i]
    return text.mix(out)


def _forward(lattice: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of each word's prefixes: (position, word, language)."""
    words, size = lattice[0].shape
    alpha = np.zeros((size + 1, words, chances.shape[1]))
    alpha[0] = 1
    for end in range(1, size + 1):
        for k in range(1, min(len(lattice), end) + 1):
            alpha[end] += alpha[end - k] * chances[lattice[k - 1][:, end - k]]
    return alpha


def _padded(chances: np.ndarray) -> np.ndarray:
    """Adds the unknown character (second to last) and the piece that never fits (last, found by -1)."""
    shape = (1, chances.shape[1])
    return np.concatenate([chances, np.full(shape, _FLOOR), np.zeros(shape)])


def word_scores(pieces: Pieces, chances: np.ndarray, words: list[str]) -> np.ndarray:
    """Log-probability of each word under each language: (word, language)."""
    alpha = _forward(pieces.lattice(words), _padded(chances))
    ends = np.array([len(w) + 1 for w in words])
    return np.log(np.maximum(alpha[ends, np.arange(len(words))], 1e-300))


def expected_counts(pieces: Pieces, chances: np.ndarray, words: list[str], weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``; weights are (word, language)."""
    lattice, full = pieces.lattice(words), _padded(chances)
    alpha = _forward(lattice, full)
    size, rows = lattice[0].shape[1], np.arange(len(words))
    ends = np.array([len(w) + 1 for w in words])
    beta = np.zeros_like(alpha)
    beta[ends, rows] = 1
    for start in range(size - 1, -1, -1):
        for k in range(1, min(len(lattice), size - start) + 1):
            beta[start] += full[lattice[k - 1][:, start]] * beta[start + k]
    scale = weights / np.maximum(alpha[ends, rows], 1e-300)
    counts = np.zeros_like(full)
    for k, places in enumerate(lattice, 1):
        for start in range(places.shape[1]):
            fits = places[:, start] >= 0
            at = places[fits, start]
            share = (alpha[start] * full[places[:, start]] * beta[start + k] * scale)[fits]
            for lang in range(full.shape[1]):
                counts[:, lang] += np.bincount(at, share[:, lang], len(full))
    return counts[:-2]


def fit(labelled: DataFrame, model_file: str, lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """``(languages, piece probabilities)`` from rows of text and language.

    About FIT_DOCUMENTS rows of each language are read, drawn at random from
    a fixed seed; word counts and each round's expected piece counts are made by Spark
    tasks, and only (piece, language) sums, bounded by the vocabulary, reach the
    driver.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col("text").isNotNull())
    rows = rows.select(F.col(lang_column).alias("lang"), "text")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    pieces_list = vocabulary(model_file)
    if not languages:
        return [], np.zeros((len(pieces_list), 0))
    take = F.lit(0.0)
    for lang, total in totals.items():
        take = F.when(F.col("lang") == lang, F.lit(FIT_DOCUMENTS / total)).otherwise(take)
    picked = rows.where(F.rand(11) < take)
    place = {lang: i for i, lang in enumerate(languages)}

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["text"].map(letter_words).explode()
            counted = pd.DataFrame({"lang": batch["lang"].reindex(words.index), "word": words}).dropna()
            yield counted.groupby(["lang", "word"], as_index=False).size().rename(columns={"size": "n"})

    words = (
        picked.mapInPandas(count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    chances = np.full((len(pieces_list), len(languages)), 1 / len(pieces_list))
    for _ in range(ROUNDS):
        given = chances

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces, total = Pieces.of(pieces_list), np.zeros_like(given)
            for batch in batches:
                weights = np.zeros((len(batch), len(languages)))
                weights[np.arange(len(batch)), batch["lang"].map(place)] = batch["n"]
                total += expected_counts(pieces, given, list(batch["word"]), weights)
            piece, lang = np.nonzero(total > 1e-9)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

        sums = words.mapInPandas(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        found = sums.toPandas()
        counts = np.full_like(chances, 0.01)
        counts[found["piece"], found["lang"]] += found["n"]
        chances = counts / counts.sum(axis=0)
    return languages, chances


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], model_file: str, id_column: str = "doc_id") -> DataFrame:
    """``(id, lang_pred, score)`` for every row of ``docs``.

    ``score`` is the language's posterior probability under equal priors. A text
    that is NULL or has no letter gives ``und`` with score 0, as does a model
    without languages. Ties go to the first language by name.
    """
    languages, chances = model
    pieces_list = vocabulary(model_file)
    pieces = Pieces.of(pieces_list)
    source = docs.select(F.col(id_column).alias("id"), "text")

    def scores_of(words: list[str]) -> np.ndarray:
        """Word scores, worked out for words of similar length together."""
        out, lengths = np.empty((len(words), len(languages))), np.array([len(w) for w in words], np.int64)
        for low, high in ((0, 5), (5, 8), (8, 11), (11, 15), (15, WORD_CHARS)):
            alike = np.flatnonzero((lengths > low) & (lengths <= high))
            for at in range(0, len(alike), 8192):
                part = alike[at : at + 8192]
                out[part] = word_scores(pieces, chances, [words[i] for i in part])
        return out

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, scores = {}, np.empty((0, len(languages)))
        for batch in batches:
            out = []
            for at in range(0, len(batch), 256):
                if len(known) > CACHED_WORDS:
                    known, scores = {}, scores[:0]
                texts = [letter_words(t) for t in batch["text"].iloc[at : at + 256]]
                places = [np.array([known.setdefault(w, len(known)) for w in t], np.int64) for t in texts]
                scores = np.concatenate([scores, scores_of(list(islice(known, len(scores), None)))])
                for place in places:
                    if not len(place) or not languages:
                        out.append(("und", 0.0))
                        continue
                    total = scores[place].sum(axis=0)
                    best = int(total.argmax())
                    out.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"]).assign(id=batch["id"].to_numpy())[
                ["id", "lang_pred", "score"]
            ]

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(classify, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; rows whose ``crc32(doc_id) mod 3``
    is 1 are held out from the fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = fit(docs.where(~held_out), model_file)
    return predict(docs, model, model_file).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
