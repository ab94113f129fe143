"""Phrases whose words keep company, counted with one FM-index per shard of text.

Each shard of the corpus becomes a bidirectional FM-index over word ids: the
Burrows-Wheeler transforms of its text and of the reversed text. A phrase is a pair of
intervals, one in each, and grows by a word at either end without another look at the
text. Phrases grow one word per round in all shards at once. Their counts are summed
over shards after each round, and only phrases frequent in the whole corpus grow on, so
counts are exact however the corpus is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requeue.sources.storage import new_work_dir, remove_written

#: Text that one index covers; a longer document gets an index of its own.
SHARD_BYTES = 16 << 20

_BREAK, _SPACE = 0xFF, 0x20
#: Lower-cases A-Z, makes tabs blanks and marks the ends of pieces with a byte that UTF-8 never uses.
_FOLD = bytes(
    _BREAK if chr(b) in ".,;:!?\n\v\f\r" else _SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)

_SHARDS = "shard long, text binary, place int, lang string, word binary, n long"
_PHRASES = "shard long, left long, right long, n long, ahead int, back int"
_INDEXES = f"{_PHRASES}, bwt binary, mirror binary"


def _batch(shard: int, schema: str, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of one shard; the columns that aren't given are NULL."""
    n = len(next(iter(columns.values())))
    names = [column.split()[0] for column in schema.split(", ")]
    columns["shard"] = pa.array(np.full(n, shard, np.int64))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    kinds = [types[column.split()[1]] for column in schema.split(", ")]
    arrays = [columns[c].cast(t) if c in columns else pa.nulls(n, t) for c, t in zip(names, kinds)]
    return pa.RecordBatch.from_arrays(arrays, names)


def _bytes(values: np.ndarray) -> pa.Array:
    return pa.array([values.astype(np.int32).tobytes()], pa.binary())


def _encode(bodies: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Word ids from 1 in text order, 0 between pieces and at both ends, and the words."""
    data = np.frombuffer(b"".join(bytes([_BREAK]) + body for body in bodies), np.uint8)
    ends_piece = data == _BREAK
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~ends_piece & (data != _SPACE)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    piece = np.cumsum(ends_piece)[starts] if len(starts) else starts
    places = np.arange(1, len(starts) + 1) + np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
    text = np.zeros(places[-1] + 2 if len(places) else 1, np.int32)
    text[places] = words.indices.to_numpy(zero_copy_only=False) + 1
    return text, words.dictionary


def _shard(name: int, held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
    """A row for each of the shard's words, then its text as word ids in one row."""
    texts, known = [], 0
    for lang, bodies in held.items():
        text, words = _encode(bodies)
        texts.append(np.where(text > 0, text + known, 0))
        yield _batch(
            name,
            _SHARDS,
            place=pa.array(np.arange(known, known + len(words))),
            lang=pa.array([lang] * len(words), pa.string()),
            word=words,
            n=pa.array(np.bincount(text, minlength=len(words) + 1)[1:]),
        )
        known += len(words)
    yield _batch(name, _SHARDS, text=_bytes(np.concatenate(texts)))


def _read_shards(shard_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, size, held = TaskContext.get().partitionId() << 32, 0, {}
        for batch in batches:
            for lang, body in zip(batch.column("lang").to_pylist(), batch.column("text")):
                body = body.as_py().translate(_FOLD)
                held.setdefault(lang, []).append(body)
                size += len(body)
                if size >= shard_bytes:
                    yield from _shard(name, held)
                    name, size, held = name + 1, 0, {}
        if held:
            yield from _shard(name, held)

    return read


def transform(text: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform of ``text`` with suffixes sorted by their first
    ``depth`` words, which is all that phrases of one word more need. ``text`` begins and
    ends with 0."""
    rank, width = text.astype(np.int64), 1
    top = int(text.max()) + 1
    while width < depth:
        if top * top >= 1 << 63:
            rank = np.unique(rank, return_inverse=True)[1]
            top = int(rank.max()) + 1
        step = min(width, depth - width)
        longer = rank * top
        longer[:-step] += rank[step:]
        rank, top, width = longer, top * top, width + step
    return text[np.argsort(rank) - 1]


def grow(bwt: np.ndarray, near: np.ndarray, far: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every phrase one word longer than the given ones, at the end that ``bwt`` reads.

    ``near`` and ``far`` are the first rows of each phrase in the index of ``bwt`` and in
    its mirror image, ``sizes`` its occurrences; phrases must be in order of ``near``.
    Returns, for each longer phrase, the number of the phrase that it grew from, the
    number of the one at its other end, its own rows and its occurrences. A longer phrase
    whose other end isn't among the given ones is left out.
    """
    words = int(bwt.max()) + 1
    step = np.empty(len(bwt), np.int32)
    # Two bytes are sorted by radix.
    step[np.argsort(bwt.astype(np.uint16) if words <= 1 << 16 else bwt, kind="stable")] = np.arange(len(bwt))
    before = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(near), dtype=np.int32), sizes)
    rows = np.arange(len(owner), dtype=np.int32) + (near - before).astype(np.int32)[owner]
    key = owner.astype(np.int64) * words + bwt[rows]
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    count = np.diff(first, append=len(order))
    near_new = np.minimum.reduceat(step[rows[order]], first) if len(first) else first
    from_, word = np.divmod(key[first], words)
    far_new = far[from_] + first - before[from_]
    other = np.searchsorted(near, near_new, "right") - 1
    kept = (word > 0) & (other >= 0)
    kept &= near_new < near[other] + sizes[other]
    return from_[kept], other[kept], near_new[kept], far_new[kept], count[kept]


def _longer(shard: int, schema: str, bwt: np.ndarray, ids, ahead, back, sizes, leftwards: bool) -> pa.RecordBatch:
    near, far = (ahead, back) if leftwards else (back, ahead)
    order = np.argsort(near)
    ids, near, far, sizes = ids[order], near[order], far[order], sizes[order]
    from_, other, near, far, count = grow(bwt, near, far, sizes)
    left, right = (other, from_) if leftwards else (from_, other)
    ahead, back = (near, far) if leftwards else (far, near)
    columns = {"left": ids[left], "right": ids[right], "n": count, "ahead": ahead, "back": back}
    return _batch(shard, schema, **{name: pa.array(values) for name, values in columns.items()})


def _fields(batch: pa.RecordBatch, row: int, column: str, *names: str) -> list[np.ndarray]:
    values = batch.column(column)[row].values
    return [values.field(name).to_numpy(zero_copy_only=False) for name in names]


def _index_shards(depth: int):
    """Index each shard's frequent words and find its phrases of two words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = np.frombuffer(batch.column("text")[row].as_py(), np.int32)
                places, ids = _fields(batch, row, "known", "place", "id")
                symbol = np.zeros(max(text.max(), places.max() + 1) + 1, np.int32)
                symbol[places + 1] = np.arange(1, len(places) + 1)
                text = symbol[text]
                text = text[(text > 0) | (np.concatenate([[1], text[:-1]]) > 0)]
                text = np.concatenate([[0], text, [0]]).astype(np.int32)
                bwt, mirror = transform(text, depth), transform(text[::-1], depth)
                sizes = np.bincount(text, minlength=len(places) + 1)
                first = (np.cumsum(sizes) - sizes)[1:]
                shard = batch.column("shard")[row].as_py()
                yield _batch(shard, _INDEXES, bwt=_bytes(bwt), mirror=_bytes(mirror))
                yield _longer(shard, _INDEXES, bwt, ids, first, first, sizes[1:], leftwards=True)

    return build


def _grow_phrases(leftwards: bool):
    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bwt = np.frombuffer(batch.column("bwt")[row].as_py(), np.int32)
                ids, ahead, back, sizes = _fields(batch, row, "known", "id", "ahead", "back", "n")
                ahead, back = ahead.astype(np.int64), back.astype(np.int64)
                yield _longer(batch.column("shard")[row].as_py(), _PHRASES, bwt, ids, ahead, back, sizes, leftwards)

    return lengthen


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> tuple[list[DataFrame], DataFrame]:
    """Stored tables of the phrases of 1, 2, ... ``max_words`` words that occur
    ``min_count`` times or more in their language, and ``(lang, total)`` word counts.

    Each table has ``id, lang, phrase, last`` (its last word), ``n``, the ids ``left`` and
    ``right`` of the phrases without the last and the first word, and ``heads`` and
    ``tails``: the counts of the phrase's first and last 1, 2, ... words.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "collocations")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Sizes of stored tables are known, so small ones are broadcast and large ones aren't.
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def frequent(rows: DataFrame, name: str, *key: str) -> DataFrame:
        # A key has a row for each shard at most. The window keeps them, so that only frequent ones move again.
        total = F.sum("n").over(Window.partitionBy(*key))
        return stored(rows.withColumn("total", total).where(F.col("total") >= min_count), name)

    bodies = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    shards = stored(bodies.mapInArrow(_read_shards(SHARD_BYTES), _SHARDS), "shards")
    words = shards.where("text is null").drop("text")
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    words = frequent(words, "words", "lang", "word")
    counts = words.groupBy("lang", "word").agg(F.first("total").alias("n"))
    word = F.col("word").cast("string")
    nobody = F.lit(None).cast("long")
    levels = [
        stored(
            counts.select(
                F.monotonically_increasing_id().alias("id"),
                "lang",
                word.alias("phrase"),
                word.alias("last"),
                "n",
                nobody.alias("left"),
                nobody.alias("right"),
                F.array("n").alias("heads"),
                F.array("n").alias("tails"),
            ),
            "words-1",
        )
    ]
    known = words.join(levels[0].select("id", "lang", F.col("last").cast("binary").alias("word")), ["lang", "word"])
    known = known.groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    texts = shards.where("text is not null").select("shard", "text")
    indexes = stored(texts.join(known, "shard").mapInArrow(_index_shards(max(max_words - 1, 1)), _INDEXES), "indexes")
    remove_written(spark, f"{folder}/shards")
    found = indexes.where("bwt is null").drop("bwt", "mirror")
    for size in range(2, max_words + 1):
        found = frequent(found, f"frequent-{size}", "left", "right")
        counts = found.groupBy("left", "right").agg(F.first("total").alias("n"))
        counts = stored(counts.withColumn("id", F.monotonically_increasing_id()), f"counts-{size}")
        levels.append(stored(_described(counts, levels[-1]), f"words-{size}"))
        if size < max_words:
            known = found.join(counts.select("id", "left", "right"), ["left", "right"])
            known = known.groupBy("shard").agg(F.collect_list(F.struct("id", "n", "ahead", "back")).alias("known"))
            leftwards = size % 2 == 0
            bwt = indexes.where("bwt is not null").select("shard", F.col("bwt" if leftwards else "mirror").alias("bwt"))
            found = stored(bwt.join(known, "shard").mapInArrow(_grow_phrases(leftwards), _PHRASES), f"found-{size + 1}")
    return levels, totals


def _described(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases put together from the two shorter ones that overlap in them."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), "heads")
    right = shorter.select(F.col("id").alias("right"), "last", "tails")
    return (
        counts.join(left, "left")
        .join(right, "right")
        .select(
            "id",
            "lang",
            F.concat_ws(" ", "start", "last").alias("phrase"),
            "last",
            "n",
            "left",
            "right",
            F.concat("heads", F.array("n")).alias("heads"),
            F.concat("tails", F.array("n")).alias("tails"),
        )
    )


def _weakest_cut(words: int) -> Column:
    """The lowest score among the phrase's cuts in two, with the counts of both parts."""
    cuts = []
    for k in range(1, words):
        first, rest = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        # Decimals of 38 digits hold these products, which longs may not.
        score = F.expr(
            f"(1000BD * cast(n as decimal(17, 0)) * cast(total as decimal(17, 0)))"
            f" div (cast(heads[{k - 1}] as decimal(19, 0)) * cast(tails[{words - k - 1}] as decimal(19, 0)))"
        )
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), first.alias("l"), rest.alias("r")))
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to
    ``max_words`` words by how much oftener their parts meet than chance has it.

    ``a`` counts the phrase's occurrences, ``min_count`` or more. It is scored at its
    weakest cut in two, whose parts occur ``l`` and ``r`` times among ``n`` words, as
    ``1000 * a * n / (l * r)``, rounded down. A phrase that only ever occurs inside a longer
    one of ``max_words`` words or fewer is left out. Ties rank by count, then by phrase.

    Words are runs without blanks and tabs, A-Z lower-cased; phrases don't cross
    ``. , ; : ! ?`` or line ends. A NULL language counts as ``und``, a NULL text as empty.
    Repeated rows count again. Empty input gives no rows. Other columns play no part.
    """
    levels, totals = frequent_phrases(docs, min_count, max_words)
    scored = None
    for size, level in enumerate(levels[1:], start=2):
        if size < max_words:
            longer = levels[size].select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("most"))
            longer = longer.groupBy("id").agg(F.max("most").alias("most"))
            level = level.join(longer, "id", "left").where("most is null or most < n")
        # One row per language.
        level = level.join(F.broadcast(totals), "lang").withColumn("cut", _weakest_cut(size))
        rows = level.select(
            "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
        )
        scored = rows if scored is None else scored.unionByName(rows)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of up to five words in each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
