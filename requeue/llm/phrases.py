"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index holds (term, document, position) postings. A test phrase needs the lists
of its rarest terms only: shifted by the terms' offsets in the phrase they must
meet at one start, and the few places where they do are compared word for word.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Words are digits, ASCII letters and everything beyond ASCII.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows of a test-side table that may be broadcast; they are counted first.
BROADCAST_ROWS = 500_000
#: Positions within which most rare terms of an item count as a proximity match.
REACH = 60


def _words(body: Column) -> Column:
    """Words in order; text that starts or ends with a gap has an empty one there."""
    return F.split(body, _GAP)


def _lower_ascii(body: Column) -> Column:
    return F.translate(body, ascii_uppercase, ascii_lowercase)


def _count_words(body: Column) -> Column:
    return F.coalesce(F.regexp_count(body, F.lit(_GAP.replace("[", "[^", 1))), F.lit(0)).cast("long")


def _small(table: DataFrame) -> DataFrame:
    """The stored table, marked for broadcast if its counted rows allow it."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def test_items(items: DataFrame, id_column: str = "item_id") -> DataFrame:
    """``(item_id, words)`` of the items that have words; repeated rows count once."""
    words = F.filter(_words(_lower_ascii(F.col("text"))), lambda w: w != "")
    return items.select(F.col(id_column).alias("item_id"), words.alias("words")).where("size(words) > 0").distinct()


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, id, pos)``: every place of the given terms in whole texts, in any
    letter case. ``docs`` has ``id`` and ``text``."""
    words = docs.select("id", F.posexplode(_words(F.col("text"))).alias("pos", "word"))
    # Some letters' lower case depends on their neighbours, so it is taken word by word, as for the terms.
    return words.select("id", "pos", F.lower("word").alias("term")).join(terms, "term", "left_semi")


def rarest_terms(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """``(item_id, words, at, term)``: for each run of ``window`` item words, its two
    rarest terms in the corpus. Runs with a term that the corpus lacks have none."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    runs = items.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("run"))
    placed = runs.select(
        "item_id", "words", "run", F.posexplode(F.slice("words", F.col("run") + 1, window)).alias("at", "term")
    ).withColumn("term", F.lower("term"))
    best = (
        placed.join(frequencies, "term", "left")
        .groupBy("item_id", "words", "run")
        .agg(
            F.slice(F.array_sort(F.collect_list(F.struct("freq", (F.col("run") + F.col("at")).alias("at"), "term"))), 1, 2)
            .alias("rare"),
            F.bool_and(F.col("freq").isNotNull()).alias("possible"),
        )
        .where("possible")
    )
    return best.select("item_id", "words", F.explode("rare").alias("r")).select("item_id", "words", "r.at", "r.term").distinct()


def phrase_hits(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Exact and proximity matches of ``items`` (from :func:`test_items`) in ``docs``
    (``id``, ``text``).

    Exact: ``(id, item_id, pos, length)``, one row for each run of ``window`` item words
    found at word ``pos`` of a text; an item of fewer words is one run. Proximity:
    ``(id, item_id)`` where at least four fifths of an item's rare terms, and three at
    least, stand within REACH words in any order.
    """
    terms = _small(items.select(F.explode("words").alias("term")).select(F.lower("term").alias("term")).distinct())
    frequencies = postings(docs, terms).groupBy("term").agg(F.count("*").alias("freq"))
    rare = rarest_terms(items, frequencies, window).checkpoint()
    index = postings(docs, _small(rare.select("term").distinct())).checkpoint()
    found = index.join(_small(rare.select("item_id", "at", "term", F.size("words").alias("n"))), "term")
    starts = (
        found.groupBy("id", "item_id", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.count_distinct("at").alias("lists"), F.max("n").alias("n"))
        .where("lists >= least(n, 2)")
        .select("id", "item_id", "shift")
        .checkpoint()
    )
    bodies = docs.join(_small(starts.select("id").distinct()), "id", "left_semi").select(
        "id", _words(_lower_ascii(F.col("text"))).alias("body")
    )
    length = F.least(F.size("words"), F.lit(window))
    runs = F.sequence(F.greatest(F.lit(0), -F.col("shift")), F.greatest(F.size("words") - window, F.lit(0)))
    same = lambda run: F.slice("body", F.col("shift") + run + 1, length) == F.slice("words", run + 1, length)
    exact = (
        starts.join(_small(items), "item_id")
        .where(-F.col("shift") <= F.greatest(F.size("words") - window, F.lit(0)))
        .join(bodies, "id")
        .select("id", "item_id", "shift", length.alias("length"), F.explode(F.filter(runs, same)).alias("run"))
        .select("id", "item_id", (F.col("shift") + F.col("run")).alias("pos"), "length")
        .distinct()
    )
    nearby = Window.partitionBy("id", "item_id").orderBy("pos").rangeBetween(-REACH, 0)
    wanted = rare.groupBy("item_id").agg(F.count_distinct("at").alias("wanted")).where("wanted >= 3")
    near = (
        found.withColumn("seen", F.size(F.collect_set("at").over(nearby)))
        .groupBy("id", "item_id")
        .agg(F.max("seen").alias("seen"))
        .join(_small(wanted), "item_id")
        .where("seen >= 3 and 5 * seen >= 4 * wanted")
        .select("id", "item_id")
    )
    return exact, near


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: words, words inside a test passage, items found, a
    digest of their sorted ids, ``contaminated`` and the number of proximity matches.

    A NULL text has no words. Rows that share an id share their hits; a row with a
    NULL id is never contaminated. Items without words match nothing.
    """
    source = docs.select(F.col(id_column).alias("id"), "text")
    exact, near = phrase_hits(source, test_items(items), window)
    exact = exact.checkpoint()
    places = exact.select("id", F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("pos"))
    words = places.distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    found = exact.groupBy("id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    close = near.groupBy("id").agg(F.count("*").alias("n_near_items"))
    hits = _small(words.join(found, "id", "full").join(close, "id", "full"))
    ids = F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>")))
    return (
        source.select("id", _count_words(F.col("text")).alias("n_words"))
        .join(hits, "id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(ids, 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
        )
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item, by runs of ten words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold ten consecutive words of an item. An item of fewer
    words proves nothing inside a longer text, so it only drops documents that consist of
    it. Documents are told apart by their unique ``doc_id``; rows without one stay."""
    source = docs.select(F.col("doc_id").alias("id"), "text")
    exact, _ = phrase_hits(source, test_items(items), 10)
    longest = exact.groupBy("id").agg(F.max("length").alias("run"))
    sizes = source.select("id", _count_words(F.col("text")).alias("n_words"))
    dirty = sizes.join(longest, "id").where("run >= 10 or run = n_words").select(F.col("id").alias("doc_id"))
    return docs.join(dirty, "doc_id", "left_anti").select(*docs.columns)
