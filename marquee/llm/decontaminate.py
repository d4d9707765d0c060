"""Benchmark passages inside documents, found by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A document that contains a window
contains all its shingles, so it is enough to look for one: shingles are ordered by how often the
documents use them, and each window is joined by its rarest. Where that shingle occurs, its
position fixes where the window would start and end; what fits inside the document is compared
with the window word by word.

The benchmark is broadcast in blocks of a fixed number of windows, so a benchmark of any size is
searched for completely and no broadcast outgrows its bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import for_each_row, read_documents
from marquee.session import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that are neither letters nor digits end a word; all others belong to words.
SEPARATORS = "".join(map(chr, [*range(1, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))
SHINGLE_WORDS = 3


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased; null has none."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\x00"), F.lit(" "))
    plain = F.translate(text, UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def shingle_at(words: str, position: Column, length: int) -> Column:
    """A hash of ``length`` words from ``position``; past the end it matches no full shingle."""
    return F.xxhash64(F.lit(length), *(F.get(words, position + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows of each item: ``item_id``, ``window`` and its ``length`` in words.

    An item of fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return (
        items.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item_id", F.slice("words", F.col("at") + 1, F.lit(window_words)).alias("window"))
        .distinct()
        .withColumn("length", F.size("window"))
    )


def shingle_lengths(windows: DataFrame) -> list[int]:
    """The shingle lengths that the windows need: shorter ones only for very short items."""
    short = F.least("length", F.lit(SHINGLE_WORDS)).alias("words")
    return sorted(row.words for row in windows.select(short).distinct().collect())


def document_shingles(words: DataFrame, lengths: list[int]) -> DataFrame:
    """Each position of each document with the hashes of the shingles that start there.

    A document without words keeps one row, without position.
    """
    rows = words.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    if len(lengths) == 1:
        return rows.withColumn("shingle", shingle_at("words", F.col("at"), lengths[0]))
    hashes = F.array(*(shingle_at("words", F.col("at"), n) for n in lengths))
    return rows.withColumn("shingle", F.explode(hashes))


def rarest_shingles(words: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """For each window, its shingle with the fewest occurrences in the documents, and its offset.

    A window with a shingle that no document holds occurs nowhere and is left out.
    """
    offsets = F.sequence(F.lit(0), F.greatest(F.col("length") - SHINGLE_WORDS, F.lit(0)))
    parts = windows.select("*", F.explode(offsets).alias("offset"))
    shingle = F.lit(None).cast("long")
    for n in lengths:
        fits = F.least("length", F.lit(SHINGLE_WORDS)) == n
        shingle = F.when(fits, shingle_at("window", F.col("offset"), n)).otherwise(shingle)
    parts = parts.withColumn("shingle", shingle)
    used = (
        document_shingles(words, lengths)
        .join(F.broadcast(parts.select("shingle").distinct()), "shingle")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    rarity = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "shingle")
    return (
        parts.join(used, "shingle", "left")
        .groupBy("item_id", "window", "length")
        .agg(F.min(rarity).alias("rarest"))
        .where("rarest.uses > 0")
        .select("item_id", "window", "length", "rarest.offset", "rarest.shingle")
    )


def window_occurrences(words: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id``, ``n_words``, ``start``, ``length`` and ``item_id`` of each window in a document.

    Each document also has one row or more without an occurrence, which carry ``n_words``.
    """
    rare = F.broadcast(rarest_shingles(words, windows, lengths))
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window")
    found = F.col("window").isNotNull() & inside & same
    return (
        document_shingles(words, lengths)
        .join(rare, "shingle", "left")
        .where(F.col("at").isNull() | (F.col("at") == 0) | found)
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.when(found, start).alias("start"),
            F.when(found, F.col("length")).alias("length"),
            F.when(found, F.col("item_id")).alias("item_id"),
        )
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    least_share: int = 20,
    block_windows: int = 200_000,
) -> DataFrame:
    """How much of each document of ``docs`` lies inside windows of ``benchmark`` items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids) and ``contaminated``: at
    least one word in ``least_share`` is hit. Null and empty texts have no words and are clean.
    Repeated items count once, items without words never occur, and an item without id marks
    words but is not counted. An empty benchmark leaves every document clean. Rows that share an id, or
    have none, are judged each by itself; an empty table gives an empty result.
    """
    return for_each_row(docs, lambda rows: hit_words(rows, benchmark, window_words, least_share, block_windows))


def hit_words(docs: DataFrame, benchmark: DataFrame, window_words: int, least_share: int, block_windows: int) -> DataFrame:
    """``contamination`` for documents with distinct ids."""
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    windows = benchmark_windows(benchmark, window_words)
    blocks = max(1, math.ceil(windows.count() / block_windows))
    lengths = shingle_lengths(windows) or [SHINGLE_WORDS]
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        rows = window_occurrences(words, part, lengths)
        found = rows if found is None else found.unionByName(rows)

    spans = found.groupBy("doc_id", "start").agg(
        F.max("n_words").alias("n_words"),
        F.max("length").alias("length"),
        F.collect_set("item_id").alias("items"),
    )
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    reached = F.coalesce(F.max(end).over(before), F.lit(0))
    new = F.greatest(end - F.greatest("start", reached), F.lit(0))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))).cast("array<string>"))
    return (
        spans.withColumn("new", F.coalesce(new, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sum("new").cast("long").alias("n_hit"),
            items.alias("items"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every stored document."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    return contamination(read_documents(spark, base_dir), benchmark)
