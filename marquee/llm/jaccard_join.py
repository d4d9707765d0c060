"""Documents whose sets of word shingles overlap almost completely, and the groups they form.

The join runs in tiles, each small enough for one task. In a tile, documents are sorted by the size
of their sets, and each is compared with the band of sizes that its own still allows. Every set has
a hashed bitmap: bits that one bitmap has and the other lacks bound the overlap from above, and only
pairs that pass are intersected exactly, as sorted arrays. Documents that are linked already, even by
way of others, are not compared again, so a group of near copies costs about one comparison each.

Documents meet in a tile when they share a bucket of smallest hashes. There are enough buckets for a
pair at the threshold to share none with a probability of ``MISS`` only. Documents with equal sets
are joined before and appear once. A first round compares each document in its most crowded bucket
alone; a second takes all buckets that then still hold several groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, stored
from marquee.llm.tables import read_documents, text_slices

MISS = 1e-10
HASHES_PER_BUCKET = 3
TILE_ROWS, TILE_SHINGLES = 4000, 4_000_000
# Up to so many ids are sent to every task; of more, each task gets its share, together with the texts.
MOST_SENT_IDS = 4_000_000


class WordHashes(dict):
    """The 64-bit hash of each word, remembered for up to ``most_words`` words."""

    most_words = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most_words:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``length`` words.

    Words are what ASCII white space separates, with A-Z lower-cased. A text of fewer words is one
    shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(length, len(words))
    joined = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        joined = mixed(joined + values[i : i + len(joined)])
    return np.unique(joined)


def n_buckets(percent: int) -> int:
    """How many buckets keep the chance to miss a pair at the threshold below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** HASHES_PER_BUCKET))


def bucket_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """A key for each bucket, made of the smallest values of the set under some hash functions."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 32, buckets * HASHES_PER_BUCKET, dtype=np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(short), 4096):
        least = np.minimum(least, (short[start : start + 4096, None] * factors).min(axis=0))
    keys = np.arange(buckets, dtype=np.uint64)
    for column in least.reshape(buckets, HASHES_PER_BUCKET).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, a digest of the set and its bucket keys."""
    buckets = n_buckets(percent)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table in text_slices(tables, 1):
            sizes, digests, keys = [], [], []
            for text in table.column(1).to_pylist():
                shingles = shingle_set(text, length, hashes)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(bucket_keys(shingles, buckets) if len(shingles) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([table.column(0), *columns], ["doc_id", "n_shingles", "digest", "keys"])

    cut = docs.select(F.col("doc_id").cast("long"), "text")
    return cut.mapInArrow(batches, "doc_id long, n_shingles long, digest binary, keys array<long>")


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set, wide enough for its elements to rarely share a bit."""
    bits = 64 * math.ceil(min(1 << 16, 4 * max(map(len, sets))) / 64)
    marks = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, shingles in zip(marks, sets, strict=True):
        flags = np.zeros(bits, dtype=bool)
        flags[(shingles % np.uint64(bits)).astype(np.int64)] = True
        row[:] = np.packbits(flags)
    return marks.view(np.uint64)


def enough(common: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Whether overlaps of ``common`` elements reach the threshold."""
    return 100 * common >= percent * (sizes + size - common)


def tile_links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join different groups of a tile; enough of them to join all that are linked."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, groups, sizes, sets = ids[order], groups[order].copy(), sizes[order], [sets[k] for k in order]
    marks = bitmaps(sets)
    for i in range(1, len(ids)):
        first = int(np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100)))
        band = first + np.flatnonzero(groups[first:i] != groups[i])
        if not len(band):
            continue
        missing = np.bitwise_count(marks[i] & ~marks[band]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(marks[band] & ~marks[i]).sum(axis=1, dtype=np.int64)
        bound = np.minimum(sizes[i] - missing, sizes[band] - extra)
        passed = enough(bound, sizes[band], sizes[i], percent)
        for j in band[passed][np.argsort(-bound[passed], kind="stable")]:
            if groups[j] == groups[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if enough(common, sizes[j], sizes[i], percent):
                groups[groups == groups[j]] = groups[i]
                yield int(ids[i]), int(ids[j])


def compare_tiles(members: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between the ``members`` (``tile``, ``doc_id``, ``group``) of each tile."""

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tile, rows = WordHashes(), None, []

        def links() -> pa.RecordBatch:
            ids, groups = (np.array([row[k] for row in rows], dtype=np.int64) for k in (0, 1))
            found = list(tile_links(ids, groups, [row[2] for row in rows], percent)) if len(rows) > 1 else []
            return pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=LINKS)

        for table in text_slices(tables, 3):
            for at, doc_id, group, text in zip(*(c.to_pylist() for c in table.columns), strict=True):
                if at != tile:
                    if len(rows) > 1:
                        yield links()
                    tile, rows = at, []
                rows.append((doc_id, group, shingle_set(text, length, hashes)))
        if len(rows) > 1:
            yield links()

    rows = members.join(texts, "doc_id").select("tile", "doc_id", "group", "text")
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(batches, "a long, b long")


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) that are linked by similarity.

    Two documents are linked when their distinct shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent`` / 100. Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that its links reach, itself included. Null
    and blank texts have no shingles and are linked with nothing. An empty table gives an empty
    result; other columns are ignored.
    """
    signed = stored(signatures(docs, shingle_words, percent), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    buckets = classes.select("first_id", "n", F.explode("keys").alias("key"))
    crowded = buckets.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n").alias("shingles"),
        F.min("first_id").alias("anchor"),
        F.sum(F.xxhash64("first_id").cast("decimal(38,0)")).alias("members"),
    )
    # Of buckets with the same members, one is enough.
    crowded = crowded.where("rows > 1").groupBy("rows", "members", "shingles", "anchor").agg(F.min("key").alias("key"))
    parts = F.ceil(F.greatest(F.col("rows") / TILE_ROWS, F.col("shingles") / TILE_SHINGLES)).cast("int")
    crowded = crowded.select("key", "rows", "anchor", parts.alias("parts"))
    shared = stored(buckets.join(crowded, "key").withColumnRenamed("first_id", "doc_id"), "buckets")
    # Few documents share a bucket. Their ids go to the texts, so that the other texts stay where they are.
    ids = stored(shared.select("doc_id").distinct(), "ids")
    ids = F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids
    texts = stored(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "texts")

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    own = shared.groupBy("doc_id").agg(F.max(F.struct("rows", "key", "parts", "anchor")).alias("own"))
    own = own.select("doc_id", "own.*")
    anchors = own.select("key", "parts", "anchor").distinct()
    anchors = anchors.select(F.col("anchor").alias("doc_id"), "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    members = own.select("doc_id", "key", part.alias("part")).union(anchors).distinct()
    tile = F.xxhash64("key", "part").alias("tile")
    links = stored(compare_tiles(members.select(tile, "doc_id", F.col("doc_id").alias("group")), texts, shingle_words, percent), "links")
    roots = connected_components(links)

    group = F.coalesce("root", "doc_id").alias("group")
    grouped = shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", "parts", group)
    open_keys = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    # Each pair of parts is a tile, so all members of a crowded bucket meet.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = grouped.join(open_keys.select("key"), "key").select("key", "doc_id", "group", part.alias("part"), other)
    tile = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile")
    more = compare_tiles(pairs.select(tile, "doc_id", "group"), texts, shingle_words, percent)
    roots = connected_components(links.union(more).union(roots))

    found = classes.select("digest", "first_id").join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
    found = found.select("digest", F.coalesce("root", "first_id").alias("root"))
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all stored documents that share 85 % of their four-word shingles."""
    return similar_documents(read_documents(spark, base_dir), shingle_words=4, percent=85)
