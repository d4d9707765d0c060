"""Exact duplicate removal by sorting documents on their normalised content.

Sampled splitters range-partition the rows by how their content begins and by its hash, each
partition is sorted so that equal contents lie next to each other, and an aggregate over the sorted
rows compares neighbours in full. Splitters are short, so their sample stays small however long the
documents are. Rows also carry a salt, the last sort key: splitters may then fall inside a large
group of copies, so the group is spread over several tasks, and only one short summary per part
meets in the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_documents

BEGINNING = 32
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The row that stays for every document, as DuckDB SQL over a view ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       keep_id = doc_id AS kept,
       sha256(content) AS text_sha256
FROM rows
"""


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with the document kept of its group.

    Texts are equal when they are identical without ASCII white space. Of equal texts the one
    with the most code points stays, then the smallest ``doc_id``; a missing one comes last. Rows that
    share the id and the text of the row that stays are all marked as kept. Null, empty and blank texts
    are equal to each other. An empty table gives an empty result; other columns are ignored.
    """
    content = without_white_space(F.col("text"))
    rows = docs.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        content.alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    )
    rows = rows.select("*", F.substring("content", 1, BEGINNING).alias("beginning"), F.xxhash64("content").alias("hash"))
    keys = ["beginning", "hash", "salt"]
    best = F.struct((-F.col("chars")).alias("shorter_by"), F.col("doc_id").isNull().alias("missing"), "doc_id")
    parts = (
        rows.repartitionByRange(*keys)
        .groupBy(*keys, "content")
        .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("n"))
        .select(F.sha2("content", 256).alias("text_sha256"), "best", "n")
    )
    groups = parts.groupBy("text_sha256").agg(
        F.min("best").alias("best"), F.sum("n").alias("group_size")
    )
    keyed = docs.select("doc_id", F.sha2(content, 256).alias("text_sha256"))
    return keyed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every stored document."""
    return exact_duplicates(read_documents(spark, base_dir))
