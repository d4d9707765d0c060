"""Turn raw documents into training tokens, stage by stage.

Poor and toxic documents go first, then exact and near copies, then what holds benchmark passages;
the rest is tokenised. Each stage reads what the one before it wrote, so a failed run can be taken up
again from the last table.

Ids may be missing or repeated, so stages decide on rows, not on ids. Ids only choose which of several
copies stays: the smallest, and a missing one last. Null and empty texts count as texts without words:
the first stage rejects them. Every stage gives an empty table for an empty one, and all but the last
keep every column of the documents, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import stored
from marquee.llm.content_dedup import exact_duplicates
from marquee.llm.decontaminate import contamination
from marquee.llm.jaccard_join import similar_documents
from marquee.llm.pieces import default_model, token_report
from marquee.llm.quality import keep_good
from marquee.llm.tables import read_documents
from marquee.session import fresh_dir, table_path


def by_id() -> Column:
    """What orders rows by ``doc_id``, missing ids last, and tells rows of one id apart."""
    doc_id = F.col("row.doc_id")
    return F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "row_key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, beside a ``row_key``, stored so that every later read finds the same keys.

    The key stands outside the row, so it can't clash with a column of the documents.
    """
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "keyed")


def rows_with(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``row_key`` is in ``keys``, without it."""
    return keyed.join(keys, "row_key", "left_semi").select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    keyed = with_row_keys(docs)
    found = exact_duplicates(keyed.select(by_id().alias("doc_id"), "row.text"))
    return rows_with(keyed, found.where("kept").select("doc_id.row_key"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by 80 % of their five-word shingles."""
    keyed = with_row_keys(docs)
    groups = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", by_id().alias("by_id")), "row_key")
    return rows_with(keyed, groups.groupBy("component_id").agg(F.min("by_id").alias("first")).select("first.row_key"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside benchmark passages."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    keyed = with_row_keys(docs)
    found = contamination(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), benchmark)
    return rows_with(keyed, found.where("NOT contaminated").select(F.col("doc_id").alias("row_key")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each remaining document."""
    return token_report(docs, default_model())


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written below the session's shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
