"""The corpus pipeline: what each stage may drop, and that it runs from end to end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, sf001).toArrow())
        assert sorted(kept.columns) == sorted(docs.columns)
        kept_ids = {row.doc_id for row in kept.select("doc_id").collect()}
        assert kept_ids and kept_ids <= ids
        docs, ids = kept, kept_ids
    assert {row.doc_id for row in corpus_pipeline.run(spark, sf001).collect()} == ids


def test_missing_and_repeated_ids_lose_no_text_and_keep_no_copy(spark, sf001):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [
        (None, "one text without id"),
        (None, "another text without id"),
        (5, "a repeated row"),
        (5, "a repeated row"),
        (5, "another text of this id"),
        (None, "equal texts"),
        (8, "equal texts"),
        (7, "equal texts"),
        (None, long),
        (9, f"{long} x"),
        (4, f"{long} y"),
    ]
    # Columns named like what the stages add.
    docs = spark.createDataFrame([(*row, "k", "r") for row in rows], "doc_id long, text string, row_key string, row string")
    once = [rows[i] for i in (0, 1, 2, 4, 7, 8, 9, 10)]
    apart = [rows[i] for i in (0, 1, 2, 4, 7, 10)]
    for (_, stage), expected in zip(corpus_pipeline.STAGES[1:4], (once, apart, apart), strict=True):
        docs = stage(spark, docs, sf001)
        assert sorted(map(tuple, docs.collect()), key=str) == sorted([(*row, "k", "r") for row in expected], key=str)
        docs = spark.createDataFrame(docs.toArrow())


def test_stages_give_nothing_for_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).collect() == []
