"""Reading the text tables, and passing their texts to Python in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import stored
from marquee.session import table_path
from marquee.sources.tables import spread


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents, spread over the cluster when the table has few scan tasks."""
    return spread(spark.read.parquet(table_path(base_dir, "documents")))


def for_each_row(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator``, which tells documents apart by ``doc_id``, to rows that may share one or have none.

    Where ids are distinct and none is missing, which only the ids are read for, the operator gets the
    documents as they are. Otherwise it gets a stored copy with numbered rows, and each result takes
    the id of its row.
    """
    docs = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return operator(docs)
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "rows")
    found = operator(numbered.select(F.col("row").alias("doc_id"), "text"))
    results = found.columns[1:]
    return found.withColumnRenamed("doc_id", "row").join(numbered.select("row", "doc_id"), "row").select("doc_id", *results)


def text_slices(tables: Iterable[pa.RecordBatch], column: int, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``tables`` in order, in slices whose texts in ``column`` take up to ``most_bytes``.

    A longer text has a slice of its own. Texts become Python objects a slice at a time, so a task's
    memory does not follow the number of rows in an Arrow batch.
    """
    for table in tables:
        sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < table.num_rows:
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield table.slice(start, stop - start)
            start = stop
