"""Structured Streaming jobs over tables that arrive as files.

Each job reads the files of one table from ``base_dir`` as a stream with a fixed schema, in
arrival order (file by file, rows in stored order), keeps its progress in a checkpoint folder and
writes to sinks that a replayed micro-batch cannot double: file sinks, per-batch folders that a
replay overwrites, keyed merges, or complete results that are rewritten whole. Running a job
again with the same ``out_dir`` resumes from its checkpoint.

The jobs run with ``Trigger.AvailableNow``: they process everything present and stop, which is
how a scheduled incremental job runs; a continuously running job uses the same query with a
processing-time trigger.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import first_field
from marquee.operators import requests as rq
from marquee.operators.pages import latest_page_fields
from marquee.operators.ratings import TYPED_COLUMNS, classify_film_ratings, latest_ratings
from marquee.session import folder_files, fresh_dir, shared_dir, table_path
from marquee.sources.tables import SCHEMAS, write_table
from marquee.sources.upsert import merge_keyed, read_keyed

log = logging.getLogger(__name__)


def table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The files of table ``name`` under ``base_dir`` as a stream with the table's fixed schema.

    The table is ``<name>.parquet``, one file or a folder of part files. ``files`` is a file-name
    pattern for tables that arrive as many files in ``base_dir`` itself.
    """
    path, pattern = _table_files(spark, base_dir, name, files)
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("pathGlobFilter", pattern)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _table_files(spark: SparkSession, base_dir: str, name: str, files: str | None) -> tuple[str, str]:
    """The folder that holds a table's files, and the pattern of their names."""
    if files is None and folder_files(spark, table_path(base_dir, name)) is not None:
        return table_path(base_dir, name), "*"
    return base_dir, files or f"{name}.parquet"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str) -> None:
    """Run a stream over all that is there. Its state lies on the executors' disks, so it may outgrow
    their memory; a stream that was started with another store keeps that one."""
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    progress = query.lastProgress
    if progress and progress.get("observedMetrics"):
        log.info("stream metrics %s", progress["observedMetrics"])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    shared_dir(spark)
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, name)


def _per_batch(path: str, write: Callable[[DataFrame, str], None]):
    """A ``foreachBatch`` body that writes each batch to ``<path>/batch=<id>``, replacing what an
    earlier attempt of the same batch wrote, so replays never double rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{path}/batch={batch_id}")

    return run


def stream_ingest_film_ratings(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate and type the film ratings log as it arrives.

    Valid rows go to ``<out>/valid``, malformed rows with their raw text and reason to
    ``<out>/malformed``; returns everything in the valid sink.
    """
    out = _out(spark, out_dir, "stream_ingest_film_ratings")
    raw = table_stream(spark, base_dir, "film_ratings", files, max_files_per_trigger)
    classified = classify_film_ratings(raw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(*TYPED_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{out}/valid/batch={batch_id}")
            batch.where(F.col("reason").isNotNull()).select(
                F.col("raw_user_id").alias("user_id"),
                F.col("raw_movie_id").alias("movie_id"),
                F.col("raw_rating").alias("rating"),
                "rated_at",
                "loaded_at",
                "reason",
            ).write.mode("overwrite").parquet(f"{out}/malformed/batch={batch_id}")
        finally:
            batch.unpersist()

    _run(classified.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/valid").select(*TYPED_COLUMNS)


def _valid_ratings_stream(spark, base_dir, files, max_files_per_trigger) -> DataFrame:
    raw = table_stream(spark, base_dir, "film_ratings", files, max_files_per_trigger)
    return classify_film_ratings(raw).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def _overwrite(path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return run


def stream_film_rating_counts(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-film rating counts, distinct raters and means as ratings arrive.

    Two stateful queries share the stream definition: one keeps per-film row counts and rating
    sums; the other first drops repeated (film, user) pairs - state keyed by the pair, spread over
    all state partitions - and counts distinct raters per film. Each rewrites its complete
    per-film result after every micro-batch; the job returns the two joined.
    """
    out = _out(spark, out_dir, "stream_film_rating_counts")
    valid = _valid_ratings_stream(spark, base_dir, files, max_files_per_trigger)
    totals = valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    raters = (
        valid.select("item_id", "user_id")
        .dropDuplicates(["item_id", "user_id"])
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    _run(
        totals.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out}/totals")),
        f"{out}/checkpoint_totals",
    )
    _run(
        raters.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out}/raters")),
        f"{out}/checkpoint_raters",
    )
    t = spark.read.parquet(f"{out}/totals")
    r = spark.read.parquet(f"{out}/raters")
    return t.join(r, "item_id", "inner").select(
        "item_id", "n_ratings", "n_users", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")
    )


def stream_daily_rating_counts(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_delay_days: int = 7,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily counts of valid film ratings by UTC rating day, emitted once each day is final.

    Rows that arrive more than ``max_delay_days`` after they were rated are dropped and counted
    (an observed metric of the query). The watermark on the rating time trails the latest rating
    by the same delay, so a day is emitted, exactly once, when input has moved ``max_delay_days``
    past its end; only such days go to the sink. The returned rows also hold the days that are still
    open when the input ends, counted from the input itself. Distinct raters come from a first aggregation by (day, user) chained into the
    per-day aggregation, both keyed and partially aggregated, with no per-day set of users.
    """
    out = _out(spark, out_dir, "stream_daily_rating_counts")
    valid = _valid_ratings_stream(spark, base_dir, files, max_files_per_trigger)
    delay = F.expr(f"INTERVAL {int(max_delay_days)} DAYS")
    on_time = F.col("rated_at").isNotNull() & (F.col("loaded_at") - F.col("rated_at") <= delay)
    watched = valid.observe(
        "late_ratings",
        F.count_if(F.col("rated_at").isNotNull() & ~on_time).alias("n_dropped_late"),
        F.count_if(F.col("rated_at").isNull()).alias("n_without_time"),
    )
    per_user = (
        watched.where(on_time)
        .withWatermark("rated_at", f"{int(max_delay_days)} days")
        .groupBy(F.window("rated_at", "1 day").alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    per_day = per_user.groupBy(F.window(F.window_time("w"), "1 day").alias("day_window")).agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), F.sum("s").alias("s")
    )
    result = per_day.select(
        F.date_from_unix_date(
            F.floor(F.unix_micros(F.col("day_window.start")) / F.lit(86_400_000_000)).cast("int")
        ).alias("day"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        "n_users",
        (F.col("s") / F.col("n_ratings")).alias("avg_rating"),
    )
    _run(
        result.writeStream.outputMode("append").format("parquet").option("path", f"{out}/days"),
        f"{out}/checkpoint",
    )
    final = spark.read.schema(result.schema).parquet(f"{out}/days")
    path, pattern = _table_files(spark, base_dir, "film_ratings", files)
    stored = spark.read.schema(SCHEMAS["film_ratings"]).option("pathGlobFilter", pattern).parquet(path)
    rows = classify_film_ratings(stored).where(F.col("reason").isNull() & on_time)
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    every = rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"),
    )
    return final.unionByName(every.join(final.select("day"), "day", "left_anti"))


def stream_upsert_latest_ratings(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each (user, film) pair's latest rating current by merging every micro-batch.

    The winner order (latest rating time, then arrival, then rating) is applied to all stored rows
    of a pair together, so an older late row never replaces a newer rating and a replayed batch
    changes nothing.
    """
    out = _out(spark, out_dir, "stream_upsert_latest_ratings")
    table = f"{out}/latest_ratings"
    valid = _valid_ratings_stream(spark, base_dir, files, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(table, batch, batch_id, latest_ratings)

    _run(valid.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return read_keyed(spark, table, valid.schema, latest_ratings).select(*TYPED_COLUMNS)


def _new_requests(spark: SparkSession, base_dir: str, files: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """Rating requests as they arrive, each once.

    An exactly repeated request is dropped by streaming de-duplication on the request key and a
    hash of its body, so the state holds no request text.
    """
    return (
        table_stream(spark, base_dir, "rating_requests", files, max_files_per_trigger)
        .withColumn("body_hash", F.sha2("body", 256))
        .dropDuplicates(["user_id", "requested_at", "body_hash"])
        .drop("body_hash")
    )


def stream_parse_rating_requests(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse rating requests as they arrive into rating rows; rejected input goes aside."""
    out = _out(spark, out_dir, "stream_parse_rating_requests")
    requests = _new_requests(spark, base_dir, files, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        entries = rq.request_entries(batch).persist()
        try:
            rq.parsed_request_ratings(entries).write.mode("overwrite").parquet(
                f"{out}/ratings/batch={batch_id}"
            )
            rq.rejected_request_input(entries).write.mode("overwrite").parquet(
                f"{out}/rejected/batch={batch_id}"
            )
        finally:
            entries.unpersist()

    _run(requests.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/ratings").select("user_id", "requested_at", "item_id", "rating")


PAGE_FIELDS = "url string, fetched_at timestamp, image_url string, total_runtime string, director string, user_rating string"


def _latest_fields(rows: DataFrame) -> DataFrame:
    """One row per url: the latest fetch's fields. Of fetches at one instant, those settled last win."""
    fields = ["image_url", "total_runtime", "director", "user_rating"]
    return (
        rows.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "settled", *fields)).alias("w"))
        .select("url", "w.fetched_at", *[f"w.{f}" for f in fields], "w.settled")
    )


def _settled_ties(fresh: DataFrame, stored: DataFrame, pages: DataFrame, batch_id: int) -> DataFrame:
    """Winners of urls whose ``fresh`` page and ``stored`` fields differ but were fetched at one instant.

    The stored table keeps no page text to compare, so all pages of that instant are read again from
    the source. ``settled`` lets the winner replace what earlier batches stored.
    """
    fields = F.struct("image_url", "total_runtime", "director", "user_rating").alias("fields")
    key = ["url", "fetched_at"]
    both = fresh.select(*key, fields).join(stored.select(*key, fields.alias("known")), key)
    tied = write_table(both.where(~F.col("fields").eqNullSafe(F.col("known"))).select(*key), fresh_dir(fresh.sparkSession, "tied"))
    if tied.isEmpty():
        return fresh.limit(0).withColumn("settled", F.lit(0).cast("bigint"))
    return latest_page_fields(pages.join(tied, key, "left_semi")).withColumn("settled", F.lit(batch_id + 1).cast("bigint"))


def stream_page_field_upsert(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each url's page fields current as new fetches arrive.

    Each micro-batch keeps its good fetches, picks each url's latest page within the batch, cuts
    the fields, and merges them by url into the stored table, replacing a row only with a later
    fetch. Page text never reaches the stored table or any state; failed fetches change nothing. Where
    different pages of one instant arrive in different batches, the greatest html wins, as it would
    in one batch.
    """
    out = _out(spark, out_dir, "stream_page_field_upsert")
    table = f"{out}/page_fields"
    pages = table_stream(spark, base_dir, "film_pages", files, max_files_per_trigger)
    path, pattern = _table_files(spark, base_dir, "film_pages", files)
    source = spark.read.schema(SCHEMAS["film_pages"]).option("pathGlobFilter", pattern)
    schema = f"{PAGE_FIELDS}, settled bigint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Fields are cut where the pages are; page text is compared only for tied instants.
        fresh = write_table(latest_page_fields(batch), fresh_dir(spark, "fresh"))
        stored = read_keyed(spark, table, schema, _latest_fields)
        ties = _settled_ties(fresh, stored, source.parquet(path), batch_id)
        updates = fresh.withColumn("settled", F.lit(0).cast("bigint")).unionByName(ties)
        merge_keyed(table, updates, batch_id, _latest_fields)

    _run(pages.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return read_keyed(spark, table, schema, _latest_fields).drop("settled")



def stream_film_year_counts(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running counts of film dump lines by their first comma-separated field."""
    out = _out(spark, out_dir, "stream_film_year_counts")
    lines = table_stream(spark, base_dir, "film_lines", files, max_files_per_trigger)
    counts = lines.groupBy(first_field("value").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    _run(
        counts.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out}/year_counts")),
        f"{out}/checkpoint",
    )
    return spark.read.parquet(f"{out}/year_counts")


def stream_new_user_recommendations(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    k: int = 30,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer rating requests as they arrive: each micro-batch of requests triggers one refit on
    the stored film training split plus every request rating received so far, and stores the
    top-``k`` films with full records for the users of that batch."""
    from marquee.operators.pages import film_details
    from marquee.operators.recommend import recommend_items, with_film_records
    from marquee.plans.common import RATING_COLUMNS, film_ratings
    from marquee.plans.recommend import fit_and_store, store_split
    from marquee.sources.tables import read_table

    out = _out(spark, out_dir, "stream_new_user_recommendations")
    jvm = spark._jvm
    split_done = jvm.org.apache.hadoop.fs.Path(f"{out}/split/_SUCCESS")
    fs = split_done.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(split_done):
        store_split(film_ratings(spark, base_dir, RATING_COLUMNS), out)
    train = spark.read.parquet(f"{out}/split").where(F.col("side") == "train")
    details = film_details(
        read_table(spark, base_dir, "films"),
        read_table(spark, base_dir, "links"),
        latest_page_fields(read_table(spark, base_dir, "film_pages")),
    )
    requests = _new_requests(spark, base_dir, files, max_files_per_trigger)

    def answer(batch: DataFrame, batch_id: int) -> None:
        entries = rq.request_entries(batch)
        rq.parsed_request_ratings(entries).write.mode("overwrite").parquet(
            f"{out}/request_ratings/batch={batch_id}"
        )
        asked_so_far = spark.read.parquet(f"{out}/request_ratings").where(
            F.col("batch") <= batch_id
        )
        this_batch = asked_so_far.where(F.col("batch") == batch_id)
        if this_batch.isEmpty():
            return
        training = train.select("user_id", "item_id", "rating").unionByName(
            asked_so_far.select("user_id", "item_id", "rating")
        )
        fitted = fit_and_store(training, f"{out}/models/batch={batch_id}/attempt-{uuid.uuid4().hex[:12]}")
        users = fitted.users.join(
            this_batch.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
        )
        recs = with_film_records(recommend_items(users, fitted.items, k), details)
        recs.write.mode("overwrite").parquet(f"{out}/recommendations/batch={batch_id}")

    _run(requests.writeStream.foreachBatch(answer), f"{out}/checkpoint")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/recommendations")
    if not fs.exists(path):
        return spark.createDataFrame(
            [],
            "user_id bigint, rank int, item_id bigint, score double, name string, year int, "
            "genres array<string>, director string, production string, image_url string, "
            "total_runtime string, user_rating string",
        )
    return spark.read.parquet(f"{out}/recommendations").drop("batch")
