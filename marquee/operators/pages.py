"""Stored film pages: fetch history, field extraction and the assembled film record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import after_marker, extract_between
from marquee.operators.catalog import DEFAULT_PAGE_PREFIX, resolve_links, typed_films
from marquee.session import shared_dir


@dataclass(frozen=True)
class PageMarkers:
    """Literal, case-sensitive markers around each page field (the layout of one film site)."""

    image_start: str = '"image": "'
    image_end: str = '",'
    runtime_anchor: str = '<time datetime="'
    runtime_start: str = ">"
    runtime_end: str = "</time>"
    director_start: str = "Directed by"
    director_end: str = "."
    rating_start: str = '<span itemprop="ratingValue">'
    rating_end: str = "</span>"


FIELD_COLUMNS = ["image_url", "total_runtime", "director", "user_rating"]


def page_fields(html: Column | str, markers: PageMarkers = PageMarkers()) -> list[Column]:
    """The four page fields as columns; a missing start or end marker gives null for that field.

    The image address is not trimmed; the other fields are stripped of U+0000 to U+0020.
    Entities such as ``&amp;`` stay undecoded.
    """
    m = markers
    image = extract_between(html, m.image_start, m.image_end, trim=False)
    runtime = extract_between(
        after_marker(html, m.runtime_anchor), m.runtime_start, m.runtime_end
    )
    director = extract_between(html, m.director_start, m.director_end)
    rating = extract_between(html, m.rating_start, m.rating_end)
    return [
        image.alias("image_url"),
        runtime.alias("total_runtime"),
        director.alias("director"),
        rating.alias("user_rating"),
    ]


def is_good_fetch() -> Column:
    """A fetch that returned a page: status 200 and stored html."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def _winner_of_tied_urls(
    good: DataFrame, tied: DataFrame, markers: PageMarkers, broadcast_rows: int
) -> DataFrame | None:
    """Fields of the greatest page at the latest instant, for urls holding several different
    pages at that instant. Only those urls' pages are compared (and shuffled) by their text; the
    url list is broadcast when its counted size is within ``broadcast_rows``."""
    n_tied = tied.count()
    if n_tied == 0:
        return None
    keys = tied.select("url", F.col("latest").alias("fetched_at"))
    if n_tied <= broadcast_rows:
        keys = F.broadcast(keys)
    pages = good.join(keys, ["url", "fetched_at"], "left_semi")
    winners = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("page"))
    return winners.select(
        "url", F.col("page.fetched_at").alias("fetched_at"), *page_fields(F.col("page.html"), markers)
    )


def latest_page_fields(
    pages: DataFrame, markers: PageMarkers = PageMarkers(), broadcast_rows: int = 200_000
) -> DataFrame:
    """One row per url with a good fetch: its latest page's fields.

    The latest page has the greatest ``fetched_at``; among pages fetched at the same instant the
    greatest html wins. Page text is wide, so the fields are cut where each page is stored and
    only they travel: per url, a grouped ``max`` over ``(fetched_at, fields)`` (partially
    aggregated in every map task) gives the latest page's fields, and the greatest and smallest
    SHA-256 digest of the pages at that instant show whether it held more than one distinct page.
    Only for such urls - normally none - are the pages at that instant compared by their text in
    a second pass. The per-url table is checkpointed to the shared folder, so the pages are read
    once when there is no such tie.
    """
    shared_dir(pages.sparkSession)
    good = pages.where(is_good_fetch())
    digest = F.sha2("html", 256)
    cut = good.select("url", "fetched_at", digest.alias("h"), *page_fields("html", markers))
    micros = F.unix_micros("fetched_at")
    per_url = (
        cut.groupBy("url")
        .agg(
            F.max(F.struct("fetched_at", *FIELD_COLUMNS)).alias("best"),
            F.max(F.struct(micros.alias("t"), F.col("h"))).alias("hi"),
            F.min(F.struct((-micros).alias("t"), F.col("h"))).alias("lo"),
        )
        .select(
            "url",
            F.col("best.fetched_at").alias("latest"),
            (F.col("hi.h") != F.col("lo.h")).alias("tied"),
            *[F.col(f"best.{c}").alias(c) for c in FIELD_COLUMNS],
        )
        .checkpoint(eager=True)
    )
    result = per_url.where(~F.col("tied")).select(
        "url", F.col("latest").alias("fetched_at"), *FIELD_COLUMNS
    )
    tied = _winner_of_tied_urls(good, per_url.where(F.col("tied")), markers, broadcast_rows)
    return result if tied is None else result.unionByName(tied)


def fetch_history(pages: DataFrame) -> DataFrame:
    """Per url (compared exactly): fetches, good fetches, first and last fetch, last status.

    When several fetches share the last instant, the greatest non-null status wins.
    """
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(is_good_fetch()).alias("n_good"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.struct("fetched_at", "status")).alias("last"),
    ).select(
        "url",
        "n_fetches",
        "n_good",
        "first_fetched_at",
        "last_fetched_at",
        F.col("last.status").alias("last_status"),
    )


def unbroken_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge the ``periods`` of each key that follow each other with equal fields."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    fields = F.struct(*FIELD_COLUMNS)
    changed = periods.withColumn("changed", (~fields.eqNullSafe(F.lag(fields).over(order))).cast("long"))
    return (
        changed.withColumn("period", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "period", *FIELD_COLUMNS)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("n_fetches").alias("n_fetches"))
        .drop("period")
    )


def page_field_history(pages: DataFrame, markers: PageMarkers = PageMarkers()) -> DataFrame:
    """One row per url and period in which its good pages held the same four fields.

    Of several pages fetched at one instant the greatest counts; only such pages are compared by their
    text, all others are cut where they are stored. Periods are found within each month first, so a
    url that is fetched very often is spread over several tasks and reduced before its months meet.
    """
    shared_dir(pages.sparkSession)
    good = pages.where(is_good_fetch())
    cut = good.select("url", "fetched_at", F.sha2("html", 256).alias("digest"), *page_fields("html", markers))
    fetches = (
        cut.groupBy("url", "fetched_at")
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.max(F.struct(*FIELD_COLUMNS)).alias("fields"))
        .checkpoint()
    )
    single = fetches.where("low = high").select("url", "fetched_at", "fields.*")
    several = fetches.where("low <> high").select("url", "fetched_at")
    if not several.isEmpty():
        compared = good.join(several, ["url", "fetched_at"], "left_semi").groupBy("url", "fetched_at").agg(F.max("html").alias("html"))
        single = single.union(compared.select("url", "fetched_at", *page_fields("html", markers)))
    starts = single.withColumnRenamed("fetched_at", "valid_from").withColumn("n_fetches", F.lit(1))
    monthly = unbroken_periods(starts.withColumn("month", F.date_trunc("month", "valid_from")), "url", "month")
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("valid_from"))
    return unbroken_periods(monthly.drop("month"), "url").select(
        "url", "valid_from", following.alias("valid_to"), "n_fetches", *FIELD_COLUMNS
    )


def films_without_page(films: DataFrame, links: DataFrame, pages: DataFrame, ratings: DataFrame) -> DataFrame:
    """Linked films of which no good page is stored, with their failed fetches and distinct raters."""
    users = ratings.groupBy(F.col("item_id").alias("movie_id")).agg(F.count_distinct("user_id").alias("n_users"))
    return (
        films.select("movie_id")
        .join(resolve_links(links).select("movie_id", "url"), "movie_id")
        .join(fetch_history(pages), "url", "left")
        .where(F.coalesce("n_good", F.lit(0)) == 0)
        .join(users, "movie_id", "left")
        .select(
            "movie_id",
            "url",
            F.coalesce("n_users", F.lit(0)).alias("n_users"),
            F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"),
            "last_fetched_at",
        )
    )


DETAIL_COLUMNS = [
    "movie_id",
    "name",
    "year",
    "genres",
    "director",
    "production",
    "image_url",
    "total_runtime",
    "user_rating",
]


def film_details(
    films: DataFrame,
    links: DataFrame,
    fields: DataFrame,
    prefix: str = DEFAULT_PAGE_PREFIX,
    with_flags: bool = False,
) -> DataFrame:
    """The full film record for every catalog film.

    ``fields`` is the output of :func:`latest_page_fields`. The film's resolved link gives its
    url, which must equal a page url exactly. Both joins are on unique keys, so a film never
    yields more than one row; missing links, pages or markers leave the page fields null.
    With ``with_flags`` the columns ``has_link`` and ``has_page`` are added.
    """
    catalog = typed_films(films)
    resolved = resolve_links(links, prefix).select("movie_id", "url")
    page = fields.select("url", F.lit(True).alias("has_page"), *FIELD_COLUMNS)
    joined = catalog.join(resolved, "movie_id", "left").join(page, "url", "left")
    cols = [
        "movie_id",
        F.col("title").alias("name"),
        "year",
        "genres",
        "director",
        F.lit("").alias("production"),
        "image_url",
        "total_runtime",
        "user_rating",
    ]
    if with_flags:
        cols += [
            F.col("url").isNotNull().alias("has_link"),
            F.coalesce(F.col("has_page"), F.lit(False)).alias("has_page"),
        ]
    return joined.select(*cols)


def enrichment_coverage(details_with_flags: DataFrame) -> DataFrame:
    """One row counting films with a year, a link, a page and each page field."""
    d = details_with_flags
    return d.agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count("year").alias("n_with_year"),
        F.count_if("has_link").alias("n_linked"),
        F.count_if("has_page").alias("n_paged"),
        F.count("director").alias("n_director"),
        F.count("image_url").alias("n_image"),
        F.count("total_runtime").alias("n_runtime"),
        F.count("user_rating").alias("n_rating"),
    )
