"""Saved API responses: flattening pages into listed articles and records.

A page body is the API's JSON response.  Each listed article is kept as its
own JSON text first, so a key that is absent can be told apart from one that
is JSON null: the producer defaults absent fields but keeps explicit nulls.
A malformed page yields no rows and never affects the other pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.functions.json_text import with_value
from headline_engine.functions.keys import ingest_id

_ARTICLE_LIST = "struct<articles: array<string>>"


def _listed(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``articles`` array, as raw JSON text."""
    parsed = with_value(pages.select("page_id", "category", "fetched_at", "body"), "_j", F.col("body"), _ARTICLE_LIST)
    return parsed.select(
        "page_id",
        "category",
        "fetched_at",
        F.posexplode("_j.articles").alias("position", "_raw"),
    ).select(
        "page_id",
        "category",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        "_raw",
        F.from_json("_raw", schemas.PAGE_ARTICLE).alias("_a"),
        F.json_object_keys("_raw").alias("_keys"),
    )


def _present(key: str) -> Column:
    return F.coalesce(F.array_contains("_keys", key), F.lit(False))


def _source_name() -> Column:
    return F.from_json("_a.source", "struct<name: string>")["name"]


def _source_usable() -> Column:
    """Source is a present, non-null object that has a ``name`` key."""
    keys = F.json_object_keys("_a.source")
    return _present("source") & F.coalesce(F.array_contains(keys, "name"), F.lit(False))


def _title_usable() -> Column:
    return F.coalesce(F.col("_a.title") != "", F.lit(False))


def _url_usable() -> Column:
    return F.coalesce(F.col("_a.url") != "", F.lit(False))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Every listed article with its raw fields, before any filtering."""
    return _listed(pages).select(
        "page_id",
        "category",
        "fetched_at",
        "position",
        F.col("_a.title").alias("title"),
        F.col("_a.description").alias("description"),
        F.col("_a.url").alias("url"),
        F.col("_a.author").alias("author"),
        F.col("_a.publishedAt").alias("published_at"),
        _source_name().alias("source_name"),
    )


def to_records(pages: DataFrame) -> DataFrame:
    """Keyed nine-field records the producer publishes, with page position.

    Articles without a title, a URL or a usable source are dropped; absent
    description and publish time default to '', an absent author to
    'unknown'; explicit JSON nulls stay NULL.  The ingest clock is the page's
    fetch time, as UTC text with microseconds.
    """
    listed = _listed(pages).where(_title_usable() & _url_usable() & _source_usable())
    return listed.select(
        "page_id",
        "position",
        ingest_id("_a.url").alias("article_id"),
        F.col("_a.title").alias("title"),
        F.when(_present("description"), F.col("_a.description")).otherwise(F.lit("")).alias("description"),
        F.col("_a.url").alias("url"),
        _source_name().alias("source"),
        "category",
        F.when(_present("author"), F.col("_a.author")).otherwise(F.lit("unknown")).alias("author"),
        F.when(_present("publishedAt"), F.col("_a.publishedAt")).otherwise(F.lit("")).alias("published_at"),
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ingested_at"),
    )


def rejects(pages: DataFrame) -> DataFrame:
    """Pages and listed articles the producer cannot turn into records.

    Articles get the first failing reason (missing_title, missing_url,
    bad_source); pages without an article list get bad_json or no_articles.
    """
    listed = _listed(pages)
    reason = (
        F.when(~_title_usable(), "missing_title")
        .when(~_url_usable(), "missing_url")
        .when(~_source_usable(), "bad_source")
    )
    articles = listed.select(
        "page_id",
        "position",
        reason.alias("reason"),
        F.col("_a.title").alias("title"),
        F.col("_a.url").alias("url"),
    ).where(F.col("reason").isNotNull())

    parsed = with_value(pages.select("page_id", "body"), "_j", F.col("body"), _ARTICLE_LIST)
    parsed = with_value(parsed, "_text", F.col("body"), "string")
    valid_json = F.col("_text").isNotNull()
    empty_pages = parsed.where(F.col("_j.articles").isNull()).select(
        "page_id",
        F.lit(None).cast("int").alias("position"),
        F.when(valid_json, "no_articles").otherwise("bad_json").alias("reason"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("url"),
    )
    return articles.unionByName(empty_pages)
