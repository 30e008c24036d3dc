"""Bronze to silver: deduplication, filters and text tidying.

Order matters and is kept on purpose: deduplication runs before the
filters, so when the chosen sighting of an id fails a filter the article is
lost even if another sighting would pass (``lost_articles`` reports those).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.functions.text import (
    tidy_name,
    title_passes,
    trim_spaces,
    url_passes,
    word_count,
)
from headline_engine.functions.times import parse_published

# Sort order that picks the surviving sighting of an id: the earliest
# ingest text first, then the remaining columns, each ascending, NULLs last.
DEDUP_ORDER = [
    "ingested_at",
    "category",
    "title",
    "description",
    "url",
    "source",
    "author",
    "published_at",
    "load_timestamp",
]


def dedup_order_key(order: list[str] = DEDUP_ORDER) -> Column:
    """A struct whose natural ascending order is the dedup order, NULLs last."""
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*parts)


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one row per key (NULL keys form one group), chosen by DEDUP_ORDER.

    ``row_number() == 1`` plans a partial per-key top-1 before the shuffle,
    so a key holding a third of all rows still ships only one row per map
    task; the result does not depend on input order or file layout.
    """
    keys = keys or ["article_id"]
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in DEDUP_ORDER])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def passes_filters() -> Column:
    """True for rows the cleaner keeps: a long-enough title and a URL."""
    return title_passes("title") & url_passes("url")


def silver_columns(survivors: DataFrame, processing_date: dt.date | str | Column | None = None, *more: Column) -> DataFrame:
    """Derive the silver columns of dedup survivors, followed by ``more``, without filtering."""
    if processing_date is None:
        run_date = F.current_date()
    elif isinstance(processing_date, Column):
        run_date = processing_date
    else:
        run_date = F.lit(str(processing_date)).cast("date")
    return survivors.select(
        "article_id",
        trim_spaces("title").alias("title"),
        "description",
        "url",
        tidy_name("source").alias("source"),
        tidy_name("category").alias("category"),
        "author",
        parse_published("published_at").alias("published_at"),
        word_count("description").alias("word_count"),
        run_date.alias("processing_date"),
        *more,
    )


def to_silver(survivors: DataFrame, processing_date: dt.date | str | Column | None = None) -> DataFrame:
    """Filter dedup survivors and derive the silver columns."""
    return silver_columns(survivors.where(passes_filters()), processing_date)


def silver_changes(survivors: DataFrame, processing_date: dt.date | str | Column | None = None) -> DataFrame:
    """Silver columns of changed survivors, and whether silver keeps the id (``kept``)."""
    return silver_columns(survivors, processing_date, passes_filters().alias("kept"))


def clean(bronze: DataFrame, processing_date: dt.date | str | None = None) -> DataFrame:
    """Silver rows: dedup by ingest id, then filters, then tidy and derive."""
    return to_silver(deduplicate(bronze), processing_date)


def rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze row that does not reach silver, whole, with its reason.

    Losers of the dedup are the multiset difference between bronze and the
    survivors (``exceptAll`` aggregates per distinct row with map-side
    combining, so a hot id is never gathered in one task); survivors that
    fail a filter are tagged with the first failing rule.
    """
    cols = schemas.BRONZE.fieldNames()
    survivors = deduplicate(bronze.select(cols))
    duplicates = bronze.select(cols).exceptAll(survivors).withColumn("reason", F.lit("duplicate"))
    failed = survivors.where(~passes_filters()).withColumn(
        "reason",
        F.when(~title_passes("title"), "short_title").otherwise("missing_url"),
    )
    return duplicates.unionByName(failed)


def lost_articles(bronze: DataFrame) -> DataFrame:
    """Ids whose dedup survivor fails a filter although another sighting passes.

    One grouped aggregate with partial (map-side) combining: the survivor is
    the minimum of the dedup key, the first passing row the minimum over
    passing rows only.
    """
    key = dedup_order_key()
    passes = passes_filters()
    agg = bronze.groupBy("article_id").agg(
        F.min(F.struct(key.alias("k"), F.col("title").alias("title"), passes.alias("ok"))).alias("s"),
        F.min(F.when(passes, F.struct(key.alias("k"), F.col("title").alias("title")))).alias("p"),
        F.count_if(passes).alias("passing_rows"),
    )
    return agg.where(~F.col("s.ok") & (F.col("passing_rows") > 0)).select(
        "article_id",
        F.col("s.title").alias("survivor_title"),
        F.col("p.title").alias("passing_title"),
        "passing_rows",
    )


def normalize_text(bronze: DataFrame) -> DataFrame:
    """Raw and tidied headline, outlet and category, one row per bronze row."""
    return bronze.select(
        "article_id",
        "title",
        "source",
        "category",
        trim_spaces("title").alias("title_clean"),
        tidy_name("source").alias("source_clean"),
        tidy_name("category").alias("category_clean"),
    )


def changed_survivors(survivors: DataFrame, increment: DataFrame) -> DataFrame:
    """The survivors that newly landed bronze rows change or add.

    ``survivors`` holds the dedup survivor of every id seen so far.  Only ids
    present in the increment are decided again, from their old survivor and
    their new rows, so history is never reread.
    """
    columns = schemas.BRONZE.fieldNames()
    landed = deduplicate(increment.select(columns)).withColumn("_new", F.lit(True))
    ids = landed.select(F.col("article_id").alias("_id"))
    before = survivors.join(ids, F.col("article_id").eqNullSafe(F.col("_id")), "left_semi")
    both = landed.unionByName(before.select(*columns, F.lit(False).alias("_new")))
    return deduplicate(both).where("_new").select(columns)
