"""Dashboard questions answered over the marts.

Functions that only count take the article fact, or instead the rows that
``marts.fact_counts`` gives: those are counted before the source dimension is
joined, so no single article passes through the join.

Every function returns a lazy DataFrame; only the small results are ever
collected by a caller.  Counts are exact (no approximate distinct), and every
ordering names its NULL placement and a tie-breaker, so top-k results repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_engine.functions.scores import rounded_mean_from_units, score_units

# Rows the dashboard's top-sources chart shows.
TOP_SOURCES = 15


def _counted(facts: DataFrame) -> DataFrame:
    """Fact rows as counts of one; counted rows stay as they are."""
    if "fact_rows" in facts.columns:
        return facts
    units = score_units("sentiment_score")
    return facts.withColumns({"fact_rows": F.lit(1), "_units": units, "_scored": units.isNotNull().cast("int")})


def _rows(condition: Column | None = None) -> Column:
    """The number of fact rows, all or those that meet the condition; 0 for none."""
    rows = F.col("fact_rows") if condition is None else F.when(condition, F.col("fact_rows"))
    return F.coalesce(F.sum(rows), F.lit(0)).cast("long")


def kpis(facts: DataFrame) -> DataFrame:
    """One row: fact rows, distinct categories, distinct sources, mean score to 3 places."""
    agg = _counted(facts).agg(
        _rows().alias("total_articles"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("source_name").alias("sources"),
        F.sum("_units").alias("_units"),
        F.sum("_scored").alias("_scored"),
    )
    return agg.select(
        "total_articles",
        "categories",
        "sources",
        rounded_mean_from_units(F.col("_units"), F.col("_scored"), 3).alias("avg_sentiment"),
    )


def sentiment_distribution(facts: DataFrame) -> DataFrame:
    """(sentiment, article_count, share), largest first, NULL labels left out."""
    counts = (
        _counted(facts)
        .where(F.col("sentiment_label").isNotNull())
        .groupBy(F.col("sentiment_label").alias("sentiment"))
        .agg(_rows().alias("article_count"))
    )
    # The window spans the few label rows only, after the aggregation.
    total = F.sum("article_count").over(Window.partitionBy())
    return counts.select(
        "sentiment",
        "article_count",
        (F.col("article_count") / total).cast("double").alias("share"),
    ).orderBy(F.desc("article_count"), F.asc("sentiment"))


def category_counts(facts: DataFrame) -> DataFrame:
    """(category, article_count), largest first, NULL category left out."""
    return (
        _counted(facts)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(_rows().alias("article_count"))
        .orderBy(F.desc("article_count"), F.asc("category"))
    )


def trend_series(trends: DataFrame) -> DataFrame:
    """Mean score per category and date, oldest date first."""
    return trends.select("publish_date", "category", "avg_sentiment_score").orderBy(
        F.asc_nulls_last("publish_date"), F.asc_nulls_last("category")
    )


def top_sources(dim: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """The k dimension rows with the highest totals, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition, so the whole dimension is never sorted.
    """
    has_category = "category" in dim.columns
    order = [F.desc("total_articles"), F.asc_nulls_last("source_name")]
    if has_category:
        order.append(F.asc_nulls_last("category"))
    top = dim.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    cols = [rank.alias("rank"), "source_name"]
    if has_category:
        cols.append("category")
    cols.append("total_articles")
    return top.select(*cols).orderBy("rank")


def selection(column: str, values: Sequence[str | None] | None) -> Column:
    """Membership test of a dashboard selection.

    ``None`` selects everything, an empty list nothing, and a ``None`` inside
    the list matches NULL (which ``isin`` alone would miss).  The condition
    is left as a plain ``IN`` so Parquet can push it down and a partitioned
    table can prune its folders; a NULL result counts as not selected.
    """
    if values is None:
        return F.lit(True)
    concrete = [v for v in values if v is not None]
    cond = F.col(column).isin(concrete) if concrete else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def explore(
    facts: DataFrame,
    categories: Sequence[str | None] | None = None,
    labels: Sequence[str | None] | None = None,
) -> DataFrame:
    """Fact rows in both selections, newest publish date first, no limit."""
    keep = selection("category", categories) & selection("sentiment_label", labels)
    return (
        facts.where(keep)
        .select(
            "title",
            "category",
            "sentiment_label",
            "sentiment_score",
            "publish_date",
            "source_name",
        )
        .orderBy(F.desc_nulls_last("publish_date"), F.asc_nulls_last("title"))
    )


def explorer_counts(
    facts: DataFrame,
    categories: Sequence[str | None] | None = None,
    labels: Sequence[str | None] | None = None,
) -> DataFrame:
    """Rows matching the explorer's selections, and all rows, in one pass."""
    keep = selection("category", categories) & selection("sentiment_label", labels)
    return _counted(facts).agg(_rows(keep).alias("matching"), _rows().alias("total"))


def filter_options(facts: DataFrame, columns: Sequence[str] = ("category", "sentiment_label")) -> DataFrame:
    """Distinct values (NULL included) offered by each dashboard filter."""
    parts = [
        facts.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct()
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_counts(gold: DataFrame) -> DataFrame:
    """Gold rows per sentiment label, before any join repeats them."""
    return gold.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("label_count"))


def coerce_numeric(df: DataFrame, doubles: Sequence[str] = (), longs: Sequence[str] = ()) -> DataFrame:
    """Make score-like columns double and count-like columns bigint.

    Values that cannot be parsed become NULL instead of failing the query,
    which is what a dashboard reading replica tables of unknown types needs.
    """
    out = df
    for c in doubles:
        out = out.withColumn(c, F.col(c).try_cast("double"))
    for c in longs:
        out = out.withColumn(c, F.col(c).try_cast("bigint"))
    return out
