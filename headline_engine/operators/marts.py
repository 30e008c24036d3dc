"""Staging view and star-schema marts built from the gold layer.

Grain notes.  The source dimension has one row per (source, category) pair
while the fact joins on the source alone, so an article of a source found in
k categories appears k times in the fact and weighs k times in every count
built on it.  ``grain="source"`` builds one dimension row per source instead,
so each staged article appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.functions.keys import article_key, source_key
from headline_engine.functions.scores import (
    fixed_score,
    rounded_mean,
    rounded_mean_from_units,
)
from headline_engine.operators.joins import join_dimension, materialize


def stage(gold: DataFrame, *also: str) -> DataFrame:
    """Rows with a title and a parsed time, rekeyed by URL, score fixed at 4 places.

    Further columns named in ``also`` are kept as they are.
    """
    return gold.where(F.col("title").isNotNull() & F.col("published_at").isNotNull()).select(
        article_key("url", "title", "published_at").alias("article_id"),
        "title",
        "description",
        "url",
        "source",
        "author",
        "category",
        "word_count",
        "published_at",
        F.to_date("published_at").alias("publish_date"),
        "processing_date",
        "sentiment_label",
        fixed_score("sentiment_score").alias("sentiment_score"),
        *also,
    )


def dim_sources(staged: DataFrame, grain: str = "source_category") -> DataFrame:
    """Source dimension with each source's staged-article total.

    Rows are grouped first (partial aggregation before the shuffle), so a
    source holding most articles never lands whole in one task; the total
    per source is then a window over the small grouped table.
    """
    if grain == "source":
        grouped = staged.groupBy("source").agg(F.count(F.lit(1)).alias("total_articles"))
        return grouped.select(
            source_key("source").alias("source_key"),
            F.col("source").alias("source_name"),
            "total_articles",
        )
    if grain != "source_category":
        raise ValueError(f"unknown dimension grain: {grain!r}")
    return dimension_of(staged.groupBy("source", "category").agg(F.count(F.lit(1)).alias("n")))


def dimension_of(pairs: DataFrame) -> DataFrame:
    """Dimension rows from the ``n`` staged articles of each source and category."""
    total = F.sum("n").over(Window.partitionBy("source"))
    return pairs.select(
        source_key("source").alias("source_key"),
        F.col("source").alias("source_name"),
        "category",
        total.cast("long").alias("total_articles"),
    )


def fact_articles(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join of staged rows to the dimension on the source name alone.

    The dimension is materialised and joined by broadcast only when its row
    count is proven small; a NULL source matches nothing and stays once.
    """
    dim, rows = materialize(dim.select("source_key", "source_name"))
    joined = join_dimension(staged, dim, staged["source"] == dim["source_name"], "left", rows=rows)
    return joined.select(*schemas.FACT_COLUMNS)


def trend_sums(df: DataFrame) -> DataFrame:
    """Per date and category: rows, exact score sum with its count, and label counts; these can be added up."""
    units, scored = rounded_mean("sentiment_score", 4)
    label = F.col("sentiment_label")
    return df.groupBy("publish_date", "category").agg(
        F.count(F.lit(1)).alias("article_count"),
        units.alias("_units"),
        scored.alias("_scored"),
        F.count_if(label == "POSITIVE").alias("positive_count"),
        F.count_if(label == "NEGATIVE").alias("negative_count"),
        F.count_if(label == "NEUTRAL").alias("neutral_count"),
    )


def article_counts(staged: DataFrame) -> DataFrame:
    """Staged articles counted by source, category, date and label, with their exact score sum."""
    units, scored = rounded_mean("sentiment_score", 4)
    return staged.groupBy("source", "category", "publish_date", "sentiment_label").agg(
        F.count(F.lit(1)).alias("articles"), units.alias("_units"), scored.alias("_scored")
    )


def fact_counts(counts: DataFrame) -> DataFrame:
    """Fact rows by source, category, date and label from ``article_counts``, without joining any article.

    Each article weighs as many times as its source has dimension rows, one
    per category; without a source it weighs once.
    """
    kinds = F.size(F.collect_set(F.struct("category")).over(Window.partitionBy("source")))
    weight = F.when(F.col("source").isNull(), 1).otherwise(kinds)
    return counts.select(
        F.col("source").alias("source_name"),
        "category",
        "publish_date",
        "sentiment_label",
        *[(F.col(c) * weight).cast("long").alias(n) for c, n in (("articles", "fact_rows"), ("_units", "_units"), ("_scored", "_scored"))],
    )


def trends_of_counts(counts: DataFrame) -> DataFrame:
    """Daily trends from ``fact_counts``."""

    def labelled(label: str):
        return F.sum(F.when(F.col("sentiment_label") == label, F.col("fact_rows")).otherwise(0))

    return trends_of(
        counts.groupBy("publish_date", "category").agg(
            F.sum("fact_rows").alias("article_count"),
            F.sum("_units").alias("_units"),
            F.sum("_scored").alias("_scored"),
            labelled("POSITIVE").alias("positive_count"),
            labelled("NEGATIVE").alias("negative_count"),
            labelled("NEUTRAL").alias("neutral_count"),
        )
    )


def daily_trends_order(trends: DataFrame) -> DataFrame:
    """Newest date first (NULL date first), then category ascending, NULL last."""
    return trends.orderBy(F.desc_nulls_first("publish_date"), F.asc_nulls_last("category"))


def daily_trends(facts: DataFrame) -> DataFrame:
    """Per date and category: rows, exact 4-place mean score, label counts.

    Newest date first (NULL date first), then category ascending, NULL last.
    """
    return daily_trends_order(trends_of(trend_sums(facts)))


def trends_of(sums: DataFrame) -> DataFrame:
    """Trend rows from the sums that ``trend_sums`` gives."""
    return sums.select(
        "publish_date",
        "category",
        "article_count",
        rounded_mean_from_units(F.col("_units"), F.col("_scored"), 4).alias(
            "avg_sentiment_score"
        ),
        "positive_count",
        "negative_count",
        "neutral_count",
    )


def daily_sentiment(gold: DataFrame) -> DataFrame:
    """Warehouse daily table from gold: rows and unrounded mean float score."""
    return gold.groupBy(F.to_date("published_at").alias("publish_date"), "category").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment_score"),
    )


def source_daily_sentiment(staged: DataFrame) -> DataFrame:
    """Per source and publish date over staged rows (no join, each article once)."""
    units, scored = rounded_mean("sentiment_score", 4)
    label = F.col("sentiment_label")
    agg = staged.groupBy("source", "publish_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(label == "POSITIVE").alias("positive_count"),
        F.count_if(label == "NEGATIVE").alias("negative_count"),
        F.count_if(label == "NEUTRAL").alias("neutral_count"),
        units.alias("_units"),
        scored.alias("_scored"),
    )
    return agg.select(
        "source",
        "publish_date",
        "articles",
        "positive_count",
        "negative_count",
        "neutral_count",
        rounded_mean_from_units(F.col("_units"), F.col("_scored"), 4).alias(
            "avg_sentiment_score"
        ),
    )


def category_sentiment_shift(staged: DataFrame) -> DataFrame:
    """Per category and publish date: label shares and their change since the
    category's previous publish date with articles.

    Counts staged rows (each article once, no dimension join).  The window
    runs after the aggregation, over one row per category and day, so a
    category holding most of the articles still orders only its days.  The
    first day of a category has no previous date and NULL changes.
    """
    label = F.col("sentiment_label")
    daily = staged.groupBy("category", "publish_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(label == "POSITIVE").alias("_pos"),
        F.count_if(label == "NEGATIVE").alias("_neg"),
    )
    shares = daily.select(
        "category",
        "publish_date",
        "articles",
        (F.col("_pos") / F.col("articles")).cast("double").alias("positive_share"),
        (F.col("_neg") / F.col("articles")).cast("double").alias("negative_share"),
    )
    previous = Window.partitionBy("category").orderBy("publish_date")
    return shares.select(
        "category",
        "publish_date",
        "articles",
        "positive_share",
        "negative_share",
        F.lag("publish_date").over(previous).alias("previous_date"),
        (F.col("positive_share") - F.lag("positive_share").over(previous)).alias("positive_share_change"),
        (F.col("negative_share") - F.lag("negative_share").over(previous)).alias("negative_share_change"),
    )


def outlet_tone_departure(staged: DataFrame) -> DataFrame:
    """Per outlet and category: the outlet's label shares against its category's.

    The peers are every staged article of the category on the days the
    outlet published in it (the outlet's own articles included), so an
    outlet active only on unusual news days is compared with those days.
    Both sides are aggregated to one row per (outlet, category, day) and
    (category, day) before the join, so a dominant outlet or category adds
    rows per day, not per article, and the join is keyed on unique
    (category, day) rows.
    """
    label = F.col("sentiment_label")
    rows = staged.where(F.col("source").isNotNull())
    outlet_days = rows.groupBy("source", "category", "publish_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == "POSITIVE").alias("pos"),
        F.count_if(label == "NEGATIVE").alias("neg"),
    )
    category_days = staged.groupBy("category", "publish_date").agg(
        F.count(F.lit(1)).alias("peer_n"),
        F.count_if(label == "POSITIVE").alias("peer_pos"),
        F.count_if(label == "NEGATIVE").alias("peer_neg"),
    )
    same_day = (outlet_days["category"].eqNullSafe(category_days["category"])) & (
        outlet_days["publish_date"] == category_days["publish_date"]
    )
    joined = outlet_days.join(category_days, same_day).select(
        outlet_days["source"], outlet_days["category"], "n", "pos", "neg", "peer_n", "peer_pos", "peer_neg"
    )
    totals = joined.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("articles"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum("peer_n").alias("peer_articles"),
        F.sum("peer_pos").alias("peer_pos"),
        F.sum("peer_neg").alias("peer_neg"),
    )

    def share(part: str, whole: str):
        return (F.col(part) / F.col(whole)).cast("double")

    return totals.select(
        "source",
        "category",
        F.col("days").cast("long").alias("days"),
        F.col("articles").cast("long").alias("articles"),
        F.col("peer_articles").cast("long").alias("peer_articles"),
        share("pos", "articles").alias("positive_share"),
        share("peer_pos", "peer_articles").alias("peer_positive_share"),
        share("neg", "articles").alias("negative_share"),
        share("peer_neg", "peer_articles").alias("peer_negative_share"),
    ).select(
        "*",
        (F.col("positive_share") - F.col("peer_positive_share")).alias("positive_gap"),
        (F.col("negative_share") - F.col("peer_negative_share")).alias("negative_gap"),
    )


def source_fanout(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """How many times the source-only join repeats each source's articles."""
    per_source = staged.groupBy("source").agg(F.count(F.lit(1)).alias("staged_rows"))
    cats = dim.groupBy("source_name").agg(F.count(F.lit(1)).alias("category_count"))
    joined = per_source.join(
        cats, per_source["source"].eqNullSafe(cats["source_name"]), "left"
    )
    matched = per_source["source"].isNotNull()
    return joined.select(
        per_source["source"].alias("source_name"),
        F.coalesce("category_count", F.lit(0)).cast("long").alias("category_count"),
        "staged_rows",
        F.when(matched, F.col("staged_rows") * F.col("category_count"))
        .otherwise(F.col("staged_rows"))
        .cast("long")
        .alias("fact_rows"),
    )


def daily_aggregates_compare(daily: DataFrame, trends: DataFrame) -> DataFrame:
    """Gold-based daily sentiment beside fact-based trends, NULL keys matching."""
    g = daily.select(
        F.col("publish_date").alias("g_date"),
        F.col("category").alias("g_cat"),
        F.col("article_count").alias("gold_count"),
        F.col("avg_sentiment_score").alias("gold_avg"),
    )
    t = trends.select(
        F.col("publish_date").alias("t_date"),
        F.col("category").alias("t_cat"),
        F.col("article_count").alias("trend_count"),
        F.col("avg_sentiment_score").alias("trend_avg"),
    )
    on = g["g_date"].eqNullSafe(t["t_date"]) & g["g_cat"].eqNullSafe(t["t_cat"])
    j = g.join(t, on, "full_outer")
    in_gold = F.col("gold_count").isNotNull()
    return j.select(
        F.when(in_gold, F.col("g_date")).otherwise(F.col("t_date")).alias("publish_date"),
        F.when(in_gold, F.col("g_cat")).otherwise(F.col("t_cat")).alias("category"),
        "gold_count",
        "gold_avg",
        "trend_count",
        "trend_avg",
    )


def consistency_checks(
    staged: DataFrame,
    dim: DataFrame,
    facts: DataFrame,
    trends: DataFrame,
    facts_by_source: DataFrame,
) -> DataFrame:
    """Invariants tying staging, dimension, fact and trends together.

    Each check is one global aggregate; the four one-row results are unioned.
    """
    labels_add_up = (
        trends.select(
            (
                F.col("positive_count") + F.col("negative_count") + F.col("neutral_count")
                != F.col("article_count")
            ).alias("bad")
        )
        .agg(F.count_if("bad").alias("violations"))
        .select(F.lit("labels_add_up").alias("check_name"), "violations")
    )

    dim_grain = (
        dim.groupBy("source_name", "category")
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("violations"))
        .select(F.lit("dim_grain").alias("check_name"), "violations")
    )

    # Expected fact rows minus actual fact rows, summed as signed one-row parts.
    per_source = staged.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    cats = dim.groupBy("source_name").agg(F.count(F.lit(1)).alias("k"))
    expected = per_source.join(cats, per_source["source"] == cats["source_name"], "left").select(
        (F.col("n") * F.coalesce("k", F.lit(1))).alias("delta")
    )
    actual = facts.select((-F.lit(1)).cast("long").alias("delta"))
    fact_rows = (
        expected.unionByName(actual)
        .agg(F.abs(F.coalesce(F.sum("delta"), F.lit(0))).alias("violations"))
        .select(F.lit("fact_rows").alias("check_name"), "violations")
    )

    staged_part = staged.select(F.lit(1).cast("long").alias("delta"))
    by_source_part = facts_by_source.select(F.lit(-1).cast("long").alias("delta"))
    source_grain = (
        staged_part.unionByName(by_source_part)
        .agg(F.abs(F.coalesce(F.sum("delta"), F.lit(0))).alias("violations"))
        .select(F.lit("source_grain_rows").alias("check_name"), "violations")
    )

    checks = labels_add_up.unionByName(dim_grain).unionByName(fact_rows).unionByName(source_grain)
    return checks.select(
        "check_name",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("ok"),
    )


def surrogate_keys(gold: DataFrame) -> DataFrame:
    """Staged article key and source key of every gold row."""
    return gold.select(
        "article_id",
        article_key("url", "title", "published_at").alias("article_key"),
        source_key("source").alias("source_key"),
    )


def fixed_scores(gold: DataFrame) -> DataFrame:
    """Each distinct float confidence beside its stored four-place decimal."""
    scores = gold.select(F.col("sentiment_score").alias("score")).distinct()
    return scores.select("score", fixed_score("score").alias("fixed"))
