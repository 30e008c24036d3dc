"""Jobs that build the staging view, marts and dashboard answers from gold.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame.  Marts that the warehouse stores are written as
catalog tables first and returned as reads of those tables, so lineage is
cut where the data is shared between jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import analysis, mart_updates, marts, quality, reports
from headline_engine.session import configure
from headline_engine.sources import catalog, tables

# The dashboard explorer's example selection used by the scheduled report.
EXPLORER_CATEGORIES = ["technology", "health"]
EXPLORER_LABELS = ["NEGATIVE", "NEUTRAL"]
# Articles published before this time are in the marts when the update starts.
LOADED_UNTIL = "2026-05-01 00:00:00"
# A deliberately narrow accepted-values list that makes the label check fire.
STRICT_LABELS = ["POSITIVE", "NEGATIVE"]


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return marts.stage(tables.gold_news(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str, grain: str = "source_category") -> DataFrame:
    staged = _staged(spark, tables_dir)
    return marts.fact_articles(staged, marts.dim_sources(staged, grain))


def _fact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows by source, category, date and label, without building the fact."""
    return marts.fact_counts(marts.article_counts(_staged(spark, tables_dir)))


def build_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged articles, exposed as the session view ``stg_articles``."""
    return catalog.replace_view(_staged(spark, tables_dir), "stg_articles")


def build_dim_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source x category dimension, stored as table ``dim_sources``."""
    dim = marts.dim_sources(_staged(spark, tables_dir))
    return catalog.replace_table(dim, "dim_sources")


def dim_sources_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dimension row per source."""
    return marts.dim_sources(_staged(spark, tables_dir), grain="source")


def build_fact_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article fact at the source-category grain, stored as table ``fact_articles``.

    The table is partitioned by category, so the explorer's category
    selection reads only the selected folders.
    """
    stored = catalog.replace_table(_fact(spark, tables_dir), "fact_articles", partition_by="category")
    return stored.select(*schemas.FACT_COLUMNS)


def fact_articles_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article fact against the one-row-per-source dimension."""
    return _fact(spark, tables_dir, grain="source")


def build_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trends over the fact, stored as table ``agg_daily_trends``."""
    trends = marts.daily_trends_order(marts.trends_of_counts(_fact_counts(spark, tables_dir)))
    stored = catalog.replace_table(trends, "agg_daily_trends")
    return marts.daily_trends_order(stored)


def update_marts_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trends after the marts, built from earlier articles, took in the later ones."""
    configure(spark)
    gold = tables.gold_news(spark, tables_dir)
    loaded = F.coalesce(F.col("published_at") < F.to_timestamp(F.lit(LOADED_UNTIL)), F.lit(False))
    mart_updates.start(gold)
    mart_updates.add_articles(gold.where(loaded))
    return marts.daily_trends_order(mart_updates.add_articles(gold.where(~loaded)))


def daily_trends_by_source_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trends over the source-grain fact, each article counted once."""
    return marts.daily_trends(_fact(spark, tables_dir, grain="source"))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold articles and mean confidence per publish date and category."""
    configure(spark)
    return marts.daily_sentiment(tables.gold_news(spark, tables_dir))


def source_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged articles by label and mean confidence per outlet and day."""
    return marts.source_daily_sentiment(_staged(spark, tables_dir))


def category_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily label shares per category and their change since the previous day with articles."""
    return marts.category_sentiment_shift(_staged(spark, tables_dir))


def outlet_tone_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlet's label shares per category beside the category's on the same days."""
    return marts.outlet_tone_departure(_staged(spark, tables_dir))


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten headline words per category and day that rise most against the week before."""
    return analysis.trending_terms(_staged(spark, tables_dir))


def source_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many times the source-only join repeats each outlet's articles."""
    staged = _staged(spark, tables_dir)
    return marts.source_fanout(staged, marts.dim_sources(staged))


def daily_aggregates_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold-based daily sentiment beside fact-based daily trends."""
    configure(spark)
    gold = tables.gold_news(spark, tables_dir)
    staged = marts.stage(gold)
    facts = marts.fact_articles(staged, marts.dim_sources(staged))
    return marts.daily_aggregates_compare(
        marts.daily_sentiment(gold), marts.daily_trends(facts)
    )


def mart_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invariants between staging, dimension, fact and trends, per check."""
    staged = _staged(spark, tables_dir)
    dim = marts.dim_sources(staged)
    facts = marts.fact_articles(staged, dim)
    by_source = marts.fact_articles(staged, marts.dim_sources(staged, grain="source"))
    return marts.consistency_checks(staged, dim, facts, marts.daily_trends(facts), by_source)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged article key and source key of every gold row."""
    configure(spark)
    return marts.surrogate_keys(tables.gold_news(spark, tables_dir))


def fixed_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored confidence beside its four-place decimal."""
    configure(spark)
    return marts.fixed_scores(tables.gold_news(spark, tables_dir))


# Dashboard answers ----------------------------------------------------------


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the dashboard over the article fact."""
    return reports.kpis(_fact_counts(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per sentiment label with shares."""
    return reports.sentiment_distribution(_fact_counts(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per category, largest first."""
    return reports.category_counts(_fact_counts(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean confidence per category, oldest first."""
    return reports.trend_series(marts.trends_of_counts(_fact_counts(spark, tables_dir)))


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 dimension rows with the most staged articles."""
    return reports.top_sources(marts.dim_sources(_staged(spark, tables_dir)))


def top_sources_by_source_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 outlets with the most staged articles."""
    return reports.top_sources(marts.dim_sources(_staged(spark, tables_dir), grain="source"))


def article_explorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows in the explorer's selection, newest first."""
    return reports.explore(_fact(spark, tables_dir), EXPLORER_CATEGORIES, EXPLORER_LABELS)


def explorer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows in the explorer's selection against all fact rows."""
    return reports.explorer_counts(_fact_counts(spark, tables_dir), EXPLORER_CATEGORIES, EXPLORER_LABELS)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values offered by the dashboard's category and label filters."""
    return reports.filter_options(_fact_counts(spark, tables_dir))


def gold_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows per sentiment label."""
    configure(spark)
    return reports.label_counts(tables.gold_news(spark, tables_dir))


# Data-quality checks ----------------------------------------------------------


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without an author (the declared columns cannot be NULL here)."""
    return quality.not_null(_staged(spark, tables_dir), "author").select(
        "article_id", "title", "url", "source", "category", "publish_date"
    )


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged article keys occurring more than once."""
    return quality.unique(_staged(spark, tables_dir), "article_id")


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged labels outside a narrow accepted list, with counts."""
    return quality.accepted_values(_staged(spark, tables_dir), "sentiment_label", STRICT_LABELS)


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared checks on the staged view; report and failing rows are stored."""
    return quality.store_report(_staged(spark, tables_dir))
