"""Jobs answering feed-analysis questions over bronze and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import analysis, cleaning, components, sentiment, sketches
from headline_engine.plans.refinement import RUN_DATE
from headline_engine.session import checkpoint_root, configure, scratch_path
from headline_engine.sources import changes, tables
from headline_engine.streaming.feeds import kept_articles

# Load time of the previous refresh: rows loaded before it are already in
# silver, rows at or after it arrive as the increment.
PREVIOUS_REFRESH = "2026-05-01 00:00:00"


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.bronze_news(spark, tables_dir)


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.gold_news(spark, tables_dir)


def sighting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story URL: sightings, ids, categories and ingest span, from bronze."""
    return analysis.sighting_counts(_bronze(spark, tables_dir))


def url_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that received several ingest ids, with the stable id they should share."""
    return analysis.url_id_conflicts(_bronze(spark, tables_dir))


def cross_category_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories listed under more than one feed category (dedup keeps one)."""
    return analysis.cross_category_stories(_bronze(spark, tables_dir))


def source_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw outlet spellings that tidy to the same outlet."""
    return analysis.source_name_variants(_bronze(spark, tables_dir))


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication-to-first-sighting lag per category and publish date."""
    return analysis.ingest_latency(_bronze(spark, tables_dir))


def late_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings more than a day after publication, or before it."""
    return analysis.late_sightings(_bronze(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per byline name: articles, outlets, first and last publication, from gold."""
    return analysis.author_activity(_gold(spark, tables_dir))


def hourly_publication_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold articles per category and UTC hour of publication."""
    return analysis.hourly_publication_profile(_gold(spark, tables_dir))


def word_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold articles per category and description word-count bucket."""
    return analysis.word_count_histogram(_gold(spark, tables_dir))


def approx_daily_distinct_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct story URLs per category and ingest day."""
    return sketches.daily_distinct_stories(_bronze(spark, tables_dir))


def approx_distinct_sources_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct outlets publishing each day, from gold."""
    return sketches.distinct_sources_daily(_gold(spark, tables_dir))


def approx_word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of description words per category."""
    return sketches.word_count_quantiles(_gold(spark, tables_dir))


def approx_heavy_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets holding a large share of bronze, with estimated shares."""
    return sketches.heavy_sources(_bronze(spark, tables_dir))


def story_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ids grouped into stories through shared URLs."""
    return components.story_components(_bronze(spark, tables_dir))


def update_silver(increment: DataFrame, root: str, run_date: str = RUN_DATE) -> None:
    """Merge newly landed bronze rows into the silver table under ``root``, by ingest id.

    Beside silver lies the surviving bronze row of every id, from which later
    increments decide.  Only ids whose survivor changes are written.  Silver is
    written first, so an update that failed half-way can simply be run again.
    """
    spark = increment.sparkSession
    checkpoint_root(spark)
    silver, survivors = f"{root}/silver", f"{root}/survivors"
    changes.start(spark, survivors, schemas.BRONZE)
    changed = cleaning.changed_survivors(changes.current(spark, survivors, ["article_id"]), increment).checkpoint()
    rows = cleaning.silver_changes(changed, run_date)
    changes.start(spark, silver, rows.schema)
    number = changes.last_number(spark, silver) + 1
    changes.add(rows, silver, number)
    changes.add(changed, survivors, number)


def upsert_silver_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built at the previous refresh, then merged with the rows loaded since."""
    bronze = _bronze(spark, tables_dir)
    cut = F.to_timestamp(F.lit(PREVIOUS_REFRESH))
    root = scratch_path(spark, "silver-increment")
    update_silver(bronze.where(F.col("load_timestamp") < cut), root)
    update_silver(bronze.where(F.col("load_timestamp") >= cut), root)
    return kept_articles(spark, f"{root}/silver")


def title_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories whose headline changed between sightings."""
    return analysis.title_corrections(_bronze(spark, tables_dir))


def source_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlet's sightings split by feed category."""
    return analysis.source_category_mix(_bronze(spark, tables_dir))


def feed_redundancy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sightings against distinct stories and exact resend repeats."""
    return analysis.feed_redundancy_daily(_bronze(spark, tables_dir))


def description_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and day: description length quantiles and missing descriptions."""
    return analysis.description_length_profile(_gold(spark, tables_dir))


def outlet_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet-days whose sightings leave their trailing seven-day range."""
    return analysis.outlet_volume_anomalies(_bronze(spark, tables_dir))


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories whose word-list label changes between sightings (corrected text)."""
    positive, negative = sentiment.load_lexicon(tables.sentiment_words(spark, tables_dir))
    return analysis.label_changes(sentiment.lexicon_sentiment(_bronze(spark, tables_dir), positive, negative))
