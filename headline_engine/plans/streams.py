"""Streaming jobs run to completion over the stored topic, page and bronze tables.

Each job streams a stored table with the file source, processes everything
available (``availableNow``) with a checkpoint, and returns what its sink
holds afterwards.  In production the same functions run with a Kafka source
and a processing-time trigger until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headline_engine import schemas
from headline_engine.operators import marts, sentiment
from headline_engine.plans.refinement import RUN_DATE
from headline_engine.session import configure_streaming, scratch_path, ship_package
from headline_engine.sources import changes, layers, pages, tables
from headline_engine.sources.files import is_directory
from headline_engine.sources.topics import FolderTopic, Topic
from headline_engine.streaming import feeds, trends


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Stream a stored table: its folder of part files, or its single file."""
    configure_streaming(spark)
    path = tables.table_path(tables_dir, name)
    if is_directory(spark, path):
        return feeds.file_stream(spark, path, schema)
    return feeds.file_stream(spark, tables_dir, schema, file_glob=f"{name}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_topic_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records decoded into the bronze JSON layer, read back."""
    messages = _stream(spark, tables_dir, "news_messages", schemas.MESSAGE)
    root = scratch_path(spark, "bronze-stream")
    _run(feeds.ingest_stream(messages, f"{root}/bronze", f"{root}/checkpoint", trigger=None))
    return layers.read_bronze(spark, f"{root}/bronze")


def stream_pages_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages turned into keyed topic records as they land."""
    page_stream = _stream(spark, tables_dir, "news_pages", schemas.PAGES)
    root = scratch_path(spark, "producer-stream")
    records = pages.to_records(page_stream)
    _run(feeds.records_to_topic(records, f"{root}/topic", f"{root}/checkpoint"))
    written = spark.read.parquet(f"{root}/topic")
    return written.select(*records.columns)


def stream_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running topic record counts per decoded category."""
    messages = _stream(spark, tables_dir, "news_messages", schemas.MESSAGE)
    root = scratch_path(spark, "category-counts")
    _run(feeds.category_counts(messages, f"{root}/counts", f"{root}/checkpoint"))
    return changes.current(spark, f"{root}/counts", ["category"])


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingest id passed on once from the topic stream."""
    messages = _stream(spark, tables_dir, "news_messages", schemas.MESSAGE)
    root = scratch_path(spark, "dedup-stream")
    _run(feeds.dedup_messages(messages, f"{root}/ids", f"{root}/checkpoint"))
    return changes.current(spark, f"{root}/ids", ["article_id"])


def stream_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records and distinct ids per category and publish hour, late ones kept."""
    messages = _stream(spark, tables_dir, "news_messages", schemas.MESSAGE)
    root = scratch_path(spark, "hourly-volume")
    _run(feeds.hourly_volume(messages, f"{root}/per_id", f"{root}/checkpoint"))
    return feeds.hourly_volume_table(spark, f"{root}/per_id")


def stream_hourly_volume_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly topic volume with windows closed after a lateness bound."""
    messages = _stream(spark, tables_dir, "news_messages", schemas.MESSAGE)
    root = scratch_path(spark, "hourly-volume-wm")
    _run(feeds.hourly_volume_watermarked(messages, f"{root}/windows", f"{root}/checkpoint"))
    schema = "category string, window_start timestamp, records bigint, distinct_ids_est bigint"
    return spark.read.schema(schema).parquet(f"{root}/windows")


def stream_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current from the bronze stream by merging each batch."""
    bronze = _stream(spark, tables_dir, "bronze_news", schemas.BRONZE)
    root = scratch_path(spark, "silver-stream")
    _run(feeds.silver_upsert(bronze, f"{root}/silver", f"{root}/checkpoint", RUN_DATE))
    return feeds.kept_articles(spark, f"{root}/silver")


def stream_gold_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold kept current from the bronze stream with the word-list scorer."""
    bronze = _stream(spark, tables_dir, "bronze_news", schemas.BRONZE)
    positive, negative = sentiment.load_lexicon(tables.sentiment_words(spark, tables_dir))
    root = scratch_path(spark, "gold-stream")
    _run(feeds.gold_upsert(bronze, f"{root}/gold", f"{root}/checkpoint", RUN_DATE, positive, negative))
    return feeds.kept_articles(spark, f"{root}/gold")


def stream_daily_trends(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Daily trends after streaming all records of ``topic``, or of the stored topic table."""
    configure_streaming(spark)
    ship_package(spark)
    positive, negative = sentiment.load_lexicon(tables.sentiment_words(spark, tables_dir))
    topic = topic or FolderTopic(tables.table_path(tables_dir, "news_messages"))
    trends.store_trends(spark.createDataFrame([], trends.COUNTS))
    trends.follow_topic(spark, topic, positive, negative, scratch_path(spark, "trend-stream"), trigger=None)
    return marts.daily_trends_order(spark.table("agg_daily_trends"))
