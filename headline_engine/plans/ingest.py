"""Jobs over the ingest side: saved pages, topic records and their checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.operators import analysis
from headline_engine.session import configure, scratch_path
from headline_engine.sources import messages, pages, tables

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.news_pages(spark, tables_dir)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.news_messages(spark, tables_dir)


def publish_records(records: DataFrame, topic_path: str) -> DataFrame:
    """Publish records as keyed messages to a topic folder; return what was sent.

    Each record is written once, with its message key and value, so the pages
    are parsed a single time; the per-category report is a grouped count over
    the written folder.
    """
    out = records.select("*", messages.message_key(), messages.message_value())
    out.write.mode("errorifexists").partitionBy("category").parquet(topic_path)
    written = records.sparkSession.read.schema(out.schema).parquet(topic_path)
    per_category = written.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()
    for row in sorted(per_category, key=lambda r: str(r["category"])):
        log.info("sent %d messages for %s", row["n"], row["category"])
    return written.select(*records.columns)


def publish_pages_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the producer builds from saved pages, published to a topic folder."""
    records = pages.to_records(_pages(spark, tables_dir))
    return publish_records(records, scratch_path(spark, "topic-raw_news"))


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article listed on the saved pages, with its raw fields."""
    return pages.flatten_pages(_pages(spark, tables_dir))


def page_article_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and listed articles the producer cannot publish, with reasons."""
    return pages.rejects(_pages(spark, tables_dir))


def headline_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each story stays in a category's headline pages."""
    return analysis.headline_persistence(pages.flatten_pages(_pages(spark, tables_dir)))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records decoded into the nine record fields, with their position."""
    return messages.decode(_messages(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that cannot be decoded or lack a usable id, with reasons."""
    return messages.quarantine(_messages(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records encoded as keyed topic messages (JSON with nulls kept)."""
    configure(spark)
    return messages.encode(tables.bronze_news(spark, tables_dir))


def message_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records sent more than once, byte for byte."""
    return messages.resend_report(_messages(spark, tables_dir))
