"""Reading the stored input tables of a feed deployment.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Only the columns a job selects are read:
Parquet column pruning and filter pushdown come from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headline_engine import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored input table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one stored input table, with a fixed schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def bronze_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sightings: one row per story sighting, never deduplicated."""
    return read_table(spark, tables_dir, "bronze_news", schemas.BRONZE)


def gold_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched layer as stored in the warehouse (``raw_gold_articles``)."""
    return read_table(spark, tables_dir, "gold_news")


def news_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records exactly as a Kafka source delivers them."""
    return read_table(spark, tables_dir, "news_messages", schemas.MESSAGE)


def news_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved API responses, one per category poll."""
    return read_table(spark, tables_dir, "news_pages", schemas.PAGES)


def sentiment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word list of the stand-in sentiment scorer."""
    return read_table(spark, tables_dir, "sentiment_words")
