"""Warehouse loading, mart materialisation, replication and the daily refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from headline_engine import schemas
from headline_engine.operators import marts, quality
from headline_engine.plans import refinement
from headline_engine.session import configure, configure_streaming, feed_root, storage_root
from headline_engine.sources import catalog, layers, messages, pages, tables, warehouse
from headline_engine.sources.topics import FolderTopic, Topic
from headline_engine.sources.warehouse import CatalogWarehouse, Warehouse
from headline_engine.streaming import feeds

log = logging.getLogger(__name__)

WAREHOUSE = CatalogWarehouse("analytics")
REPLICA = CatalogWarehouse("analytics_replica")
# Tables the dashboard replica receives.
REPLICATED_TABLES = ["raw_gold_articles", "dim_sources", "fact_articles", "agg_daily_trends"]


def load_gold(spark: SparkSession, gold: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace ``raw_gold_articles`` and ``stg_daily_sentiment`` in the warehouse.

    Returns the daily summary as read back from the warehouse.
    """
    wh.create(spark)
    warehouse.write_table(gold, wh, "raw_gold_articles")
    warehouse.write_table(marts.daily_sentiment(gold), wh, "stg_daily_sentiment")
    return wh.read(spark, "stg_daily_sentiment")


def materialize(gold: DataFrame) -> dict[str, DataFrame]:
    """Staging view, then dimension, fact and trends tables, in dependency order.

    Each mart is built from the stored table before it, so the fact joins
    the stored dimension and the trends read the stored fact.
    """
    staged = catalog.replace_view(marts.stage(gold), "stg_articles")
    dim = catalog.replace_table(marts.dim_sources(staged), "dim_sources")
    fact = catalog.replace_table(marts.fact_articles(staged, dim), "fact_articles", partition_by="category")
    fact = fact.select(*schemas.FACT_COLUMNS)
    trends = catalog.replace_table(marts.daily_trends(fact), "agg_daily_trends")
    return {"stg_articles": staged, "dim_sources": dim, "fact_articles": fact, "agg_daily_trends": trends}


def _object_counts(objects: dict[str, DataFrame], kinds: dict[str, str]) -> DataFrame:
    spark = next(iter(objects.values())).sparkSession
    rows = [(name, kinds.get(name, "table"), df.count()) for name, df in objects.items()]
    return spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")


def load_gold_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold and its daily summary loaded into warehouse tables."""
    configure(spark)
    gold = tables.gold_news(spark, tables_dir)
    return load_gold(spark, gold, WAREHOUSE)


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view and mart tables rebuilt, with their row counts."""
    configure(spark)
    objects = materialize(tables.gold_news(spark, tables_dir))
    return _object_counts(objects, {"stg_articles": "view"})


def replicate_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load gold and the marts into a warehouse, then copy them to a replica."""
    configure(spark)
    gold = tables.gold_news(spark, tables_dir)
    WAREHOUSE.create(spark)
    warehouse.write_table(gold, WAREHOUSE, "raw_gold_articles")
    built = materialize(gold)
    for name in ("dim_sources", "fact_articles", "agg_daily_trends"):
        warehouse.write_table(built[name], WAREHOUSE, name)
    return warehouse.replicate(spark, WAREHOUSE, REPLICA, REPLICATED_TABLES)


def refresh(
    spark: SparkSession,
    bronze: DataFrame,
    words: DataFrame,
    root: str,
    wh: Warehouse,
    run_date: str = refinement.RUN_DATE,
    replica: Warehouse | None = None,
) -> DataFrame:
    """The whole batch refresh in dependency order; row counts per produced table.

    Bronze history becomes silver and gold layers under ``root``; gold is
    loaded into the warehouse; staging and marts are built from the gold just
    written (never from an older copy); the staging checks are stored; and
    the replica, if given, receives gold and the marts.
    """
    configure(spark)
    silver = refinement.build_silver(spark, bronze, f"{root}/silver", run_date)
    gold = refinement.build_gold_lexicon(spark, silver, words, f"{root}/gold")
    daily = load_gold(spark, gold, wh)
    built = materialize(gold)
    report = quality.store_report(built["stg_articles"])
    if replica is not None:
        for name in ("dim_sources", "fact_articles", "agg_daily_trends"):
            warehouse.write_table(built[name], wh, name)
        warehouse.replicate(spark, wh, replica, REPLICATED_TABLES)
    objects = {
        "silver": silver,
        "gold": gold,
        "stg_daily_sentiment": daily,
        **built,
        "dq_report": report,
    }
    rows = [(name, df.count()) for name, df in objects.items()]
    for name, n in rows:
        log.info("refresh: %s holds %d rows", name, n)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh from bronze history to checked marts."""
    configure(spark)
    return refresh(
        spark,
        tables.bronze_news(spark, tables_dir),
        tables.sentiment_words(spark, tables_dir),
        storage_root(spark),
        WAREHOUSE,
    )


def feed(spark: SparkSession, saved_pages: DataFrame, words: DataFrame, topic: Topic, root: str) -> dict[str, DataFrame]:
    """Publish the pages' articles to ``topic`` and bring layers and marts up to date with all its records.

    ``root`` keeps bronze, silver, gold and the stream's checkpoint, so a later
    run decodes only new records.  Articles published again change nothing but
    bronze.  Returns the marts with the report of the staging checks.
    """
    topic.publish(messages.encode(pages.to_records(saved_pages)))
    feeds.ingest_stream(topic.stream(spark), f"{root}/bronze", f"{root}/checkpoint", trigger=None).awaitTermination()
    silver = refinement.build_silver(spark, layers.read_bronze(spark, f"{root}/bronze"), f"{root}/silver")
    built = materialize(refinement.build_gold_lexicon(spark, silver, words, f"{root}/gold"))
    return {**built, "dq_report": quality.store_report(built["stg_articles"])}


def feed_to_marts(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """The article fact of all saved pages, taken through topic, layers and marts in one job.

    The topic is a folder beside the layers unless another one, such as a
    ``KafkaTopic``, is given.
    """
    configure_streaming(spark)
    root = feed_root(spark, tables_dir)
    words = tables.sentiment_words(spark, tables_dir)
    marts_built = feed(spark, tables.news_pages(spark, tables_dir), words, topic or FolderTopic(f"{root}/{schemas.TOPIC}"), root)
    return marts_built["fact_articles"]
