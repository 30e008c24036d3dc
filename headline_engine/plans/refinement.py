"""Jobs that refine bronze history into silver and gold, and inspect the steps.

The silver and gold layers are written once per run to fixed folders under the
storage root, where later jobs find them; later steps read the written layers,
so sentiment scoring runs once and no plan is recomputed by a second action.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headline_engine.functions.text import is_scorable, model_text, word_count as count_words
from headline_engine.functions.times import parse_published as parse_time
from headline_engine.operators import cleaning, reports, sentiment, trained_scorer
from headline_engine.session import configure, feed_root, scratch_path, storage_root
from headline_engine.sources import layers, tables

log = logging.getLogger(__name__)

# Fixed run date of the scheduled refresh, so reruns give identical layers.
RUN_DATE = "2026-07-01"


def write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write a layer and return the rows written, counted during the write."""
    obs = Observation(name)
    layers.write_layer(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    rows = obs.get["rows"]
    log.info("%s: %d rows written to %s", name, rows, path)
    return rows


def build_silver(spark: SparkSession, bronze: DataFrame, path: str, run_date: str = RUN_DATE) -> DataFrame:
    """Clean all bronze history into silver at ``path``; return the written layer."""
    read = Observation("bronze_read")
    bronze = bronze.observe(read, F.count(F.lit(1)).alias("rows"))
    if write_counted(cleaning.clean(bronze, run_date), path, "silver"):
        # Spark drops the count of a scan when it finds that nothing follows from it.
        log.info("bronze: %d rows read", read.get["rows"])
    return layers.read_silver(spark, path)


def build_gold_lexicon(
    spark: SparkSession, silver: DataFrame, words: DataFrame, path: str
) -> DataFrame:
    """Score silver with the word-list scorer into gold at ``path``."""
    positive, negative = sentiment.load_lexicon(words)
    return write_gold(spark, sentiment.lexicon_sentiment(silver, positive, negative), path)


def write_gold(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Replace the gold layer at ``path``, log its rows per label and return it as written."""
    write_counted(scored, path, "gold")
    gold = layers.read_gold(spark, path)
    for row in reports.label_counts(gold).collect():  # at most a few label rows
        log.info("gold label %s: %d rows", row["sentiment_label"], row["label_count"])
    return gold


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return build_silver(spark, tables.bronze_news(spark, tables_dir), f"{storage_root(spark)}/silver")


def _layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write silver and gold of one refresh; return both written layers."""
    silver = _silver(spark, tables_dir)
    words = tables.sentiment_words(spark, tables_dir)
    return silver, build_gold_lexicon(spark, silver, words, f"{storage_root(spark)}/gold")


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir)[1]


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.bronze_news(spark, tables_dir)


def clean_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver layer from all bronze history (written, then read back)."""
    return _silver(spark, tables_dir)


def dedup_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze row per ingest id, chosen by the dedup order."""
    return cleaning.deduplicate(_bronze(spark, tables_dir))


def clean_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that do not reach silver, written to a quarantine folder."""
    path = scratch_path(spark, "quarantine")
    rejected = cleaning.rejects(_bronze(spark, tables_dir))
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dedup_lost_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids lost because their dedup survivor failed a filter."""
    return cleaning.lost_articles(_bronze(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and tidied headline, outlet and category of every bronze row."""
    return cleaning.normalize_text(_bronze(spark, tables_dir))


def parse_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct publish-time text with its parsed UTC instant."""
    values = _bronze(spark, tables_dir).select("published_at").distinct()
    return values.select("published_at", parse_time("published_at").alias("published_ts"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description with its word count."""
    values = _bronze(spark, tables_dir).select("description").distinct()
    return values.select("description", count_words("description").alias("word_count"))


def scorable_text_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description: whether it is scored and the text the model sees."""
    values = _bronze(spark, tables_dir).select("description").distinct()
    return values.select(
        "description",
        is_scorable("description").alias("scorable"),
        model_text("description").alias("model_text"),
    )


def enrich_gold_with_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold layer scored with the word-list stand-in (written, then read back)."""
    return _gold(spark, tables_dir)


def _scorer_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{feed_root(spark, tables_dir)}/sentiment_scorer"


def _trained(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, PipelineModel | None]:
    """Train a scorer on the stored labels and keep it for later jobs; also return the labelled rows."""
    labelled = trained_scorer.labelled_rows(tables.gold_news(spark, tables_dir))
    model = trained_scorer.train(labelled.where("NOT held_out"))
    if model is None:
        log.warning("the stored rows lack a label to learn from; no scorer is kept")
        return labelled, None
    trained_scorer.save(model, spark, _scorer_path(spark, tables_dir))
    return labelled, trained_scorer.load(spark, _scorer_path(spark, tables_dir))


def train_sentiment_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for unseen stories by a scorer trained on the stored labels, which is saved for later jobs."""
    labelled, model = _trained(configure(spark), tables_dir)
    tested = trained_scorer.predict(labelled.where("held_out"), model)
    right = tested.agg(F.avg((F.col("predicted_label") == F.col("sentiment_label")).cast("int"))).first()[0]
    log.info("sentiment scorer: held-out accuracy %s", right)
    return tested.select("article_id", "sentiment_label", "predicted_label", "predicted_score")


def enrich_gold_with_trained_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold layer scored by the scorer an earlier job saved, or by a new one if there is none."""
    silver = _silver(spark, tables_dir)
    model = trained_scorer.load(spark, _scorer_path(spark, tables_dir)) or _trained(spark, tables_dir)[1]
    return write_gold(spark, trained_scorer.enrich(silver, model), f"{storage_root(spark)}/gold")


def lexicon_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse gold labels against the word-list labels, per category."""
    configure(spark)
    gold = tables.gold_news(spark, tables_dir)
    positive, negative = sentiment.load_lexicon(tables.sentiment_words(spark, tables_dir))
    stored = gold.select("category", "description", F.col("sentiment_label").alias("gold_label"))
    return (
        sentiment.lexicon_sentiment(stored, positive, negative)
        .groupBy("category", "gold_label", F.col("sentiment_label").alias("lexicon_label"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category in bronze, silver and gold of one refresh."""
    bronze = _bronze(spark, tables_dir)
    silver, gold = _layers(spark, tables_dir)
    parts = [
        df.groupBy("category")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("layer"), "category", "row_count")
        for name, df in (("bronze", bronze), ("silver", silver), ("gold", gold))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
