"""The whole feed as one job, topics on a broker, and gold scored by a saved scorer."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from headline_engine.functions.text import is_scorable
from headline_engine.operators import cleaning, marts, sentiment
from headline_engine.plans import refinement, warehouse
from headline_engine.session import feed_root
from headline_engine.sources import layers, pages, tables
from headline_engine.sources.topics import KafkaTopic
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_feed_gives_the_marts_of_its_pages(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    first = warehouse.feed_to_marts(spark, tables_dir).collect()
    records = pages.to_records(tables.news_pages(spark, tables_dir)).withColumn("load_timestamp", F.current_timestamp())
    words = sentiment.load_lexicon(tables.sentiment_words(spark, tables_dir))
    staged = marts.stage(sentiment.lexicon_sentiment(cleaning.clean(records, refinement.RUN_DATE), *words))
    assert_same(first, marts.fact_articles(staged, marts.dim_sources(staged)).collect())
    assert spark.table("dq_report").count() == 5

    bronze = f"{feed_root(spark, tables_dir)}/bronze"
    rows = layers.read_bronze(spark, bronze).count()
    assert_same(warehouse.feed_to_marts(spark, tables_dir).collect(), first)
    assert layers.read_bronze(spark, bronze).count() == rows + records.count()


class Recorder:
    """Stands in for a session's or DataFrame's reader or writer and notes what it is told."""

    def __init__(self):
        self.told = {}

    def __getattr__(self, name):
        if name in ("readStream", "writeStream", "write"):
            return self

        def noted(*args):
            self.told[args[0] if name == "option" else name] = args[-1] if args else None
            return self

        return noted


def test_a_topic_on_a_broker():
    topic = KafkaTopic("broker.example:9092", options={"maxOffsetsPerTrigger": "1000"})
    reader, writer, stream = Recorder(), Recorder(), Recorder()
    topic.stream(reader)
    assert reader.told == {
        "format": "kafka", "kafka.bootstrap.servers": "broker.example:9092", "subscribe": "raw_news",
        "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000", "load": None,
    }
    topic.publish(writer)
    assert writer.told == {
        "select": "value", "format": "kafka", "kafka.bootstrap.servers": "broker.example:9092", "topic": "raw_news", "save": None,
    }
    topic.publish_stream(stream, "/checkpoint")
    assert stream.told["topic"] == "raw_news" and stream.told["checkpointLocation"] == "/checkpoint"


def test_gold_scored_by_a_saved_scorer(spark, sf_dir):
    refinement.train_sentiment_scorer(spark, sf_dir)
    path = refinement._scorer_path(spark, sf_dir)
    saved = layers.current_version(spark, path)
    gold = refinement.enrich_gold_with_trained_scorer(SparkSession.builder.getOrCreate().newSession(), sf_dir)
    assert layers.current_version(spark, path) == saved  # loaded, not trained again
    rows = gold.withColumn("scorable", is_scorable("description")).collect()
    assert len(rows) == cleaning.clean(tables.bronze_news(spark, sf_dir)).count()
    for row in rows:
        neutral = (row["sentiment_label"], row["sentiment_score"]) == ("NEUTRAL", 0.5)
        assert neutral != row["scorable"] and 0.5 <= row["sentiment_score"] <= 1
    assert {r["sentiment_label"] for r in rows} == {"POSITIVE", "NEGATIVE", "NEUTRAL"}


def test_too_few_labels_to_learn_from(spark, sf_dir, monkeypatch):
    gold = tables.gold_news(spark, sf_dir).where("sentiment_label != 'NEGATIVE'")
    monkeypatch.setattr(tables, "gold_news", lambda *_: gold)
    monkeypatch.setattr(refinement, "_scorer_path", lambda *_: f"{feed_root(spark, 'none')}/scorer")
    tested = refinement.train_sentiment_scorer(spark, sf_dir).collect()
    assert tested and {(r["predicted_label"], r["predicted_score"]) for r in tested} == {("POSITIVE", 0.5)}
    scored = refinement.enrich_gold_with_trained_scorer(spark, sf_dir)
    assert [tuple(r) for r in scored.select("sentiment_label", "sentiment_score").distinct().collect()] == [("NEUTRAL", 0.5)]
