"""Trends kept by the streams equal the batch rules applied to all records at once."""

import random

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import cleaning, marts, sentiment
from headline_engine.plans import streams
from headline_engine.session import scratch_path, ship_package
from headline_engine.sources import messages, tables
from headline_engine.sources.topics import FolderTopic
from headline_engine.streaming import trends
from tests.compare import assert_same

WORDS = ["good"], ["bad"]


def batch_trends(records, positive, negative):
    silver = cleaning.clean(messages.to_bronze(records), "2026-07-01")
    staged = marts.stage(sentiment.lexicon_sentiment(silver, positive, negative))
    return marts.daily_trends(marts.fact_articles(staged, marts.dim_sources(staged)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_topic(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = streams.stream_daily_trends(spark, tables_dir).collect()
    words = sentiment.load_lexicon(tables.sentiment_words(spark, tables_dir))
    assert_same(got, batch_trends(tables.news_messages(spark, tables_dir), *words).collect())


def made_up_records(seed, count):
    """Few ids seen often, so that later records replace earlier survivors; some lack an id or a usable title."""
    draw = random.Random(seed)
    return [
        (
            draw.choice(["a", "b", "c", "d", None]),
            draw.choice(["a long enough title", "another title\x00", "short", None]),
            draw.choice([None, "good news today", "bad news today", "plain"]),
            draw.choice(["u", "u", None]), draw.choice(["s", " S ", "t", None]), draw.choice(["x", "y", None]), None,
            draw.choice(["2026-03-01T10:00:00Z", "2026-03-02T10:00:00Z", "soon"]),
            draw.choice([None, "", *(f"2026-03-0{n}" for n in range(1, 9))]),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_restarts_and_order_do_not_matter(spark, seed):
    ship_package(spark)
    root = scratch_path(spark, "trend-test")
    topic = FolderTopic(f"{root}/topic", max_files=1)
    records = messages.encode(spark.createDataFrame(made_up_records(seed, 60), schemas.RECORD)).checkpoint()
    broken = spark.createDataFrame([(b"a", b"{\"article_id\":"), (None, None)], "key binary, value binary")
    parts = [records.where(F.pmod(F.xxhash64("value"), F.lit(3)) == n) for n in range(3)]
    for part in (parts[0], parts[1].unionByName(broken), parts[2].unionByName(parts[0])):
        topic.publish(part.coalesce(2))
        trends.follow_topic(spark, topic, *WORDS, f"{root}/streams", trigger=None)
        seen = spark.read.schema(schemas.MESSAGE).parquet(topic.path)
        assert_same(spark.table("agg_daily_trends").collect(), batch_trends(seen, *WORDS).collect())


def test_order_text_sorts_like_the_columns(spark):
    draw = random.Random(4)
    values = ["", "a", "ab", "b", "\x00", "a\x00", "a\x01", "é", "😀", None]
    frame = spark.createDataFrame([(draw.choice(values), draw.choice(values)) for _ in range(200)], "a string, b string").distinct()
    by_text = [tuple(r)[:2] for r in frame.withColumn("t", trends.order_text(["a", "b"])).orderBy("t").collect()]
    assert by_text == [tuple(r) for r in frame.orderBy(F.asc_nulls_last("a"), F.asc_nulls_last("b")).collect()]
