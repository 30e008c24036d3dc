"""Marts updated load by load equal marts rebuilt from all gold rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import mart_updates, marts
from headline_engine.plans import marts as jobs
from headline_engine.sources import catalog
from tests.compare import assert_same


def made_up_gold(seed, count):
    draw = random.Random(seed)
    rows = []
    for n in range(count):
        day = dt.datetime(2026, 3, draw.randint(1, 6), draw.randrange(24))
        rows.append(
            (
                f"id{n}", draw.choice([f"title {n}", f"title {n}", None]), None, f"u{n // 2}", draw.choice(["a", "b", "c", None]),
                draw.choice(["x", "y", None]), "by", draw.choice([day, day, day, None]), -1, dt.date(2026, 7, 1),
                draw.choice(schemas.LABELS), draw.choice([0.5, 0.98765, 0.61]),
            )
        )
    return rows


def assert_marts_equal_a_rebuild(spark, gold):
    staged = marts.stage(gold)
    dim = marts.dim_sources(staged)
    facts = marts.fact_articles(staged, dim)
    assert_same(spark.table("dim_sources").collect(), dim.collect())
    assert_same(mart_updates.facts(spark).collect(), facts.collect())
    assert_same(spark.table("agg_daily_trends").collect(), marts.daily_trends(facts).collect())


def test_any_split_gives_the_same_marts(spark):
    rows = made_up_gold(1, 60)
    gold = spark.createDataFrame([*rows, (None, *rows[0][1:])], _names())
    mart_updates.start(gold)
    part = F.pmod(F.xxhash64("url", "article_id"), F.lit(3))
    for number in (2, 0, 2, 1, 0):  # some arrive again
        mart_updates.add_articles(gold.where(part == number))
    assert_marts_equal_a_rebuild(spark, gold)


def _names():
    gold = {f.name: f.dataType.simpleString() for f in schemas.GOLD}
    order = ["article_id", "title", "description", "url", "source", "category", "author", "published_at", "word_count"]
    return ", ".join(f"{c} {gold[c]}" for c in [*order, "processing_date", "sentiment_label", "sentiment_score"])


def test_a_load_that_failed_is_taken_back(spark, monkeypatch):
    gold = spark.createDataFrame(made_up_gold(2, 50), _names())
    first, second, third = (gold.where(F.pmod(F.crc32("article_id"), F.lit(3)) == n) for n in range(3))
    mart_updates.start(gold)
    mart_updates.add_articles(first)

    def failing(df, name, column, value):
        if name == "staged_loads":
            raise OSError("made-up failure before the last step")
        catalog.replace_partition(df, name, column, value)

    with monkeypatch.context() as patch:
        patch.setattr(mart_updates, "catalog", type("Failing", (), {"replace_partition": failing, "replace_table": catalog.replace_table}))
        with pytest.raises(OSError):
            mart_updates.add_articles(second)
    mart_updates.add_articles(third)
    assert_marts_equal_a_rebuild(spark, first.unionByName(third))


def test_trends_without_new_facts_are_copied(spark):
    rows = [r for r in made_up_gold(3, 40) if r[1] and r[7]]
    gold = spark.createDataFrame(rows, _names())
    mart_updates.start(gold)
    mart_updates.add_articles(gold)
    # A mark in the stored trends shows which of them a load computes anew.
    marked = spark.table("agg_daily_trends").withColumn("neutral_count", F.lit(-1).cast("long"))
    catalog.replace_table(marked.checkpoint(), "agg_daily_trends")
    source, category = next((r[4], r[5]) for r in rows if r[4] and r[5])
    late = ("new", "a late title", None, "new", source, category, None, dt.datetime(2026, 3, 2), -1, None, "NEUTRAL", 0.5)
    trends = mart_updates.add_articles(spark.createDataFrame([late], _names())).collect()
    assert [(r["publish_date"], r["category"]) for r in trends if r["neutral_count"] != -1] == [(dt.date(2026, 3, 2), category)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_articles_taken_in_two_loads(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = jobs.update_marts_increment(spark, tables_dir).collect()
    assert_same(got, jobs.build_daily_trends(spark, tables_dir).collect())


def test_marts_rebuilt_as_a_whole_cannot_be_added_to(spark, odd_dir):
    gold = spark.createDataFrame(made_up_gold(4, 5), _names())
    mart_updates.start(gold)
    jobs.build_fact_articles(spark, odd_dir)
    with pytest.raises(ValueError):
        mart_updates.add_articles(gold)
