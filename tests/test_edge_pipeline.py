"""Hand-built bronze rows run through cleaning, scoring and the marts.

All rows below are made up for the test.  Every row is a sighting of a story
with a deliberate quirk: padded or short titles, missing links and dates,
a NULL source, a corrected title that loses the dedup, a URL seen under two
ids, and a malformed message whose columns are all NULL.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import cleaning, marts, quality, reports, sentiment

LOAD = dt.datetime(2024, 3, 3, 0, 0, 0)


def _bronze_rows():
    rows = [
        ("a1", "Chip output climbs again", "good good news", "u1", " Wire ", "technology", "2024-03-01T10:00:00Z"),
        ("a1", "Chip output climbs again", "good good news", "u1", " Wire ", "business", "2024-03-01T10:00:00Z"),
        ("a2", "Markets slide at the close", "bad  day ", "u2", "WIRE", "business", "2024-03-01T23:59:59Z"),
        ("a3", "Exactly 10", "good news", "u3", "Lab", "science", "2024-03-02T00:00:00Z"),
        ("a4", "    Brief    ", None, "u4", "Lab", "science", "2024-03-02T00:00:00Z"),
        ("a5", "Story without a link", "good news", None, "Lab", "science", "2024-03-02T00:00:00Z"),
        ("a6", "Story without a date", "", "u6", "Lab", "science", ""),
        ("a7", "Story without a source", " ok ", "u7", None, "health", "2024-03-02T08:00:00Z"),
        ("a8", "Short", "good news", "u8", "Lab", "science", "2024-03-02T09:00:00Z"),
        ("a8", "A longer corrected title", "good news", "u8", "Lab", "science", "2024-03-02T09:00:00Z"),
        ("a9", "Chip output climbs again", "good good news", "u1", "Wire", "technology", "2024-03-01T10:00:00Z"),
        (None, None, None, None, None, None, None),
    ]
    out = []
    for i, (aid, title, desc, url, source, cat, pub) in enumerate(rows):
        ingested = None if aid is None else f"2024-03-03T00:00:{i:02d}"
        out.append((aid, title, desc, url, source, cat, "someone", pub, ingested, LOAD))
    return out


@pytest.fixture(scope="module")
def built(spark):
    bronze = spark.createDataFrame(_bronze_rows(), schemas.BRONZE)
    silver = cleaning.clean(bronze, "2024-03-05").cache()
    gold = sentiment.lexicon_sentiment(silver, ["good"], ["bad"]).cache()
    staged = marts.stage(gold).cache()
    dim = marts.dim_sources(staged).cache()
    fact = marts.fact_articles(staged, dim).cache()
    return {"bronze": bronze, "silver": silver, "gold": gold, "staged": staged, "dim": dim, "fact": fact}


def test_layer_row_counts(built):
    assert cleaning.deduplicate(built["bronze"]).count() == 10
    assert built["silver"].count() == 6
    assert built["gold"].count() == 6
    assert built["staged"].count() == 5
    assert built["dim"].count() == 4
    assert built["fact"].count() == 8


def test_silver_values(built):
    rows = {r.article_id: r for r in built["silver"].collect()}
    assert set(rows) == {"a1", "a2", "a4", "a6", "a7", "a9"}
    assert rows["a1"].category == "technology" and rows["a1"].source == "wire"
    assert rows["a1"].word_count == 3
    assert rows["a2"].word_count == 4
    assert rows["a4"].title == "Brief" and rows["a4"].word_count == -1
    assert rows["a6"].word_count == 1 and rows["a6"].published_at is None
    assert rows["a7"].word_count == 3 and rows["a7"].source is None
    assert rows["a1"].published_at == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert all(r.processing_date == dt.date(2024, 3, 5) for r in rows.values())


def test_gold_labels(built):
    counts = {r.sentiment_label: r.label_count for r in reports.label_counts(built["gold"]).collect()}
    assert counts == {"POSITIVE": 2, "NEGATIVE": 1, "NEUTRAL": 3}
    scores = {r.article_id: r.sentiment_score for r in built["gold"].collect()}
    assert scores["a1"] == pytest.approx(0.75)
    assert scores["a2"] == pytest.approx(2 / 3)


def test_daily_sentiment_keeps_null_date(built):
    rows = marts.daily_sentiment(built["gold"]).collect()
    assert len(rows) == 5
    assert any(r.publish_date is None for r in rows)


def test_dimension_rows(built):
    rows = {(r.source_name, r.category, r.total_articles) for r in built["dim"].collect()}
    assert rows == {("wire", "technology", 3), ("wire", "business", 3), ("lab", "science", 1), (None, "health", 1)}


def test_daily_trends_values_and_order(built):
    rows = [tuple(r) for r in marts.daily_trends(built["fact"]).collect()]
    assert rows == [
        (dt.date(2024, 3, 2), "health", 1, Decimal("0.5000"), 0, 0, 1),
        (dt.date(2024, 3, 2), "science", 1, Decimal("0.5000"), 0, 0, 1),
        (dt.date(2024, 3, 1), "business", 2, Decimal("0.6667"), 0, 2, 0),
        (dt.date(2024, 3, 1), "technology", 4, Decimal("0.7500"), 4, 0, 0),
    ]


def test_kpis(built):
    row = reports.kpis(built["fact"]).first()
    assert (row.total_articles, row.categories, row.sources) == (8, 4, 2)
    assert row.avg_sentiment == Decimal("0.667")


def test_unique_check_fires_on_repeated_url(built):
    bad = quality.unique(built["staged"], "article_id").collect()
    assert len(bad) == 1 and bad[0].n_records == 2


def test_source_grain_counts_each_article_once(built):
    dim = marts.dim_sources(built["staged"], grain="source")
    fact = marts.fact_articles(built["staged"], dim)
    assert fact.count() == built["staged"].count()


def test_dedup_is_order_independent(spark, built):
    shuffled = built["bronze"].repartition(7).orderBy(F.rand(3))
    a = sorted(map(tuple, cleaning.deduplicate(built["bronze"]).collect()), key=str)
    b = sorted(map(tuple, cleaning.deduplicate(shuffled).collect()), key=str)
    assert a == b
    again = sorted(map(tuple, cleaning.deduplicate(cleaning.deduplicate(built["bronze"])).collect()), key=str)
    assert again == a


def test_lost_article_reported(built):
    rows = cleaning.lost_articles(built["bronze"]).collect()
    assert [(r.article_id, r.survivor_title, r.passing_title, r.passing_rows) for r in rows] == [
        ("a8", "Short", "A longer corrected title", 1)
    ]


def test_rejects_complete_bronze(built):
    rejected = cleaning.rejects(built["bronze"])
    reasons = sorted((r.article_id or "", r.reason) for r in rejected.collect())
    assert reasons == sorted([
        ("a1", "duplicate"),
        ("a3", "short_title"),
        ("a5", "missing_url"),
        ("a8", "duplicate"),
        ("a8", "short_title"),
        ("", "short_title"),
    ])
    kept = cleaning.deduplicate(built["bronze"]).where(cleaning.passes_filters())
    total = kept.count() + rejected.count()
    assert total == built["bronze"].count()
