"""Physical plans: pruning, pushdown, partial aggregation, broadcast, no Python.

Row order is part of several results, so it is checked here as well.
"""

import datetime as dt

from headline_engine.operators import cleaning, marts, reports, sentiment
from headline_engine.plans import marts as mart_jobs
from headline_engine.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dedup_limits_rows_per_key_before_the_shuffle(spark, sf_dir):
    text = plan(cleaning.deduplicate(tables.bronze_news(spark, sf_dir)))
    assert text.count("WindowGroupLimit") >= 2
    first_limit = text.rfind("WindowGroupLimit")
    assert "Exchange" in text[:first_limit]


def test_staging_prunes_columns_and_pushes_filters(spark, sf_dir):
    trends = marts.daily_trends(marts.stage(tables.gold_news(spark, sf_dir)))
    text = plan(trends)
    assert "PushedFilters: [IsNotNull(title), IsNotNull(published_at)]" in text
    scan = text[text.find("ReadSchema"):]
    scan = scan[: scan.find(">") + 1]
    assert "description" not in scan and "author" not in scan


def test_fact_join_broadcasts_the_checked_dimension(spark, sf_dir):
    staged = marts.stage(tables.gold_news(spark, sf_dir))
    fact = marts.fact_articles(staged, marts.dim_sources(staged))
    fact.count()
    text = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_word_list_scoring_has_no_python(spark, sf_dir):
    gold = tables.gold_news(spark, sf_dir)
    scored = sentiment.lexicon_sentiment(gold.select("article_id", "description"), ["good"], ["bad"])
    text = plan(scored)
    assert "Python" not in text and "ArrowEval" not in text
    physical = scored._jdf.queryExecution().executedPlan().toString()
    assert physical.count("regexp_extract_all(") == 2


def test_explorer_prunes_fact_partitions(spark, sf_dir):
    fact = mart_jobs.build_fact_articles(spark, sf_dir)
    text = plan(reports.explore(fact, ["technology", "health"], ["NEGATIVE", "NEUTRAL"]))
    pruning = text[text.find("PartitionFilters"):]
    assert pruning.startswith("PartitionFilters: [") and "technology" in pruning[:120]
    assert "PushedFilters: [In(sentiment_label" in text


def test_counts_join_no_article(spark, sf_dir):
    for job in (mart_jobs.dashboard_kpis, mart_jobs.category_counts, mart_jobs.explorer_counts, mart_jobs.trend_series):
        assert "Join" not in plan(job(spark, sf_dir))


def test_result_orders(spark, sf_dir):
    trends = mart_jobs.build_daily_trends(spark, sf_dir).collect()
    keys = [(r.publish_date, r.category) for r in trends]
    newest_first = sorted(
        keys, key=lambda k: (k[0] is not None, -k[0].toordinal() if k[0] else 0, k[1] is None, k[1] or "")
    )
    assert keys == newest_first

    series = mart_jobs.trend_series(spark, sf_dir).collect()
    skeys = [(r.publish_date is None, r.publish_date, r.category is None, r.category) for r in series]
    assert skeys == sorted(skeys, key=lambda k: (k[0], k[1] or dt.date.min, k[2], k[3] or ""))

    top = mart_jobs.top_sources(spark, sf_dir).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [r.total_articles for r in top] == sorted((r.total_articles for r in top), reverse=True)

    explored = mart_jobs.article_explorer(spark, sf_dir).collect()
    dates = [r.publish_date for r in explored]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert dates[len(present):] == [None] * (len(dates) - len(present))
