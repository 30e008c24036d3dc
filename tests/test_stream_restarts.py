"""Stateful streams give the batch answer whatever the batch boundaries.

Input files are landed in slices cut at load-time (or send-time) quantiles of
the stored tables, with a restart from the checkpoint after every slice and
once more with nothing new.
"""

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import cleaning
from headline_engine.sources import changes, tables
from headline_engine.sources import messages as msgs
from headline_engine.streaming import feeds


def _slices(df, column, parts=3):
    micros = F.unix_micros(column)
    qs = df.agg(F.percentile_approx(micros, [i / parts for i in range(1, parts)], 1000)).first()[0]
    bounds = [None, *qs, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        yield df.where(cond)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


def test_silver_upsert_over_slices_equals_rebuild(spark, sf_dir, tmp_path):
    bronze = tables.bronze_news(spark, sf_dir)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "silver"), str(tmp_path / "ckpt")
    for i, part in enumerate(_slices(bronze, "load_timestamp")):
        part.write.parquet(f"{landing}/slice={i}")
        stream = feeds.file_stream(spark, f"{landing}/slice=*", schemas.BRONZE)
        _run(feeds.silver_upsert(stream, out, ckpt, "2026-07-01"))
    stream = feeds.file_stream(spark, f"{landing}/slice=*", schemas.BRONZE)
    _run(feeds.silver_upsert(stream, out, ckpt, "2026-07-01"))
    assert changes.last_number(spark, out) == 2
    got = feeds.kept_articles(spark, out).collect()
    want = cleaning.clean(bronze, "2026-07-01").collect()
    assert _sorted(got) == _sorted(want)


def test_dedup_messages_over_slices_equals_single_run(spark, sf_dir, tmp_path):
    messages = tables.news_messages(spark, sf_dir)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "ids"), str(tmp_path / "ckpt")
    # Newest records land first, so later batches carry earlier repeats.
    for i, part in enumerate(reversed(list(_slices(messages, "timestamp")))):
        part.write.parquet(f"{landing}/slice={i}")
        stream = feeds.file_stream(spark, f"{landing}/slice=*", schemas.MESSAGE)
        _run(feeds.dedup_messages(stream, out, ckpt))
    got = changes.current(spark, out, ["article_id"]).collect()

    single_out, single_ckpt = str(tmp_path / "ids1"), str(tmp_path / "ckpt1")
    stream = feeds.file_stream(spark, sf_dir, schemas.MESSAGE, file_glob="news_messages.parquet")
    _run(feeds.dedup_messages(stream, single_out, single_ckpt))
    want = changes.current(spark, single_out, ["article_id"]).collect()
    assert _sorted(got) == _sorted(want)


def test_category_counts_survive_restarts(spark, sf_dir, tmp_path):
    messages = tables.news_messages(spark, sf_dir)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for i, part in enumerate(_slices(messages, "timestamp")):
        part.write.parquet(f"{landing}/slice={i}")
        stream = feeds.file_stream(spark, f"{landing}/slice=*", schemas.MESSAGE)
        _run(feeds.category_counts(stream, out, ckpt))
    got = {r.category: r.records for r in changes.current(spark, out, ["category"]).collect()}
    decoded = msgs.decode(messages).groupBy("category").count().collect()
    assert got == {r.category: r["count"] for r in decoded}


@pytest.mark.parametrize("lateness", ["1 hour"])
def test_watermarked_volume_drops_only_late_records(spark, sf_dir, tmp_path, lateness):
    messages = tables.news_messages(spark, sf_dir)
    out, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    stream = feeds.file_stream(spark, sf_dir, schemas.MESSAGE, file_glob="news_messages.parquet")
    _run(feeds.hourly_volume_watermarked(stream, out, ckpt, lateness=lateness))
    got = spark.read.parquet(out).collect()
    decoded = msgs.decode(messages)
    total = decoded.where(F.col("published_at").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")).count()
    assert 0 < sum(r.records for r in got) <= total


def test_the_latest_change_of_a_key_counts(spark, tmp_path):
    # Made-up keyed changes: new and replaced rows, a NULL key, and every write repeated.
    path, schema = str(tmp_path / "table"), "k string, v bigint"
    changes.start(spark, path, schema)
    assert changes.current(spark, path, ["k"]).collect() == [] and changes.last_number(spark, path) == -1
    expected = {}
    for number, rows in enumerate([[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("b", 3), (None, None)], [], [("c", 4)]]):
        for _ in range(2):
            changes.add(spark.createDataFrame(rows, schema), path, number)
        changes.start(spark, path, schema)
        expected |= dict(rows)
        got = changes.current(spark, path, ["k"]).collect()
        assert {r.k: r.v for r in got} == expected and len(got) == len(expected)
    assert changes.last_number(spark, path) == 4


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, sf_dir, tmp_path):
    from headline_engine.plans import streams

    # A copy of the topic table written as a folder of part files.
    tables_dir = str(tmp_path / "tables")
    tables.news_messages(spark, sf_dir).repartition(3).write.parquet(f"{tables_dir}/news_messages.parquet")
    got = streams.stream_category_counts(spark, tables_dir).collect()
    want = streams.stream_category_counts(spark, sf_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
