"""The bronze layer keeps its rows when its small files are merged, and its stream goes on."""

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import cleaning
from headline_engine.session import scratch_path
from headline_engine.sources import compaction, layers, messages, tables
from headline_engine.sources.topics import FolderTopic
from headline_engine.streaming import feeds
from tests.compare import assert_same


def ingest(spark, root):
    topic = FolderTopic(f"{root}/topic", max_files=1)
    feeds.ingest_stream(topic.stream(spark), f"{root}/bronze", f"{root}/checkpoint", trigger=None).awaitTermination()
    return layers.read_bronze(spark, f"{root}/bronze")


def fields(df):
    return df.select(*schemas.RECORD_FIELDS).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_stream_goes_on_after_merging(spark, data_root, folder):
    stored = tables.news_messages(spark, f"{data_root}/{folder}")
    root = scratch_path(spark, "compaction-test")
    slices = [stored.where(F.pmod(F.xxhash64("value", "offset"), F.lit(3)) == n) for n in range(3)]
    topic = FolderTopic(f"{root}/topic")
    sent, files = None, []
    for part in slices:
        topic.publish(part.repartition(3))
        sent = part if sent is None else sent.unionByName(part)
        ingest(spark, root)
        before = compaction.file_counts(compaction.bronze_rows(spark, f"{root}/bronze")).collect()
        compaction.compact_bronze(spark, f"{root}/bronze")
        after = compaction.file_counts(compaction.bronze_rows(spark, f"{root}/bronze")).collect()
        assert {r["category"]: r[1:4] for r in after} == {r["category"]: r[1:4] for r in before}
        assert sum(r["files"] for r in after) < sum(r["files"] for r in before)
        assert_same(fields(layers.read_bronze(spark, f"{root}/bronze")), fields(messages.to_bronze(sent)))
        files.append(spark.read.json(f"{root}/bronze").inputFiles())
    assert len(files[0]) < len(files[2])  # the stream's own files stay where its log expects them


def test_one_batch_alone_stays_as_it_is(spark, odd_dir):
    path = scratch_path(spark, "bronze")
    tables.bronze_news(spark, odd_dir).coalesce(1).write.partitionBy("category").json(path)
    before = layers.read_bronze(spark, path).collect()
    compaction.compact_bronze(spark, path)
    compaction.compact_bronze(spark, path)
    assert_same(layers.read_bronze(spark, path).collect(), before)


def test_merged_files_that_differ_are_not_used(spark, odd_dir, monkeypatch):
    path = scratch_path(spark, "bronze")
    rows = cleaning.deduplicate(tables.bronze_news(spark, odd_dir)).limit(20)
    for _ in range(3):
        rows.write.mode("append").partitionBy("category").json(path)
    whole = compaction._json
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_json", lambda s, *p: whole(s, *p).where("title IS NULL") if "until=" in p[0] else whole(s, *p))
        with pytest.raises(RuntimeError):
            compaction.compact_bronze(spark, path)
    assert layers.read_bronze(spark, path).count() == 3 * rows.count()
    assert len(layers.read_bronze(spark, path).inputFiles()) == len(spark.read.json(path).inputFiles())
