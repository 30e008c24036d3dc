"""Daily trends kept current from the topic, by two streams.

The first keeps the surviving record of every ingest id as Spark state.  When a
record takes the place of an earlier survivor, the stream gives the old one's
share of the trends back and adds its own: two rows with opposite signs.  The
second adds these changes up by source, category, date and label, and stores the
trends anew after every batch.  Its sums hold one row for each of those groups,
never an article, so a source's further category reweighs its days and not its
articles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headline_engine import schemas
from headline_engine.functions.scores import fixed_score, score_units
from headline_engine.functions.text import tidy_name
from headline_engine.functions.times import parse_published
from headline_engine.operators import cleaning, marts, sentiment
from headline_engine.sources import catalog
from headline_engine.sources.messages import with_record
from headline_engine.sources.topics import Topic
from headline_engine.streaming.feeds import INGEST_TRIGGER, _trigger

_SHARE = "source string, category string, publish_date date, sentiment_label string, units long"
_CHANGE = "share string, sign int"
COUNTS = "source string, category string, publish_date date, sentiment_label string, articles long, _units long"


def order_text(columns: Sequence[str]) -> Column:
    """Text that sorts as the columns do one after another, NULLs last."""
    parts = []
    for name in columns:
        # The end mark sorts before every character; a real U+0000 sorts after it.
        held = F.concat(F.lit("\x01"), F.replace(F.col(name), F.lit("\x00"), F.lit("\x00\x01")), F.lit("\x00\x00"))
        parts.append(F.coalesce(held, F.lit("\x02\x00\x00")))
    return F.concat(*parts)


def _shares(messages: DataFrame, positive: Sequence[str], negative: Sequence[str]) -> DataFrame:
    """Per record its id, its place in the dedup order, and its share of the trends (NULL if it has none)."""
    records = with_record(messages.select("value")).drop("value")
    published = parse_published("published_at")
    share = F.struct(
        tidy_name("source").alias("source"),
        tidy_name("category").alias("category"),
        F.to_date(published).alias("publish_date"),
        "sentiment_label",
        score_units(fixed_score("sentiment_score")).alias("units"),
    )
    return sentiment.lexicon_sentiment(records, positive, negative).select(
        "article_id",
        order_text([c for c in cleaning.DEDUP_ORDER if c in schemas.RECORD_FIELDS]).alias("turn"),
        F.when(cleaning.passes_filters() & published.isNotNull(), F.to_json(share)).alias("share"),
    )


def _survivor_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the id's first record in the dedup order; give what that takes from and adds to the trends."""
    before = state.get if state.exists else None
    found = [min(zip(frame["turn"], frame["share"]), key=lambda record: record[0]) for frame in frames]
    best = min(found if before is None else [before, *found], key=lambda record: record[0])
    if before is not None and best[0] == before[0]:
        return
    state.update(best)
    old = None if before is None else before[1]
    if old != best[1]:
        changes = [(share, sign) for share, sign in ((old, -1), (best[1], 1)) if share is not None]
        yield pd.DataFrame(changes, columns=["share", "sign"])


def survivor_stream(
    messages: DataFrame,
    positive: Sequence[str],
    negative: Sequence[str],
    changes_path: str,
    checkpoint: str,
    trigger: str | None = INGEST_TRIGGER,
) -> StreamingQuery:
    """Append to ``changes_path`` what each batch of topic records takes from and adds to the trends."""
    changes = (
        _shares(messages, positive, negative)
        .groupBy("article_id")
        .applyInPandasWithState(_survivor_changes, _CHANGE, "turn string, share string", "append", GroupStateTimeout.NoTimeout)
    )
    writer = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(changes_path)


def trend_stream(
    spark: SparkSession, changes_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER
) -> StreamingQuery:
    """Add up the changes and replace table ``agg_daily_trends`` after every batch."""
    changes = spark.readStream.schema(_CHANGE).parquet(changes_path)
    share, sign = F.from_json("share", _SHARE), F.col("sign").cast("long")
    counts = (
        changes.select(share.alias("s"), sign.alias("sign"))
        .groupBy("s.source", "s.category", "s.publish_date", "s.sentiment_label")
        .agg(F.sum("sign").alias("articles"), F.sum(F.col("s.units") * F.col("sign")).alias("_units"))
    )

    def store(batch: DataFrame, number: int) -> None:
        store_trends(batch)
        # The batch has a session of its own; this one still knows the table's earlier place.
        spark.catalog.refreshTable("agg_daily_trends")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    return _trigger(writer, trigger).start()


def store_trends(counts: DataFrame) -> None:
    """Replace table ``agg_daily_trends`` from articles and score sums by source, category, date and label."""
    held = counts.where("articles > 0").withColumn("_scored", F.col("articles"))
    catalog.replace_table(marts.daily_trends_order(marts.trends_of_counts(marts.fact_counts(held))), "agg_daily_trends")


def follow_topic(
    spark: SparkSession,
    topic: Topic,
    positive: Sequence[str],
    negative: Sequence[str],
    root: str,
    trigger: str | None = INGEST_TRIGGER,
) -> list[StreamingQuery]:
    """Start both streams, with changes and checkpoints under ``root``; started again there, they go on.

    Without a trigger, all records at hand are processed before this returns.
    """
    changes = f"{root}/changes"
    first = survivor_stream(topic.stream(spark), positive, negative, changes, f"{root}/survivors", trigger)
    if trigger is None:
        first.awaitTermination()
    second = trend_stream(spark, changes, f"{root}/trends", trigger)
    if trigger is None:
        second.awaitTermination()
    return [first, second]
