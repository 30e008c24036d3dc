"""Structured Streaming jobs of the feed.

* ``ingest_stream``: topic records to the bronze JSON layer (stateless append).
* ``category_counts``: running record counts per decoded category.
* ``dedup_messages``: each ingest id passed on once, earliest record kept.
* ``hourly_volume``: records and distinct ids per category and publish hour,
  late records included, or with a watermark that closes windows.
* ``silver_upsert`` / ``gold_upsert``: silver and gold kept current by
  adding each batch's changed articles.

Running results lie in tables of changes (``sources/changes``), which give
every key's current row.

Sources are any streaming DataFrame of the right shape: Kafka in production,
a file stream in tests and backfills.  Every job checkpoints its progress,
so a restart neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from headline_engine import schemas
from headline_engine.functions.times import parse_published
from headline_engine.operators import cleaning, sentiment
from headline_engine.sources import changes
from headline_engine.sources import messages as msg

# Micro-batch interval of the production ingest stream.
INGEST_TRIGGER = "2 minutes"


def file_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (optionally one name pattern)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` processes what is available and stops; else a processing-time trigger."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _store_changes(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Add each batch's changed results, as ``prepare`` turns them, to the table of changes at ``path``."""
    spark = rows.sparkSession
    changes.start(spark, path, prepare(spark.createDataFrame([], rows.schema)).schema)
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: changes.add(prepare(batch), path, number))
    )
    return _trigger(writer, trigger).start()


def ingest_stream(
    messages: DataFrame, bronze_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER
) -> StreamingQuery:
    """Decode topic records and append them to bronze as JSON by category.

    The file sink commits each batch in its metadata log together with the
    checkpointed offsets, so a restart resumes exactly after the last
    committed batch.
    """
    bronze = msg.to_bronze(messages)
    writer = (
        bronze.writeStream.format("json")
        .outputMode("append")
        .partitionBy("category")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start(bronze_path)


def records_to_topic(
    records: DataFrame, topic_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append producer records, with their message key and value, to a topic folder."""
    out = records.select("*", msg.message_key(), msg.message_value())
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start(topic_path)


def _decoded(messages: DataFrame) -> DataFrame:
    return msg.with_record(messages).select("partition", "offset", "timestamp", *schemas.RECORD_FIELDS)


def _has_id() -> Column:
    return F.coalesce(F.col("article_id") != "", F.lit(False))


def category_counts(
    messages: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Running counts per decoded category, kept in the streaming state store."""
    counts = _decoded(messages).groupBy("category").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(_has_id()).alias("with_id")
    )
    return _store_changes(counts, out_path, checkpoint, trigger)


def dedup_messages(
    messages: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Each ingest id once: the record with the earliest time, then partition, offset.

    The state keeps the best record per id for as long as the stream runs,
    so a repeat is recognised however late; each batch adds the ids whose
    record changed to the output table.
    """
    rows = _decoded(messages).where(_has_id())
    others = [c for c in schemas.RECORD_FIELDS if c != "article_id"]
    best = rows.groupBy("article_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", *others)).alias("b")
    )
    out = best.select("article_id", "b.partition", "b.offset", *[F.col(f"b.{c}") for c in others])
    return _store_changes(out, out_path, checkpoint, trigger)


def _hourly(messages: DataFrame) -> DataFrame:
    rows = _decoded(messages).withColumn("published_ts", parse_published("published_at"))
    return rows.where(F.col("published_ts").isNotNull())


def hourly_volume(
    messages: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Records and distinct ids per category and publish hour, late records kept.

    Streaming state counts records per (category, hour, id); the hourly
    figures are a grouped read of that table, so distinct ids are exact and
    no hour's id set is ever collected into one value.
    """
    per_id = (
        _hourly(messages)
        .groupBy("category", F.window("published_ts", "1 hour").start.alias("window_start"), "article_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return _store_changes(per_id, out_path, checkpoint, trigger)


HOURLY_KEY = ["category", "window_start", "article_id"]


def hourly_volume_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Hourly records and distinct ids from the per-id counts table."""
    per_id = changes.current(spark, out_path, HOURLY_KEY)
    return per_id.groupBy("category", "window_start").agg(
        F.sum("records").cast("long").alias("records"),
        F.count("article_id").alias("distinct_ids"),
    )


def hourly_volume_watermarked(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "6 hours",
    trigger: str | None = None,
) -> StreamingQuery:
    """Hourly records per category, each window closed once the watermark passes.

    Records later than ``lateness`` behind the newest publish time seen are
    dropped; closed windows are appended once and never change.  Distinct
    ids are estimated (HyperLogLog), since exact distinct counts are not
    available as an append-mode streaming aggregate.
    """
    counts = (
        _hourly(messages)
        .withWatermark("published_ts", lateness)
        .groupBy("category", F.window("published_ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("article_id", 0.01).alias("distinct_ids_est"),
        )
        .select("category", F.col("window.start").alias("window_start"), "records", "distinct_ids_est")
    )
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start(out_path)


def _survivors(bronze: DataFrame) -> DataFrame:
    """Streaming state: the dedup survivor of every ingest id seen so far."""
    key = cleaning.dedup_order_key()
    cols = schemas.BRONZE.fieldNames()
    best = bronze.groupBy("article_id").agg(F.min(F.struct(key.alias("k"), F.struct(*cols).alias("row"))).alias("b"))
    return best.select(*[F.col(f"b.row.{c}").alias(c) for c in cols])


def silver_upsert(
    bronze: DataFrame, silver_path: str, checkpoint: str, run_date: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep silver current: each batch's new survivors replace or remove their ids."""
    return _store_changes(
        _survivors(bronze), silver_path, checkpoint, trigger, lambda changed: cleaning.silver_changes(changed, run_date)
    )


def gold_upsert(
    bronze: DataFrame,
    gold_path: str,
    checkpoint: str,
    run_date: str,
    positive: list[str],
    negative: list[str],
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep gold current: new or replaced silver rows are scored and replace or remove their ids."""

    def scored(changed: DataFrame) -> DataFrame:
        return sentiment.lexicon_sentiment(cleaning.silver_changes(changed, run_date), positive, negative)

    return _store_changes(_survivors(bronze), gold_path, checkpoint, trigger, scored)


def kept_articles(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of the silver or gold table at ``path``, without ids that have left it."""
    return changes.current(spark, path, ["article_id"]).where("kept").drop("kept")
