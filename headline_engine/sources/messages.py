"""Topic messages: encoding records, decoding them, and talking to Kafka.

A message is keyed by the ingest id; its value is the nine-field record as
UTF-8 JSON with nulls written out.  Decoding never fails a job: a NULL,
non-UTF-8 or malformed value decodes to nine NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from headline_engine import schemas
from headline_engine.functions.json_text import with_value

_RECORD_SHAPE = schemas.RECORD.simpleString()


def value_text(value: Column | str = "value") -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def with_record(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the nine record fields that the value holds; all NULL for an undecodable value.

    A missing field or JSON null gives NULL, a number or boolean its JSON
    text, and extra fields are ignored.
    """
    parsed = with_value(messages, "_record", value_text(value), _RECORD_SHAPE)
    return parsed.select(*messages.columns, *[F.col(f"_record.{c}").alias(c) for c in schemas.RECORD_FIELDS])


def decode(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """Nine decoded fields per message, with partition, offset and key text."""
    position = ["partition", "offset", F.col("key").cast("string").alias("key_text")] if keep_position else []
    return with_record(messages).select(*position, *schemas.RECORD_FIELDS)


def to_bronze(messages: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Bronze rows from topic messages: decoded record plus the load time."""
    loaded = load_time if load_time is not None else F.current_timestamp()
    return with_record(messages).select(*schemas.RECORD_FIELDS, loaded.alias("load_timestamp"))


def message_key() -> Column:
    """Message key: the ingest id's UTF-8 bytes."""
    return F.col("article_id").cast("binary").alias("key")


def message_value() -> Column:
    """Message value: the nine-field record as UTF-8 JSON, nulls written out."""
    record = F.struct(*[F.col(c) for c in schemas.RECORD_FIELDS])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("value")


def encode(records: DataFrame) -> DataFrame:
    """(key, value) messages: key the id's UTF-8 bytes, value JSON with nulls kept."""
    return records.select(message_key(), message_value())


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded or carry no usable id, with the reason."""
    parsed = with_value(messages, "_record", value_text("value"), _RECORD_SHAPE)
    bad_json = F.col("_record").isNull()
    article_id = F.col("_record.article_id")
    key_text = F.col("key").cast("string")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(bad_json, "bad_json")
        .when(article_id.isNull() | (article_id == ""), "missing_id")
        .when(key_text.isNull() | (key_text != article_id), "key_mismatch")
    )
    return parsed.select("partition", "offset", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def resend_report(messages: DataFrame) -> DataFrame:
    """Groups of byte-identical (key, value) records sent more than once."""
    return (
        messages.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("key").cast("string").alias("key_text"),
            "copies",
            "first_offset",
            "last_offset",
            "first_sent",
            "last_sent",
        )
    )


# Kafka ----------------------------------------------------------------------


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str = schemas.TOPIC,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream one Kafka topic; ``latest`` skips the backlog on first start."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish(messages: DataFrame, servers: str, topic: str = schemas.TOPIC) -> None:
    """Append keyed messages to a Kafka topic (batch)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(messages: DataFrame, servers: str, checkpoint: str, topic: str = schemas.TOPIC) -> DataStreamWriter:
    """Writer that appends a stream of keyed messages to a Kafka topic."""
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
