"""Topics that jobs publish messages to and read them from: on a Kafka broker, or in a folder.

Both kinds offer the same methods, so a job takes either.  The folder holds the
messages as Parquet files; new files are read as new messages.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from headline_engine import schemas
from headline_engine.sources import messages
from headline_engine.sources.files import is_directory


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a broker, read from ``starting_offsets`` when a stream has no checkpoint yet.

    ``options`` go to the reader, such as ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str = schemas.TOPIC
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        messages.publish(records, self.servers, self.name)

    def publish_stream(self, records: DataFrame, checkpoint: str) -> DataStreamWriter:
        return messages.publish_stream(records, self.servers, checkpoint, self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages.read_topic(spark, self.servers, self.name, self.starting_offsets, dict(self.options))


@dataclass(frozen=True)
class FolderTopic:
    """Messages in the Parquet files of a folder, or in a single file; ``max_files`` bounds those of one batch."""

    path: str
    max_files: int | None = None

    def publish(self, records: DataFrame) -> None:
        records.select("key", "value").write.mode("append").parquet(self.path)

    def publish_stream(self, records: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = records.select("key", "value").writeStream.format("parquet").outputMode("append")
        return writer.option("path", self.path).option("checkpointLocation", checkpoint)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.MESSAGE)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        if is_directory(spark, self.path):
            return reader.parquet(self.path)
        folder, name = self.path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)


Topic = KafkaTopic | FolderTopic
