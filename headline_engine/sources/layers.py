"""Bronze, silver and gold layers on a file system or object store.

Silver and gold are replaced whole on every write, as Snappy Parquet
in one folder per category; bronze is JSON lines appended by the stream.  All
reads pass the fixed layer schema (see ``schemas``).

A replace never deletes: each write goes to a new version folder
``<layer>/version=<time>-<id>`` and readers take the newest committed
version, so rows and categories of older writes are gone from the layer as
read, a failed write leaves the previous version in place, and readers of
the previous version are never disturbed.  Old versions are left for the
operator's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headline_engine import schemas
from headline_engine.sources import compaction
from headline_engine.sources.files import committed_children, set_marker

_VERSION = "version="


def version_path(path: str) -> str:
    """A fresh version folder of the layer at ``path``, newer than all before it."""
    return f"{path.rstrip('/')}/{_VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh version folder with something else than one table, then commit it."""
    version = version_path(path)
    write(version)
    set_marker(spark, version, "_SUCCESS")
    return version


def write_layer(df: DataFrame, path: str) -> str:
    """Replace the whole layer at ``path`` with ``df``; return the new version folder.

    Folders are named by a copy of the category, since folder names cannot
    tell an empty category from a missing one.

    No shuffle is added: each task writes its own rows into the category
    folders, so a category holding most rows is still written in parallel.
    """
    version = version_path(path)
    (
        df.withColumn("category_folder", F.col("category"))
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy("category_folder")
        .parquet(version)
    )
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the layer, if any."""
    names = committed_children(spark, path, _VERSION)
    return f"{path.rstrip('/')}/{max(names)}" if names else None


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the layer's current version with its fixed schema, columns by name.

    A layer never written, or written empty, reads as an empty table with
    the full schema.
    """
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(version)
    return df.select([f.name for f in schema.fields])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The current silver layer."""
    return read_layer(spark, path, schemas.SILVER)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The current gold layer."""
    return read_layer(spark, path, schemas.GOLD)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All bronze history; ``category`` comes back from the folder names."""
    return compaction.bronze_rows(spark, path).select(schemas.BRONZE.fieldNames())
