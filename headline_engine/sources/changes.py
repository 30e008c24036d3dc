"""Tables kept current by adding what changed.

Every write adds the changed rows under a number that rises from write to
write, and a key's row with the highest number is its current one.  Nothing
stored is written again.  A write repeated after a failure adds the same rows
under the same number, which read as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUMBER = "change_number"


def start(spark: SparkSession, path: str, schema) -> None:
    """Make the table without rows; one that is there already stays as it is."""
    add(spark.createDataFrame([], schema), path, -1, mode="ignore")


def add(rows: DataFrame, path: str, number: int, mode: str = "append") -> None:
    """Add rows, at most one for each key, as the changes of write ``number``."""
    rows.withColumn(NUMBER, F.lit(number).cast("long")).write.mode(mode).parquet(path)


def last_number(spark: SparkSession, path: str) -> int:
    """The number of the latest write that added rows; -1 without any."""
    found = spark.read.parquet(path).agg(F.max(NUMBER)).first()[0]
    return -1 if found is None else found


def current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's current row; NULL is a key like any other.

    The rank is limited to 1, so every task passes on one row per key at most.
    """
    newest = Window.partitionBy(*keys).orderBy(F.desc(NUMBER))
    rows = spark.read.parquet(path).withColumn("_rank", F.row_number().over(newest))
    return rows.where("_rank = 1").drop("_rank", NUMBER)
