"""Connected components of link tables, and tables written once for several readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from headline_engine.session import checkpoint_root, scratch_path

# Ids that may be shipped to every executor (about 64 MB as a hash table); more are joined with a shuffle.
BROADCAST_IDS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Readers then take only the columns they need, and a lost executor costs a
    reread instead of the whole lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def having_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the distinct ``ids``; small id tables are broadcast."""
    small = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, column, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for the link columns (a, b): the smallest id that links reach.

    Labels start as the smallest neighbour and spread along the links; after
    each spread every id also takes its label's label, so the number of rounds
    grows with the logarithm of the longest chain.  Ids without links are absent.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    labels = labels.select("id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        spread = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
            .join(labels, "id")
            .select("id", F.least("near", "component").alias("reached"), F.col("component").alias("before"))
            .checkpoint()
        )
        target = spread.select(F.col("id").alias("reached"), F.col("reached").alias("further"))
        moved = Observation()
        jumped = (
            spread.join(target, "reached", "left")
            .select("id", F.coalesce("further", "reached").alias("component"), "before")
            .observe(moved, F.count_if(F.col("component") != F.col("before")).alias("ids"))
            .drop("before")
            .checkpoint()
        )
        labels = jumped
        if not moved.get["ids"]:
            return labels


def hashed_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest hash of ``column``, or all when there are fewer.

    Only about twice as many rows as asked for are sorted, so what tasks send
    to be merged does not grow with the table.
    """
    share = min(1.0, 2.0 * rows / max(df.count(), 1))
    turn = F.xxhash64(column)
    near = df if share == 1.0 else df.where(turn < int(-(2**63) + share * 2**64))
    return near.orderBy(turn, column).limit(rows)
