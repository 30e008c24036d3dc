"""Session catalog objects: the staging view and stored mart tables.

A stored table is written to a fresh folder under the storage root and the
catalog entry is re-pointed to it.  Tables are external, so replacing one
never deletes files: readers of the previous version keep working until
the operator's retention removes old folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from headline_engine.session import storage_root


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as the session view ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_location(df: DataFrame, name: str, root: str | None = None) -> str:
    """A fresh folder for a new version of table ``name``."""
    root = root or f"{storage_root(df.sparkSession)}/tables"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}"


def replace_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Store ``df`` as Parquet and make catalog table ``name`` point at it."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.option("path", table_location(df, name, root)).saveAsTable(name)
    return df.sparkSession.table(name)


def replace_partition(df: DataFrame, name: str, column: str, value: int) -> None:
    """Store ``df`` in a fresh folder and make it one partition of catalog table ``name``.

    The table must be partitioned by ``column`` alone.  A partition that exists
    is pointed to the new folder.
    """
    location = table_location(df, name)
    df.write.parquet(location)
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    partition = f"PARTITION ({column} = {value})"
    df.sparkSession.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{quoted}'")
    df.sparkSession.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{quoted}'")
