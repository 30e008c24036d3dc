"""Warehouse tables: a catalog schema by default, or a database over JDBC.

Both kinds offer ``create``, ``write`` and ``read``; writes replace one table
at a time and keep the DataFrame's column types.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headline_engine.sources import catalog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogWarehouse:
    """Tables of one schema in Spark's catalog, stored as Parquet in the storage root."""

    schema: str = "analytics"

    def create(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")

    def write(self, df: DataFrame, table: str) -> None:
        catalog.replace_table(df, f"{self.schema}.{table}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.schema}.{table}")


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables of one existing schema in a database such as PostgreSQL.

    ``split_reads`` maps a table to WHERE conditions that together cover each
    of its rows once; the table is then read by one task per condition, and
    by a single task otherwise.  ``max_connections`` bounds the connections
    that write at a time.
    """

    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict)
    split_reads: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_connections: int = 16

    def create(self, spark: SparkSession) -> None:
        """The schema must exist: Spark's JDBC source creates tables only."""

    def write(self, df: DataFrame, table: str) -> None:
        properties = {**self.properties, "numPartitions": str(self.max_connections)}
        df.write.jdbc(self.url, f"{self.schema}.{table}", mode="overwrite", properties=properties)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        conditions = list(self.split_reads.get(table, ["1 = 1"]))
        return spark.read.jdbc(
            self.url, f"{self.schema}.{table}", predicates=conditions, properties=dict(self.properties)
        )


Warehouse = CatalogWarehouse | JdbcWarehouse


def write_table(df: DataFrame, warehouse: Warehouse, table: str) -> int:
    """Replace a warehouse table; return the rows written, counted during the write."""
    written = Observation(f"warehouse_{table}")
    warehouse.write(df.observe(written, F.count(F.lit(1)).alias("rows")), table)
    rows = written.get["rows"]
    log.info("%s.%s: %d rows written", warehouse.schema, table, rows)
    return rows


def replicate(spark: SparkSession, source: Warehouse, target: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Copy each table whole from ``source`` to ``target``, one table at a time.

    Returns (table_name, source_rows, target_rows) per table.
    """
    target.create(spark)
    rows = []
    for table in tables:
        copied = write_table(source.read(spark, table), target, table)
        rows.append((table, copied, target.read(spark, table).count()))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint")
