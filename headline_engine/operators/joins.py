"""Joining a large table to a small derived dimension.

A dimension built from the data (sources x categories, say) has no size
known before the run.  ``join_dimension`` materialises the dimension once,
counts its rows, and broadcasts it only below a row bound; above the bound
the join is left to Spark's shuffle join, where adaptive execution splits
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from headline_engine.session import checkpoint_root

# Rows of a dimension that may be shipped to every executor: a dimension row
# is a 32-character key and a name, so this bound keeps a broadcast near 25 MB.
BROADCAST_ROW_LIMIT = 250_000


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once into the shared checkpoint folder; return it and its rows.

    The row count is observed while the checkpoint is written, so sizing
    the result costs no second pass.
    """
    checkpoint_root(df.sparkSession)
    obs = Observation("materialized_rows")
    stored = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return stored, obs.get["rows"]


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: Column,
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
    rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a materialised ``dim``; broadcast only a proven-small side.

    ``rows`` is the dimension's known row count; it is counted when absent.
    """
    if rows is None:
        rows = dim.count()
    side = F.broadcast(dim) if rows <= row_limit else dim
    return facts.join(side, on, how)
