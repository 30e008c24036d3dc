"""Data-quality checks on the staged articles.

Each check returns its violations as a DataFrame: no rows means a pass.
``check_staging`` runs the declared checks and reports failures per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_engine.schemas import LABELS
from headline_engine.sources.catalog import replace_table

# The checks declared on the staged view: (check, column).
DECLARED_CHECKS = [
    ("not_null", "article_id"),
    ("unique", "article_id"),
    ("not_null", "title"),
    ("not_null", "published_at"),
    ("accepted_values", "sentiment_label"),
]


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring more than once, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact comparison), with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def violations(df: DataFrame, check: str, column: str) -> DataFrame:
    """Violating rows or values of one declared check on ``df``."""
    if check == "not_null":
        return not_null(df, column)
    if check == "unique":
        return unique(df, column)
    if check == "accepted_values":
        return accepted_values(df, column, LABELS)
    raise ValueError(f"unknown check {check!r}")


def check_staging(
    staged: DataFrame, checks: Sequence[tuple[str, str]] = tuple(DECLARED_CHECKS)
) -> DataFrame:
    """One row per check: failures (rows, or distinct values for unique and
    accepted_values) and 'pass' or 'fail'.

    All checks take one scan together: every row gives one value per check,
    and the values of all checks are grouped at once.
    """
    names = {f"{check} {column}": (check, column) for check, column in checks}
    name, count = F.col("name"), F.col("count")
    values, failures = [], F.lit(0)
    for key, (check, column) in names.items():
        value = F.col(column).cast("string")
        if check == "not_null":
            value, failed = F.when(value.isNull(), "missing"), count
        elif check == "unique":
            failed = (count > 1).cast("long")
        elif check == "accepted_values":
            failed = (~F.col("value").isin(LABELS)).cast("long")
        else:
            raise ValueError(f"unknown check {check!r}")
        values.append(F.struct(F.lit(key).alias("name"), value.alias("value")))
        failures = F.when(name == key, failed).otherwise(failures)
    counted = staged.select(F.explode(F.array(*values)).alias("v")).where("v.value IS NOT NULL").groupBy("v.name", "v.value").count()
    # One row per check.
    found = dict(counted.groupBy("name").agg(F.sum(failures)).collect())
    report = [(check, column, found.get(key, 0)) for key, (check, column) in names.items()]
    return staged.sparkSession.createDataFrame(report, "check_name string, column_name string, failures bigint").withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def store_report(staged: DataFrame, name: str = "dq_report") -> DataFrame:
    """Run the declared checks, store the report, and keep failing rows.

    The report has one row per check, so reading it back is a bounded,
    five-row collect; each failing check's violations are stored as table
    ``<name>_<check>_<column>``.
    """
    report = replace_table(check_staging(staged), name)
    for row in report.where(F.col("status") == "fail").collect():
        bad = violations(staged, row["check_name"], row["column_name"])
        replace_table(bad, f"{name}_{row['check_name']}_{row['column_name']}")
    return report
