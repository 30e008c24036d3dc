"""Strict reading of JSON text: the whole text must be one value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_value(df: DataFrame, name: str, text: Column, shape: str) -> DataFrame:
    """Add column ``name``: the text parsed as ``shape``; NULL unless it is exactly one valid JSON value.

    ``shape`` is ``string`` or a ``struct<...>`` type; the column may have a
    further field ``_end``.  Spark reads a value and ignores what follows it, so
    the text is parsed as the first of two items of a list.  The second is a
    hash of the text, which no text can bring itself: it is found in its place
    only if the text ends where its value does.  The list is a column of its
    own, so each text is parsed once however many fields are taken.
    """
    end = F.xxhash64(text).cast("string")
    if shape == "string":
        item, last, found = shape, F.concat(F.lit('"'), end, F.lit('"')), F.col("_listed")[1]
    else:
        item, found = f"{shape[:-1]}, _end: string>", F.col("_listed")[1]["_end"]
        last = F.concat(F.lit('{"_end": "'), end, F.lit('"}'))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(", "), last, F.lit("]")), f"array<{item}>", _STRICT)
    whole = (F.size("_listed") == 2) & (found == F.col("_hash"))
    return df.select("*", listed.alias("_listed"), end.alias("_hash")).select(
        *df.columns, F.when(whole, F.col("_listed")[0]).alias(name)
    )
