"""Parsing of the text times a feed record carries.

Both parsers attach an explicit UTC offset before parsing, so the instant
returned never depends on the session time zone, and both return NULL
instead of failing on anything off-format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publish time as the API sends it: exactly yyyy-MM-ddTHH:mm:ssZ.
_PUBLISHED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Producer clock text: ISO date-time without zone, optional fraction.
_INGESTED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_published(c: Column | str) -> Column:
    """UTC instant of yyyy-MM-dd'T'HH:mm:ss'Z' text naming a real time, else NULL."""
    c = _col(c)
    with_offset = F.concat(F.substring(c, 1, 19), F.lit("+0000"))
    parsed = F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(c.rlike(_PUBLISHED_SHAPE), parsed).cast("timestamp")


def parse_ingested(c: Column | str) -> Column:
    """UTC instant of producer clock text (optional fraction), else NULL."""
    c = _col(c)
    with_offset = F.concat(c, F.lit("+0000"))
    parsed = F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]Z"))
    return F.when(c.rlike(_INGESTED_SHAPE), parsed).cast("timestamp")


def utc_text(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp as UTC text; callers run in a UTC session (see session.configure)."""
    return F.date_format(_col(c), fmt)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds, as double, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference in whole seconds, rounded down (towards minus infinity)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
