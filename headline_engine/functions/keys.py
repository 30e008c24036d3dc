"""Surrogate keys: MD5 of UTF-8 text, lower-case hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headline_engine.functions.times import utc_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_text(c: Column | str) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes; NULL stays NULL."""
    return F.md5(_col(c).cast("binary"))


def ingest_id(url: Column | str) -> Column:
    """Stable ingest id of a story: the MD5 of its URL."""
    return md5_text(url)


def article_key(url: Column | str, title: Column | str, published_at: Column | str) -> Column:
    """Staged key: MD5 of the URL, or of title followed by the UTC time text.

    ``concat`` (not ``concat_ws``) keeps the result NULL when either part is.
    """
    fallback = F.concat(_col(title), utc_text(published_at))
    return md5_text(F.coalesce(_col(url), fallback))


def source_key(source: Column | str) -> Column:
    """MD5 of the stored source name; NULL for a NULL source."""
    return md5_text(source)
