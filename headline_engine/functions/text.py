"""Text tidying, word counting and the scorable-text guard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest title the cleaner keeps, measured before trimming.
MIN_TITLE_LENGTH = 11
# Shortest stripped description worth sending to a sentiment model.
MIN_SCORABLE_LENGTH = 5
# Characters of a description a sentiment model sees.
MODEL_TEXT_LENGTH = 512

# Any Unicode white space, plus the information separators U+001C..U+001F
# that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs etc. stay)."""
    return F.btrim(_col(c), F.lit(" "))


def tidy_name(c: Column | str) -> Column:
    """Unicode lower case, then U+0020 spaces trimmed: outlet and category tidying."""
    return trim_spaces(F.lower(_col(c)))


def word_count(c: Column | str) -> Column:
    """Pieces of the text split at every single space; '' is 1 and NULL is -1."""
    return F.coalesce(F.size(F.split(_col(c), " ", -1)), F.lit(-1)).cast("int")


def strip_white(c: Column | str) -> Column:
    """Text with all Unicode white space removed at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_scorable(c: Column | str) -> Column:
    """True when the text is worth scoring: non-NULL and 5+ characters once stripped."""
    c = _col(c)
    return F.coalesce(
        c.isNotNull() & (F.length(strip_white(c)) >= MIN_SCORABLE_LENGTH), F.lit(False)
    )


def model_text(c: Column | str) -> Column:
    """The exact text a model sees: the first 512 characters, unstripped, or NULL."""
    c = _col(c)
    return F.when(is_scorable(c), F.substring(c, 1, MODEL_TEXT_LENGTH))


def title_passes(c: Column | str = "title") -> Column:
    """Non-NULL title of at least 11 characters before trimming."""
    c = _col(c)
    return F.coalesce(F.length(c) >= MIN_TITLE_LENGTH, F.lit(False))


def url_passes(c: Column | str = "url") -> Column:
    """Non-NULL url; the empty string passes."""
    return _col(c).isNotNull()
