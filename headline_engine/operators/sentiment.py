"""Word-list sentiment of silver descriptions, giving the gold layer.

Scoring uses built-in expressions only, so it stays inside whole-stage code
generation.  A NULL description, or one shorter than five characters once
white space is stripped, is never scored and gets ``NEUTRAL`` with confidence
0.5.  Scored text is the first 512 characters, unstripped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_engine.functions.text import model_text

NEUTRAL = "NEUTRAL"
NEUTRAL_SCORE = 0.5


def load_lexicon(words: DataFrame) -> tuple[list[str], list[str]]:
    """Positive and negative words of a word-list table.

    The list is a fixed dictionary that does not grow with the feed, so it is
    read whole and becomes part of the scoring expression.
    """
    rows = words.select("word", "polarity").distinct().collect()
    positive = sorted({r["word"] for r in rows if r["polarity"] == "positive" and r["word"]})
    negative = sorted({r["word"] for r in rows if r["polarity"] == "negative" and r["word"]})
    return positive, negative


def _hits(text: Column, words: Sequence[str]) -> Column:
    """Tokens of ``text`` (maximal runs of a-z) equal to one of ``words``.

    One regular-expression pass per row: a word matches only where no other
    letter a-z touches it, which is exactly a token equal to the word.
    """
    if not words:
        return F.lit(0)
    alternatives = "|".join(re.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))
    pattern = f"(?<![a-z])(?:{alternatives})(?![a-z])"
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def lexicon_sentiment(
    silver: DataFrame, positive: Sequence[str], negative: Sequence[str], text_col: str = "description"
) -> DataFrame:
    """Gold rows: silver plus the word-list label and confidence.

    The two counts are columns of their own below the label and the score, so
    each row is searched once per list.  Text that is not scored has no counts.
    """
    window = F.lower(model_text(text_col))
    counted = silver.select("*", _hits(window, positive).alias("_p"), _hits(window, negative).alias("_n"))
    p, n, scored = F.col("_p"), F.col("_n"), model_text(text_col).isNotNull()
    score = (F.greatest(p, n) + 1).cast("double") / (p + n + 2).cast("double")
    return counted.select(
        *silver.columns,
        F.when(scored & (p > n), "POSITIVE").when(scored & (p < n), "NEGATIVE").otherwise(NEUTRAL).alias("sentiment_label"),
        F.when(scored, score).otherwise(NEUTRAL_SCORE).cast("float").alias("sentiment_score"),
    )
