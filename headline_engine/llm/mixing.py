"""Mixing sources to target weights by repeating documents at a rate per source.

The words of each source are added up, a target is set for each source from its
weight, and the source's rate is its target over its words.  Every document is
then taken floor(rate) times, plus once more with a probability equal to the
rate's fraction, decided by a hash of its id so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.session import checkpoint_root, configure
from headline_engine.sources.tables import read_table

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
SEED = 20_240_601
# Sources that may be shipped to every executor; more are joined with a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_order(sizes: DataFrame) -> DataFrame:
    """Add ``place``, each source's position by code point with null last, without gathering the sources.

    Sorted partitions number their own rows; only the row count of each
    partition passes through the driver.
    """
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).select(
        "*", F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    part = F.shiftright("row", 33)
    counts = {r["part"]: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}
    before, starts = 0, []
    for number in sorted(counts):
        starts += [F.lit(number), F.lit(before)]
        before += counts[number]
    if not starts:
        return ordered.withColumn("place", F.col("row")).drop("row")
    within = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn("place", F.create_map(*starts)[part] + within).drop("row")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Set a word target per source from the columns (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    all words by weight.  A target stops at ``most`` times its source's words;
    what is over goes to the others by weight, until no target is above.
    """
    checkpoint_root(sizes.sparkSession)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = source_order(sizes).select(
        "source", "source_size", cycle[F.pmod("place", F.lit(len(weights))).cast("int")].alias("weight")
    ).checkpoint()
    cap = F.col("source_size") * float(most)
    total = sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= cap
        sums = sources.agg(
            F.count_if(above).alias("full"),
            F.sum(F.when(above, cap).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if sums["full"] == full or not sums["open"]:
            return sources.select("source", "source_size", F.least(F.col("weight") * level, cap).alias("target"))
        full, level = sums["full"], (total - sums["fixed"]) / sums["open"]


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """Add size, source_size, target, copies and taken to every document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  ``size`` is the
    document's words, ``copies`` how often the mix takes it (0 to ``most``) and
    ``taken`` the words taken with repeats.  A null source is a source of its
    own; documents without words take no words.  Columns of the same names are
    replaced, other columns stay.  An empty table gives no rows.
    """
    made = ["size", "source_size", "target", "copies", "taken"]
    documents = documents.drop(*made)
    sized = documents.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).checkpoint()
    named = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    side = F.broadcast(named) if targets.count() <= BROADCAST_SOURCES else named
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (
        sized.join(side, F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*documents.columns, *made)
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """Write out the mix: every document as many times as ``copies`` says, with the input's columns."""
    kept = [c for c in mixed.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*kept)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all stored documents, one row per document."""
    documents = read_table(configure(spark), tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
