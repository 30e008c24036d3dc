"""Approximate answers with bounded error, for feed-scale monitoring.

All estimates come from mergeable sketches that Spark builds with map-side
partial aggregation: HyperLogLog for distinct counts, a quantile digest
for percentiles, and a frequent-items pass plus a Count-Min sketch for heavy
hitters.  Only fixed-size sketches ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_engine.functions.text import tidy_name

# Distinct-count sketches keep 2^SKETCH_BITS registers: a relative standard
# deviation below 1%, so a 5% error is several deviations out.
SKETCH_BITS = 14
# Quantile accuracy: rank error about 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter bounds: shares at or above REPORT_SHARE must appear and
# shares below IGNORE_SHARE must not.
REPORT_SHARE = 0.05
IGNORE_SHARE = 0.04
# Count-Min sketch: overestimate at most CMS_EPS * N with CMS_CONFIDENCE.
CMS_EPS = 0.001
CMS_CONFIDENCE = 0.9999


def _text_date(c: Column) -> Column:
    return F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def daily_distinct_stories(bronze: DataFrame) -> DataFrame:
    """Estimated distinct story URLs per category and ingest day."""
    rows = bronze.where(
        F.col("url").isNotNull() & F.col("category").isNotNull() & F.col("ingested_at").isNotNull()
    )
    return rows.groupBy("category", _text_date(F.col("ingested_at")).alias("ingest_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", SKETCH_BITS))
        .cast("double")
        .alias("stories_est")
    )


def distinct_sources_daily(gold: DataFrame) -> DataFrame:
    """Estimated distinct outlets publishing each UTC day."""
    rows = gold.where(F.col("source").isNotNull() & F.col("published_at").isNotNull())
    return rows.groupBy(F.to_date("published_at").alias("publish_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS))
        .cast("double")
        .alias("sources_est")
    )


def word_count_quantiles(gold: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of description words per category."""
    rows = gold.where(F.col("word_count") >= 0)
    q = F.percentile_approx("word_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "category",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_sources(bronze: DataFrame) -> DataFrame:
    """Outlets holding a large share of the feed, with estimated shares.

    Pass 1 finds candidates with the frequent-items algorithm (every outlet
    above IGNORE_SHARE is a candidate; at most 1/IGNORE_SHARE of them).
    Pass 2 builds a Count-Min sketch of all outlets; each candidate's share
    is its sketch estimate over N, reported when it reaches the midpoint of
    the two bounds, so the sketch's overestimate can neither admit an
    outlet under IGNORE_SHARE nor drop one at REPORT_SHARE.
    """
    spark = bronze.sparkSession
    names = bronze.where(F.col("source").isNotNull()).select(tidy_name("source").alias("s"))
    candidates = names.stat.freqItems(["s"], IGNORE_SHARE).first()[0]
    stats = names.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_min_sketch("s", F.lit(CMS_EPS), F.lit(CMS_CONFIDENCE), F.lit(17)).alias("cms"),
    ).first()
    schema = "source_clean string, share_est double"
    n = stats["n"]
    if not n:
        return spark.createDataFrame([], schema)
    sketch_cls = spark.sparkContext._jvm.org.apache.spark.util.sketch.CountMinSketch
    cms = sketch_cls.readFrom(bytearray(stats["cms"]))
    threshold = (REPORT_SHARE + IGNORE_SHARE) / 2
    rows = []
    for name in candidates:
        if name is None:
            continue
        share = cms.estimateCount(name) / n
        if share >= threshold:
            rows.append((name, float(share)))
    return spark.createDataFrame(rows, schema)
