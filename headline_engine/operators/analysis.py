"""Feed analyses over bronze sightings, gold articles and saved pages.

Every analysis is a grouped aggregate with map-side combining, so a story,
outlet or byline that holds a large share of the rows never has its rows
gathered in one task; collected sets (categories, spellings) are bounded by
the number of distinct values, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_engine.functions.keys import md5_text
from headline_engine.functions.text import tidy_name, trim_spaces
from headline_engine.functions.times import (
    parse_ingested,
    parse_published,
    whole_seconds_between,
)

# A story first seen more than this long after publication counts as late.
LATE_STORY_SECONDS = 6 * 3600
# A sighting taken more than this long after publication is listed as late.
LATE_SIGHTING_SECONDS = 86_400


def sighting_counts(bronze: DataFrame) -> DataFrame:
    """Per story URL: sightings, distinct ids and categories, first and last ingest text."""
    return (
        bronze.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("sightings"),
            F.count_distinct("article_id").alias("distinct_ids"),
            F.count_distinct("category").alias("categories"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
    )


def url_id_conflicts(bronze: DataFrame) -> DataFrame:
    """URLs given two or more ingest ids, with the stable id they should have had."""
    return (
        bronze.where(F.col("url").isNotNull() & F.col("article_id").isNotNull())
        .groupBy("url")
        .agg(
            F.count_distinct("article_id").alias("id_count"),
            F.count(F.lit(1)).alias("sightings"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("id_count") >= 2)
        .select("url", "id_count", "sightings", "first_ingested", "last_ingested", md5_text("url").alias("stable_id"))
    )


def cross_category_stories(bronze: DataFrame) -> DataFrame:
    """Stories listed under two or more feed categories."""
    return (
        bronze.where(F.col("url").isNotNull() & F.col("category").isNotNull())
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.count(F.lit(1)).alias("sightings"),
        )
        .where(F.size("categories") >= 2)
    )


def source_name_variants(bronze: DataFrame) -> DataFrame:
    """Tidied outlet names reached from two or more raw spellings."""
    spellings = (
        bronze.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("source_clean", tidy_name("source"))
    )
    return (
        spellings.groupBy("source_clean")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list("source")).alias("spellings"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("variants") >= 2)
    )


def ingest_latency(bronze: DataFrame) -> DataFrame:
    """Publication-to-first-sighting lag per category and publish date.

    Two aggregations: per story (URL), then per category and date.  The
    story's category is that of its earliest sighting, ties to the smallest.
    """
    rows = bronze.where(F.col("url").isNotNull()).select(
        "url",
        "category",
        parse_published("published_at").alias("published"),
        parse_ingested("ingested_at").alias("seen"),
    )
    first = F.when(
        F.col("seen").isNotNull(),
        F.struct(F.col("seen"), F.col("category").isNull().alias("no_cat"), F.col("category")),
    )
    stories = rows.groupBy("url").agg(
        F.min("published").alias("published"),
        F.min(first).alias("first"),
    )
    stories = stories.where(F.col("published").isNotNull() & F.col("first").isNotNull()).select(
        F.col("first.category").alias("category"),
        F.to_date("published").alias("publish_date"),
        (F.unix_micros("first.seen") - F.unix_micros("published")).alias("lag_us"),
        whole_seconds_between("first.seen", "published").alias("lag_whole"),
    )
    # Lags are summed exactly in microseconds and divided once, so the mean
    # does not depend on the order in which partial sums are combined.
    agg = stories.groupBy("category", "publish_date").agg(
        F.count(F.lit(1)).alias("stories"),
        F.sum("lag_us").alias("_sum_us"),
        F.max("lag_whole").alias("max_lag_s"),
        F.count_if(F.col("lag_us") > LATE_STORY_SECONDS * 1_000_000).alias("late_stories"),
    )
    return agg.select(
        "category",
        "publish_date",
        "stories",
        (F.col("_sum_us").cast("double") / F.col("stories") / F.lit(1_000_000.0)).alias("avg_lag_s"),
        "max_lag_s",
        "late_stories",
    )


def late_sightings(bronze: DataFrame) -> DataFrame:
    """Sightings taken over a day after publication ('late') or before it ('early')."""
    rows = bronze.select(
        "article_id",
        "url",
        "category",
        parse_published("published_at").alias("published_ts"),
        parse_ingested("ingested_at").alias("ingested_ts"),
    ).where(F.col("published_ts").isNotNull() & F.col("ingested_ts").isNotNull())
    rows = rows.withColumn("lag_s", whole_seconds_between("ingested_ts", "published_ts"))
    kind = F.when(F.col("lag_s") > LATE_SIGHTING_SECONDS, "late").when(F.col("lag_s") < 0, "early")
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull())


def author_activity(gold: DataFrame) -> DataFrame:
    """Per byline name: articles, outlets, first and last publication.

    A byline joining two names with ', ' credits both; a name repeated in
    one byline counts once for that article.
    """
    names = F.array_distinct(
        F.filter(F.transform(F.split("author", ", ", -1), lambda n: trim_spaces(n)), lambda n: n != "")
    )
    rows = gold.where(F.col("author").isNotNull() & (F.col("author") != "unknown")).select(
        F.explode(names).alias("author_name"), "source", "published_at"
    )
    return rows.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("source").alias("sources"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )


def hourly_publication_profile(gold: DataFrame) -> DataFrame:
    """Articles per category and UTC hour of publication."""
    return (
        gold.where(F.col("published_at").isNotNull())
        .groupBy("category", F.hour("published_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def word_count_histogram(gold: DataFrame) -> DataFrame:
    """Articles per category and word-count bucket (-1, 0, 10, ..., 90, 100+)."""
    wc = F.col("word_count")
    bucket = (
        F.when(wc == -1, -1)
        .when(wc >= 100, 100)
        .when(wc >= 0, (F.floor(wc / 10) * 10).cast("int"))
        .otherwise(wc)
    )
    return gold.groupBy("category", bucket.cast("int").alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def headline_persistence(listed: DataFrame) -> DataFrame:
    """How long each story stays in a category's top-headline pages.

    ``listed`` is the flattened pages (one row per listed article).
    """
    rows = listed.where(F.col("url").isNotNull() & (F.col("url") != ""))
    per_story = rows.groupBy("category", "url").agg(
        F.count_distinct("page_id").alias("pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return per_story.withColumn(
        "span_minutes",
        F.floor(whole_seconds_between("last_fetched", "first_fetched") / 60).cast("long"),
    )


def title_corrections(bronze: DataFrame) -> DataFrame:
    """Stories whose headline changed between sightings.

    Titles are compared after trimming U+0020 spaces, so padding alone is not
    a correction.  The first and last titles are those of the earliest and
    latest sightings by ingest text (ties by title).
    """
    rows = bronze.where(F.col("url").isNotNull() & F.col("title").isNotNull()).select(
        "url", trim_spaces("title").alias("title"), "ingested_at"
    )
    seen = F.col("ingested_at").isNotNull()
    per_story = rows.groupBy("url").agg(
        F.count_distinct("title").alias("distinct_titles"),
        F.count(F.lit(1)).alias("sightings"),
        F.min(F.struct((~seen).alias("missing"), F.col("ingested_at"), F.col("title"))).alias("first"),
        F.max(F.struct(seen.alias("present"), F.col("ingested_at"), F.col("title"))).alias("last"),
    )
    return per_story.where(F.col("distinct_titles") >= 2).select(
        "url",
        "distinct_titles",
        "sightings",
        F.col("first.title").alias("first_title"),
        F.col("last.title").alias("last_title"),
        F.col("first.ingested_at").alias("first_ingested"),
        F.col("last.ingested_at").alias("last_ingested"),
    )


def source_category_mix(bronze: DataFrame) -> DataFrame:
    """Per tidied outlet and feed category: sightings and share of the outlet's sightings.

    Outlets listed under several categories are what repeats articles in the
    source-only fact join; this shows how their sightings split.
    """
    rows = bronze.where(F.col("source").isNotNull() & F.col("category").isNotNull())
    pairs = rows.groupBy(tidy_name("source").alias("source_clean"), "category").agg(
        F.count(F.lit(1)).alias("sightings")
    )
    total = F.sum("sightings").over(Window.partitionBy("source_clean"))
    return pairs.select(
        "source_clean",
        "category",
        "sightings",
        (F.col("sightings") / total).cast("double").alias("share"),
    )


def feed_redundancy_daily(bronze: DataFrame) -> DataFrame:
    """Per ingest day: sightings, distinct stories and ids, and exact repeats.

    ``repeats`` counts rows beyond the first copy of an identical record (all
    nine fields equal), which is what producer resends add; the ratio of
    sightings to stories shows how often the feed re-lists a story.
    """
    rows = bronze.where(F.col("ingested_at").isNotNull()).withColumn(
        "ingest_date", F.try_to_timestamp(F.substring("ingested_at", 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    )
    record = ["article_id", "title", "description", "url", "source", "category", "author", "published_at", "ingested_at"]
    copies = rows.groupBy("ingest_date", *record).agg(F.count(F.lit(1)).alias("copies"))
    per_day = copies.groupBy("ingest_date").agg(
        F.sum("copies").alias("sightings"),
        F.count_distinct("url").alias("stories"),
        F.count_distinct("article_id").alias("ids"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )
    return per_day.select(
        "ingest_date",
        F.col("sightings").cast("long").alias("sightings"),
        "stories",
        "ids",
        F.col("repeats").cast("long").alias("repeats"),
        F.try_divide("sightings", "stories").cast("double").alias("sightings_per_story"),
    )


def description_length_profile(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per outlet and publish date: descriptions and their approximate length quantiles.

    Lengths are in characters; missing descriptions are counted apart, so a
    run of truncated or empty summaries from one outlet stands out.
    """
    rows = gold.where(F.col("published_at").isNotNull()).select(
        "source",
        F.to_date("published_at").alias("publish_date"),
        F.length("description").alias("chars"),
    )
    q = F.percentile_approx("chars", [0.5, 0.9], accuracy)
    agg = rows.groupBy("source", "publish_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("chars").isNull()).alias("missing"),
        q.alias("q"),
    )
    return agg.select(
        "source",
        "publish_date",
        "articles",
        "missing",
        F.col("q")[0].cast("int").alias("p50_chars"),
        F.col("q")[1].cast("int").alias("p90_chars"),
    )


def outlet_volume_anomalies(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Outlet-days whose sightings leave the range of the outlet's previous ``days`` days.

    Each tidied outlet gets a full calendar from its first to its last ingest
    day (missing days count as zero sightings, so an outage shows), built by
    exploding a date sequence per outlet rather than joining every outlet to
    every day.  Only days with a complete trailing window are judged:
    'low' below the trailing minimum, 'high' above the trailing maximum.
    """
    rows = bronze.where(F.col("source").isNotNull()).select(
        tidy_name("source").alias("source_clean"),
        F.try_to_timestamp(F.substring("ingested_at", 1, 10), F.lit("yyyy-MM-dd")).cast("date").alias("day"),
    ).where(F.col("day").isNotNull())
    daily = rows.groupBy("source_clean", "day").agg(F.count(F.lit(1)).alias("sightings"))
    spans = daily.groupBy("source_clean").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("source_clean", F.explode(F.sequence("first", "last")).alias("day"))
    full = calendar.join(daily, ["source_clean", "day"], "left").withColumn(
        "sightings", F.coalesce("sightings", F.lit(0)).cast("long")
    )
    trailing = (
        Window.partitionBy("source_clean")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    judged = full.select(
        "source_clean",
        "day",
        "sightings",
        F.count(F.lit(1)).over(trailing).alias("window_days"),
        F.min("sightings").over(trailing).alias("trailing_min"),
        F.max("sightings").over(trailing).alias("trailing_max"),
        F.avg("sightings").over(trailing).alias("trailing_avg"),
    ).where(F.col("window_days") == days)
    kind = F.when(F.col("sightings") < F.col("trailing_min"), "low").when(
        F.col("sightings") > F.col("trailing_max"), "high"
    )
    return judged.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "source_clean", "day", "sightings", "trailing_min", "trailing_max", "trailing_avg", "kind"
    )


def label_changes(scored: DataFrame) -> DataFrame:
    """Stories whose word-list sentiment label differs between sightings.

    ``scored`` holds sightings with their label.  Per story URL: the distinct labels
    (sorted), the labels of the earliest and latest sightings by ingest text
    (ties by label), and the sightings.
    """
    rows = scored.where(F.col("url").isNotNull()).select("url", "ingested_at", F.col("sentiment_label").alias("label"))
    seen = F.col("ingested_at").isNotNull()
    per_story = rows.groupBy("url").agg(
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.count(F.lit(1)).alias("sightings"),
        F.min(F.struct((~seen).alias("missing"), "ingested_at", "label")).alias("first"),
        F.max(F.struct(seen.alias("present"), "ingested_at", "label")).alias("last"),
    )
    return per_story.where(F.size("labels") >= 2).select(
        "url",
        "labels",
        "sightings",
        F.col("first.label").alias("first_label"),
        F.col("last.label").alias("last_label"),
    )


def trending_terms(staged: DataFrame, top: int = 10) -> DataFrame:
    """The headline words of each category and day that rise most against the week before.

    Words are runs of three or more letters, lower-cased, counted once per
    headline.  ``rise`` compares a day's headlines with the daily mean of the
    seven days before, both smoothed by one headline.
    """
    words = F.transform(F.regexp_extract_all("title", F.lit(r"(\p{L}{3,})")), F.lower)
    daily = (
        staged.select("publish_date", "category", F.explode(F.array_distinct(words)).alias("term"))
        .groupBy("publish_date", "category", "term")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    week_before = Window.partitionBy("category", "term").orderBy(F.unix_date("publish_date")).rangeBetween(-7, -1)
    compared = daily.withColumn("previous", F.coalesce(F.sum("articles").over(week_before), F.lit(0)))
    risen = compared.withColumn("rise", 7 * (F.col("articles") + 1) / (F.col("previous") + 7))
    order = Window.partitionBy("publish_date", "category").orderBy(F.desc("rise"), F.desc("articles"), "term")
    return risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "publish_date", "category", "rank", "term", "articles", "previous", "rise"
    )
