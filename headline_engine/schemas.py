"""Fixed schemas of every layer and message format.

Layers are always read with these schemas instead of inferring them: an
all-NULL column would vanish from inferred JSON, and an empty partitioned
Parquet layer could not be read at all.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a feed record, in record order.
RECORD_FIELDS = [
    "article_id",
    "title",
    "description",
    "url",
    "source",
    "category",
    "author",
    "published_at",
    "ingested_at",
]

RECORD = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_FIELDS])

BRONZE = T.StructType(
    RECORD.fields + [T.StructField("load_timestamp", T.TimestampType())]
)

SILVER = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("word_count", T.IntegerType()),
        T.StructField("processing_date", T.DateType()),
    ]
)

GOLD = T.StructType(
    SILVER.fields
    + [
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("sentiment_score", T.FloatType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Fields of one listed article in a saved API response, read as raw text so
# that absent keys and JSON nulls can be told apart.
PAGE_ARTICLE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "article_id",
    "title",
    "description",
    "url",
    "author",
    "category",
    "word_count",
    "publish_date",
    "published_at",
    "processing_date",
    "sentiment_label",
    "sentiment_score",
    "source_key",
    "source_name",
]

# Sentiment labels the model and the stand-in scorer emit.
LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]

# Feed categories the producer polls.
CATEGORIES = ["technology", "business", "science", "health", "entertainment"]

# Topic the producer publishes feed records to.
TOPIC = "raw_news"
