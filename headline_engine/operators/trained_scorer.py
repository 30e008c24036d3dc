"""A sentiment scorer trained on labels the warehouse already holds.

New articles can then be scored without the classifier that gave those labels.
The scorer is a logistic regression on the words of the text, fitted and
applied by Spark; its only input is ``model_text``, so equal texts get equal
predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.functions.text import model_text
from headline_engine.operators.sentiment import NEUTRAL, NEUTRAL_SCORE
from headline_engine.sources import layers

WORD_BUCKETS = 1 << 16


def labelled_rows(gold: DataFrame) -> DataFrame:
    """Scorable gold rows labelled POSITIVE or NEGATIVE, about a fifth of the stories held out.

    The split follows a hash of the URL, so all rows of a story fall on one side.
    """
    return gold.where(F.col("sentiment_label").isin("POSITIVE", "NEGATIVE")).select(
        "article_id",
        "sentiment_label",
        model_text("description").alias("model_text"),
        F.coalesce(F.md5("url").substr(1, 1).isin("0", "1", "2"), F.lit(False)).alias("held_out"),
    ).where(F.col("model_text").isNotNull())


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the scorer on rows with ``model_text`` and ``sentiment_label``; None unless both labels occur."""
    if labelled.select("sentiment_label").distinct().count() < 2:
        return None
    rows = labelled.select("model_text", (F.col("sentiment_label") == "POSITIVE").cast("double").alias("label"))
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="model_text", outputCol="words", pattern=r"\p{L}+", gaps=False),
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True),
            LogisticRegression(maxIter=50, regParam=0.02),
        ]
    ).fit(rows)


def save(model: PipelineModel, spark: SparkSession, path: str) -> None:
    """Make the scorer the newest one kept at ``path``; earlier ones stay."""
    layers.write_version(spark, path, lambda version: model.write().save(version))


def load(spark: SparkSession, path: str) -> PipelineModel | None:
    """The newest scorer kept at ``path``, if there is one."""
    version = layers.current_version(spark, path)
    return PipelineModel.load(version) if version else None


def predict(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Rows plus ``predicted_label`` and ``predicted_score``, the confidence in that label.

    Without a scorer every row is POSITIVE with confidence 0.5.
    """
    if model is None:
        return rows.select("*", F.lit("POSITIVE").alias("predicted_label"), F.lit(0.5).alias("predicted_score"))
    positive = vector_to_array("probability")[1]
    return model.transform(rows).select(
        *rows.columns,
        F.when(positive >= 0.5, "POSITIVE").otherwise("NEGATIVE").alias("predicted_label"),
        F.greatest(positive, 1 - positive).alias("predicted_score"),
    )


def enrich(silver: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Gold rows: silver plus the scorer's label and confidence.

    Descriptions that are not scorable, and all without a scorer, are NEUTRAL
    with confidence 0.5.
    """
    known = F.col("model_text").isNotNull() & F.lit(model is not None)
    # The tokenizer takes no NULL.
    rows = silver.withColumn("model_text", model_text("description")).withColumn("known", known)
    scored = predict(rows.withColumn("model_text", F.coalesce("model_text", F.lit(""))), model)
    return scored.select(
        *silver.columns,
        F.when(F.col("known"), F.col("predicted_label")).otherwise(NEUTRAL).alias("sentiment_label"),
        F.when(F.col("known"), F.col("predicted_score")).otherwise(NEUTRAL_SCORE).cast("float").alias("sentiment_score"),
    )
