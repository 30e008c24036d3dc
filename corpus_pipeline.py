"""Preparing the stored documents for training: five stages, each written before the next reads it.

Language identification drops documents without a language, near-duplicate
detection keeps one document of each group, decontamination drops documents
that hold a benchmark item, personal data is replaced by surrogates, and mixing
repeats or drops documents so that the sources reach their target weights.

Documents need an id: the first stages drop those without one.  Ids are taken to
be unique, so a row given twice under one id stays twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.decontamination import without_benchmark
from headline_engine.llm.languages import UNKNOWN, identify, train
from headline_engine.llm.links import written
from headline_engine.llm.mixing import mix_sources, repeated
from headline_engine.llm.near_duplicates import near_duplicates
from headline_engine.llm.surrogates import replace_personal_data
from headline_engine.session import configure
from headline_engine.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which the classifier finds a language; those without any letter go.

    Without a labelled text to learn from, every document with a letter stays.
    """
    configure(spark)
    network = train(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, network).where(F.col("lang_pred") != UNKNOWN).select("doc_id")
    return docs.join(found, "doc_id", "left_semi").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    configure(spark)
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(configure(spark), sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and their text length taken anew."""
    configure(spark)
    key = spark.conf.get("spark.headline.surrogates.key", "not-a-secret")
    return replace_personal_data(docs, key).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's rate and its draw say."""
    configure(spark)
    return repeated(mix_sources(docs))


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_copies),
    ("decontamination", without_leaks),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read back."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
