"""Merging the many small files of the bronze layer into few larger ones.

The bronze stream keeps a log of the files it committed, and goes on only where
that log is.  So compaction leaves the stream's folder and log alone: merged files
lie beside them, in ``_compacted/until=<time>-<id>`` inside the layer, which
readers of the plain folder skip.  The name says up to which modification time
files are merged; the layer then consists of all merged folders and of the
stream's later files.  Merged small files are not read again and may be deleted
by the storage's retention rules.

The files with the newest modification time always stay as they are: a batch that
ends while the others are merged can only bring files of that time or later.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators.joins import materialize
from headline_engine.sources.files import committed_children, set_marker

log = logging.getLogger(__name__)

# Size that merged files should have.
FILE_BYTES = 128 << 20
_FOLDER, _UNTIL, _CHECKED = "_compacted", "until=", "_CHECKED"
_FILE = ["file_path", "file_size", "file_modification_time"]


def _merged(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """Checked folders of merged files, and the time in microseconds that they reach."""
    names = committed_children(spark, f"{path}/{_FOLDER}", _UNTIL, _CHECKED)
    return [f"{path}/{_FOLDER}/{n}" for n in names], max((int(n[len(_UNTIL) :].split("-")[0]) for n in names), default=-1)


def _json(spark: SparkSession, *paths: str, base: str | None = None) -> DataFrame:
    reader = spark.read.schema(schemas.BRONZE)
    reader = reader.option("basePath", base) if base else reader
    return reader.json(list(paths)).select(*schemas.BRONZE.fieldNames(), *[f"_metadata.{c}" for c in _FILE])


def _later(spark: SparkSession, path: str, until: int) -> DataFrame:
    """Rows of the stream's files that are not merged yet; the others are not opened."""
    return _json(spark, path).where(F.col("file_modification_time") > F.timestamp_micros(F.lit(until)))


def bronze_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the bronze layer with the path, size and modification time of their files."""
    path = path.rstrip("/")
    folders, until = _merged(spark, path)
    later = _later(spark, path, until)
    return later.unionByName(_json(spark, *folders, base=f"{path}/{_FOLDER}")) if folders else later


def file_counts(rows: DataFrame) -> DataFrame:
    """Rows, files, bytes and a fingerprint of the contents per category.

    The fingerprint adds up two hashes of every row, so it does not depend on
    how rows are ordered or dealt to files.
    """
    whole = [F.xxhash64(F.lit(seed), *schemas.BRONZE.fieldNames()).cast("decimal(38,0)") for seed in (1, 2)]
    by_file = rows.groupBy("category", "file_path", "file_size").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(whole[0]).alias("first"), F.sum(whole[1]).alias("second")
    )
    sums = [F.sum(c).alias(c) for c in ("rows", "first", "second")]
    return by_file.groupBy("category").agg(*sums, F.count("file_path").alias("files"), F.sum("file_size").alias("bytes"))


def compact_bronze(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the bronze stream's small files, by category, while the stream may go on.

    Every category gets as many files as its size asks for, never more than it
    had.  The merged rows become part of the layer only once they are found
    equal to the old ones; otherwise the layer stays as it is and the job fails.
    """
    path = path.rstrip("/")
    _, until = _merged(spark, path)
    waiting = _later(spark, path, until)
    newest = waiting.agg(F.unix_micros(F.max("file_modification_time"))).first()[0]
    small = waiting.where(F.unix_micros("file_modification_time") < F.lit(newest))
    before, categories = materialize(file_counts(small))
    if not categories:
        log.info("%s: nothing to merge", path)
        return
    reached = small.agg(F.unix_micros(F.max("file_modification_time"))).first()[0]
    parts = F.least(F.ceil(F.col("bytes") / file_bytes), F.col("files")).cast("int")
    sizes = before.select(F.col("category").alias("of_category"), parts.alias("parts"))
    dealt = small.join(sizes, F.col("category").eqNullSafe(F.col("of_category"))).withColumn(
        "part", F.pmod(F.xxhash64(*schemas.RECORD_FIELDS), "parts")
    )
    target = f"{path}/{_FOLDER}/{_UNTIL}{reached}-{uuid.uuid4().hex[:8]}"
    merged = dealt.repartition("category", "part").select(*schemas.BRONZE.fieldNames())
    merged.write.partitionBy("category").json(target)

    compared = ["category", "rows", "first", "second"]
    old, new = before.select(compared), materialize(file_counts(_json(spark, target)).select(compared))[0]
    if old.exceptAll(new).count() or new.exceptAll(old).count():
        raise RuntimeError(f"{target} differs from the files it was merged from; the layer is unchanged")
    set_marker(spark, target, _CHECKED)
    log.info("%s: files of %d categories merged", path, categories)
