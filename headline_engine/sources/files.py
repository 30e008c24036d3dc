"""Small file-system helpers over Hadoop's FileSystem API (HDFS, S3A, local).

Used to find committed versions of layers and streaming outputs: a version
is a folder holding Spark's ``_SUCCESS`` marker.  Nothing here deletes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def committed_children(spark: SparkSession, root: str, prefix: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of sub-folders of ``root`` starting with ``prefix`` that hold ``marker``."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                names.append(name)
    return names


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def set_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create the empty file ``marker`` in ``folder``."""
    fs, hpath, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, marker)).close()
