"""Session settings and shared storage locations.

Every job in this package assumes a UTC session: publish dates, hours and
timestamp text are all defined in UTC, and the parsers below never depend on
the session zone for the instant they return.

Layers and marts go under ``storage_root``.  Intermediate tables go under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
real cluster).  Only when
that setting is absent and Spark runs in local mode does this module create a
private temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """UTC session plus, on a cluster, a RocksDB state store unless one is chosen.

    Streaming state here (seen ids, dedup survivors, per-hour id counts) grows
    with the feed; RocksDB keeps it on executor disk instead of the JVM heap.
    A local master keeps Spark's default in-memory store, which starts faster
    for small runs.  The provider applies to queries started from a fresh
    checkpoint.
    """
    configure(spark)
    if spark.sparkContext.master.startswith("local"):
        return spark
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_STORE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local temporary folder is used only for a local master.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3A, ...) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="headline-engine-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one job's tables."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def storage_root(spark: SparkSession) -> str:
    """Folder where layers, marts and trained scorers stay for later jobs.

    ``spark.headline.storage`` names it; without that setting it lies in
    Spark's warehouse folder.
    """
    named = spark.conf.get("spark.headline.storage", None)
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/headline").rstrip("/")


def feed_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder under ``storage_root`` for what is kept of one tables folder: its topic, layers and scorer."""
    name = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/feeds/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    The package is zipped once per application into the shared root and
    added with ``addPyFile``.  When the root is not a local path, the package
    is expected to be deployed with ``--py-files`` instead.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local, f"headline_engine-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, arc)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def object_store_conf(
    endpoint: str,
    access_key: str,
    secret_key: str,
    path_style: bool = True,
    ssl: bool = True,
) -> dict[str, str]:
    """Settings that let layers, bronze and checkpoints live on an S3-compatible store.

    Pass them to ``SparkSession.builder.config`` (or ``--conf``) and use
    ``s3a://bucket/...`` paths for the layer roots and checkpoint folders.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
