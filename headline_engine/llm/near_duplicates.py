"""Near-duplicate documents by sketches of their word shingles, confirmed on the full sets.

A document's set holds its distinct runs of five words (see ``words``).  Two
documents are linked when their sets have a Jaccard similarity of at least the
threshold, and every document gets the smallest document id that links reach.

1. Documents with equal sets collapse to their smallest id, so copies cost one
   row each from then on, however many there are.
2. The rest get a filled similarity sketch (see ``sketches``), cut into bands.
   Documents that agree in a band share a bucket.  With 28 bands of 7
   coordinates, a pair at similarity 0.85 shares a bucket with probability
   0.99998, and a pair above it more surely.
3. Each member of a bucket is compared with the bucket's smallest id.  That
   joins large groups of variants without comparing all their pairs.
4. Members of a bucket that are still in different components are compared
   with each other by sketch, first this one and then one of 1024 coordinates,
   in cells of bounded size.
5. All pairs from 3 and 4 are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.links import components, having_ids, written
from headline_engine.llm.sketches import band_keys, sketch
from headline_engine.llm.words import mix, pieces, shingle_sets
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

BANDS = 28
BAND_ROWS = 7
# Members of a bucket that meet in one group; larger buckets are cut into pairs of such blocks.
BLOCK = 256
# Coordinates of the longer sketch of documents that share a bucket.
LONG_SKETCH = 1024


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set fingerprint, band keys and one byte per sketch coordinate of each document."""
    for piece in pieces(batches, "text"):
        sets = shingle_sets(piece.column("text"))
        full = sketch(sets, BANDS * BAND_ROWS)
        sums = [[int(mix(s, seed).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (21, 22)]
        keys = band_keys(full, BAND_ROWS)
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(x, pa.int64()) for x in sums),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.reshape(-1)),
                pa.array([row.tobytes() for row in mix(full).astype(np.uint8)], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's full set, and a longer sketch of it."""
    for piece in pieces(batches, "text"):
        found = shingle_sets(piece.column("text"))
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"),
                pa.array([s.tobytes() for s in found], pa.binary()),
                pa.array([row.tobytes() for row in mix(sketch(found, LONG_SKETCH)).astype(np.uint8)], pa.binary()),
            ],
            ["doc_id", "shingles", "long_sketch"],
        )


def _least_equal(bins: int, threshold: float) -> float:
    """Equal coordinates that a linked pair has with probability 0.99997: four standard deviations below the mean."""
    return bins * (threshold - 4 * sqrt(threshold * (1 - threshold) / bins))


def _close_pairs(threshold: float, cell: tuple, members: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one cell that are in different components and whose sketches may belong to a linked pair.

    A pair is returned only by the first band whose bucket it shares, and a pair of
    one block only by one cell, so no pair is returned twice.
    """
    band, _, left, right = cell
    members = members.sort_values("doc_id")
    ids, part, group = (members[c].to_numpy() for c in ("doc_id", "block", "component"))
    size = members["n_shingles"].to_numpy(np.float64)
    codes = np.frombuffer(b"".join(members["sketch"]), np.uint8).reshape(len(ids), -1)
    longer = np.frombuffer(b"".join(members["long_sketch"]), np.uint8).reshape(len(ids), -1)
    keys = np.stack(members["bands"])
    least, least_longer = (_least_equal(held.shape[1], threshold) for held in (codes, longer))
    found = []
    for n in range(len(ids) - 1):
        later = slice(n + 1, None)
        fits = (group[later] != group[n]) & (np.minimum(size[later], size[n]) >= threshold * np.maximum(size[later], size[n]))
        if left != right:
            fits &= part[later] != part[n]
        others = np.flatnonzero(fits) + n + 1
        if len(others):
            near = (codes[others] == codes[n]).sum(axis=1) >= least
            near[near] = (longer[others[near]] == longer[n]).sum(axis=1) >= least_longer
            others = others[near]
            earlier = (keys[others, :band] == keys[n, :band]).any(axis=1)
            found.append(np.stack([np.full((~earlier).sum(), ids[n]), ids[others[~earlier]]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"cell": hash(cell) & (2**62 - 1), "a": pairs[0], "b": pairs[1]})


def _confirm(threshold: float, pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
    """The pairs of one cell whose full shingle sets are similar enough."""
    held = {i: np.frombuffer(s, np.uint64) for i, s in zip(sets["doc_id"], sets["shingles"])}
    linked = []
    percent = round(threshold * 100)
    for a, b in zip(pairs["a"], pairs["b"]):
        one, two = held[a], held[b]
        both = np.concatenate([one, two])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        linked.append(100 * common >= percent * (len(one) + len(two) - common))
    return pairs.loc[np.array(linked, bool), ["a", "b"]]


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (cell, a, b) confirmed on the sets; each cell reads a document's set once."""
    needed = pairs.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    held = needed.join(sets.select("doc_id", "shingles"), "doc_id")
    return (
        pairs.groupBy("cell")
        .cogroup(held.groupBy("place"))
        .applyInPandas(lambda p, s: _confirm(threshold, p, s), "a long, b long")
    )


def near_duplicates(documents: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Link documents whose shingle sets are similar; one row per document.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; further
    columns are ignored.  Returns doc_id, n_shingles (set size), component_id
    (smallest doc_id reachable by links, itself included) and kept (whether
    that is the document itself).  Texts that are null, empty or white space
    have an empty set and link with nothing.  An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = written(
        texts.mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    same = ["n_shingles", "set_a", "set_b"]
    first = marks.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first")).checkpoint()
    kinds = marks.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    members = kinds.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
    shared = shared.where("size > 1").checkpoint()
    members = members.join(shared, ["band", "key"]).checkpoint()
    involved = members.select("doc_id").distinct().checkpoint()
    sets = written(
        having_ids(texts, involved, "doc_id").mapInArrow(_sets, "doc_id long, shingles binary, long_sketch binary"), "shingles"
    )

    stars = (
        members.where("doc_id != pivot")
        .select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
        .withColumn("cell", F.xxhash64("a", F.pmod(F.xxhash64("b"), F.lit(64))))
    )
    links = _confirmed(stars, sets, threshold).checkpoint()
    joined = components(links)

    # Buckets whose members are not yet in one component, cut into pairs of blocks.
    placed = members.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    open_buckets = (
        placed.groupBy("band", "key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("band", "key")
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = (
        placed.join(open_buckets, ["band", "key"])
        .join(marks.select("doc_id", "n_shingles", "bands", "sketch"), "doc_id")
        .join(sets.select("doc_id", "long_sketch"), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
    )
    close = (
        cells.groupBy("band", "key", "left", "right")
        .applyInPandas(lambda cell, rows: _close_pairs(threshold, cell, rows), "cell long, a long, b long")
        .checkpoint()
    )
    links = links.union(_confirmed(close, sets, threshold)).checkpoint()
    reached = components(links)

    grouped = first.join(reached.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    return (
        marks.select("doc_id", *same)
        .join(grouped.checkpoint(), same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(read_table(configure(spark), tables_dir, "documents"))
