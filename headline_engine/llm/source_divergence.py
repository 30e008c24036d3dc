"""How far the sources of a language depart from one another in the words they use.

Tasks count terms with Arrow's own functions: texts are lower-cased, split by a
pattern, dictionary-encoded and grouped, so only partial counts leave a task.
The merged counts of each language are then cut by term into shards, in which
the term rates of all its sources stand side by side as columns and are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_engine.llm.links import written
from headline_engine.llm.words import pieces
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

# A term is a run of ASCII letters and characters beyond ASCII: this is what lies between terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
# Text that a task splits at once, and partial counts that it merges before it passes them on.
HELD_BYTES = 16 << 20
HELD_ROWS = 1 << 20
# Terms of one shard, and sources compared in one cell of a shard.
SHARD_TERMS = 2048
BLOCK_SOURCES = 512

_KEYS = ["lang", "source", "term"]
_COUNTS = "lang string, source string, term string, uses long, documents long"


def _counted(piece: pa.RecordBatch) -> pa.Table:
    """Uses of each term by language and source, and the documents that hold it.

    The empty term, which no text holds, stands for the group itself.
    """
    texts = pc.split_pattern_regex(pc.ascii_lower(piece.column("text")), BETWEEN_TERMS)
    lang, source, term = columns = [
        c.dictionary_encode() for c in (piece.column("lang"), piece.column("source"), pc.list_flatten(texts))
    ]
    used = pa.table({"document": pc.list_parent_indices(texts), "term": term.indices})
    used = used.filter(pc.not_equal(used["term"], term.dictionary.index("").as_py()))
    used = used.group_by(["document", "term"]).aggregate([([], "count_all")])
    groups = pa.table({"lang": lang.indices, "source": source.indices})
    codes = groups.take(used["document"]).append_column("term", used["term"]).append_column("uses", used["count_all"])
    codes = codes.group_by(_KEYS).aggregate([("uses", "sum"), ("uses", "count")])
    found = [pc.take(c.dictionary, codes[k]) for c, k in zip(columns, _KEYS)] + codes.columns[3:]
    groups = groups.group_by(["lang", "source"]).aggregate([([], "count_all")])
    none = pa.array(np.zeros(len(groups), np.int64))
    held = [pc.take(lang.dictionary, groups["lang"]), pc.take(source.dictionary, groups["source"])]
    held += [pa.array([""] * len(groups), pa.string()), none, groups["count_all"]]
    names = [*_KEYS, "uses", "documents"]
    return pa.concat_tables([pa.table(found, names), pa.table(held, names)])


def _added(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(_KEYS).aggregate([("uses", "sum"), ("documents", "sum")])
    return sums.rename_columns([*_KEYS, "uses", "documents"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for piece in pieces(batches, "text", HELD_BYTES):
        held.append(_counted(piece))
        if sum(map(len, held)) > HELD_ROWS:
            held = [_added(held)]
            if len(held[0]) > HELD_ROWS // 2:
                yield from held.pop().to_batches(max_chunksize=1 << 16)
    if held:
        yield from _added(held).to_batches(max_chunksize=1 << 16)


def term_counts(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Rows (lang, source, term, uses, lang_uses) for the terms in at least ``least`` documents of their language.

    The empty term has a row for every group of documents, whatever its terms.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(_partial_counts, _COUNTS)
        .repartition("lang", "term")
        .groupBy(*_KEYS)
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .withColumns({"lang_uses": F.sum("uses").over(same), "held_by": F.sum("documents").over(same)})
        .where((F.col("held_by") >= least) | (F.col("term") == ""))
        .select(*_KEYS, "uses", "lang_uses")
    )


def rate(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all uses, as a whole number of billionths above 0."""
    share = (uses + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", share, (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def _compared(cell: tuple, rates: pa.Table) -> pa.Table:
    """Add up how far each two sources are apart over the terms of one shard."""
    lang, _, left, right = (c.as_py() for c in cell)
    marks = pc.is_null(rates["term"])
    # In one order in all shards, so that a pair has the same direction everywhere.
    groups, rates = rates.filter(marks).sort_by("source"), rates.filter(pc.invert(marks))
    names, part = groups["source"].combine_chunks(), groups["block"].to_numpy()
    terms = rates["term"].combine_chunks().dictionary_encode()
    held = np.repeat(groups["rate"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    held[pc.index_in(rates["source"], names).to_numpy(), terms.indices.to_numpy()] = rates["rate"].to_numpy()
    first, second, apart = [], [], []
    for n in np.flatnonzero(part == left):
        others = np.flatnonzero(part == right)
        others = others[others > n] if left == right else others
        first.append(np.full(len(others), n))
        second.append(others)
        apart.append(np.abs(held[others] - held[n]).sum(axis=1))
    one, other = (pc.take(names, np.concatenate([np.zeros(0, np.int64), *c])) for c in (first, second))
    value = pa.array(np.concatenate([np.zeros(0, np.int64), *apart]))
    return pa.table([pa.array([lang] * len(value), pa.string()), one, other, value], ["lang", "one", "other", "value"])


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the term rates of every (lang, source) group of ``documents`` with the other sources and the language.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty text and
    further columns are ignored.  Terms are runs of ASCII letters and characters
    beyond ASCII, A-Z in lower case, that at least ``least`` documents of the
    language hold.  A term's rate is its smoothed share of all uses in billionths.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language with the sum of the differences between both
    rates over all terms; part ``term`` the ``top`` terms that the source uses
    more than its language does, with the difference.  Rank 1 is the largest
    value, ties go by item.  A row given twice counts as two documents; an empty
    table gives no rows, and a language without shared terms pairs of value 0.
    """
    counts = written(term_counts(documents, least), "term-counts")
    kept = counts.where("term != ''")
    langs = kept.groupBy("lang", "term").agg(F.sum("uses").alias("uses")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("uses").alias("lang_total")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = F.count("*").over(Window.partitionBy("lang"))
    groups = written(
        counts.where("term = ''")
        .select("lang", "source", sources.alias("sources"))
        .join(langs, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"]),
        "source-groups",
    )
    rates = kept.join(groups, ["lang", "source"]).withColumns(
        {
            "rate": rate(F.col("uses"), F.col("total"), F.col("terms")),
            "lang_rate": rate(F.col("lang_uses"), F.col("lang_total"), F.col("terms")),
        }
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = (
        rates.where("rate > lang_rate")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("rate") - F.col("lang_rate")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )

    shards = F.greatest(F.ceil(F.col("terms") / SHARD_TERMS), F.lit(1)).cast("int")
    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int")
    unused = F.when(F.col("terms") > 0, rate(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    marks = groups.select(
        "*", F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"), F.lit(None).cast("string").alias("term"), unused.alias("rate")
    )
    placed = rates.withColumn("shard", F.pmod(F.xxhash64("term"), shards).cast("int"))
    cells = (
        placed.select(marks.columns)
        .union(marks)
        .withColumn("block", F.pmod(F.xxhash64("source"), blocks).cast("int"))
        .withColumn("across", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("lang", "shard", F.least("block", "across").alias("left"), F.greatest("block", "across").alias("right"), "source", "term", "rate", "block")
    )
    apart = (
        cells.groupBy("lang", "shard", "left", "right")
        .applyInArrow(_compared, "lang string, one string, other string, value long")
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    pairs = apart.withColumn("side", F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))))
    ranked = pairs.select(
        "lang", F.col("side.one").alias("source"), F.lit("pair").alias("part"), F.col("side.other").alias("item"), "value"
    ).withColumn("rank", F.row_number().over(order))
    return ranked.union(own)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all stored documents."""
    return source_divergence(read_table(configure(spark), tables_dir, "documents"))
