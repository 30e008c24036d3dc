"""Marts that grow with newly arrived gold rows instead of being rebuilt.

Every load keeps its own partition in four catalog tables:

* ``staged_loads``: its staged articles with their gold ids, by which known rows are recognised;
* ``fact_articles``: the fact rows it added;
* ``source_loads``: its articles per source and category;
* ``trend_loads``: what it added to each date's and category's sums.

``dim_sources`` and ``agg_daily_trends`` are small and follow from the last two.
A load only ever adds fact rows: those of its own articles, one per category of
their source, and one more for each earlier article of a source that it shows in
a further category.

The partition of ``staged_loads`` is set last.  A load that fails before leaves
no mark there, so the next one has the same number and takes the place of
whatever partitions it had set.  Loads must not run at the same time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import marts
from headline_engine.operators.joins import BROADCAST_ROW_LIMIT, materialize
from headline_engine.sources import catalog

log = logging.getLogger(__name__)

_LOAD = "load"


def _identified(gold: DataFrame) -> DataFrame:
    """Gold rows with ``gold_id``: their article id, or a hash of the whole row where that is NULL."""
    whole = F.md5(F.to_json(F.struct("*")).cast("binary"))
    return gold.select("*", F.coalesce("article_id", whole).alias("gold_id"))


def _pair_counts(staged: DataFrame) -> DataFrame:
    return staged.groupBy("source", "category").agg(F.count(F.lit(1)).alias("n"))


def _added_up(sums: DataFrame) -> DataFrame:
    counts = [c for c in sums.columns if c not in ("publish_date", "category", _LOAD)]
    return sums.groupBy("publish_date", "category").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def start(gold: DataFrame) -> None:
    """Create all tables anew without rows; ``gold`` is read for its columns only."""
    staged = marts.stage(_identified(gold.limit(0)), "gold_id")
    dim = marts.dim_sources(staged)
    facts = marts.fact_articles(staged, dim)
    for name, rows in {
        "staged_loads": staged,
        "fact_articles": facts,
        "source_loads": _pair_counts(staged),
        "trend_loads": marts.trend_sums(facts),
    }.items():
        catalog.replace_table(rows.withColumn(_LOAD, F.lit(0)), name, partition_by=_LOAD)
    catalog.replace_table(dim, "dim_sources")
    catalog.replace_table(marts.daily_trends(facts), "agg_daily_trends")


def _next_load(spark: SparkSession) -> int:
    done = [int(row[0].split("=")[1]) for row in spark.sql("SHOW PARTITIONS staged_loads").collect()]
    return max(done, default=-1) + 1


def _unknown(gold: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows of ``gold`` whose id no earlier load holds; of the history only the ids are read."""
    ids, count = materialize(gold.select("gold_id").distinct())
    seen = staged.select("gold_id").join(F.broadcast(ids) if count <= BROADCAST_ROW_LIMIT else ids, "gold_id", "left_semi")
    return gold.join(seen, "gold_id", "left_anti")


def _same(left: DataFrame, right: DataFrame, *columns: str):
    on = [left[c].eqNullSafe(right[c]) for c in columns]
    return on[0] if len(on) == 1 else on[0] & on[1]


def add_articles(gold: DataFrame) -> DataFrame:
    """Bring all marts up to date with gold rows that may be new; return ``agg_daily_trends``.

    Rows whose article id an earlier load brought are left out.  Articles of
    earlier loads are read only if their source appears in a further category,
    and trends of dates and categories without new fact rows are copied.
    """
    spark = gold.sparkSession
    if _LOAD not in spark.table("fact_articles").columns:
        raise ValueError("fact_articles was rebuilt as a whole; call start() and load all gold rows before adding to it")
    load = _next_load(spark)
    earlier = {name: spark.table(name).where(F.col(_LOAD) < load).drop(_LOAD) for name in ("staged_loads", "source_loads", "trend_loads")}

    new, count = materialize(marts.stage(_unknown(_identified(gold), earlier["staged_loads"]), "gold_id"))
    if not count:
        log.info("load %d: no new articles", load)
        return spark.table("agg_daily_trends")

    before, _ = materialize(earlier["source_loads"].groupBy("source", "category").agg(F.sum("n").alias("n")))
    added, _ = materialize(_pair_counts(new))
    pairs, _ = materialize(before.unionByName(added).groupBy("source", "category").agg(F.sum("n").cast("long").alias("n")))
    dim, _ = materialize(marts.dimension_of(pairs))

    # Sources known before that now appear in a further category.
    further = added.where("source IS NOT NULL").join(before, _same(added, before, "source", "category"), "left_anti")
    further, grown = materialize(further.join(before.select("source").distinct(), "source", "left_semi"))
    facts = marts.fact_articles(new, dim)
    if grown:
        sources = further.select("source").distinct()
        side = F.broadcast(sources) if grown <= BROADCAST_ROW_LIMIT else sources
        repeated = earlier["staged_loads"].join(side, "source", "left_semi")
        facts = facts.unionByName(marts.fact_articles(repeated, marts.dimension_of(further)))

    catalog.replace_partition(added, "source_loads", _LOAD, load)
    catalog.replace_partition(facts, "fact_articles", _LOAD, load)
    changes, _ = materialize(marts.trend_sums(spark.table("fact_articles").where(F.col(_LOAD) == load)))
    key = ["publish_date", "category"]
    # A failed load may have changed further trends; they are put right as well.
    failed = spark.table("trend_loads").where(F.col(_LOAD) >= load).select(*key)
    touched, _ = materialize(failed.unionByName(changes.select(*key)).distinct())
    catalog.replace_partition(changes, "trend_loads", _LOAD, load)
    catalog.replace_table(dim, "dim_sources")

    old, sums = spark.table("agg_daily_trends"), earlier["trend_loads"]
    again = sums.join(touched, _same(sums, touched, *key), "left_semi").unionByName(changes)
    kept = old.join(touched, _same(old, touched, *key), "left_anti")
    trends = marts.daily_trends_order(kept.unionByName(marts.trends_of(_added_up(again))))
    catalog.replace_table(materialize(trends)[0], "agg_daily_trends")
    catalog.replace_partition(new, "staged_loads", _LOAD, load)
    log.info("load %d: %d new articles, %d further source categories", load, count, grown)
    return spark.table("agg_daily_trends")


def facts(spark: SparkSession) -> DataFrame:
    """The article fact over all loads."""
    return spark.table("fact_articles").select(*schemas.FACT_COLUMNS)
