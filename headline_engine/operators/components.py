"""Connected components of the ingest-id / URL graph.

Ids that share a URL stand for one story, and so do URLs that share an id.
Components are found by min-label propagation on the bipartite edge list:
each round every id takes the smallest label among its URLs, every URL
the smallest label among its ids, and then every URL the label of its label
(pointer jumping), until a round changes nothing.  Labels
start as the URL itself, so the final label is the component's smallest URL.

Each round is two grouped joins with map-side ``min`` aggregation and one
lookup join for the jump, and the
labels are checkpointed into the shared folder after every round so the
plan stays one round deep.  Rounds needed grow with the component diameter
(a chain of re-sighted stories), not with the data size, and pointer jumping
cuts a chain's rounds from its length to roughly its logarithm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_engine.session import checkpoint_root


def _jump(url_label: DataFrame) -> DataFrame:
    """Pointer jumping: every URL takes the label of its own label.

    A label is always a URL of the same component no larger than the URL it
    labels, so the label's label is a valid, smaller-or-equal label.  This
    halves the remaining distance along a chain each round, so a long chain of
    re-sighted stories settles in far fewer rounds than its length.  The join
    is keyed by label; a label shared by a huge component is a skewed key
    that adaptive execution splits against the one matching row.
    """
    target = url_label.select(F.col("url").alias("label"), F.col("label").alias("jumped"))
    return url_label.join(target, "label", "left").select(
        "url", F.coalesce(F.col("jumped"), F.col("label")).alias("label")
    )


def story_components(bronze: DataFrame) -> DataFrame:
    """Per ingest id: the component's smallest URL, and its id and URL counts."""
    checkpoint_root(bronze.sparkSession)
    edges = (
        bronze.where(F.col("article_id").isNotNull() & F.col("url").isNotNull())
        .select(F.col("article_id").alias("id"), "url")
        .distinct()
        .checkpoint(eager=True)
    )
    url_label = edges.select("url").distinct().withColumn("label", F.col("url"))
    id_label = edges.select("id").distinct().withColumn("label", F.lit(None).cast("string"))
    # Labels only decrease, so the loop ends.
    while True:
        new_id_label = (
            edges.join(url_label, "url")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        propagated = edges.join(new_id_label, "id").groupBy("url").agg(F.min("label").alias("label"))
        new_url_label = _jump(propagated).checkpoint(eager=True)
        changed = (
            new_url_label.alias("n")
            .join(url_label.alias("o"), "url")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        url_label, id_label = new_url_label, new_id_label
        if changed == 0:
            break

    sizes_ids = id_label.groupBy("label").agg(F.count(F.lit(1)).alias("component_ids"))
    sizes_urls = url_label.groupBy("label").agg(F.count(F.lit(1)).alias("component_urls"))
    linked = (
        id_label.join(sizes_ids, "label")
        .join(sizes_urls, "label")
        .select(
            F.col("id").alias("article_id"),
            F.col("label").alias("story_url"),
            "component_ids",
            "component_urls",
        )
    )
    # Ids never seen with a URL are components of their own, without a URL.
    ids = bronze.where(F.col("article_id").isNotNull()).select(F.col("article_id").alias("id")).distinct()
    isolated = ids.join(edges.select("id").distinct(), "id", "left_anti").select(
        F.col("id").alias("article_id"),
        F.lit(None).cast("string").alias("story_url"),
        F.lit(1).cast("long").alias("component_ids"),
        F.lit(0).cast("long").alias("component_urls"),
    )
    return linked.unionByName(isolated)
