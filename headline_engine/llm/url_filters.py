"""URL rules, and host trust spread over links for the URLs that no rule fits.

Rules name a host and a path prefix.  Hosts named by a blocking rule for all
their pages are distrusted, hosts with a page that a rule allows are trusted.
Trust follows links forwards (what a trusted host links to), distrust follows
them backwards (who links to a distrusted host), both as personalised PageRank
over the host graph taken from the pages' links.  A host whose distrust reaches
the threshold and exceeds its trust is blocked.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.session import checkpoint_root, configure
from headline_engine.sources.tables import read_table


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, for URLs whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)
# Share of a host's score that it passes on, and the sum of all passed scores that is too small to follow.
DAMPING = 0.6
LEAST_MOVING = 1e-3
THRESHOLD = 0.1
# Hosts that may be shipped to every executor; more are joined with a shuffle.
BROADCAST_HOSTS = 200_000

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?(//[^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict, whole); null when none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
                F.lit(r.path == "/").alias("whole"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """Rows (source, target, links) between different hosts, from the columns (host, html)."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))
    return (
        pages.where("host != ''")
        .select(F.col("host").alias("source"), F.explode(targets).alias("to"))
        .select("source", url_host(F.concat(F.lit(":"), "to")).alias("target"))
        .where("source != target and target != ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank as rows (host, score): each seed starts with 1 and passes a share along its links.

    Every score is followed, however small, since many may meet at one host.
    Their sum shrinks with every step by the damping at least, and the steps end
    when it is below ``LEAST_MOVING``, so no host's score is short by more than
    twice that.
    """
    total = links.groupBy("source").agg(F.sum("links").alias("all"))
    shares = links.join(total, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share")).checkpoint()
    moving = seeds.select("host", F.lit(1.0).alias("score")).checkpoint()
    scores = [moving]
    while not shares.isEmpty() and (moving.agg(F.sum("score")).first()[0] or 0) >= LEAST_MOVING:
        moving = (
            moving.join(shares, F.col("host") == F.col("source"))
            .groupBy(F.col("target").alias("to"))
            .agg(F.sum(F.col("score") * F.col("share") * DAMPING).alias("score"))
            .withColumnRenamed("to", "host")
            .checkpoint()
        )
        scores.append(moving)
    return reduce(DataFrame.union, scores).groupBy("host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict) for every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; further columns are
    ignored.  A URL takes the verdict of the longest rule that fits it, else
    ``block`` when its host's distrust reaches ``threshold`` and exceeds its
    trust, else ``allow``.  A null URL or one without ``://`` has an empty host
    and path and is allowed.  A null html has no links.
    """
    checkpoint_root(pages.sparkSession)
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    links = host_links(split).checkpoint()
    # A blocking rule for all pages of a host distrusts the host, also when none of its pages is at hand.
    whole = fitting_rule(F.col("host"), F.lit("/"), rules)
    hosts = (
        ruled.where("host != ''")
        .select("host", F.col("fit.verdict").eqNullSafe("allow").alias("trusted"))
        .union(links.select("target", F.lit(False)))
        .groupBy("host")
        .agg(F.max("trusted").alias("trusted"))
        .withColumn("distrusted", F.coalesce(whole["verdict"] == "block", F.lit(False)))
        .checkpoint()
    )
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = spread(hosts.where("trusted"), links).withColumnRenamed("score", "trust")
    distrust = spread(hosts.where("distrusted"), back).withColumnRenamed("score", "distrust")
    bad = (
        distrust.join(trust, "host", "left")
        .where((F.col("distrust") >= threshold) & (F.col("distrust") > F.coalesce("trust", F.lit(0.0))))
        .select("host", F.lit("block").alias("spread"))
        .checkpoint()
    )
    side = F.broadcast(bad) if bad.count() <= BROADCAST_HOSTS else bad
    return ruled.join(side, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "spread", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return judge_urls(read_table(configure(spark), tables_dir, "pages"))
