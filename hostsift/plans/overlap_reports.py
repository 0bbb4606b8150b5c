"""Feed overlap reports: pairwise overlap, near-duplicate clusters, greedy cover, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.operators import overlap, sketches
from hostsift.plans.compile import Compilation

CLUSTER_JACCARD = 0.5


def _survivor_incidence(c: Compilation) -> DataFrame:
    """Distinct (domain, source_id, is_general) rows of survivors: each feed's survivor set.

    Flagging the annotated rows directly keeps their partitioning, so no extra shuffle is needed.
    """
    obs = c.observations.select("domain", "source_id", "is_general")
    return allow.flag_allowlisted(obs, c.rules).filter(~F.col("allowlisted")).select("domain", "source_id", "is_general")


def _numbered(c: Compilation):
    feeds = overlap.number_feeds(c.bodies.select("source_id", "source_name", "is_general")).cache()
    n = feeds.count()
    inc = _survivor_incidence(c).join(F.broadcast(feeds.select("source_id", "idx")), "source_id")
    return feeds, n, inc


def source_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed pair sharing survivors: shared count and Jaccard similarity."""
    c = Compilation.from_tables(spark, folder)
    feeds, _, inc = _numbered(c)
    return overlap.overlap_pairs(inc.select("domain", "idx"), feeds)


def source_clusters(spark: SparkSession, folder: str, threshold: float = CLUSTER_JACCARD) -> DataFrame:
    """Near-duplicate clusters: connected components of pairs with Jaccard >= threshold."""
    c = Compilation.from_tables(spark, folder)
    feeds, _, inc = _numbered(c)
    pairs = overlap.overlap_pairs(inc.select("domain", "idx"), feeds, threshold)
    edges = pairs.select(F.col("source_a").alias("u"), F.col("source_b").alias("v"))
    labels = overlap.connected_components(feeds.select(F.col("source_name").alias("vertex")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("source_name"), F.col("label").alias("cluster"), "cluster_size"
    )


def greedy_source_selection(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Ten general feeds chosen greedily by new general-tier survivors covered."""
    c = Compilation.from_tables(spark, folder)
    general = _survivor_incidence(c).filter("is_general").select("domain", "source_id")
    candidates = c.bodies.filter("is_general").select("source_id", "source_name")
    return overlap.greedy_cover(general, candidates, steps)


def approx_source_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Jaccard of feed pairs from 64-value MinHash signatures of their survivor sets."""
    c = Compilation.from_tables(spark, folder)
    feeds, n, inc = _numbered(c)
    sigs = overlap.minhash_signatures(inc.select("domain", "idx"))
    est = overlap.similarity_from_signatures(sigs, n)
    names_a = feeds.select(F.col("idx").alias("a"), F.col("source_name").alias("name_a"))
    names_b = feeds.select(F.col("idx").alias("b"), F.col("source_name").alias("name_b"))
    return est.join(F.broadcast(names_a), "a").join(F.broadcast(names_b), "b").select(
        F.least("name_a", "name_b").alias("source_a"),
        F.greatest("name_a", "name_b").alias("source_b"),
        F.col("estimate").alias("approx_jaccard"),
    )


def approx_distinct_per_source(spark: SparkSession, folder: str) -> DataFrame:
    c = Compilation.from_tables(spark, folder, with_allowlist=False)
    counted = sketches.approx_distinct_per_source(c.extracted)
    return c.bodies.select("source_name").join(counted, "source_name", "left").fillna(0.0, ["approx_distinct"])


def approx_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = Compilation.from_tables(spark, folder)
    return sketches.approx_tier_counts(c.extracted, c.rules)
