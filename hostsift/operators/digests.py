"""A tree of digests over a tier, by which two copies find the few parts in which they differ.

A node is named by up to ``DEPTH`` hex digits.  The deepest nodes hold the domains whose SHA-256 starts
with their name; their digest is the hash of those domains in byte order, each followed by a line feed.
Any other node's digest is the hash of its sixteen children's digests.  Only nodes that hold domains are
computed; the digests of empty ones are known beforehand.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH = 4
DIGITS = "0123456789abcdef"


def empty_digests() -> list[str]:
    """The digest of a node without domains, by the length of its name."""
    found = [hashlib.sha256(b"").hexdigest()]
    for _ in range(DEPTH):
        found.insert(0, hashlib.sha256((found[0] * 16).encode()).hexdigest())
    return found


def digest_tree(tiers: DataFrame) -> DataFrame:
    """(tier, node, digest, domains) of all nodes that hold domains of a (tier, domain) table."""
    leaf = F.substring(F.sha2("domain", 256), 1, DEPTH)
    text = F.concat(F.array_join(F.array_sort(F.collect_list("domain")), "\n"), F.lit("\n"))
    level = tiers.groupBy("tier", leaf.alias("node")).agg(F.sha2(text, 256).alias("digest"), F.count("*").alias("domains")).checkpoint()
    tree, empty = level, empty_digests()
    for length in range(DEPTH - 1, -1, -1):
        children = F.map_from_entries(F.collect_list(F.struct(F.substring("node", length + 1, 1), "digest")))
        digests = F.concat(*[F.coalesce(F.try_element_at("children", F.lit(d)), F.lit(empty[length + 1])) for d in DIGITS])
        level = level.groupBy("tier", F.substring("node", 1, length).alias("node")).agg(children.alias("children"), F.sum("domains").alias("domains"))
        level = level.select("tier", "node", F.sha2(digests, 256).alias("digest"), "domains")
        tree = tree.unionByName(level)
    return tree


def _or_empty(digest: str) -> Column:
    return F.coalesce(digest, F.element_at(F.array(*map(F.lit, empty_digests())), F.length("node") + 1))


def compare_trees(publisher: DataFrame, mirror: DataFrame) -> DataFrame:
    """The root and all children of nodes whose digests differ: (tier, node, both digests, domains_sent).

    ``domains_sent`` counts the publisher's domains in a deepest node that differs, else it is 0.
    """
    theirs = mirror.select("tier", "node", F.col("digest").alias("m"))
    both = publisher.select("tier", "node", F.col("digest").alias("p"), "domains").join(theirs, ["tier", "node"], "full_outer").checkpoint()
    inner = both.filter((F.length("node") < DEPTH) & ~F.col("p").eqNullSafe(F.col("m")))
    below = inner.select("tier", F.explode(F.array(*[F.concat("node", F.lit(d)) for d in DIGITS])).alias("node"))
    roots = both.sparkSession.createDataFrame([("all", ""), ("general", "")], "tier string, node string")
    asked = roots.unionByName(below).join(both, ["tier", "node"], "left")
    told = asked.select("tier", "node", _or_empty("p").alias("publisher_digest"), _or_empty("m").alias("mirror_digest"), "domains")
    differs = (F.length("node") == DEPTH) & (F.col("publisher_digest") != F.col("mirror_digest"))
    return told.withColumn("domains_sent", F.when(differs, F.coalesce("domains", F.lit(0))).otherwise(0).cast("bigint")).drop("domains")


def repair(mirror: DataFrame, publisher: DataFrame, compared: DataFrame) -> DataFrame:
    """The mirror's (tier, domain) rows with its differing deepest nodes replaced by the publisher's."""
    parts = compared.filter((F.length("node") == DEPTH) & (F.col("publisher_digest") != F.col("mirror_digest"))).select("tier", "node")

    def placed(tiers: DataFrame) -> DataFrame:
        return tiers.select("tier", "domain", F.substring(F.sha2("domain", 256), 1, DEPTH).alias("node"))

    kept = placed(mirror).join(parts, ["tier", "node"], "left_anti")
    return kept.unionByName(placed(publisher).join(parts, ["tier", "node"], "left_semi")).select("tier", "domain")
