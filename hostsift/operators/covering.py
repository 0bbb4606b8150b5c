"""The fewest names that cover a tier for blockers that also block everything below a name.

A domain is covered by any of the tier's domains it ends in, on a label boundary.  Its widest cover is
the shortest of those, found by an equi-join of label suffixes; the widest covers are the rules to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.functions.domains import BARE_RE, dot_suffixes
from hostsift.operators.joins import broadcast_if_small


def widest_covers(survivors: DataFrame) -> DataFrame:
    """Per tier, the domains no other one covers, and how many of the tier's domains each covers.

    ``survivors`` has one row per ``domain`` with ``in_general``.  Both tiers share one join.  Columns:
    tier, domain, covers.
    """
    ends = survivors.select("domain", "in_general", F.posexplode(dot_suffixes(F.col("domain"))).alias("depth", "cover"))
    covers = survivors.select(F.col("domain").alias("cover"), F.col("in_general").alias("cover_in_general"))
    held = ends.filter(F.col("cover").contains(".")).join(covers, "cover")
    widest = held.groupBy("domain").agg(
        F.max_by("cover", "depth").alias("all"),
        F.max_by("cover", F.when(F.col("in_general") & F.col("cover_in_general"), F.col("depth"))).alias("general"),
        F.bool_or("in_general").alias("in_general"),
    )
    tiers = F.array(
        F.struct(F.lit("all").alias("tier"), F.col("all").alias("domain")),
        F.struct(F.lit("general").alias("tier"), F.when(F.col("in_general"), F.col("general")).alias("domain")),
    )
    rules = widest.select(F.explode(tiers).alias("r")).select("r.tier", "r.domain").filter("domain is not null")
    return rules.groupBy("tier", "domain").agg(F.count("*").alias("covers"))


def exceptions(blocks: DataFrame, rules: DataFrame) -> DataFrame:
    """The allowlist rules that a tier's block rules would override, as (tier, action, domain).

    Only proper names count.  ``allow`` frees a name alone, ``allow_all`` also every name below it.
    """
    names = rules.filter(F.col("rule_domain").rlike(BARE_RE)).select(
        "rule_domain", "is_wildcard", F.explode(dot_suffixes(F.col("rule_domain"))).alias("domain")
    )
    hit = blocks.select("tier", "domain").join(broadcast_if_small(names), "domain")
    action = F.when(F.col("is_wildcard"), F.lit("allow_all")).otherwise(F.lit("allow"))
    return hit.select("tier", action.alias("action"), F.col("rule_domain").alias("domain")).distinct()
