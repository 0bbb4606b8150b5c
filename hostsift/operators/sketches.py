"""Approximate counts from mergeable sketches, for dashboards over very large feeds.

Theta sketches are built per task and merged, so distinct counts need no deduplicating shuffle
of domains: only sketches move.  Below the sketch's nominal size (2^lg entries) the count is
exact; above it the relative standard error is about 1/sqrt(2^lg).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.operators.allowlist import rule_matches

LG_ENTRIES = 14


def approx_distinct_per_source(extracted: DataFrame, lg: int = LG_ENTRIES) -> DataFrame:
    """Estimated distinct domains per feed (exact below 2^lg distinct)."""
    return extracted.groupBy("source_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("domain", lg)).cast("double").alias("approx_distinct")
    )


def approx_tier_counts(extracted: DataFrame, rules: DataFrame, lg: int = 16) -> DataFrame:
    """Estimated tier sizes: sketches of all and of allowlisted domains, then a set difference.

    Allowlisted rows are found by a broadcast suffix join on the rows themselves, so the domain
    column is never shuffled for deduplication.
    """
    rows = extracted.select("domain", "is_general")
    hit = rule_matches(rows, rules).select("domain", "is_general")

    def sketches(df, side):
        return df.agg(
            F.theta_sketch_agg("domain", lg).alias("all"),
            F.theta_sketch_agg(F.when(F.col("is_general"), F.col("domain")), lg).alias("gen"),
        ).select(F.lit(side).alias("side"), "all", "gen")

    # two one-row results folded into one row by a global aggregate
    pair = sketches(rows, "rows").unionByName(sketches(hit, "hit"))
    both = pair.agg(
        F.first(F.when(F.col("side") == "rows", F.col("all")), ignorenulls=True).alias("s_all"),
        F.first(F.when(F.col("side") == "rows", F.col("gen")), ignorenulls=True).alias("s_gen"),
        F.first(F.when(F.col("side") == "hit", F.col("all")), ignorenulls=True).alias("h_all"),
        F.first(F.when(F.col("side") == "hit", F.col("gen")), ignorenulls=True).alias("h_gen"),
    )
    return both.select(
        F.theta_sketch_estimate(F.theta_difference("s_all", "h_all")).cast("double").alias("approx_all"),
        F.theta_sketch_estimate(F.theta_difference("s_gen", "h_gen")).cast("double").alias("approx_general"),
    )
