"""Deduplication across feeds and what each feed contributes.

Observations are (domain, source_id, is_general) rows, one per extracting line or, once
annotated, one per (domain, feed) with a multiplicity ``n``.  Every aggregate here is
idempotent under repeats (``min``, ``max``, ``bool_or``) or counts rows explicitly, so the same
operator serves raw and annotated observations, and partial aggregation collapses repeats on
the map side before any shuffle; a domain listed everywhere still sends at most one partial row
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def annotate(extracted: DataFrame) -> DataFrame:
    """Observations with multiplicity: one row per (domain, source_id) with is_general and n."""
    return extracted.groupBy("domain", "source_id", "is_general").agg(F.count(F.lit(1)).alias("n"))


def domain_membership(observations: DataFrame) -> DataFrame:
    """Per distinct domain: listed by a general feed, and its sole feed overall and among general.

    A domain has a sole feed exactly when the smallest and largest listing ids agree, so the
    whole computation is four ``min``/``max`` aggregates in one hash aggregate.
    """
    gid = F.when(F.col("is_general"), F.col("source_id"))
    agg = observations.groupBy("domain").agg(
        F.bool_or("is_general").alias("in_general"),
        F.min("source_id").alias("lo"),
        F.max("source_id").alias("hi"),
        F.min(gid).alias("glo"),
        F.max(gid).alias("ghi"),
    )
    return agg.select(
        "domain",
        "in_general",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).cast("bigint").alias("sole_source_all"),
        F.when(F.col("glo") == F.col("ghi"), F.col("glo")).cast("bigint").alias("sole_source_general"),
    )


def survivors(flagged_membership: DataFrame) -> DataFrame:
    """Domains that survive the allowlist."""
    return flagged_membership.filter(~F.col("allowlisted")).drop("allowlisted", "exact_hit", "wildcard_hits")


def tiers(survivor_membership: DataFrame) -> DataFrame:
    """Long form (tier, domain): 'all' holds every survivor, 'general' those a general feed lists."""
    tier_names = F.when(F.col("in_general"), F.array(F.lit("all"), F.lit("general"))).otherwise(F.array(F.lit("all")))
    return survivor_membership.select(F.explode(tier_names).alias("tier"), "domain")


def source_totals(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extracted rows per catalog feed, before dedup and allowlisting; zero-filled."""
    n = F.col("n") if "n" in observations.columns else F.lit(1)
    counts = observations.groupBy("source_id").agg(F.sum(n).alias("total_domains"))
    return catalog.select("source_id", "source_name").join(counts, "source_id", "left").select(
        "source_id",
        "source_name",
        F.coalesce("total_domains", F.lit(0)).cast("bigint").alias("total_domains"),
    )


def unique_contribution(survivor_membership: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog feed and tier: survivors this feed alone lists (general: among general feeds)."""
    by_all = survivor_membership.groupBy(F.col("sole_source_all").alias("source_id")).agg(
        F.count(F.lit(1)).alias("u_all")
    )
    by_general = survivor_membership.groupBy(F.col("sole_source_general").alias("source_id")).agg(
        F.count(F.lit(1)).alias("u_general")
    )
    wide = (
        catalog.select("source_id", "source_name")
        .join(by_all, "source_id", "left")
        .join(by_general, "source_id", "left")
    )
    return wide.select(
        "source_id",
        "source_name",
        F.explode(
            F.array(
                F.struct(F.lit("all").alias("tier"), F.coalesce("u_all", F.lit(0)).alias("unique_contribution")),
                F.struct(F.lit("general").alias("tier"), F.coalesce("u_general", F.lit(0)).alias("unique_contribution")),
            )
        ).alias("t"),
    ).select("source_id", "source_name", "t.tier", F.col("t.unique_contribution").cast("bigint").alias("unique_contribution"))


def compile_summary(flagged_membership: DataFrame) -> DataFrame:
    """One row: survivors in each tier, and distinct domains the allowlist removed."""
    kept = ~F.col("allowlisted")
    return flagged_membership.agg(
        F.count_if(kept).alias("all_count"),
        F.count_if(kept & F.col("in_general")).alias("general_count"),
        F.count_if(F.col("allowlisted")).alias("allowlisted_count"),
    )


def source_report(catalog: DataFrame, totals: DataFrame, contributions: DataFrame) -> DataFrame:
    """Ranked per-feed report: general feeds by general-tier contribution, NSFW by all-tier.

    Ranking is a window per section over one row per feed, so its size is the catalog's.
    """
    from pyspark.sql import Window

    wanted = contributions.join(catalog.select("source_id", "nsfw", "url"), "source_id").filter(
        F.when(F.col("nsfw"), F.col("tier") == "all").otherwise(F.col("tier") == "general")
    )
    rows = wanted.join(totals.select("source_id", "total_domains"), "source_id").select(
        F.when(F.col("nsfw"), F.lit("nsfw")).otherwise(F.lit("general")).alias("section"),
        "source_id",
        "source_name",
        "url",
        "total_domains",
        "unique_contribution",
    )
    w = Window.partitionBy("section").orderBy(F.desc("unique_contribution"), F.asc("source_id"))
    return rows.select(
        "section",
        F.row_number().over(w).cast("int").alias("rank"),
        "source_name",
        "url",
        "total_domains",
        "unique_contribution",
        "source_id",
    )
