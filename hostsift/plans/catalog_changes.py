"""What other catalogs would publish, and what short filter lists the tiers come down to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.operators import covering, extract, feed_sets, snapshots
from hostsift.operators.joins import broadcast_if_small
from hostsift.plans import jobs
from hostsift.plans.compile import Compilation
from hostsift.sources import catalog as cat
from hostsift.sources.allowlist import parse_allowlist
from hostsift.sources.tables import Tables

LEAST_CONTRIBUTION = 50


def wildcard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Both tiers as rules for blockers that block subdomains too; also written as sorted filter lists.

    ``||x^`` blocks x and all below it, ``@@||x^`` frees as much, and ``@@|x^`` frees x alone.
    """
    c = Compilation.from_tables(spark, folder)
    run = jobs.new_run_folder(spark, "wildcards")
    survivors = jobs.publish(c.survivors.select("domain", "in_general"), run, "survivors")
    blocks = jobs.publish(covering.widest_covers(survivors), run, "blocks")
    freed = covering.exceptions(blocks, c.rules).withColumn("covers", F.lit(None).cast("bigint"))
    rules = blocks.withColumn("action", F.lit("block")).select("tier", "action", "domain", "covers").unionByName(freed)
    rules = jobs.publish(rules, run, "rules")
    marks = F.create_map(*map(F.lit, ("block", "||", "allow_all", "@@||", "allow", "@@|")))
    lines = rules.select("tier", "domain", "action", F.concat(marks[F.col("action")], "domain", F.lit("^")).alias("line"))
    ordered = lines.repartitionByRange("tier", "domain", "action").sortWithinPartitions("tier", "domain", "action")
    ordered.select("tier", "line").write.partitionBy("tier").text(os.path.join(run, "lists"))
    return rules


def prune_minimal_sources(spark: SparkSession, folder: str, most: int = LEAST_CONTRIBUTION) -> DataFrame:
    """Drop the catalog feed that adds least, recount, and repeat; writes the catalog of those that stay."""
    c = Compilation.from_tables(spark, folder)
    run = jobs.new_run_folder(spark, "prune")
    listings = allow.flag_allowlisted(c.observations.select("domain", "source_id"), c.rules).filter("not allowlisted")
    sets = jobs.publish(feed_sets.feed_sets(listings, "source_id"), run, "feed_sets").cache()
    feeds = {r.source_id: r for r in c.catalog.select("source_id", "source_name", "is_general").collect()}
    steps = feed_sets.prune(sets, {i: r.is_general for i, r in feeds.items()}, most)
    sets.unpersist()
    rows = [(n, feeds[i].source_name, *counts) for n, (i, *counts) in enumerate(steps, 1)]
    removed = spark.createDataFrame(rows, "step int, source_name string, unique_contribution bigint, all_count bigint, general_count bigint")
    removed = jobs.publish(removed, run, "removed")
    jobs.publish(c.catalog.join(removed.select("source_name"), "source_name", "left_anti"), run, "catalog")
    return removed


def catalog_draft_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid submitted catalog: what it would publish, and its general tier against the present one."""
    t = Tables(spark, folder)
    run = jobs.new_run_folder(spark, "draft-impact")
    drafts = jobs.publish(cat.validate_catalog_texts(t.catalog_drafts).filter("is_valid"), run, "drafts")
    last = F.max_by(~F.col("nsfw"), "source_id")
    entries = jobs.publish(cat.catalog_entries(drafts).groupBy("draft_id", "name").agg(last.alias("is_general")), run, "entries")
    published = cat.catalog_from_sources(t.feed_sources).filter("is_general").select(F.col("source_name").alias("name"))

    # One parse serves all catalogs: the newest body of every feed that any of them names.
    named = entries.select("name").union(published).distinct()
    bodies = snapshots.latest_fetches(t.feed_fetches).join(broadcast_if_small(named), F.col("source_name") == F.col("name"), "left_semi")
    lines = snapshots.lines_of(t.feed_lines.select("fetch_id", "line_no", "line"), bodies, ("fetch_id", "source_name"))
    listed = extract.extract_domains(lines).select("domain", "source_name").distinct()
    listings = allow.flag_allowlisted(listed, parse_allowlist(t.allowlist_lines)).filter("not allowlisted")
    sets = jobs.publish(feed_sets.feed_sets(listings, "source_name"), run, "feed_sets")

    impact = feed_sets.draft_impact(sets, entries, published)
    general = [r.name for r in published.collect()]
    size = sets.filter(F.arrays_overlap("feeds", F.array(*map(F.lit, general)).cast("array<string>"))).agg(F.sum("domains")).first()[0] or 0
    found = entries.join(broadcast_if_small(bodies.select(F.col("source_name").alias("name"), "fetch_id")), "name", "left")
    feeds = found.groupBy("draft_id").agg(F.count("*").alias("feeds"), F.count_if(F.col("fetch_id").isNull()).alias("missing_feeds"))
    rows = drafts.select("draft_id").join(feeds, "draft_id", "left").join(impact, "draft_id", "left").na.fill(0)
    return rows.select(
        "draft_id",
        "feeds",
        "missing_feeds",
        "all_count",
        "general_count",
        (F.col("general_count") - F.col("kept")).alias("gained"),
        (F.lit(size) - F.col("kept")).alias("lost"),
    )
