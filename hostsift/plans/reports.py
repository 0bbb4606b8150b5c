"""Queries over one compile of the stored tables.

Each function takes a Spark session and the folder holding the stored tables and returns a
DataFrame; nothing is collected except a few header figures.  They share the relations named
by :class:`~hostsift.plans.compile.Compilation`.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.functions.domains import last_label, parent_name
from hostsift.operators import allowlist as allow
from hostsift.operators import extract, membership
from hostsift.operators.joins import broadcast_if_small
from hostsift.operators.ranking import sorted_positions
from hostsift.plans import export, jobs
from hostsift.plans.compile import Compilation
from hostsift.sources.allowlist import parse_allowlist, rule_lines
from hostsift.sources.tables import Tables


def _c(spark: SparkSession, folder: str, **kw) -> Compilation:
    return Compilation.from_tables(spark, folder, **kw)


# --- line parsing -------------------------------------------------------------------------------


def drop_noise_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-body lines that can carry a domain, stripped."""
    c = _c(spark, folder, with_allowlist=False)
    return extract.drop_noise_lines(c.body_lines).select("source_name", "fetch_id", "line_no", "line")


def extract_domains(spark: SparkSession, folder: str) -> DataFrame:
    """One domain per extracting latest-body line, with the syntax that yielded it."""
    c = _c(spark, folder, with_allowlist=False)
    return c.extracted.select("source_name", "fetch_id", "line_no", "domain", "format")


def validate_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Structural validity of every distinct whitespace-free latest-body line."""
    c = _c(spark, folder, with_allowlist=False)
    return extract.domain_candidates(c.body_lines)


def format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: its latest body's lines by kind."""
    c = _c(spark, folder, with_allowlist=False)
    return extract.format_mix(c.classified)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-body lines that are not noise yet yield no domain, written to a quarantine table."""
    c = _c(spark, folder, with_allowlist=False)
    lines = extract.rejected_lines(c.classified).select("source_name", "fetch_id", "line_no", "line", "reason")
    return jobs.publish(lines, jobs.new_run_folder(spark, "rejected"), "lines")


def invalid_domain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names a syntax matched but the dot/length check rejected, per feed."""
    c = _c(spark, folder, with_allowlist=False)
    return extract.invalid_names(c.classified)


def source_duplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed with a latest body: extracted rows against distinct domains."""
    c = _c(spark, folder, with_allowlist=False)
    per = c.observations.groupBy("source_id").agg(
        F.sum("n").alias("total_domains"), F.count(F.lit(1)).alias("distinct_domains")
    )
    rows = c.bodies.select("source_id", "source_name").join(per, "source_id", "left")
    total = F.coalesce("total_domains", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_domains", F.lit(0)).cast("bigint")
    return rows.select(
        "source_name",
        total.alias("total_domains"),
        distinct.alias("distinct_domains"),
        (total - distinct).alias("repeated"),
        F.when(total > 0, distinct / total).cast("double").alias("ratio"),
    )


# --- dedup and contribution ---------------------------------------------------------------------


def annotate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The bag of observations: (domain, source_id, is_general, n)."""
    c = _c(spark, folder, with_allowlist=False)
    return c.observations.select("domain", "source_id", "is_general", F.col("n").cast("bigint").alias("n"))


def domain_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct extracted domain: in_general and sole listing feeds (allowlist not applied)."""
    c = _c(spark, folder, with_allowlist=False)
    return c.membership


def source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted rows per catalog feed, zero-filled."""
    c = _c(spark, folder, with_allowlist=False)
    return c.totals.select("source_name", "total_domains")


def unique_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog feed and tier: survivors only this feed lists."""
    return _c(spark, folder).contributions.select("source_name", "tier", "unique_contribution")


def compile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tier sizes and the number of distinct domains the allowlist removed."""
    return _c(spark, folder).summary


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked per-feed report."""
    return _c(spark, folder).report.select(
        "section", "rank", "source_name", "url", "total_domains", "unique_contribution"
    )


def sorted_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Both tiers with each domain's byte-order position."""
    return sorted_positions(_c(spark, folder).tiers, "tier", "domain")


def _listing_counts(c: Compilation) -> DataFrame:
    """Survivors with the number of feeds (k_all) and general feeds (k_general) listing them."""
    per_domain = c.observations.groupBy("domain").agg(
        F.count(F.lit(1)).alias("k_all"), F.count_if("is_general").alias("k_general")
    )
    flagged = allow.flag_allowlisted(per_domain, c.rules)
    return flagged.filter(~F.col("allowlisted")).select("domain", "k_all", "k_general")


def listing_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per tier: how many survivors are listed by exactly k feeds (general tier: general feeds)."""
    counts = _listing_counts(_c(spark, folder))
    long = counts.select(
        F.explode(
            F.when(
                F.col("k_general") > 0,
                F.array(
                    F.struct(F.lit("all").alias("tier"), F.col("k_all").alias("k")),
                    F.struct(F.lit("general").alias("tier"), F.col("k_general").alias("k")),
                ),
            ).otherwise(F.array(F.struct(F.lit("all").alias("tier"), F.col("k_all").alias("k"))))
        ).alias("t")
    )
    return long.groupBy("t.tier", F.col("t.k").cast("bigint").alias("k")).agg(F.count(F.lit(1)).alias("domains"))


def feed_redundancy(spark: SparkSession, folder: str, min_others: int = 2) -> DataFrame:
    """Per catalog feed: its survivors, those only it lists, and those ``min_others``+ other feeds list.

    A feed whose survivors are nearly all listed by several other feeds adds little to the
    compile; ``redundant_share`` puts a number on that.  Per-domain feed counts join back to the
    per-feed observations on ``domain``, where a domain has at most one row per feed.
    """
    c = _c(spark, folder)
    counts = _listing_counts(c).select("domain", "k_all")
    per = c.observations.select("domain", "source_id").join(counts, "domain")
    agg = per.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(F.col("k_all") == 1).alias("unique_domains"),
        F.count_if(F.col("k_all") >= min_others + 1).alias("redundant"),
    )
    filled = c.catalog.select("source_id", "source_name").join(agg, "source_id", "left").select(
        "source_name", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("survivors", "unique_domains", "redundant")]
    )
    return filled.withColumn(
        "redundant_share", F.when(F.col("survivors") > 0, F.col("redundant") / F.col("survivors")).cast("double")
    )


def query_log(spark: SparkSession, folder: str) -> DataFrame:
    """(domain, client) per query of the log that the observation files stand for."""
    fields = F.split("line", "\t")
    name = F.translate(fields[0], string.ascii_uppercase, string.ascii_lowercase)
    log = Tables(spark, folder).observation_files.filter(F.size(fields) == 3)
    return log.select(name.alias("domain"), F.col("file_id").alias("client"))


def feed_traffic_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog feed: the DNS queries it blocks, those no other feed blocks, and their clients.

    The well-formed lines of the observation files stand for the query log: the file is the client
    and the first field the name asked for.  Queries are counted per name and client before they
    meet the feeds that list the name, at most one row per feed.
    """
    c = _c(spark, folder)
    asked = query_log(spark, folder).groupBy("domain", "client").agg(F.count("*").alias("n"))
    listed = c.observations.groupBy("domain").agg(F.collect_set("source_id").alias("feeds"))
    blocking = allow.flag_allowlisted(listed, c.rules).filter(~F.col("allowlisted")).select("domain", "feeds")
    hits = blocking.join(asked, "domain").select("client", "n", (F.size("feeds") == 1).alias("sole"), F.explode("feeds").alias("source_id"))
    per = hits.groupBy("source_id", "client").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("sole"), F.col("n"))).alias("alone"))
    per = per.groupBy("source_id").agg(
        F.sum("n").alias("blocked_queries"), F.sum("alone").alias("sole_queries"), F.count("*").alias("clients")
    )
    return c.catalog.select("source_id", "source_name").join(per, "source_id", "left").select(
        "source_name", *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("blocked_queries", "sole_queries", "clients"))
    )


def nsfw_only_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors no general feed lists, with the number of NSFW feeds listing them."""
    counts = _listing_counts(_c(spark, folder))
    return counts.filter(F.col("k_general") == 0).select("domain", F.col("k_all").cast("bigint").alias("feeds"))


def domain_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Per survivor: the byte-sorted names of the feeds listing it.

    A domain's list holds one entry per listing feed, so it is bounded by the catalog size.
    """
    c = _c(spark, folder)
    named = c.observations.join(F.broadcast(c.catalog.select("source_id", "source_name")), "source_id")
    per_domain = named.groupBy("domain").agg(
        F.array_sort(F.collect_list("source_name")).alias("sources"), F.bool_or("is_general").alias("in_general")
    )
    flagged = allow.flag_allowlisted(per_domain.select("domain"), c.rules).filter(~F.col("allowlisted"))
    return per_domain.join(flagged.select("domain"), "domain", "left_semi")


def top_parent_domains(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The parents (last two labels) with the most surviving subdomains; a top-k report."""
    counts = _c(spark, folder).survivors.groupBy(parent_name(F.col("domain")).alias("parent")).agg(
        F.count(F.lit(1)).alias("domains")
    )
    best = counts.orderBy(F.desc("domains"), F.asc("parent")).limit(top)
    from pyspark.sql import Window

    return best.select(
        F.row_number().over(Window.orderBy(F.desc("domains"), F.asc("parent"))).cast("int").alias("rank"),
        "parent",
        "domains",
    )


def allowlist_candidates(spark: SparkSession, folder: str, min_subdomains: int = 2) -> DataFrame:
    """Wildcard-rule suggestions: parents whose surviving names are all listed by one feed alone.

    A parent that only one feed populates, with several subdomains, often marks a feed
    over-blocking someone's infrastructure; each row names the rule, that feed, and how many
    survivors the rule would remove.  Ranked by removals, then rule bytes, without a limit.
    """
    c = _c(spark, folder)
    cands = allow.wildcard_candidates(c.survivors, min_subdomains)
    named = cands.join(broadcast_if_small(c.catalog.select("source_id", "source_name")), "source_id")
    keyed = named.select(
        "*", F.lit(0).alias("_g"), F.struct((-F.col("would_remove")).alias("r"), F.col("rule_domain").alias("d")).alias("_k")
    )
    ranked = sorted_positions(keyed, "_g", "_k", "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        F.concat(F.lit("*."), "rule_domain").alias("rule"),
        "source_name",
        F.col("subdomains").cast("bigint").alias("subdomains"),
        F.col("would_remove").cast("bigint").alias("would_remove"),
    )


def allowlist_draft_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per proposed allowlist and tier: the domains it would remove, or restore, against the stored one."""
    c, drafts = _c(spark, folder), Tables(spark, folder).allowlist_drafts
    proposed = rule_lines(drafts.select("draft_id", "line")).distinct()
    return allow.draft_impacts(c.membership, c.rules, proposed, drafts)


def allowlist_change_impact(spark: SparkSession, folder: str, proposed_lines: DataFrame) -> DataFrame:
    """What an allowlist edit would do to the published tiers, before it is applied.

    ``proposed_lines`` is the edited allowlist file as a one-column (``line``) table, parsed
    like the stored one.  Rows: tier, domain, change ('removed' or 'restored').
    """
    c = _c(spark, folder)
    proposed = parse_allowlist(proposed_lines)
    return allow.rule_change_impact(c.membership, c.rules, proposed)


def tld_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors per tier and top-level label."""
    t = _c(spark, folder).tiers
    return t.groupBy("tier", last_label(F.col("domain")).alias("tld")).agg(F.count(F.lit(1)).alias("domains"))


def leave_one_out_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed with a latest body and tier: how much the tier shrinks when the feed is dropped.

    Dropping a feed removes exactly the survivors whose only listing (in that tier) is that
    feed, so the shrink is counted from (survivor, listing feed) pairs and the per-survivor
    listing counts: one pass, instead of one recompile per feed.
    """
    c = _c(spark, folder)
    counts = _listing_counts(c)
    pairs = c.observations.select("domain", "source_id", "is_general").join(counts, "domain")
    lost = pairs.groupBy("source_id").agg(
        F.count_if(F.col("k_all") == 1).alias("all"),
        F.count_if(F.col("is_general") & (F.col("k_general") == 1)).alias("general"),
    )
    feeds = c.bodies.select("source_id", "source_name").join(lost, "source_id", "left")
    return feeds.select(
        "source_name",
        F.explode(
            F.array(
                F.struct(F.lit("all").alias("tier"), F.coalesce("all", F.lit(0)).alias("shrink")),
                F.struct(F.lit("general").alias("tier"), F.coalesce("general", F.lit(0)).alias("shrink")),
            )
        ).alias("t"),
    ).select("source_name", "t.tier", F.col("t.shrink").cast("bigint").alias("shrink"))


# --- allowlist reports --------------------------------------------------------------------------


def read_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct exact and wildcard rules of the stored allowlist."""
    from hostsift.sources.allowlist import parse_allowlist
    from hostsift.sources.tables import read_table

    return parse_allowlist(read_table(spark, folder, "allowlist_lines"))


def allowlisted_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct extracted domains the allowlist removes, with the kinds of rule that matched."""
    return _c(spark, folder).flagged.filter("allowlisted").select("domain", "exact_hit", "wildcard_hits")


def allowlist_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: distinct extracted domains it matches and distinct feeds listing one of them."""
    c = _c(spark, folder)
    matches = allow.rule_matches(c.membership.select("domain"), c.rules)
    keys = ["rule_domain", "is_wildcard"]
    matched = matches.groupBy(*keys).agg(F.count(F.lit(1)).alias("matched_domains"))
    feeds = (
        matches.join(c.observations.select("domain", "source_id"), "domain")
        .groupBy(*keys)
        .agg(F.count_distinct("source_id").alias("listing_feeds"))
    )
    return c.rules.join(matched, keys, "left").join(feeds, keys, "left").select(
        *keys,
        F.coalesce("matched_domains", F.lit(0)).cast("bigint").alias("matched_domains"),
        F.coalesce("listing_feeds", F.lit(0)).cast("bigint").alias("listing_feeds"),
    )


def allowlist_impact_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog feed: its distinct latest-body domains and how many the allowlist removes."""
    c = _c(spark, folder)
    pairs = c.observations.select("domain", "source_id")
    flagged = allow.flag_allowlisted(pairs, c.rules)
    per = flagged.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("distinct_domains"), F.count_if("allowlisted").alias("allowlisted")
    )
    return c.catalog.select("source_id", "source_name").join(per, "source_id", "left").select(
        "source_name",
        F.coalesce("distinct_domains", F.lit(0)).cast("bigint").alias("distinct_domains"),
        F.coalesce("allowlisted", F.lit(0)).cast("bigint").alias("allowlisted"),
    )


# --- outputs ------------------------------------------------------------------------------------


def hosts_header(spark: SparkSession, folder: str) -> DataFrame:
    """The per-feed provenance block of each hosts file."""
    c = _c(spark, folder)
    return export.hosts_header(c.catalog, c.totals, c.summary)


def export_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Both hosts files as numbered lines, also written as ordered text to a run folder."""
    c = _c(spark, folder)
    paths = jobs.run_compile(c, jobs.new_run_folder(spark, "compile"))
    tiers = spark.read.parquet(paths["tiers"])
    header = spark.read.parquet(paths["header"])
    return export.hosts_lines(header, tiers, jobs.generated_stamp(c))


def verify_hosts_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write both hosts files, read them back and check they hold exactly the tiers, in order."""
    c = _c(spark, folder)
    paths = jobs.run_compile(c, jobs.new_run_folder(spark, "compile"))
    tiers = spark.read.parquet(paths["tiers"])
    hosts = {f: paths[f"hosts/{f}"] for f in export.FILES}
    return export.verify_hosts(spark, hosts, tiers)


def compile_blocklists(spark: SparkSession, folder: str) -> DataFrame:
    """The full compile; writes every output and returns the published tiers."""
    c = _c(spark, folder)
    paths = jobs.run_compile(c, jobs.new_run_folder(spark, "compile"))
    return spark.read.parquet(paths["tiers"]).select("tier", "domain")
