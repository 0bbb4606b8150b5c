"""Allowlist matching as equi-joins.

A wildcard rule ``x`` matches ``x`` and every name ending in ``.x``.  Testing "ends with" against
every rule would be a nested-loop join; instead each domain is expanded into its label-boundary
suffixes (a.b.c -> a.b.c, b.c, c) and the suffixes are hash-joined with the rules.  The domain
itself may match exact and wildcard rules; a proper suffix only wildcards.  Matching runs once
per distinct domain, after deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.functions.domains import dot_suffixes
from hostsift.operators.joins import broadcast_if_small


def _suffixes(domains: DataFrame) -> DataFrame:
    return domains.select("*", F.posexplode(dot_suffixes(F.col("domain"))).alias("depth", "candidate"))


def rule_matches(domains: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (domain, rule) pair where the rule matches; other domain columns are kept."""
    r = broadcast_if_small(rules)
    joined = _suffixes(domains).join(
        r, (F.col("candidate") == F.col("rule_domain")) & (F.col("is_wildcard") | (F.col("depth") == 0))
    )
    return joined.drop("depth", "candidate")


def flag_allowlisted(domains: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``allowlisted``, ``exact_hit`` and ``wildcard_hits`` to a table of distinct domains.

    The suffix rows are left-joined with the (broadcast) rules and folded back per domain.  The
    grouping keys are the input's own columns, so when the input is already partitioned by
    ``domain`` (as deduplicated domains are) the fold needs no further shuffle.
    """
    keys = domains.columns
    r = broadcast_if_small(rules)
    joined = _suffixes(domains).join(
        r,
        (F.col("candidate") == F.col("rule_domain")) & (F.col("is_wildcard") | (F.col("depth") == 0)),
        "left",
    )
    return joined.groupBy(*keys).agg(
        F.count_if(F.col("rule_domain").isNotNull() & ~F.col("is_wildcard")).cast("int").alias("exact_hits"),
        F.count_if(F.col("is_wildcard")).alias("wildcard_hits"),
    ).select(
        *keys,
        ((F.col("exact_hits") + F.col("wildcard_hits")) > 0).alias("allowlisted"),
        (F.col("exact_hits") > 0).alias("exact_hit"),
        F.col("wildcard_hits").cast("bigint").alias("wildcard_hits"),
    )


def wildcard_candidates(survivor_membership: DataFrame, min_subdomains: int = 2) -> DataFrame:
    """Suffixes whose wildcard rule would remove only survivors that a single feed lists.

    Each survivor is expanded into its suffixes of at least two labels (the names a ``*.x`` rule
    could carry) and one hash aggregate per suffix counts the survivors under it and checks that
    all of them have the same sole listing feed; the aggregate is partial, so a busy suffix sends
    one row per map task.  A candidate needs ``min_subdomains`` survivors strictly below it.
    Candidates nested under another candidate (which then has the same feed) are dropped, so
    each suggestion is the widest rule of its kind.

    Columns: rule_domain, source_id, subdomains, would_remove.
    """
    sfx = survivor_membership.select(
        "sole_source_all", F.posexplode(dot_suffixes(F.col("domain"))).alias("depth", "rule_domain")
    ).filter(F.col("rule_domain").contains("."))
    per = sfx.groupBy("rule_domain").agg(
        F.count_if(F.col("depth") > 0).alias("subdomains"),
        F.count(F.lit(1)).alias("would_remove"),
        F.count_if(F.col("sole_source_all").isNull()).alias("shared"),
        F.min("sole_source_all").alias("lo"),
        F.max("sole_source_all").alias("hi"),
    )
    ok = per.filter(
        (F.col("subdomains") >= min_subdomains) & (F.col("shared") == 0) & (F.col("lo") == F.col("hi"))
    ).select("rule_domain", F.col("lo").alias("source_id"), "subdomains", "would_remove")
    parent = F.expr("substr(rule_domain, instr(rule_domain, '.') + 1)")
    wider = ok.select(F.col("rule_domain").alias("wider"))
    return ok.join(wider, parent == F.col("wider"), "left_anti")


def rule_change_impact(membership: DataFrame, current_rules: DataFrame, proposed_rules: DataFrame) -> DataFrame:
    """Per tier: the domains a proposed allowlist would newly remove, or restore, against the current one.

    Both rule sets are matched against the same distinct domains, one after the other; the
    second fold groups by the first's output, which is already partitioned by domain, so the
    comparison adds no shuffle.  Columns: tier, domain, change ('removed' or 'restored').
    """
    now = flag_allowlisted(membership.select("domain", "in_general"), current_rules).select(
        "domain", "in_general", F.col("allowlisted").alias("allowlisted_now")
    )
    then = flag_allowlisted(now, proposed_rules).filter(F.col("allowlisted") != F.col("allowlisted_now"))
    tiers = F.when(F.col("in_general"), F.array(F.lit("all"), F.lit("general"))).otherwise(F.array(F.lit("all")))
    return then.select(
        F.explode(tiers).alias("tier"),
        "domain",
        F.when(F.col("allowlisted"), F.lit("removed")).otherwise(F.lit("restored")).alias("change"),
    )


def draft_impacts(membership: DataFrame, current_rules: DataFrame, draft_rules: DataFrame, drafts: DataFrame) -> DataFrame:
    """:func:`rule_change_impact` for many proposed allowlists at once: (draft_id, tier, domain, change).

    ``draft_rules`` are rules with their ``draft_id``; ``drafts`` lists all ids, also of drafts without rules.
    Only domains that some allowlist matches go further than the first join.
    """
    domains = membership.select("domain", "in_general")
    hits = rule_matches(domains, draft_rules).select("draft_id", "domain", "in_general").distinct()
    blocked = rule_matches(domains, current_rules).select("domain", "in_general").distinct()
    every = F.array(*[F.lit(r.draft_id) for r in drafts.select("draft_id").distinct().collect()]).cast("array<bigint>")
    now = blocked.select(F.explode(every).alias("draft_id"), "domain", "in_general", F.lit(True).alias("now"))
    both = now.join(hits.withColumn("then", F.lit(True)), ["draft_id", "domain", "in_general"], "full_outer")
    tiers = F.when(F.col("in_general"), F.array(F.lit("all"), F.lit("general"))).otherwise(F.array(F.lit("all")))
    return both.filter("now is null or then is null").select(
        "draft_id",
        F.explode(tiers).alias("tier"),
        "domain",
        F.when(F.col("now").isNull(), F.lit("removed")).otherwise(F.lit("restored")).alias("change"),
    )
