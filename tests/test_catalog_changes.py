"""Wildcard lists, catalog pruning and draft catalogs against plain Python over the same listings."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hostsift.operators import covering, feed_sets
from hostsift.plans import catalog_changes
from hostsift.plans.compile import Compilation
from tests.conftest import scale_dir

NAME = re.compile(r"[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?(\.[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?)*")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, spark, tmp_path):
    spark.conf.set("hostsift.output.dir", str(tmp_path))
    yield scale_dir(request.param)
    spark.conf.unset("hostsift.output.dir")


def ends(name):
    labels = name.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def check_rules(rules, tiers, allowlist):
    """``tiers`` maps each tier to its domains; blocks less exceptions must hold them and nothing allowed."""
    for tier, domains in tiers.items():
        blocks = {r.domain: r.covers for r in rules if (r.tier, r.action) == (tier, "block")}
        assert set(blocks) == {d for d in domains if not domains & set(ends(d)[1:])}
        for domain, covers in blocks.items():
            assert covers == sum(d == domain or d.endswith("." + domain) for d in domains)
        want = {("allow_all" if w else "allow", r) for r, w in allowlist if NAME.fullmatch(r) and set(ends(r)) & set(blocks)}
        assert {(r.action, r.domain) for r in rules if r.tier == tier and r.action != "block"} == want


def test_wildcard_export(spark, folder, tmp_path):
    c = Compilation.from_tables(spark, folder)
    tiers = defaultdict(set)
    for r in c.tiers.collect():
        tiers[r.tier].add(r.domain)
    rules = catalog_changes.wildcard_export(spark, folder).collect()
    check_rules(rules, tiers, {tuple(r) for r in c.rules.collect()})
    (lists,) = tmp_path.glob("wildcards-*/lists/tier=all")
    written = [line for p in sorted(os.listdir(lists)) if p.startswith("part") for line in open(lists / p).read().splitlines()]
    assert len(written) == sum(r.tier == "all" for r in rules) and all(re.match(r"(@@)?\|\|?[^|]+\^$", line) for line in written)
    assert [x.strip("@|^") for x in written] == sorted(x.strip("@|^") for x in written)


def test_covers_of_nested_names(spark):
    """Made-up names: a general tier whose wider cover only an adult feed lists."""
    names = [("a.com", False), ("x.a.com", True), ("y.x.a.com", True), ("xa.com", True), ("b.org", True), ("com.b.org", False)]
    survivors = spark.createDataFrame(names, "domain string, in_general boolean")
    allowlist = [("z.x.a.com", False), ("b.org.net", True), ("q.b.org", True), ("*.b.org", False), ("a.com", True)]
    blocks = covering.widest_covers(survivors)
    freed = covering.exceptions(blocks, spark.createDataFrame(allowlist, "rule_domain string, is_wildcard boolean"))
    rules = blocks.withColumn("action", F.lit("block")).unionByName(freed.withColumn("covers", F.lit(None).cast("long"))).collect()
    tiers = {"all": {n for n, _ in names}, "general": {n for n, general in names if general}}
    check_rules(rules, tiers, set(allowlist))


def listing_feeds(c):
    kept = {r.domain for r in c.survivors.select("domain").collect()}
    feeds = defaultdict(set)
    for r in c.observations.select("domain", "source_id").collect():
        if r.domain in kept:
            feeds[r.domain].add(r.source_id)
    return feeds


def test_each_removal_equals_a_recount(spark, folder, tmp_path):
    c = Compilation.from_tables(spark, folder)
    feeds, left = listing_feeds(c), {r.source_id: r for r in c.catalog.collect()}
    want = []
    while left:
        general = {i for i, r in left.items() if r.is_general}
        adds = dict.fromkeys(left, 0)
        for ids in feeds.values():
            for sole, among in ((ids & left.keys(), left.keys() - general), (ids & general, general)):
                if len(sole) == 1 and sole <= among:
                    adds[next(iter(sole))] += 1
        feed = min(adds, key=lambda i: (adds[i], -i))
        if adds[feed] > 50:
            break
        name = left.pop(feed).source_name
        sizes = [sum(bool(ids & some) for ids in feeds.values()) for some in (left.keys(), general - {feed})]
        want.append((len(want) + 1, name, adds[feed], *sizes))
    assert sorted(map(tuple, catalog_changes.prune_minimal_sources(spark, folder).collect())) == want
    (written,) = tmp_path.glob("prune-*/catalog")
    assert {r.source_id for r in spark.read.parquet(str(written)).collect()} == set(left)


def test_pruning_can_empty_the_catalog(spark):
    sets = spark.createDataFrame([([1, 2], 5), ([3], 2)], "feeds array<long>, domains long")
    assert feed_sets.prune(sets, {1: True, 2: False, 3: True, 4: True}, 10) == [(4, 0, 7, 7), (2, 0, 7, 7), (3, 2, 5, 5), (1, 5, 0, 0)]


@pytest.mark.parametrize("at_hand", [1, 40, 10**6])
def test_many_removals_share_their_counts(spark, monkeypatch, at_hand):
    monkeypatch.setattr(feed_sets, "SETS_AT_HAND", at_hand)
    rng, n = random.Random(5), 12 if at_hand == 1 else 60
    general = {i: i % 3 > 0 for i in range(n)}
    sets = {tuple(sorted(rng.sample(range(n), rng.choice((1, 1, 2, 2, 3, 5))))): rng.randint(1, 30) for _ in range(3 * n)}
    left, want = set(general), []
    while left:
        inner, adds = {i for i in left if general[i]}, {}
        for i in left:
            among = inner if general[i] else left
            adds[i] = sum(k for s, k in sets.items() if among & set(s) == {i})
        feed = min(adds, key=lambda i: (adds[i], -i))
        if adds[feed] > 50:
            break
        left.remove(feed)
        want.append((feed, adds[feed], *(sum(k for s, k in sets.items() if some & set(s)) for some in (left, inner - {feed}))))
    table = spark.createDataFrame([(list(s), k) for s, k in sets.items()], "feeds array<long>, domains long")
    group = f"removals-{at_hand}"
    spark.sparkContext.setJobGroup(group, group)
    assert feed_sets.prune(table, general, 50) == want and len(want) > n // 3
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert at_hand < 10**6 or jobs < len(want)
