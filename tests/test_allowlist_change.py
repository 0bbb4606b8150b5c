"""What an allowlist edit does to the tiers: hand-made rules, and a full recompile as the check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.plans import reports
from hostsift.plans.compile import Compilation
from hostsift.sources.allowlist import parse_allowlist
from hostsift.sources.tables import Tables
from tests.conftest import scale_dir


def _rules(spark, lines):
    return parse_allowlist(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_hand_made_edit(spark):
    membership = spark.createDataFrame(
        [("a.example.com", True), ("example.com", False), ("x.test", True), ("keep.org", True), ("b.shop.test", False)],
        "domain string, in_general boolean",
    )
    current = _rules(spark, ["x.test", "*.example.com"])
    proposed = _rules(spark, ["x.test", "*.shop.test", "KEEP.org", "# a comment"])
    got = sorted(tuple(r) for r in allow.rule_change_impact(membership, current, proposed).collect())
    assert got == [
        ("all", "a.example.com", "restored"),
        ("all", "b.shop.test", "removed"),
        ("all", "example.com", "restored"),
        ("all", "keep.org", "removed"),
        ("general", "a.example.com", "restored"),
        ("general", "keep.org", "removed"),
    ]


def test_equals_diff_of_two_compiles(spark, sf001):
    c = Compilation.from_tables(spark, sf001)
    stored = c.rules.collect()
    parents = [r.parent for r in reports.top_parent_domains(spark, sf001).filter("rank <= 3").collect()]
    kept = [("*." if r.is_wildcard else "") + r.rule_domain for r in stored[1:]]
    proposed_lines = spark.createDataFrame([(x,) for x in kept + [f"*.{p}" for p in parents]], "line string")
    got = sorted(tuple(r) for r in reports.allowlist_change_impact(spark, sf001, proposed_lines).collect())
    after = Compilation(c.catalog, c.feed_fetches, c.feed_lines, parse_allowlist(proposed_lines)).tiers
    before = c.tiers
    removed = before.join(after, ["tier", "domain"], "left_anti").withColumn("change", F.lit("removed"))
    restored = after.join(before, ["tier", "domain"], "left_anti").withColumn("change", F.lit("restored"))
    want = sorted(tuple(r) for r in removed.unionByName(restored).collect())
    assert got == want
    assert {g[2] for g in got} == {"removed", "restored"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_drafts_equal_single_edits(spark, scale):
    folder = scale_dir(scale)
    drafts = Tables(spark, folder).allowlist_drafts
    got = {}
    for r in reports.allowlist_draft_impact(spark, folder).collect():
        got.setdefault(r.draft_id, []).append(tuple(r)[1:])
    ids = sorted({r.draft_id for r in drafts.collect()})
    assert set(got) <= set(ids) and len(got) > 1
    for i in ids[:2] + ids[-2:]:
        one = reports.allowlist_change_impact(spark, folder, drafts.filter(f"draft_id = {i}").select("line"))
        assert sorted(got.get(i, [])) == sorted(map(tuple, one.select("tier", "domain", "change").collect()))
