"""Hosts export, header, and reports checked by SQL, round trip and brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from hostsift.plans import reports, reports_sql
from hostsift.plans.compile import Compilation
from tests.conftest import assert_same_rows, duck_views, scale_dir


def test_hosts_header_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        folder = scale_dir(scale)
        assert_same_rows(reports.hosts_header(spark, folder), duck_views(folder), reports_sql.HOSTS_HEADER_SQL)


def test_invalid_names_match_sql(spark):
    folder = scale_dir("sf0.01")
    assert_same_rows(reports.invalid_domain_report(spark, folder), duck_views(folder), reports_sql.INVALID_DOMAIN_REPORT_SQL)


def test_export_lines_are_numbered_and_ordered(spark, sf0001):
    lines = reports.export_hosts(spark, sf0001).cache()
    tiers = reports.sorted_tiers(spark, sf0001)
    for file, tier in (("hosts", "general"), ("hosts_nsfw", "all")):
        rows = lines.filter(F.col("file") == file).orderBy("line_no").collect()
        assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
        blank = next(i for i, r in enumerate(rows) if r.line == "")
        assert all(r.line.startswith("#") for r in rows[:blank])
        domains = [r.line[len("0.0.0.0 "):] for r in rows[blank + 1:]]
        want = [r.domain for r in tiers.filter(F.col("tier") == tier).orderBy("position").collect()]
        assert domains == want
        assert [r.domain_position for r in rows[blank + 1:]] == list(range(1, len(want) + 1))


def test_verify_round_trip(spark, sf0001):
    rows = {r.file: r for r in reports.verify_hosts_export(spark, sf0001).collect()}
    summary = reports.compile_summary(spark, sf0001).first()
    assert rows["hosts"].in_order and rows["hosts"].matches_tier
    assert rows["hosts_nsfw"].in_order and rows["hosts_nsfw"].matches_tier
    assert rows["hosts"].domain_lines == summary.general_count
    assert rows["hosts_nsfw"].domain_lines == summary.all_count


def test_leave_one_out_equals_recompiles(spark, sf0001):
    got = {(r.source_name, r.tier): r.shrink for r in reports.leave_one_out_impact(spark, sf0001).collect()}
    full = Compilation.from_tables(spark, sf0001)
    sizes = {r.tier: r["count"] for r in full.tiers.groupBy("tier").count().collect()}
    feeds = [r.source_name for r in full.bodies.select("source_name").collect()]
    assert {k[0] for k in got} == set(feeds)
    for name in feeds:
        without = Compilation(full.catalog.filter(F.col("source_name") != name), full.feed_fetches, full.feed_lines, full.rules)
        after = {r.tier: r["count"] for r in without.tiers.groupBy("tier").count().collect()}
        for tier in ("all", "general"):
            assert got[(name, tier)] == sizes.get(tier, 0) - after.get(tier, 0), (name, tier)


def test_rejected_lines_are_the_unparsed_lines(spark, sf001):
    mix = reports.format_mix(spark, sf001).agg(F.sum("unparsed_lines")).first()[0]
    rejected = reports.rejected_lines(spark, sf001)
    assert rejected.count() == mix
    assert rejected.filter(F.col("reason").isNull()).count() == 0
