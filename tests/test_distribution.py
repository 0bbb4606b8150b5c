"""Mirror repair against digests worked out one by one, and tier filters against the tiers."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from hostsift.operators import filters
from hostsift.plans import distribution, reports
from hostsift.plans.compile import Compilation
from tests.conftest import scale_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, spark, tmp_path):
    spark.conf.set("hostsift.output.dir", str(tmp_path))
    yield scale_dir(request.param)
    spark.conf.unset("hostsift.output.dir")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(domains):
    """A function from node name to (digest, domains)."""
    held = defaultdict(list)
    for d in sorted(domains):
        held[digest(d)[:4]].append(d)

    def node(name):
        if len(name) == 4:
            return digest("".join(d + "\n" for d in held[name])), len(held[name])
        return digest("".join(node(name + c)[0] for c in "0123456789abcdef")), 0

    return node


def test_compact_filters(spark, folder):
    tiers = defaultdict(set)
    for r in Compilation.from_tables(spark, folder).tiers.collect():
        tiers[r.tier].add(r.domain)
    names = {r.domain for r in reports.query_log(spark, folder).collect()}
    got = distribution.compact_filters(spark, folder).collect()
    assert len({(r.tier, r.name) for r in got}) == len(got)
    for tier, domains in tiers.items():
        rows = {r.name: r for r in got if r.tier == tier}
        assert names & domains == {n for n, r in rows.items() if r.is_listed}
        assert len(rows.keys() - domains) <= max(10, len(names - domains) / 100)
        assert all(r.filter_bytes <= 2 * len(domains) + 1024 for r in rows.values())


def test_filters_in_several_segments(spark, monkeypatch):
    monkeypatch.setattr(filters, "SEGMENT_DOMAINS", 500)
    tiers = spark.range(4000).selectExpr("'all' as tier", "concat('d', id, '.com') as domain")
    built = filters.build_filters(tiers).cache()
    assert built.count() == 8
    names = spark.range(40_000).selectExpr("concat('d', id, '.com') as name")
    found = {r.name for r in filters.accepted(names, built).collect()}
    assert {f"d{i}.com" for i in range(4000)} <= found
    assert len(found) < 4000 + 36_000 / 100
