"""Feed overlap reports against SQL, brute force and accuracy bounds."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hostsift.operators import overlap
from hostsift.plans import overlap_reports as o
from hostsift.plans import reports, reports_sql
from hostsift.plans.compile import Compilation
from tests.conftest import assert_same_rows, duck_views, scale_dir


def _sets(spark, folder):
    c = Compilation.from_tables(spark, folder)
    inc = o._survivor_incidence(c).join(c.bodies.select("source_id", "source_name", "is_general"), ["source_id", "is_general"])
    sets: dict[str, set] = {}
    for r in inc.select("source_name", "domain").collect():
        sets.setdefault(r.source_name, set()).add(r.domain)
    for r in c.bodies.select("source_name").collect():
        sets.setdefault(r.source_name, set())
    gen = {r.source_name for r in c.bodies.filter("is_general").collect()}
    ids = {r.source_name: r.source_id for r in c.bodies.collect()}
    return sets, gen, ids


def test_overlap_pairs_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        folder = scale_dir(scale)
        assert_same_rows(o.source_overlap_pairs(spark, folder), duck_views(folder), reports_sql.SOURCE_OVERLAP_PAIRS_SQL)


def test_clusters_match_brute_force(spark, sf001):
    sets, _, _ = _sets(spark, sf001)
    parent = {n: n for n in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if union and inter / union >= 0.5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in sets:
        want[n] = find(n)
    got = {r.source_name: (r.cluster, r.cluster_size) for r in o.source_clusters(spark, sf001).collect()}
    sizes = {c: sum(1 for v in want.values() if v == c) for c in set(want.values())}
    assert got == {n: (c, sizes[c]) for n, c in want.items()}


@pytest.mark.parametrize("least", [0.0, 0.5])
def test_pairs_of_rare_and_popular_domains(spark, monkeypatch, least):
    monkeypatch.setattr(overlap, "POPULAR", 6)
    multiplied, product = [], overlap.popular_pairs
    monkeypatch.setattr(overlap, "popular_pairs", lambda rows, n: multiplied.append(n) or product(rows, n, block=4))
    rng, sets = random.Random(3), []
    for n in range(30):  # feeds of their own with a few popular domains, near copies, and feeds of popular domains alone
        own = {f"own{n}-{i}.example" for i in range(20)} if n < 20 else set()
        sets.append(own | {f"popular{i}.example" for i in rng.sample(range(12), 4 if n < 20 else 8)})
    sets += [set(rng.sample(sorted(sets[n]), 18)) | {f"extra{n}.example"} for n in range(3)]
    incidence = spark.createDataFrame([(d, n) for n, s in enumerate(sets) for d in s], "domain string, idx int")
    feeds = spark.createDataFrame([(n, f"feed {n:02}") for n in range(len(sets))], "idx int, source_name string")
    want = {}
    for (a, x), (b, y) in itertools.combinations(enumerate(sets), 2):
        if x & y and len(x & y) / len(x | y) >= least:
            want[f"feed {a:02}", f"feed {b:02}"] = (len(x & y), round(len(x & y) / len(x | y), 9))
    found = overlap.overlap_pairs(incidence, feeds, least).select("source_a", "source_b", "shared", F.round("jaccard", 9)).collect()
    assert {(a, b): (n, j) for a, b, n, j in found} == want and len(found) == len(want) > 10
    assert multiplied == ([len(sets)] if least == 0 else [16])  # ten feeds of popular domains, three near copies, their originals


def test_greedy_matches_brute_force(spark, sf001):
    sets, gen, ids = _sets(spark, sf001)
    cands = {n: set(sets[n]) for n in gen}
    covered: set = set()
    want = []
    for step in range(1, 11):
        if not cands:
            break
        best = min(cands, key=lambda n: (-len(cands[n] - covered), ids[n]))
        gain = len(cands[best] - covered)
        covered |= cands.pop(best)
        want.append((step, best, gain, len(covered)))
    got = [tuple(r) for r in o.greedy_source_selection(spark, sf001).orderBy("step").collect()]
    assert got == want


def test_approx_counts_within_bounds(spark, sf001):
    exact = {r.source_name: r.distinct_domains for r in reports.source_duplication(spark, sf001).collect()}
    for r in o.approx_distinct_per_source(spark, sf001).collect():
        e = exact[r.source_name]
        assert r.approx_distinct == e if e <= 1000 else abs(r.approx_distinct - e) <= 0.05 * e
    s = reports.compile_summary(spark, sf001).first()
    a = o.approx_tier_counts(spark, sf001).first()
    assert abs(a.approx_all - s.all_count) <= 0.02 * s.all_count
    assert abs(a.approx_general - s.general_count) <= 0.02 * s.general_count


def test_minhash_tracks_exact_jaccard(spark, sf001):
    exact = {(r.source_a, r.source_b): r.jaccard for r in o.source_overlap_pairs(spark, sf001).collect()}
    est = {(r.source_a, r.source_b): r.approx_jaccard for r in o.approx_source_similarity(spark, sf001).collect()}
    # 64 hashes: standard error of a Jaccard estimate is at most 1/16
    errors = [abs(est.get(k, 0.0) - j) for k, j in exact.items()]
    assert max(errors) <= 0.25 and sum(errors) / len(errors) <= 0.05
