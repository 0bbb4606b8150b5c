"""Wildcard-rule suggestions against brute force, on hand-made survivors and on stored tables."""

from __future__ import annotations

from collections import defaultdict

from hostsift.operators import allowlist as allow
from hostsift.plans import reports
from hostsift.plans.compile import Compilation


def brute_candidates(survivors: list[tuple], min_subdomains: int) -> dict[str, tuple]:
    """{rule_domain: (source_id, subdomains, would_remove)} by direct enumeration."""
    under = defaultdict(list)
    for domain, sole in survivors:
        labels = domain.split(".")
        for i in range(len(labels) - 1):
            under[".".join(labels[i:])].append((i > 0, sole))
    ok = {}
    for rule, rows in under.items():
        soles = {s for _, s in rows}
        subs = sum(1 for below, _ in rows if below)
        if subs >= min_subdomains and len(soles) == 1 and None not in soles:
            ok[rule] = (soles.pop(), subs, len(rows))
    return {r: v for r, v in ok.items() if r.split(".", 1)[1] not in ok}


def test_hand_made_survivors(spark):
    rows = [
        ("a.cdn.example.com", 3),
        ("b.cdn.example.com", 3),
        ("cdn.example.com", 3),
        ("x.y.cdn.example.com", 3),
        ("www.example.com", None),  # listed by two feeds: spoils example.com as a candidate
        ("p.shop.test", 5),
        ("q.shop.test", 5),
        ("r.shop.test", 6),  # a second feed under shop.test
        ("s.t.shop.test", 5),
        ("u.t.shop.test", 5),
        ("lonely.org", 2),
        ("one.two.org", 2),
        ("localhost", 4),
    ]
    df = spark.createDataFrame(rows, "domain string, sole_source_all bigint")
    got = {r.rule_domain: (r.source_id, r.subdomains, r.would_remove) for r in allow.wildcard_candidates(df, 2).collect()}
    want = brute_candidates(rows, 2)
    assert got == want
    assert got["cdn.example.com"] == (3, 3, 4)
    assert "y.cdn.example.com" not in got and "example.com" not in got
    assert got["t.shop.test"] == (5, 2, 2)


def test_stored_tables_match_brute_force(spark, sf001):
    c = Compilation.from_tables(spark, sf001)
    survivors = [(r.domain, r.sole_source_all) for r in c.survivors.select("domain", "sole_source_all").collect()]
    names = {r.source_id: r.source_name for r in c.catalog.collect()}
    want = brute_candidates(survivors, 2)
    got = reports.allowlist_candidates(spark, sf001).collect()
    assert len(got) == len(want) > 0
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))
    by_rule = {r.rule: (r.source_name, r.subdomains, r.would_remove) for r in got}
    assert by_rule == {f"*.{k}": (names[v[0]], v[1], v[2]) for k, v in want.items()}
    order = sorted(want.items(), key=lambda kv: (-kv[1][2], kv[0].encode()))
    ranks = {r.rank: r.rule for r in got}
    assert [ranks[i] for i in range(1, len(order) + 1)] == [f"*.{k}" for k, _ in order]
