"""Per-line parsing, validity and allowlist rules on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.operators.extract import classify_lines, domain_candidates
from hostsift.sources.allowlist import parse_allowlist

# (line, expected domain or None)
LINES = [
    ("0.0.0.0 a.com b.com", "a.com"),
    ("0.0.0.0 a.com # note", "a.com"),
    ("a.com # note", None),
    (":: a.com", "a.com"),
    ("::1 a.com", "a.com"),
    ("10.0.0.1 a.com", None),
    ("0.0.0.0 a.com.", "a.com"),
    ("a.com.", None),
    ("0.0.0.0 ads.my_site.com", "ads.my"),
    ("0.0.0.0 my_site.com", None),
    ("0.0.0.0 0.0.0.0", "0.0.0.0"),
    ("0.0.0.0", "0.0.0.0"),
    ("192.0.2.1", "192.0.2.1"),
    ("||a.com^$third-party", "a.com"),
    ("@@||a.com^", None),
    ("||a.com/x^", None),
    ("||*.a.com^", None),
    ("||a.com", None),
    ("0.0.0.0 localhost.a.com", None),
    ("0.0.0.0\tlocalhost.a.com", "localhost.a.com"),
    ("127.0.0.1 localhost", None),
    (" a.com\t", "a.com"),
    ("　B.Com\r", "b.com"),
    ("﻿a.com", None),
    ("bücher.de", None),
    ("0.0.0.0 www.bücher.de", "www.b"),
    ("xn--bcher-kva.de", "xn--bcher-kva.de"),
    ("0.0.0.0 a." + "b" * 64, "a." + "b" * 63),
    ("a.com##.ad", None),
    ("# 0.0.0.0 a.com", None),
    ("! comment", None),
    ("[Adblock Plus 2.0]", None),
    ("", None),
    ("   ", None),
    ("-a.com", None),
    ("a-.com", None),
    ("0.0.0.0 " + ".".join(["abcdefghi"] * 26), None),
    ("a." * 20000 + "com", None),
    ("||a.com^$" + "x" * 40000, "a.com"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, line) for i, (line, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_no int, line string").withColumn("source_name", F.lit("t"))
    return {r.line_no: r for r in classify_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_line(classified, i):
    line, want = LINES[i]
    assert classified[i].domain == want, repr(line[:60])


def test_kinds(classified):
    kinds = {LINES[i][0][:30]: r.kind for i, r in classified.items()}
    assert kinds["0.0.0.0 a.com b.com"] == "hosts"
    assert kinds["||a.com^$third-party"] == "adblock"
    assert kinds["192.0.2.1"] == "bare"
    assert kinds["! comment"] == "noise"
    assert kinds["@@||a.com^"] == "unparsed"


def test_validity(spark):
    cands = ["a" * 63 + ".com", "a-b.com", "", "a" * 250 + ".com", "nodot", ".a.com", "a.com.", "a..com",
             "a" * 64 + ".com", "-a.com", "a-.com", "192.0.2.1", "a_b.com", "x y.com"]
    df = spark.createDataFrame([(c,) for c in cands], "line string")
    got = {r.candidate: r.is_valid for r in domain_candidates(df).collect()}
    assert got == {
        "a" * 63 + ".com": True, "a-b.com": True, "a" * 250 + ".com": False, "nodot": False, ".a.com": False,
        "a.com.": False, "a..com": False, "a" * 64 + ".com": False, "-a.com": False, "a-.com": False,
        "192.0.2.1": True, "a_b.com": True,
    }


def test_allowlist_rules(spark):
    lines = ["*.Example.com", "  *.example.com ", "exact.org", "# comment", "", "*.a.com  # x", "b*.c.com", "*."]
    rules = parse_allowlist(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = sorted(tuple(r) for r in rules.collect())
    assert got == [("", True), ("a.com  # x", True), ("b*.c.com", False), ("exact.org", False), ("example.com", True)]
    doms = ["example.com", "x.example.com", "fooexample.com", "exact.org", "sub.exact.org", "a.com", "b*.c.com"]
    df = spark.createDataFrame([(d,) for d in doms], "domain string")
    flagged = {r.domain: (r.allowlisted, r.exact_hit, r.wildcard_hits) for r in allow.flag_allowlisted(df, rules).collect()}
    assert flagged == {
        "example.com": (True, False, 1), "x.example.com": (True, False, 1), "fooexample.com": (False, False, 0),
        "exact.org": (True, True, 0), "sub.exact.org": (False, False, 0), "a.com": (False, False, 0),
        "b*.c.com": (True, True, 0),
    }
