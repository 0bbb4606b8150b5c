"""Text-file readers and writers: round trips through files written by the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from hostsift.operators.extract import extract_domains
from hostsift.plans.compile import Compilation
from hostsift.sources import files


def _tmp():
    return tempfile.mkdtemp(prefix="hostsift-files-", dir="/tmp")


def test_landed_feeds_read_back_in_order(spark):
    d = _tmp()
    p = os.path.join(d, "feed.txt")
    with open(p, "w", newline="") as f:
        f.write("﻿# list\r\n0.0.0.0 a.com\r\n||B.com^\rc.org\n")
    landed = spark.createDataFrame([(7, "feed", p)], "fetch_id bigint, source_name string, path string")
    rows = files.read_landed_feeds(spark, landed).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "# list"), (2, "0.0.0.0 a.com"), (3, "||B.com^"), (4, "c.org")]
    doms = sorted(r.domain for r in extract_domains(files.read_landed_feeds(spark, landed)).collect())
    assert doms == ["a.com", "b.com", "c.org"]


def test_inline_bodies_and_snapshots(spark):
    body = "0.0.0.0 a.com\r\n||b.com^"
    df = spark.createDataFrame(
        [(1, "feed", "https://feeds.test/x", dt.datetime(2026, 1, 5), body)],
        "fetch_id bigint, source_name string, url string, fetched_at timestamp, content string",
    )
    snap = files.snapshot_bodies(df).first()
    assert snap.content_hash == hashlib.sha256(body.encode()).hexdigest()
    assert (snap.line_count, snap.body_bytes) == (2, len(body))
    assert [r.line for r in files.inline_body_lines(df).orderBy("line_no").collect()] == ["0.0.0.0 a.com\r", "||b.com^"]


def test_observation_files(spark):
    d = _tmp()
    good, bad = os.path.join(d, "a.tsv"), os.path.join(d, "b.tsv")
    with open(good, "w") as f:
        f.write("a.com\t1\t1\nb.com\t2\t0\nmalformed\n")
    with open(bad, "w") as f:
        f.write("c.com\tx\t1\n")
    rows = sorted(tuple(r) for r in files.read_observation_files(spark, [good, bad]).collect())
    assert rows == [(0, 1, "a.com", 1, True), (0, 2, "b.com", 2, False)]


def test_domain_lists_and_hosts_round_trip(spark, sf0001):
    c = Compilation.from_tables(spark, sf0001)
    d = _tmp()
    paths = files.write_domain_lists(c.tiers, d)
    got = [r.value for r in spark.read.text(paths["general"]).collect()]
    want = sorted(r.domain for r in c.tiers.filter("tier = 'general'").collect())
    assert sorted(got) == want
    plain = os.path.join(d, "plain.txt")
    with open(plain, "w") as f:
        f.write("z.com\n\n  \ny.com\n")
    out = os.path.join(d, "hosts")
    n = files.hosts_from_domain_file(spark, plain, ["# title", "# more"], out)
    text = "".join(open(os.path.join(out, p)).read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert n == 2 and text == "# title\n# more\n\n0.0.0.0 z.com\n0.0.0.0 y.com\n"


def test_line_numbers_across_many_splits(spark):
    d = _tmp()
    paths = []
    for name, count in (("big.txt", 3000), ("small.txt", 3), ("empty.txt", 0)):
        p = os.path.join(d, name)
        with open(p, "w") as f:
            f.write("".join(f"line-{name}-{i}\n" for i in range(1, count + 1)))
        paths.append(p)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        raw = files.read_lines_with_position(spark, paths)
        assert raw.select("file", "block").distinct().count() > 10
        rows = files.number_lines(raw).select("file", "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3003
    for r in rows:
        name = os.path.basename(r.file)
        assert r.line == f"line-{name}-{r.line_no}"
