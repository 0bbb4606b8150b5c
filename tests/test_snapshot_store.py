"""The lasting snapshot table, the tables that jobs write beside their result, and reports built on them."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from hostsift.operators import snapshots
from hostsift.plans import reports, state_reports
from hostsift.sources.tables import Tables
from tests.conftest import spark_rows


@pytest.fixture
def out(spark, tmp_path):
    spark.conf.set("hostsift.output.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("hostsift.output.dir")


def _written(spark, out, pattern):
    (path,) = out.glob(pattern)
    return spark.read.parquet(str(path))


def test_known_bodies_are_not_hashed_again(spark, sf0001, tmp_path, monkeypatch):
    t, path = Tables(spark, sf0001), str(tmp_path / "snapshots")
    early = t.feed_fetches.filter("fetched_at < '2026-02-15'")
    first = snapshots.update_snapshots(early, t.feed_lines, path).count()
    assert 0 < first == early.select("fetch_id").distinct().count()
    whole = spark_rows(snapshots.update_snapshots(t.feed_fetches, t.feed_lines, path))
    assert whole == spark_rows(snapshots.ingest_snapshots(t.feed_fetches, t.feed_lines))
    monkeypatch.setattr(snapshots, "ingest_snapshots", None)  # a third run has nothing to hash
    assert spark_rows(snapshots.update_snapshots(t.feed_fetches, t.feed_lines, path)) == whole
    assert spark.read.parquet(path).count() == len(whole)


def test_body_that_lands_after_its_record(spark, sf0001, tmp_path):
    t, path = Tables(spark, sf0001), str(tmp_path / "snapshots")
    want = {r.fetch_id: r.content_hash for r in snapshots.ingest_snapshots(t.feed_fetches, t.feed_lines).collect()}
    late = max(i for i, digest in want.items() if digest)
    before = {r.fetch_id: r for r in snapshots.update_snapshots(t.feed_fetches, t.feed_lines.filter(f"fetch_id != {late}"), path).collect()}
    assert before[late].is_success and before[late].content_hash is None and before[late].line_count is None
    assert {i: r.content_hash for i, r in before.items() if i != late} == {i: h for i, h in want.items() if i != late}
    after = snapshots.update_snapshots(t.feed_fetches, t.feed_lines, path)
    assert {r.fetch_id: r.content_hash for r in after.collect()} == want
    assert spark.read.parquet(path).count() == len(want)


def test_expired_store_keeps_what_replays_need(spark, sf0001, out):
    got = {r.content_hash: (r.fetches, r.needed_fetches, r.kept) for r in state_reports.expire_snapshots(spark, sf0001).collect()}
    ok = state_reports.ingest_snapshots(spark, sf0001).filter("is_success").collect()
    cutoff, feeds = datetime(2026, 3, 1), defaultdict(list)
    for r in ok:
        feeds[r.source_name].append((r.fetched_at, r.fetch_id, r.content_hash))
    needed = Counter()
    for rows in feeds.values():
        instants = [cutoff, *(at for at, _, _ in rows if at > cutoff)]
        chosen = {max(x for x in rows if x[0] <= t) for t in instants if any(x[0] <= t for x in rows)}
        needed.update(h for _, _, h in chosen)
    fetches = Counter(r.content_hash for r in ok)
    assert got == {h: (n, needed[h], needed[h] > 0) for h, n in fetches.items()}
    bodies = _written(spark, out, "expire-*/bodies")
    sizes = {r.content_hash: r.line_count for r in ok if needed[r.content_hash] and r.line_count}
    assert {r.content_hash: r["count"] for r in bodies.groupBy("content_hash").count().collect()} == sizes


def test_feed_traffic_value(spark, sf0001):
    listed = {r.domain: r.sources for r in reports.domain_provenance(spark, sf0001).collect()}
    blocked, sole, clients = Counter(), Counter(), defaultdict(set)
    for r in Tables(spark, sf0001).observation_files.collect():
        fields = r.line.split("\t")
        feeds = listed.get(fields[0].lower(), []) if len(fields) == 3 else []
        for feed in feeds:
            blocked[feed] += 1
            sole[feed] += len(feeds) == 1
            clients[feed].add(r.file_id)
    got = {r.source_name: tuple(r)[1:] for r in reports.feed_traffic_value(spark, sf0001).collect()}
    assert sum(blocked.values()) > 0
    assert got == {name: (blocked[name], sole[name], len(clients[name])) for name in got}
    assert set(blocked) <= set(got)
