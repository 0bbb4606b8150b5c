"""Streaming jobs on a small hand-built stream of fetch records (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hostsift.operators import state
from hostsift.streaming import alerts, keyed, records, tiers
from hostsift.streaming.runner import FETCH_SCHEMA, fetch_stream
from hostsift.streaming.store import StateStore

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _rec(fid, name, fetched_h, recorded_h, error=None):
    return (fid, name, f"https://feeds.test/{name}", T0 + dt.timedelta(hours=fetched_h),
            T0 + dt.timedelta(hours=recorded_h), None if error else 200, error, None)


# arrival slices: a redelivery (fetch 2 twice), a late fetch (4 arrives after 5), a failure
SLICES = [
    [_rec(1, "alpha", 0, 1), _rec(2, "alpha", 2, 3), _rec(2, "alpha", 2, 3)],
    [_rec(3, "beta", 4, 5), _rec(5, "alpha", 8, 9), _rec(6, "beta", 9, 10, error="HTTP 500")],
    [_rec(4, "alpha", 6, 12), _rec(7, "beta", 13, 14)],
]
BODIES = {1: ["a.com", "b.com"], 2: ["a.com", "b.com"], 3: ["x.org"], 4: ["c.com"], 5: ["a.com"], 7: ["y.org"]}


def _lines(spark):
    rows = [(fid, "s", i + 1, line) for fid, body in BODIES.items() for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "fetch_id bigint, source_name string, line_no int, line string")


def _land(spark, landing, slices):
    for s in slices:
        spark.createDataFrame(s, FETCH_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _digest(fid):
    return hashlib.sha256("\n".join(BODIES[fid]).encode()).hexdigest()


def _start_state(spark):
    rows = [("alpha", "https://feeds.test/alpha", _digest(1), T0, T0, 10, 3, {})]
    df = spark.createDataFrame(
        rows,
        "source_name string, url string, content_hash string, last_fetch_at timestamp, "
        "last_changed_at timestamp, fetch_count bigint, change_count bigint, metadata map<string,string>",
    )
    return df


def _track(spark, slices_runs, hashed=False):
    """Tracked state after the slices; with ``hashed`` the records carry their hashes, else they are looked up."""
    root = tempfile.mkdtemp(prefix="hostsift-stream-", dir="/tmp")
    landing, start = os.path.join(root, "landing"), _start_state(spark)
    known = spark.createDataFrame([(i, _digest(i)) for i in BODIES], "fetch_id bigint, content_hash string")
    for slices in slices_runs:  # each run is a restart of the same query
        if hashed:
            for s in slices:
                rows = [(*r, None if r[6] else _digest(r[0])) for r in s]
                spark.createDataFrame(rows, keyed.HASHED_FETCH_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            stream = fetch_stream(spark, landing, schema=keyed.HASHED_FETCH_SCHEMA)
        else:
            _land(spark, landing, slices)
            stream = keyed.with_stored_hashes(fetch_stream(spark, landing), known)
        keyed.run_tracking(stream, start, root)
    return {r.source_name: r for r in keyed.current_state(spark.read.parquet(os.path.join(root, "updates")), start).collect()}


def test_track_applies_in_order_and_ignores_late_and_redelivered(spark):
    got = _track(spark, [SLICES])
    a, b = got["alpha"], got["beta"]
    # alpha: stored hash = body 1; fetch 1 (same), 2 (same), 5 (changed); 4 arrives late
    assert (a.fetch_count, a.change_count, a.late_ignored) == (13, 4, 1)
    assert a.content_hash == _digest(5) and a.last_fetch_at == (T0 + dt.timedelta(hours=8)).replace(tzinfo=None)
    # beta is new: inserted by fetch 3, then 7 changes it; the failure changes nothing
    assert (b.fetch_count, b.change_count, b.late_ignored) == (2, 2, 0)
    assert b.url == "https://feeds.test/beta"


def test_track_restart_gives_same_result(spark):
    once = _track(spark, [SLICES])
    twice = _track(spark, [SLICES[:1], SLICES[1:]])
    assert once == twice


def test_track_equals_batch_merge_without_late_records(spark):
    slices = [SLICES[0], [r for r in SLICES[1] + SLICES[2] if r[0] != 4]]
    got = _track(spark, [slices])
    fetches = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], _digest(r[0])) for s in slices for r in s if r[6] is None],
        "fetch_id bigint, source_name string, url string, fetched_at timestamp, content_hash string",
    ).dropDuplicates(["fetch_id"])
    merged = {r.source_name: r for r in state.merge_source_state(_start_state(spark), fetches).collect()}
    for name in ("alpha", "beta"):
        g, m = got[name], merged[name]
        assert (g.content_hash, g.fetch_count, g.change_count, g.last_fetch_at, g.last_changed_at) == (
            m.content_hash, m.fetch_count, m.change_count, m.last_fetch_at, m.last_changed_at)


@pytest.mark.parametrize("runs", [[SLICES], [SLICES[:1], SLICES[1:]]])
def test_record_streams(spark, runs):
    root = tempfile.mkdtemp(prefix="hostsift-stream-", dir="/tmp")
    landing = os.path.join(root, "landing")
    for slices in runs:
        _land(spark, landing, slices)
        for run in (records.run_dedup, records.run_hourly, records.run_out_of_order):
            run(fetch_stream(spark, landing), root)
    dedup = {r.fetch_id: r.deliveries for r in records.deduplicated_records(spark, root).collect()}
    assert dedup == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}
    assert spark.read.parquet(os.path.join(root, "records")).count() == 7
    assert [r.fetch_id for r in records.out_of_order(spark, root).collect()] == [4]
    hours = {r.hour_start: tuple(r)[1:] for r in records.hourly_health(spark, root).collect()}
    hour = [(T0 + dt.timedelta(hours=h)).replace(tzinfo=None) for h in range(14)]
    assert hours == {hour[h]: (1, int(h == 9), 1) for h in (0, 2, 4, 6, 8, 9, 13)}


def test_alerts_are_sent_once(spark):
    catalog = spark.createDataFrame([("alpha",), ("beta",)], "source_name string")
    rules = spark.createDataFrame([("y.org", False)], "rule_domain string, is_wildcard boolean")
    want = {("a.com", 1), ("b.com", 1), ("c.com", 4), ("x.org", 3)}
    for runs in ([SLICES], [[sum(SLICES, [])]], [SLICES[:1], SLICES[1:]], [SLICES[:2], [SLICES[0]], SLICES[2:]]):
        root = tempfile.mkdtemp(prefix="hostsift-alerts-", dir="/tmp")
        landing = os.path.join(root, "landing")
        for slices in runs:
            _land(spark, landing, slices)
            alerts.run_alerts(fetch_stream(spark, landing), catalog, _lines(spark), rules, root)
        got = alerts.alerts(spark, root).collect()
        assert sorted((r.domain, r.fetch_id) for r in got) == sorted(want)


def test_records_with_hashes_track_the_same_state(spark):
    want = _track(spark, [SLICES])
    assert _track(spark, [SLICES], hashed=True) == want
    assert _track(spark, [SLICES[:1], SLICES[1:]], hashed=True) == want


def test_keyed_state_keeps_unknown_stored_dates(spark):
    root = tempfile.mkdtemp(prefix="hostsift-keyed-", dir="/tmp")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "updates")
    stored = spark.createDataFrame(
        [("alpha", "https://feeds.test/alpha", _digest(1), "2026-01-05T00:00:00+00:00", "not a date", 4, 2, {}),
         ("gamma", "https://feeds.test/gamma", "0" * 64, "", "", 1, 1, {})],
        "source_name string, url string, content_hash string, last_fetch_date string, last_changed_date string, "
        "fetch_count bigint, change_count bigint, metadata map<string,string>",
    )
    start = state.parse_state(stored)
    rows = [(*_rec(1, "alpha", 3, 4), _digest(1)), (*_rec(9, "gamma", 5, 6, error="timeout"), None)]
    spark.createDataFrame(rows, keyed.HASHED_FETCH_SCHEMA).write.parquet(landing)
    stream = spark.readStream.schema(keyed.HASHED_FETCH_SCHEMA).parquet(landing)
    keyed.run_tracking(stream, start, root)
    got = {r.source_name: r for r in keyed.current_state(spark.read.parquet(out), start).collect()}
    a, g = got["alpha"], got["gamma"]
    assert (a.fetch_count, a.change_count, a.last_changed_at) == (5, 2, None)
    assert a.last_fetch_at == (T0 + dt.timedelta(hours=3)).replace(tzinfo=None)
    assert (g.fetch_count, g.last_fetch_at, g.late_ignored) == (1, None, 0)


def test_tier_counts_read_lines_once_per_batch(spark):
    """Counts after every batch, with an allowlisted domain, one that leaves and a feed that is not general."""
    catalog = spark.createDataFrame([("alpha", 1, True), ("beta", 2, False)], "source_name string, source_id bigint, is_general boolean")
    rules = spark.createDataFrame([("x.org", True)], "rule_domain string, is_wildcard boolean")
    read = spark.sparkContext.accumulator(0)

    def count(line):
        read.add(1)
        return line

    lines = _lines(spark).withColumn("line", F.udf(count, "string").asNondeterministic()("line"))
    store = StateStore(spark, tempfile.mkdtemp(prefix="hostsift-tiers-", dir="/tmp"))
    got = []
    for i, records_in in enumerate([*SLICES, SLICES[0]]):
        before = read.value
        batch = spark.createDataFrame(records_in, FETCH_SCHEMA)
        store.commit(i, tiers.tier_counts_batch(batch, i, store, catalog, lines, rules))
        got.append((*tiers.current_summary(store).first(), read.value - before))
    # Bodies: alpha 2; then alpha 5 for 2 and beta 3; then beta 7 for 3, as fetch 4 is late; then nothing new.
    assert [g[:3] for g in got] == [(2, 2, 0), (1, 1, 1), (2, 1, 0), (2, 1, 0)]
    assert all(g[3] <= lines.count() for g in got)  # no line is read twice for one batch
