"""State merge, staleness and date parsing on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hostsift.functions.time import parse_iso_utc
from hostsift.operators import state

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
NAIVE = T0.replace(tzinfo=None)

STATE_SCHEMA = (
    "source_name string, url string, content_hash string, last_fetch_at timestamp, last_changed_at timestamp, "
    "fetch_count bigint, change_count bigint, metadata map<string,string>"
)
FETCH_SCHEMA = "fetch_id bigint, source_name string, url string, fetched_at timestamp, content_hash string"


def _fetches(spark, name, hashes, start=0):
    rows = [(start + i, name, f"https://feeds.test/{name}?v={i}", T0 + dt.timedelta(days=i + 1), h) for i, h in enumerate(hashes)]
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_new_feed_counts_every_hash_change(spark):
    empty = spark.createDataFrame([], STATE_SCHEMA)
    r = state.merge_source_state(empty, _fetches(spark, "f", ["A", "A", "B", "A"])).first()
    assert (r.fetch_count, r.change_count, r.content_hash) == (4, 3, "A")
    assert r.url == "https://feeds.test/f?v=0" and r.metadata == {}
    assert r.last_changed_at == NAIVE + dt.timedelta(days=4)


def test_stored_state_is_continued(spark):
    stored = spark.createDataFrame(
        [("f", "https://feeds.test/f", "A", NAIVE, NAIVE, 5, 2, {"etag": "x"})], STATE_SCHEMA
    )
    same = state.merge_source_state(stored, _fetches(spark, "f", ["A"])).first()
    assert (same.fetch_count, same.change_count, same.last_changed_at) == (6, 2, NAIVE)
    changed = state.merge_source_state(stored, _fetches(spark, "f", ["B"])).first()
    assert (changed.fetch_count, changed.change_count, changed.url, changed.metadata) == (6, 3, "https://feeds.test/f", {"etag": "x"})
    untouched = state.merge_source_state(stored, _fetches(spark, "g", ["C"])).filter("source_name = 'f'").first()
    assert (untouched.fetch_count, untouched.change_count) == (5, 2)


def test_staleness_boundary(spark):
    as_of = T0 + dt.timedelta(days=181)
    catalog = spark.createDataFrame(
        [("fresh", False), ("stale", False), ("kept", True), ("nostate", False)], "source_name string, preserve boolean"
    )
    rows = [
        ("fresh", NAIVE + dt.timedelta(seconds=1)),
        ("stale", NAIVE),
        ("kept", NAIVE - dt.timedelta(days=400)),
    ]
    st = spark.createDataFrame(rows, "source_name string, last_changed_at timestamp")
    got = {r.source_name: (r.days_unchanged, r.purged) for r in state.staleness(catalog, st, as_of).collect()}
    assert got == {"fresh": (180, False), "stale": (181, True), "kept": (581, False), "nostate": (None, False)}


def test_iso_dates(spark):
    texts = ["2025-10-07T01:00:00+00:00", "2025-10-07T01:00:00Z", "2025-10-07T01:00:00", "2025-10-07 03:00:00+02:00",
             "", "n/a", "2025-10-07T01:00:00.5+00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_utc(F.col("t")).alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    one = dt.datetime(2025, 10, 7, 1, 0)
    assert got["2025-10-07T01:00:00+00:00"] == one
    assert got["2025-10-07T01:00:00Z"] == one
    assert got["2025-10-07T01:00:00"] == one
    assert got["2025-10-07 03:00:00+02:00"] == one
    assert got[""] is None and got["n/a"] is None
    assert got["2025-10-07T01:00:00.5+00:00"] == one + dt.timedelta(milliseconds=500)


def test_gate_hours(spark):
    log = spark.createDataFrame(
        [(1, NAIVE, "scheduled", True, "due"), (2, NAIVE + dt.timedelta(hours=100), "scheduled", None, None)],
        "run_id bigint, run_at timestamp, mode string, compiled boolean, reason string",
    )
    start = T0 + dt.timedelta(hours=167)
    rows = state.compile_gate(spark, log, start, start + dt.timedelta(hours=1)).orderBy("instant").collect()
    assert [(r.hours_since, r.due) for r in rows] == [(167.0, False), (168.0, True)]



def _at(h: float) -> dt.datetime:
    return NAIVE + dt.timedelta(hours=h)


def test_freshness_lapses_boundaries(spark):
    records = [
        # feed a: two gaps of exactly the limit (no lapse), then one of limit + 1 holding two failures
        (1, "a", _at(0), None),
        (2, "a", _at(10), None),
        (3, "a", _at(15), "timeout"),
        (3, "a", _at(15), "timeout"),
        (4, "a", _at(20), None),
        (5, "a", _at(30), "timeout"),
        (6, "a", _at(31), "HTTP 500"),
        (7, "a", _at(31), None),
        # feed b: failures only, one of them after the instant reported on
        (8, "b", _at(5), "dns"),
        (9, "b", _at(60), "dns"),
        # feed c: stale at the instant; its next success comes later
        (10, "c", _at(1), None),
        (11, "c", _at(70), None),
        # feed x is not in the catalog
        (12, "x", _at(0), None),
    ]
    fetches = spark.createDataFrame(
        [(i, n, f"https://feeds.test/{n}", t, t, e) for i, n, t, e in records],
        "fetch_id bigint, source_name string, url string, fetched_at timestamp, recorded_at timestamp, error string",
    )
    catalog = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "source_name string")
    rows = state.freshness_lapses(catalog, fetches, _at(40), limit_hours=10).collect()
    got = sorted(
        ((r.source_name, r.last_success_at, r.stale_from, r.stale_until, r.stale_hours, r.failed_attempts, r.ongoing) for r in rows),
        key=lambda r: r[0],
    )
    assert got == [
        ("a", _at(20), _at(30), _at(31), 1.0, 2, False),
        ("b", None, None, None, None, 1, True),
        ("c", _at(1), _at(11), None, 29.0, 0, True),
        ("d", None, None, None, None, 0, True),
    ]


def test_lead_times_ties_and_solo_domains(spark):
    from hostsift.operators import history

    rows = [
        ("a", "one.com", _at(0)),  # a leads b by 6 hours
        ("b", "one.com", _at(6)),
        ("a", "two.com", _at(10)),  # a and b tie; c comes later
        ("b", "two.com", _at(10)),
        ("c", "two.com", _at(12)),
        ("c", "solo.com", _at(0)),  # listed by one feed only: not shared
        ("b", "three.com", _at(1)),  # b leads a by 3 hours and c by 5
        ("c", "three.com", _at(6)),
        ("a", "three.com", _at(4)),
    ]
    listings = spark.createDataFrame(rows, "source_name string, domain string, first_seen timestamp")
    got = {r.source_name: (r.shared_domains, r.first_listed, r.tied_first, r.avg_lead_hours)
           for r in history.lead_times(listings).collect()}
    assert got == {"a": (3, 1, 1, 6.0), "b": (3, 1, 1, 3.0), "c": (2, 0, 0, None)}
