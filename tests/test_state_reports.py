"""Fetch, snapshot and state reports against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hostsift.operators import history
from hostsift.plans import state_reports as q
from hostsift.plans import state_reports_sql as s


def test_no_task_compares_the_sets_of_many_lines(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 100)
    fetches = [(n, f"Feed {n % 2}", dt.datetime(2026, 1, 1 + n), None) for n in range(4)]
    lines = [(n, i, f"d{i + 100 * n}.example.com") for n, *_ in fetches for i in range(500)] + [(0, 500, "d7.example.com")]
    fetches = spark.createDataFrame(fetches, "fetch_id bigint, source_name string, fetched_at timestamp, previous_fetch_id bigint")
    sets = history.fetch_sets(spark.createDataFrame(lines, "fetch_id bigint, line_no int, line string"), fetches)
    tasks = sets.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000 and max(r["count"] for r in tasks) < 300
    found = {(r.source_name, r.domain): (r.first_seen.day, r.last_seen.day, r.snapshots, r.in_latest) for r in history.domain_history(fetches, sets).collect()}
    assert len(found) == 1400
    assert found["Feed 0", "d7.example.com"] == (1, 1, 1, False)
    assert found["Feed 0", "d300.example.com"] == (1, 3, 2, True)
    assert found["Feed 1", "d700.example.com"] == (4, 4, 1, True)
