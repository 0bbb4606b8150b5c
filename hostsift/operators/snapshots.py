"""Fetch records and stored snapshots.

A *snapshot* is the body a successful fetch stored, kept line by line in ``feed_lines``.  Fetch
records can be redelivered (identical copies share a ``fetch_id``) and can land late, so every
operator here orders fetches by ``(fetched_at, fetch_id)``, never by arrival.  Bodies stay in
the line table; the operators pass fetch ids and join lines in only where a body is parsed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.functions.time import ts_lit
from hostsift.operators.joins import broadcast_if_small


def fetch_records(feed_fetches: DataFrame) -> DataFrame:
    """One row per fetch attempt: redelivered copies (same fetch_id) collapse to one."""
    return feed_fetches.dropDuplicates(["fetch_id"])


def successful(fetches: DataFrame, as_of=None) -> DataFrame:
    """Successful fetch records (error NULL), optionally only those fetched at or before as_of."""
    ok = fetches.filter(F.col("error").isNull())
    if as_of is not None:
        ok = ok.filter(F.col("fetched_at") <= ts_lit(as_of))
    return ok


def _order_key() -> Column:
    return F.struct("fetched_at", "fetch_id")


def latest_fetches(feed_fetches: DataFrame, as_of=None) -> DataFrame:
    """Newest successful fetch per source_name, by (fetched_at, fetch_id).

    A hash aggregate with ``max_by``: copies of a record do not change the maximum, so no
    separate deduplication shuffle is needed.  Columns: source_name, fetch_id, fetched_at, url.
    """
    newest = F.max_by(F.struct("fetch_id", "fetched_at", "url"), _order_key())
    return (
        successful(feed_fetches, as_of)
        .groupBy("source_name")
        .agg(newest.alias("f"))
        .select("source_name", "f.fetch_id", "f.fetched_at", "f.url")
    )


def lines_of(feed_lines: DataFrame, fetches: DataFrame, columns=("fetch_id",)) -> DataFrame:
    """The stored lines of the given fetches, tagged with the fetches' other columns.

    The smallest and largest fetch id are pushed into the scan, so Parquet row groups outside that
    range are skipped by their statistics (a line table appended fetch by fetch is clustered on
    ``fetch_id``).  The fetch list is small next to the line table and is broadcast for the join
    when its size allows.  How many tasks read the lines is left to Spark's file settings.
    """
    keep = fetches.select(*columns)
    ends = keep.agg(F.min("fetch_id").alias("lo"), F.max("fetch_id").alias("hi")).first()
    return feed_lines.filter(F.col("fetch_id").between(ends.lo, ends.hi)).join(broadcast_if_small(keep), "fetch_id")


def latest_snapshots(feed_fetches: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Newest successful stored snapshot per fetched feed, with its line count."""
    latest = latest_fetches(feed_fetches)
    counts = lines_of(feed_lines.select("fetch_id"), latest).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("line_count"))
    return latest.join(counts, "fetch_id", "left").select(
        "source_name",
        "fetch_id",
        "fetched_at",
        "url",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def catalog_bodies(catalog: DataFrame, feed_fetches: DataFrame, as_of=None) -> DataFrame:
    """The body each catalog feed compiles from: its newest successful fetch (as of a time).

    Feeds without one are absent.  Columns: source_id, source_name, is_general, fetch_id,
    fetched_at.
    """
    latest = latest_fetches(feed_fetches, as_of)
    return latest.join(catalog.select("source_name", "source_id", "is_general"), "source_name").select(
        "source_id", "source_name", "is_general", "fetch_id", "fetched_at"
    )


def snapshot_coverage(catalog: DataFrame, feed_fetches: DataFrame) -> DataFrame:
    """Per catalog feed: can it be replayed from a stored snapshot, and the newest one's time."""
    stored = successful(feed_fetches).groupBy("source_name").agg(F.max("fetched_at").alias("fetched_at"))
    return catalog.select("source_name").join(stored, "source_name", "left").select(
        "source_name",
        F.col("fetched_at").isNotNull().alias("is_available"),
        "fetched_at",
    )


# --- content hashes ------------------------------------------------------------------------------

DIGEST_SCHEMA = "fetch_id bigint, content_hash string, line_count bigint, body_bytes bigint"


def _digest_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted (fetch_id, line_no, line) rows into one SHA-256 per fetch.

    Rows arrive grouped by fetch and in line order, so a body is hashed incrementally and never
    held in memory whole, however large it is.
    """
    current = None
    digest = None
    count = 0
    size = 0
    out: list[tuple] = []
    for batch in batches:
        if batch.empty:
            continue
        ids = batch["fetch_id"].to_numpy()
        lines = batch["line"].tolist()
        starts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for a, b in zip(starts[:-1], starts[1:]):
            fid = int(ids[a])
            if fid != current:
                if current is not None:
                    out.append((current, digest.hexdigest(), count, size))
                current, digest, count, size = fid, hashlib.sha256(), 0, 0
            chunk = "\n".join(lines[a:b]).encode("utf-8")
            if count:
                chunk = b"\n" + chunk
            digest.update(chunk)
            size += len(chunk)
            count += b - a
        if len(out) >= 1000:
            yield pd.DataFrame(out, columns=["fetch_id", "content_hash", "line_count", "body_bytes"])
            out = []
    if current is not None:
        out.append((current, digest.hexdigest(), count, size))
    if out:
        yield pd.DataFrame(out, columns=["fetch_id", "content_hash", "line_count", "body_bytes"])


def body_digests(feed_lines: DataFrame) -> DataFrame:
    """Per stored body: SHA-256 hex of its lines joined by LF in line order, line and byte counts.

    SHA-256 is sequential, so each body is hashed by one task; the lines are hash-partitioned
    by fetch and sorted within partitions, then streamed through ``hashlib`` in Arrow batches.
    Many fetches spread over all tasks, and no body is ever materialised as one value.
    """
    return (
        feed_lines.select("fetch_id", "line_no", "line")
        .repartition("fetch_id")
        .sortWithinPartitions("fetch_id", "line_no")
        .mapInPandas(_digest_partitions, DIGEST_SCHEMA)
    )


def ingest_snapshots(feed_fetches: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The snapshot table: one row per distinct fetch, with hash, line count and body size.

    These three are NULL for failed fetches, and for successes none of whose lines are stored: even an
    empty body has one line, so such a body has yet to land.  Bodies are not copied.
    """
    records = fetch_records(feed_fetches)
    ok_ids = successful(records).select("fetch_id")
    return snapshot_rows(records.join(body_digests(lines_of(feed_lines, ok_ids)), "fetch_id", "left"))


def snapshot_rows(records: DataFrame) -> DataFrame:
    """Fetch records with their bodies' digests, as rows of the snapshot table."""
    return records.select(
        "fetch_id",
        "source_name",
        "url",
        "fetched_at",
        F.col("http_status").cast("int").alias("http_status"),
        "error",
        F.col("error").isNull().alias("is_success"),
        "content_hash",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("body_bytes").cast("bigint").alias("body_bytes"),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


SNAPSHOT_KEY = ["fetch_id", "source_name", "fetched_at"]


def append_snapshots(rows: DataFrame, path: str) -> None:
    """Add rows to the snapshot table at ``path``, but for fetches that it has."""
    spark = rows.sparkSession
    if path_exists(spark, os.path.join(path, "_SUCCESS")):
        rows = rows.join(spark.read.parquet(path).select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def update_snapshots(feed_fetches: DataFrame, feed_lines: DataFrame, path: str) -> DataFrame:
    """Append the fetches missing from the snapshot table at ``path``; return the rows of all given ones.

    Only the bodies of new fetches are read and hashed, so a rerun appends nothing.  A success whose
    body has yet to land is returned without a hash and not stored, so a later run looks again.  Two
    runs that append the same fetch at once leave two equal rows, which count as one.
    """
    spark = feed_fetches.sparkSession
    records = fetch_records(feed_fetches)
    stored = path_exists(spark, os.path.join(path, "_SUCCESS"))
    new = records.join(spark.read.parquet(path).select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti") if stored else records
    if not stored or not new.isEmpty():
        ingest_snapshots(new, feed_lines).filter("not is_success or content_hash is not null").write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    known = table.join(records.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi").select(*table.columns).dropDuplicates(["fetch_id"])
    nothing = {"content_hash": F.lit(None).cast("string"), "line_count": F.lit(None), "body_bytes": F.lit(None)}
    return known.unionByName(snapshot_rows(records.join(known, "fetch_id", "left_anti").withColumns(nothing)))
