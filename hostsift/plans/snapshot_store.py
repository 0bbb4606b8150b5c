"""The lasting snapshot table: one row per fetch with its body's hash and size.

A body is hashed once, when its fetch is first seen; later runs read the stored hash.  There is one
table per folder of source tables, under the output root, and bodies stay in the line table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.operators import snapshots
from hostsift.plans import jobs
from hostsift.sources.tables import Tables


def snapshot_path(spark: SparkSession, folder: str, out_root: str | None = None) -> str:
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(out_root or jobs.output_root(spark), "snapshots", name)


def stored_snapshots(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The snapshot rows of all fetch records, after appending those not stored yet."""
    t = Tables(spark, folder)
    return snapshots.update_snapshots(t.feed_fetches, t.feed_lines, snapshot_path(spark, folder, out_root))


def stored_fetches(spark: SparkSession, folder: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Distinct successful fetches (as of a time) whose body has landed, with its stored content hash."""
    stored = snapshots.successful(stored_snapshots(spark, folder, out_root), as_of).filter("content_hash is not null")
    return stored.select("fetch_id", "source_name", "url", "fetched_at", "content_hash", F.col("body_bytes"))
