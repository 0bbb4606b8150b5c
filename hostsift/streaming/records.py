"""Streaming views of the fetch record stream: deduplication, hourly health, arrival order.

All three read only fetch records, and Spark's streaming state remembers what must outlast a micro-batch:
the ids seen, the counts of each hour, or the newest fetch of each feed.  Redelivered copies share a fetch
id and are identical.  Results are appended by the file sink, or written once per micro-batch under its
number, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostsift.streaming.runner import append_available, update_available

RECORD_SCHEMA = "fetch_id bigint, source_name string, fetched_at timestamp, recorded_at timestamp"
LATE_SCHEMA = "fetch_id bigint, source_name string, fetched_us bigint, recorded_us bigint"
HOUR_SCHEMA = "hour_us bigint, attempts bigint, failures bigint, feeds bigint, batch_id bigint"
MICROS_PER_HOUR = 3_600_000_000


def run_dedup(fetches: DataFrame, root: str) -> None:
    """Append every fetch once to ``records``, and the id of every delivery to ``deliveries``."""
    once = fetches.dropDuplicates(["fetch_id"]).select("fetch_id", "source_name", "fetched_at", "recorded_at")
    append_available(once, root, "records")
    append_available(fetches.select("fetch_id"), root, "deliveries")


def deduplicated_records(spark: SparkSession, root: str) -> DataFrame:
    """(fetch_id, source_name, fetched_at, recorded_at, deliveries), one row per fetch."""
    deliveries = spark.read.schema("fetch_id bigint").parquet(os.path.join(root, "deliveries"))
    counts = deliveries.groupBy("fetch_id").agg(F.count("*").alias("deliveries"))
    return spark.read.schema(RECORD_SCHEMA).parquet(os.path.join(root, "records")).join(counts, "fetch_id")


def run_hourly(fetches: DataFrame, root: str) -> None:
    """Keep attempts, failures and feeds per UTC hour of fetch time; write the hours each micro-batch moved."""
    hour = (F.floor(F.unix_micros("fetched_at") / F.lit(MICROS_PER_HOUR)) * MICROS_PER_HOUR).alias("hour_us")
    # Equal copies of a record are one member of these sets, however often they arrive.
    record = F.struct("fetch_id", F.col("error").isNotNull().alias("failed"))
    counts = fetches.groupBy(hour).agg(F.collect_set(record).alias("records"), F.size(F.collect_set("source_name")).alias("feeds"))
    failed = F.size(F.filter("records", lambda r: r.failed))
    update_available(counts.select("hour_us", F.size("records").alias("attempts"), failed.alias("failures"), "feeds"), root, "hours")


def hourly_health(spark: SparkSession, root: str) -> DataFrame:
    """(hour_start, attempts, failures, feeds): the newest row of every hour."""
    rows = spark.read.schema(HOUR_SCHEMA).parquet(os.path.join(root, "hours"))
    newest = rows.groupBy("hour_us").agg(F.max_by(F.struct("attempts", "failures", "feeds"), "batch_id").alias("n"))
    return newest.select(F.timestamp_micros("hour_us").alias("hour_start"), *[F.col(f"n.{c}").cast("bigint").alias(c) for c in ("attempts", "failures", "feeds")])


def _late(key: tuple, batches: Iterator[pd.DataFrame], newest: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches)).sort_values(["recorded_us", "fetch_id"])
    top, late = newest.get if newest.exists else (-1 << 62, 0), []
    for r in rows.itertuples(index=False):
        at = (r.fetched_us, r.fetch_id)
        late.append(at < top)
        top = max(top, at)
    newest.update(tuple(map(int, top)))
    yield rows[late][[c.split()[0] for c in LATE_SCHEMA.split(", ")]]


def run_out_of_order(fetches: DataFrame, root: str) -> None:
    """Append the records that arrive after a later fetch of their feed; state is one row per feed."""
    micros = [F.unix_micros(f"{name}_at").alias(f"{name}_us") for name in ("fetched", "recorded")]
    once = fetches.dropDuplicates(["fetch_id"]).select("fetch_id", "source_name", *micros)
    late = once.groupBy("source_name").applyInPandasWithState(
        _late, LATE_SCHEMA, "fetched_us bigint, fetch_id bigint", "append", GroupStateTimeout.NoTimeout
    )
    append_available(late, root, "late")


def out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """(fetch_id, source_name, fetched_at, recorded_at, delay_seconds) of the records that came late."""
    rows = spark.read.schema(LATE_SCHEMA).parquet(os.path.join(root, "late"))
    return rows.select(
        "fetch_id",
        "source_name",
        F.timestamp_micros("fetched_us").alias("fetched_at"),
        F.timestamp_micros("recorded_us").alias("recorded_at"),
        ((F.col("recorded_us") - F.col("fetched_us")) / F.lit(1e6)).alias("delay_seconds"),
    )
