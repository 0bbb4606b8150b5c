"""Feed history across stored snapshots: per-fetch domain sets, diffs and listing history.

A fetch's *set* is the distinct domains its stored body yields (allowlist not applied).  Sets are
computed once, as (fetch_id, domain) rows, and compared by re-keying: each set is also emitted
under the id of the feed's next fetch, then one aggregation on (fetch_id, domain) tells which
side holds each domain.  No set is gathered into one task and no pairs are enumerated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsift.functions.time import hours_between
from hostsift.operators import extract, snapshots
from hostsift.operators.joins import broadcast_if_small

TASK_ROWS = 2_000_000


def successful_fetches(feed_fetches: DataFrame, as_of=None) -> DataFrame:
    """Distinct successful fetches with their predecessor: fetch_id, source_name, fetched_at, previous_fetch_id."""
    ok = snapshots.fetch_records(snapshots.successful(feed_fetches, as_of)).select("fetch_id", "source_name", "fetched_at")
    w = Window.partitionBy("source_name").orderBy("fetched_at", "fetch_id")
    return ok.select("*", F.lag("fetch_id").over(w).alias("previous_fetch_id"))


def fetch_sets(feed_lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """(fetch_id, domain) for every domain each given fetch's body yields, dealt by domain.

    A body rarely repeats a domain, so rows are dealt out before they are compared: a task that reads
    lines holds none of them back, and no task compares more than about ``TASK_ROWS``.
    """
    lines = snapshots.lines_of(feed_lines.select("fetch_id", "line_no", "line"), fetches.select("fetch_id"))
    pairs = extract.extract_domains(lines).select("fetch_id", "domain")
    tasks = math.ceil(feed_lines.count() / TASK_ROWS)
    usual = int(feed_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.repartition(tasks, "domain") if tasks > usual else pairs.repartition("domain")).distinct()


def snapshot_diffs(fetches: DataFrame, sets: DataFrame) -> DataFrame:
    """Per fetch with a predecessor: domains added, removed and kept relative to it."""
    succ = fetches.filter(F.col("previous_fetch_id").isNotNull()).select(
        F.col("previous_fetch_id").alias("from_id"), F.col("fetch_id").alias("to_id")
    )
    current = sets.select("fetch_id", "domain", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    carried = sets.join(broadcast_if_small(succ), sets["fetch_id"] == succ["from_id"]).select(
        F.col("to_id").alias("fetch_id"), "domain", F.lit(0).alias("cur"), F.lit(1).alias("prev")
    )
    both = current.unionByName(carried).groupBy("fetch_id", "domain").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    counts = both.groupBy("fetch_id").agg(
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("added"),
        F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("removed"),
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 1)).alias("kept"),
    )
    pairs = fetches.filter(F.col("previous_fetch_id").isNotNull()).select("fetch_id", "previous_fetch_id", "source_name")
    return pairs.join(counts, "fetch_id", "left").select(
        "fetch_id",
        "previous_fetch_id",
        "source_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
    )


def domain_history(fetches: DataFrame, sets: DataFrame) -> DataFrame:
    """Per (feed, domain) ever listed: first and last snapshot time, snapshot count, in latest."""
    w = Window.partitionBy("source_name")
    info = fetches.select(
        "fetch_id",
        "source_name",
        "fetched_at",
        (F.struct("fetched_at", "fetch_id") == F.max(F.struct("fetched_at", "fetch_id")).over(w)).alias("is_latest"),
    )
    rows = sets.join(broadcast_if_small(info), "fetch_id")
    return rows.groupBy("source_name", "domain").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.bool_or("is_latest").alias("in_latest"),
    )


def first_listings(fetches: DataFrame, sets: DataFrame) -> DataFrame:
    """(source_name, domain, first_seen): when each feed's stored snapshots first held each domain."""
    rows = sets.join(broadcast_if_small(fetches.select("fetch_id", "source_name", "fetched_at")), "fetch_id")
    return rows.groupBy("source_name", "domain").agg(F.min("fetched_at").alias("first_seen"))


def lead_times(listings: DataFrame) -> DataFrame:
    """Per feed: how often it listed a shared domain before every other feed, and by how long.

    ``listings`` has (source_name, domain, first_seen).  A domain is *shared* when two or more
    feeds ever listed it.  A feed listed it *first* when its first sighting is strictly earlier
    than every other feed's, and *tied first* when another feed shares that earliest time; its
    lead is the hours until the next feed listed it.  Both windows are partitioned by domain, so
    one exchange serves them, and a domain's window holds at most one row per feed.

    Columns: source_name, shared_domains, first_listed, tied_first, avg_lead_hours.
    """
    wd = Window.partitionBy("domain")
    earliest = listings.select(
        "source_name",
        "domain",
        "first_seen",
        F.min("first_seen").over(wd).alias("t1"),
        F.count(F.lit(1)).over(wd).alias("feeds"),
    )
    at_first = F.col("first_seen") == F.col("t1")
    ranked = earliest.select(
        "*",
        F.sum(at_first.cast("int")).over(wd).alias("n_first"),
        F.min(F.when(F.col("first_seen") > F.col("t1"), F.col("first_seen"))).over(wd).alias("t2"),
    )
    sole_first = at_first & (F.col("n_first") == 1)
    return ranked.filter(F.col("feeds") >= 2).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("shared_domains"),
        F.count_if(sole_first).alias("first_listed"),
        F.count_if(at_first & (F.col("n_first") > 1)).alias("tied_first"),
        F.avg(F.when(sole_first, hours_between(F.col("t1"), F.col("t2")))).alias("avg_lead_hours"),
    )
