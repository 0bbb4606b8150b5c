"""Queries over fetch records, stored snapshots, per-feed state and the run log.

Each function takes a Spark session and the folder holding the stored tables.  Fixed instants
(purge dates, gate windows, past compile times) are keyword parameters with the defaults the
reports are usually run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsift.functions.time import ts_lit
from hostsift.operators import history, snapshots, state
from hostsift.plans import jobs
from hostsift.plans.snapshot_store import stored_fetches, stored_snapshots
from hostsift.sources import fetch
from hostsift.sources.catalog import catalog_duplicates as _catalog_duplicates
from hostsift.sources.catalog import catalog_from_sources
from hostsift.sources.tables import Tables

PURGE_AS_OF = "2026-04-06 01:00:00"
STATE_AS_OF = "2026-02-15 00:00:00"
FORECAST_AS_OF = "2026-07-01 00:00:00"
EXPIRE_BEFORE = "2026-03-01 00:00:00"
GATE_START = "2026-04-01 00:00:00"
GATE_END = "2026-04-14 23:00:00"


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return snapshots.latest_snapshots(t.feed_fetches, t.feed_lines)


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which catalog feeds can be replayed from stored snapshots; fails when none can."""
    t = Tables(spark, folder)
    cov = snapshots.snapshot_coverage(catalog_from_sources(t.feed_sources), t.feed_fetches)
    if snapshots.successful(t.feed_fetches).limit(1).count() == 0:
        raise RuntimeError("no stored snapshot exists: nothing can be replayed")
    return cov


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting snapshot table, with this folder's new fetches appended and hashed."""
    return stored_snapshots(spark, folder)


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    fetches = stored_fetches(spark, folder)
    return state.detect_changes(fetches, state.parse_state(t.source_state)).select(
        "fetch_id", "source_name", "fetched_at", "content_hash", "previous_hash", "changed"
    )


def merge_source_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    fetches = stored_fetches(spark, folder)
    merged = state.merge_source_state(state.parse_state(t.source_state), fetches)
    return jobs.publish(merged, jobs.new_run_folder(spark, "merge"), "source_state")


def state_as_of(spark: SparkSession, folder: str, as_of=STATE_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    fetches = stored_fetches(spark, folder, as_of)
    return state.merge_source_state(state.parse_state(t.source_state), fetches).drop("metadata")


def purge_stale_sources(spark: SparkSession, folder: str, as_of=PURGE_AS_OF) -> DataFrame:
    """Which feeds a purge retires; writes the catalog and state without them, and their names."""
    t = Tables(spark, folder)
    catalog, stored = catalog_from_sources(t.feed_sources), state.parse_state(t.source_state)
    st = state.staleness(catalog, stored, as_of).select("source_name", "days_unchanged", "purged")
    run = jobs.new_run_folder(spark, "purge")
    st = jobs.publish(st, run, "staleness")
    retired = jobs.publish(st.filter("purged").select("source_name"), run, "retired")
    for name, rows in (("catalog", catalog), ("source_state", stored)):
        jobs.publish(rows.join(retired, "source_name", "left_anti"), run, name)
    return st


def stale_source_candidates(spark: SparkSession, folder: str, as_of=FORECAST_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    fetches = stored_fetches(spark, folder)
    merged = state.merge_source_state(state.parse_state(t.source_state), fetches)
    st = state.staleness(catalog_from_sources(t.feed_sources), merged, as_of)
    return st.select("source_name", "last_changed_at", "days_unchanged", F.col("purged").alias("would_purge"))


def compile_gate(spark: SparkSession, folder: str, start=GATE_START, end=GATE_END) -> DataFrame:
    return state.compile_gate(spark, Tables(spark, folder).compile_log, start, end)


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    return state.run_counters(Tables(spark, folder).compile_log)


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return state.fetch_failure_report(Tables(spark, folder).feed_fetches)


def source_change_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    fetches = stored_fetches(spark, folder)
    return state.source_change_rate(state.detect_changes(fetches, state.parse_state(t.source_state)))


def catalog_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog_duplicates(Tables(spark, folder).feed_sources)


def freshness_lapses(
    spark: SparkSession, folder: str, as_of=PURGE_AS_OF, limit_hours: int = state.FRESHNESS_LIMIT_HOURS
) -> DataFrame:
    """Stretches when a catalog feed served a body older than the freshness limit, and for how long."""
    t = Tables(spark, folder)
    return state.freshness_lapses(catalog_from_sources(t.feed_sources), t.feed_fetches, as_of, limit_hours)


def catalog_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state.catalog_feed_health(catalog_from_sources(t.feed_sources), t.feed_fetches, t.source_state)


def uncatalogued_fetches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state.uncatalogued_feeds(t.feed_sources, t.feed_fetches, t.source_state)


def url_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state.url_mismatches(catalog_from_sources(t.feed_sources), t.feed_fetches)


def snapshot_diffs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    fetches = history.successful_fetches(t.feed_fetches)
    return history.snapshot_diffs(fetches, history.fetch_sets(t.feed_lines, fetches))


def domain_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    fetches = history.successful_fetches(t.feed_fetches)
    return history.domain_history(fetches, history.fetch_sets(t.feed_lines, fetches))


def feed_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog feed: shared domains it listed before every other feed, and its average lead.

    Sightings come from every stored snapshot of the catalog feeds (allowlist not applied), so
    the report ranks feeds by how early they catch what others catch later.
    """
    t = Tables(spark, folder)
    names = catalog_from_sources(t.feed_sources).select("source_name")
    fetches = history.successful_fetches(t.feed_fetches).join(F.broadcast(names), "source_name", "left_semi")
    leads = history.lead_times(history.first_listings(fetches, history.fetch_sets(t.feed_lines, fetches)))
    return names.join(leads, "source_name", "left").select(
        "source_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shared_domains", "first_listed", "tied_first")],
        F.col("avg_lead_hours").cast("double").alias("avg_lead_hours"),
    )


def feed_shrink_alerts(spark: SparkSession, folder: str, ratio: float = 0.5) -> DataFrame:
    """Catalog feeds whose latest body lost at least half of the previous body's domains."""
    t = Tables(spark, folder)
    catalog = catalog_from_sources(t.feed_sources)
    fetches = history.successful_fetches(t.feed_fetches).join(catalog.select("source_name"), "source_name", "left_semi")
    w = Window.partitionBy("source_name").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    last_two = fetches.select("*", F.row_number().over(w).alias("age")).filter("age = 1 AND previous_fetch_id IS NOT NULL")
    wanted = last_two.select("fetch_id").unionByName(last_two.select(F.col("previous_fetch_id").alias("fetch_id")))
    sizes = history.fetch_sets(t.feed_lines, wanted).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("size"))
    latest = sizes.select(F.col("fetch_id"), F.col("size").alias("latest_domains"))
    prev = sizes.select(F.col("fetch_id").alias("previous_fetch_id"), F.col("size").alias("previous_domains"))
    rows = last_two.join(latest, "fetch_id", "left").join(prev, "previous_fetch_id", "left").select(
        "source_name",
        "fetch_id",
        F.coalesce("previous_domains", F.lit(0)).cast("bigint").alias("previous_domains"),
        F.coalesce("latest_domains", F.lit(0)).cast("bigint").alias("latest_domains"),
    )
    return rows.filter((F.col("previous_domains") > 0) & (F.col("latest_domains") < F.lit(ratio) * F.col("previous_domains")))


def expire_snapshots(spark: SparkSession, folder: str, cutoff=EXPIRE_BEFORE) -> DataFrame:
    """Which distinct bodies a replay from ``cutoff`` onwards can still need.

    Writes a smaller store: ``bodies`` holds each needed body once, and ``index`` leads from every
    needed fetch to its body.  A fetch is needed if it is its feed's newest at some time from the
    cutoff on, that is, if no later fetch replaced it by then.
    """
    order = Window.partitionBy("source_name").orderBy("fetched_at", "fetch_id")
    replaced = F.lead("fetched_at").over(order)
    needed = replaced.isNull() | (replaced > F.greatest("fetched_at", ts_lit(cutoff)))
    run = jobs.new_run_folder(spark, "expire")
    marked = jobs.publish(stored_fetches(spark, folder).withColumn("needed", needed), run, "fetches")
    index = marked.filter("needed").select("fetch_id", "source_name", "fetched_at", "content_hash")
    index = jobs.publish(index, run, "index")
    held = index.groupBy("content_hash").agg(F.min("fetch_id").alias("fetch_id"))
    lines = snapshots.lines_of(Tables(spark, folder).feed_lines, held, ("fetch_id", "content_hash"))
    jobs.publish(lines.select("content_hash", "line_no", "line"), run, "bodies")
    bodies = marked.groupBy("content_hash").agg(
        F.max("body_bytes").alias("body_bytes"), F.count("*").alias("fetches"), F.count_if("needed").alias("needed_fetches")
    )
    return bodies.withColumn("kept", F.col("needed_fetches") > 0)


def fetch_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Download every catalog url once (30 s timeout, no retry) into a new folder; one record per attempt."""
    return fetch.fetch_feeds(catalog_from_sources(Tables(spark, folder).feed_sources), jobs.new_run_folder(spark, "fetch"))
