"""Per-feed state across runs: change detection, state merge, staleness and the compile gate.

Fetch records are small (one row per attempt, bodies stay in the line table), and a feed's
fetch history is bounded by its schedule, so ordering a feed's fetches in a window partitioned
by ``source_name`` never gathers unbounded data in one task.  Content hashes are computed once
per fetch and kept (:func:`hostsift.operators.snapshots.update_snapshots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsift.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hours_between,
    parse_iso_utc,
    ts_lit,
    whole_days_between,
)
from hostsift.operators import snapshots
from hostsift.operators.joins import broadcast_if_small

STATE_COLUMNS = (
    "source_name",
    "url",
    "content_hash",
    "last_fetch_at",
    "last_changed_at",
    "fetch_count",
    "change_count",
    "metadata",
)

STALE_AFTER_DAYS = 180
REFRESH_EVERY_HOURS = 168


def parse_state(source_state: DataFrame) -> DataFrame:
    """Stored state with its ISO-8601 text dates parsed (bad or empty text becomes NULL)."""
    return source_state.select(
        "source_name",
        "url",
        "content_hash",
        parse_iso_utc(F.col("last_fetch_date")).alias("last_fetch_at"),
        parse_iso_utc(F.col("last_changed_date")).alias("last_changed_at"),
        F.col("fetch_count").cast("bigint").alias("fetch_count"),
        F.col("change_count").cast("bigint").alias("change_count"),
        "metadata",
    )


def detect_changes(fetches: DataFrame, state: DataFrame) -> DataFrame:
    """Flag each successful fetch whose hash differs from the one before (stored state first).

    A feed without stored state is new, so its first fetch is a change with no previous hash.
    """
    w = Window.partitionBy("source_name").orderBy("fetched_at", "fetch_id")
    stored = state.select("source_name", F.col("content_hash").alias("stored_hash"), F.lit(True).alias("has_state"))
    seq = fetches.join(broadcast_if_small(stored), "source_name", "left").select(
        "*", F.lag("content_hash").over(w).alias("prev"), F.row_number().over(w).alias("k")
    )
    previous = F.when(F.col("k") == 1, F.col("stored_hash")).otherwise(F.col("prev"))
    return seq.select(
        "fetch_id",
        "source_name",
        "url",
        "fetched_at",
        "content_hash",
        previous.alias("previous_hash"),
        (previous.isNull() | (previous != F.col("content_hash"))).alias("changed"),
    )


def merge_source_state(state: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert parsed state with a batch of hashed fetches, applied in (fetched_at, fetch_id) order.

    A new feed starts with both counts at 1 and both times at its first fetch; every later fetch
    advances the fetch time and count, and a different hash also the change time and count.
    ``url`` is set on insert only and ``metadata`` is carried (empty for new feeds).
    """
    changes = detect_changes(fetches, state)
    order = F.struct("fetched_at", "fetch_id")
    per_feed = changes.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("changed").alias("n_changed"),
        F.max_by(F.struct("fetched_at", "content_hash"), order).alias("last"),
        F.max(F.when(F.col("changed"), F.col("fetched_at"))).alias("changed_at"),
        F.min_by("url", order).alias("first_url"),
    )
    s = state.alias("s")
    f = per_feed.alias("f")
    merged = s.join(f, "source_name", "full_outer")
    has_state = F.col("s.fetch_count").isNotNull() | F.col("s.url").isNotNull()
    has_fetch = F.col("f.n").isNotNull()
    return merged.select(
        "source_name",
        F.when(has_state, F.col("s.url")).otherwise(F.col("f.first_url")).alias("url"),
        F.when(has_fetch, F.col("f.last.content_hash")).otherwise(F.col("s.content_hash")).alias("content_hash"),
        F.when(has_fetch, F.col("f.last.fetched_at")).otherwise(F.col("s.last_fetch_at")).alias("last_fetch_at"),
        F.coalesce(F.col("f.changed_at"), F.col("s.last_changed_at")).alias("last_changed_at"),
        (F.coalesce(F.col("s.fetch_count"), F.lit(0)) + F.coalesce(F.col("f.n"), F.lit(0))).cast("bigint").alias("fetch_count"),
        (F.coalesce(F.col("s.change_count"), F.lit(0)) + F.coalesce(F.col("f.n_changed"), F.lit(0))).cast("bigint").alias(
            "change_count"
        ),
        F.when(has_state, F.col("s.metadata")).otherwise(F.create_map().cast("map<string,string>")).alias("metadata"),
    )


def staleness(catalog: DataFrame, state: DataFrame, as_of, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per catalog feed: whole days since its last change, and whether a purge retires it.

    Stale means more than ``days`` whole 24-hour days unchanged and not ``preserve``; feeds with
    no state or no parsable date stay.
    """
    st = state.select("source_name", "last_changed_at")
    rows = catalog.select("source_name", "preserve").join(st, "source_name", "left")
    d = whole_days_between(F.col("last_changed_at"), ts_lit(as_of))
    return rows.select(
        "source_name",
        "last_changed_at",
        d.alias("days_unchanged"),
        (~F.col("preserve") & F.coalesce(d > days, F.lit(False))).alias("purged"),
    )


def is_due(last_compile_at, instant) -> "F.Column":
    """The refresh rule: no earlier compile, a week or more since it, or Sunday 00:00-00:59 UTC."""
    hours = hours_between(last_compile_at, instant)
    micros = F.unix_micros(instant)
    # days since 1970-01-01 (a Thursday); computed in UTC whatever the session time zone
    day = F.floor(micros / F.lit(float(MICROS_PER_DAY)))
    hour_of_day = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_HOUR)))
    sunday_first_hour = (F.pmod(day + 4, F.lit(7)) == 0) & (hour_of_day == 0)
    return last_compile_at.isNull() | (hours >= REFRESH_EVERY_HOURS) | sunday_first_hour


def hourly_instants(spark: SparkSession, start, end) -> DataFrame:
    """Every whole UTC hour from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(ts_lit(start), ts_lit(end), F.expr("INTERVAL 1 HOUR"))).alias("instant")
    )


def last_compiles(instants: DataFrame, compile_log: DataFrame) -> DataFrame:
    """As-of join: for each instant, the latest compiled run at or before it.

    Instants and compiled runs are merged into one time line and each instant takes the last run
    time seen so far (a running ``max``): no range join and no pairs of rows.
    """
    runs = compile_log.filter(F.coalesce(F.col("compiled"), F.lit(False))).select(
        F.col("run_at").alias("t"), F.lit(0).alias("kind"), F.col("run_at").alias("run_at")
    )
    marks = instants.select(F.col("instant").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp").alias("run_at"))
    w = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    line = runs.unionByName(marks).select("*", F.max("run_at").over(w).alias("last_compile_at"))
    return line.filter(F.col("kind") == 1).select(F.col("t").alias("instant"), "last_compile_at")


def compile_gate(spark: SparkSession, compile_log: DataFrame, start, end) -> DataFrame:
    """Per hour of a window: the last compile before it, hours since, and whether a run is due."""
    lc = last_compiles(hourly_instants(spark, start, end), compile_log)
    return lc.select(
        "instant",
        "last_compile_at",
        hours_between(F.col("last_compile_at"), F.col("instant")).alias("hours_since"),
        is_due(F.col("last_compile_at"), F.col("instant")).alias("due"),
    )


def run_counters(compile_log: DataFrame) -> DataFrame:
    """Per run mode: runs, compiles, skips, unknown outcomes and the last compile time."""
    c = F.col("compiled")
    return compile_log.groupBy("mode").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(c).alias("compiled"),
        F.count_if(~c).alias("skipped"),
        F.count_if(c.isNull()).alias("unknown"),
        F.max(F.when(c, F.col("run_at"))).alias("last_compile_at"),
    )


def fetch_failure_report(feed_fetches: DataFrame) -> DataFrame:
    """Per fetched feed: attempts, failures, failure rate, last error and trailing failures."""
    rec = snapshots.fetch_records(feed_fetches)
    order = F.struct("fetched_at", "fetch_id")
    failed = F.col("error").isNotNull()
    w = Window.partitionBy("source_name")
    marked = rec.select("*", F.max(F.when(~failed, order)).over(w).alias("last_ok"))
    return marked.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        (F.count_if(failed) / F.count(F.lit(1))).cast("double").alias("failure_rate"),
        F.max_by(F.when(failed, F.col("error")), F.when(failed, order)).alias("last_error"),
        F.count_if(F.col("last_ok").isNull() | (order > F.col("last_ok"))).alias("trailing_failures"),
    )


def source_change_rate(changes: DataFrame) -> DataFrame:
    """Per feed: successful fetches, changes, change rate and the span of fetch times."""
    return changes.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("changed").alias("changes"),
        (F.count_if("changed") / F.count(F.lit(1))).cast("double").alias("change_rate"),
        F.min("fetched_at").alias("first_fetch_at"),
        F.max("fetched_at").alias("last_fetch_at"),
    )


def catalog_feed_health(catalog: DataFrame, feed_fetches: DataFrame, source_state: DataFrame) -> DataFrame:
    """Per catalog feed: stored state present, last attempt, last success, latest attempt ok."""
    order = F.struct("fetched_at", "fetch_id")
    per = feed_fetches.groupBy("source_name").agg(
        F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(F.col("error").isNull(), F.col("fetched_at"))).alias("last_success_at"),
        F.max_by(F.col("error").isNull(), order).alias("last_ok"),
    )
    has = source_state.select("source_name", F.lit(True).alias("has_state")).distinct()
    return (
        catalog.select("source_name")
        .join(per, "source_name", "left")
        .join(has, "source_name", "left")
        .select(
            "source_name",
            F.coalesce("has_state", F.lit(False)).alias("has_state"),
            "last_attempt_at",
            "last_success_at",
            "last_ok",
        )
    )


def uncatalogued_feeds(feed_sources: DataFrame, feed_fetches: DataFrame, source_state: DataFrame) -> DataFrame:
    """Feeds with fetch records or state whose name no catalog entry has."""
    names = feed_sources.select(F.col("name").alias("source_name"))
    fetched = feed_fetches.groupBy("source_name").agg(F.count_distinct("fetch_id").alias("fetches"))
    stated = source_state.select("source_name", F.lit(True).alias("in_state")).distinct()
    both = fetched.join(stated, "source_name", "full_outer")
    return both.join(names, "source_name", "left_anti").select(
        "source_name",
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce("in_state", F.lit(False)).alias("in_state"),
    )


def url_mismatches(catalog: DataFrame, feed_fetches: DataFrame) -> DataFrame:
    """Fetch records whose requested url differs from their feed's catalog url."""
    rec = snapshots.fetch_records(feed_fetches).select("fetch_id", "source_name", F.col("url").alias("fetch_url"))
    cat = catalog.select("source_name", F.col("url").alias("catalog_url"))
    return rec.join(cat, "source_name").filter(~F.col("fetch_url").eqNullSafe(F.col("catalog_url"))).select(
        "fetch_id", "source_name", "fetch_url", "catalog_url"
    )



FRESHNESS_LIMIT_HOURS = 168


def freshness_lapses(catalog: DataFrame, feed_fetches: DataFrame, as_of, limit_hours: int = FRESHNESS_LIMIT_HOURS) -> DataFrame:
    """Per catalog feed: every stretch, up to ``as_of``, when its newest successful fetch was too old.

    A feed is stale from ``limit_hours`` after a successful fetch until the next success (or
    still, at ``as_of``).  A running count of successes numbers the gaps between them in each
    feed's ordered fetch records, so failed attempts fall into their gap with one aggregate and
    no join of fetches against fetches.  A catalog feed with no success by ``as_of`` gets one
    ongoing row with no dates.

    Columns: source_name, last_success_at, stale_from, stale_until, stale_hours,
    failed_attempts, ongoing.
    """
    end = ts_lit(as_of)
    rec = (
        snapshots.fetch_records(feed_fetches)
        .filter(F.col("fetched_at") <= end)
        .join(broadcast_if_small(catalog.select("source_name")), "source_name")
    )
    ok = F.col("error").isNull()
    running = Window.partitionBy("source_name").orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rec.select("source_name", "fetched_at", ok.alias("ok"), F.sum(ok.cast("int")).over(running).alias("gap"))
    gaps = numbered.groupBy("source_name", "gap").agg(
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("opened_at"),
        F.count_if(~F.col("ok")).alias("failed_attempts"),
    )
    nxt = Window.partitionBy("source_name").orderBy("gap")
    spans = gaps.filter(F.col("gap") > 0).select(
        "source_name", "opened_at", "failed_attempts", F.lead("opened_at").over(nxt).alias("closed_at")
    )
    limit_micros = F.lit(limit_hours * MICROS_PER_HOUR)
    stale_from = F.timestamp_micros(F.unix_micros("opened_at") + limit_micros)
    gap_end = F.coalesce("closed_at", end)
    lapses = spans.filter(F.unix_micros(gap_end) - F.unix_micros("opened_at") > limit_micros).select(
        "source_name",
        F.col("opened_at").alias("last_success_at"),
        stale_from.alias("stale_from"),
        F.col("closed_at").alias("stale_until"),
        hours_between(stale_from, gap_end).alias("stale_hours"),
        F.col("failed_attempts").cast("bigint").alias("failed_attempts"),
        F.col("closed_at").isNull().alias("ongoing"),
    )
    never = (
        catalog.select("source_name")
        .join(gaps.filter(F.col("gap") > 0).select("source_name"), "source_name", "left_anti")
        .join(gaps.filter(F.col("gap") == 0).select("source_name", "failed_attempts"), "source_name", "left")
        .select(
            "source_name",
            F.lit(None).cast("timestamp").alias("last_success_at"),
            F.lit(None).cast("timestamp").alias("stale_from"),
            F.lit(None).cast("timestamp").alias("stale_until"),
            F.lit(None).cast("double").alias("stale_hours"),
            F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
            F.lit(True).alias("ongoing"),
        )
    )
    return lapses.unionByName(never)
