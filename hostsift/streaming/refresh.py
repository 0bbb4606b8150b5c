"""Run the incremental refresh once per micro-batch of arriving fetch records.

Each micro-batch is one run at the time of its newest record: purge stale feeds, merge the new
successful fetches into state, open the gate or skip, compile the bodies seen so far when open
(writing tiers, hosts files and report), and append the run to the run log.  State, retired
names, the run log and the records seen so far are versioned state tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.functions.time import from_micros, ts_lit
from hostsift.operators import snapshots, state
from hostsift.plans import jobs
from hostsift.plans.compile import Compilation
from hostsift.plans.refresh import RESULT_SCHEMA, gate_reason, log_run
from hostsift.streaming.runner import FETCH_SCHEMA
from hostsift.streaming.store import StateStore
from hostsift.streaming.track import new_records

LOG_SCHEMA = "run_id bigint, run_at timestamp, mode string, compiled boolean, reason string"


def refresh_batch(
    batch: DataFrame,
    batch_id: int,
    store: StateStore,
    catalog: DataFrame,
    feed_lines: DataFrame,
    rules: DataFrame,
    start_state: DataFrame,
    start_log: DataFrame,
) -> dict:
    spark = batch.sparkSession
    written: dict[str, str] = {}
    seen = store.read("seen", "fetch_id bigint")
    recs = new_records(batch, seen).cache()
    as_of = from_micros(batch.agg(F.unix_micros(F.max("recorded_at")).alias("t")).first().t)
    if as_of is None:
        return written
    columns = [c.split()[0] for c in FETCH_SCHEMA.split(", ")]
    records = store.read_parts("records", FETCH_SCHEMA).unionByName(recs.select(*columns))

    current = store.read("state") or start_state
    retired = store.read("retired", "source_name string")
    log = store.read("run_log") or start_log.select("run_id", "run_at", "mode", "compiled", "reason")
    cat = catalog.join(retired, "source_name", "left_anti")
    stale = state.staleness(cat, current, as_of)
    purged = stale.filter("purged").select("source_name").cache()
    remaining = cat.join(purged, "source_name", "left_anti").cache()
    kept = current.join(purged, "source_name", "left_anti")

    ok = snapshots.successful(recs).join(remaining.select("source_name"), "source_name", "left_semi").select(
        "fetch_id", "source_name", "url", "fetched_at"
    )
    # A fetch no newer than its feed's state arrived late: it may not turn the state back.
    known = kept.select("source_name", F.col("last_fetch_at").alias("known_at"))
    ok = ok.join(known, "source_name", "left").filter(F.col("known_at").isNull() | (F.col("fetched_at") > F.col("known_at"))).drop("known_at")
    digests = snapshots.body_digests(snapshots.lines_of(feed_lines, ok.select("fetch_id")))
    hashed = ok.join(digests.select("fetch_id", "content_hash"), "fetch_id", "left").withColumn(
        "content_hash", F.coalesce("content_hash", F.sha2(F.lit(""), 256))
    ).cache()
    changed = state.detect_changes(hashed, kept).filter("changed").select("source_name").distinct().count()
    n_purged = purged.count()
    last = log.filter(F.coalesce(F.col("compiled"), F.lit(False)) & (F.col("run_at") <= ts_lit(as_of))).agg(
        F.unix_micros(F.max("run_at")).alias("m")
    ).first().m
    reason = gate_reason(False, from_micros(last), as_of, n_purged, changed)
    all_count = general_count = None
    if reason is not None:
        c = Compilation(remaining, records, feed_lines, rules, as_of)
        paths = jobs.run_compile(c, store.new_path("compile", batch_id))
        s = spark.read.parquet(paths["summary"]).first()
        all_count, general_count = s.all_count, s.general_count

    run_id = int(log.agg(F.max("run_id")).first()[0] or 0) + 1
    outputs = {
        "state": state.merge_source_state(kept, hashed),
        "retired": retired.unionByName(purged).distinct(),
        "run_log": log_run(log, run_id, as_of, "scheduled", reason is not None, reason),
        "seen": seen.unionByName(recs.select("fetch_id")),
    }
    for name, df in outputs.items():
        path = store.new_path(name, batch_id)
        df.write.parquet(path)
        written[name] = path
    rp = store.new_path("records", batch_id)
    recs.select(*columns).write.parquet(rp)
    written[store.part_key("records", batch_id)] = rp
    result = spark.createDataFrame(
        [(as_of, reason is not None, reason, n_purged, changed, all_count, general_count)], RESULT_SCHEMA
    ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
    res = store.new_path("runs", batch_id)
    result.write.parquet(res)
    written[store.part_key("runs", batch_id)] = res
    for df in (recs, purged, remaining, hashed):
        df.unpersist()
    return written


def runs(store: StateStore) -> DataFrame:
    return store.read_parts("runs", "batch_id bigint, " + RESULT_SCHEMA)

