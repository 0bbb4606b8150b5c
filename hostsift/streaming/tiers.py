"""Keep tier sizes current as new snapshots arrive.

State: each catalog feed's current body (its newest successful fetch seen so far) and, per
domain, how many current bodies list it (overall and among general feeds) with its allowlist
flag.  When a micro-batch replaces some feeds' bodies, only those bodies are parsed: the old
body's domains count -1, the new body's +1, and the per-domain counts are merged.  A new body can
therefore remove domains; the summary is recounted from the merged counts after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.operators import extract, snapshots
from hostsift.operators.joins import broadcast_if_small
from hostsift.streaming.store import StateStore
from hostsift.streaming.track import new_records

CURRENT_SCHEMA = "source_name string, source_id bigint, is_general boolean, fetch_id bigint, key struct<fetched_at:timestamp,fetch_id:bigint>"
COUNTS_SCHEMA = "domain string, n_all bigint, n_general bigint, allowlisted boolean"


def _changes(feed_lines: DataFrame, changed: DataFrame) -> DataFrame:
    """Domains whose counts change when feeds get new bodies, with ``d_all`` and ``d_general``.

    Old and new bodies are read and parsed together.  Their fetch ids may lie far apart, so the scan
    skips what is stored between them.
    """
    old = changed.filter(F.col("old_id").isNotNull()).select(F.col("old_id").alias("fetch_id"), "is_general", F.lit(-1).alias("d"))
    bodies = old.unionByName(changed.select("fetch_id", "is_general", F.lit(1).alias("d")))
    ends = changed.agg(F.min("old_id").alias("old_lo"), F.max("old_id").alias("old_hi"), F.min("fetch_id").alias("lo"), F.max("fetch_id").alias("hi")).first()
    near = F.col("fetch_id").between(ends.old_lo, ends.old_hi) | F.col("fetch_id").between(ends.lo, ends.hi)
    lines = snapshots.lines_of(feed_lines.select("fetch_id", "line_no", "line").filter(near), bodies, ("fetch_id", "is_general", "d"))
    sets = extract.extract_domains(lines).select("fetch_id", "is_general", "d", "domain").distinct()
    sums = sets.groupBy("domain").agg(F.sum("d").alias("d_all"), F.sum(F.when(F.col("is_general"), F.col("d")).otherwise(0)).alias("d_general"))
    return sums.filter((F.col("d_all") != 0) | (F.col("d_general") != 0))


def tier_counts_batch(
    batch: DataFrame, batch_id: int, store: StateStore, catalog: DataFrame, feed_lines: DataFrame, rules: DataFrame
) -> dict:
    written: dict[str, str] = {}
    seen = store.read("seen", "fetch_id bigint")
    recs = new_records(batch, seen).cache()
    sp = store.new_path("seen", batch_id)
    seen.unionByName(recs.select("fetch_id")).write.parquet(sp)
    written["seen"] = sp

    current = store.read("current", CURRENT_SCHEMA)
    key = F.struct("fetched_at", "fetch_id")
    offered = (
        recs.filter(F.col("error").isNull())
        .join(catalog.select("source_name", "source_id", "is_general"), "source_name")
        .groupBy("source_name", "source_id", "is_general")
        .agg(F.max(key).alias("key"))
        .select("source_name", "source_id", "is_general", F.col("key.fetch_id").alias("fetch_id"), "key")
    )
    cur = current.select("source_name", F.col("fetch_id").alias("old_id"), F.col("key").alias("old_key"))
    changed = offered.join(cur, "source_name", "left").filter(F.col("old_key").isNull() | (F.col("key") > F.col("old_key"))).cache()

    delta = allow.flag_allowlisted(_changes(feed_lines, changed), rules)
    merged = (
        store.read("counts", COUNTS_SCHEMA)
        .join(delta.select("domain", "d_all", "d_general", F.col("allowlisted").alias("new_flag")), "domain", "full_outer")
        .select(
            "domain",
            (F.coalesce("n_all", F.lit(0)) + F.coalesce("d_all", F.lit(0))).cast("bigint").alias("n_all"),
            (F.coalesce("n_general", F.lit(0)) + F.coalesce("d_general", F.lit(0))).cast("bigint").alias("n_general"),
            F.coalesce("allowlisted", "new_flag", F.lit(False)).alias("allowlisted"),
        )
        .filter(F.col("n_all") > 0)
    )
    cp = store.new_path("counts", batch_id)
    merged.write.parquet(cp)
    written["counts"] = cp

    replaced = current.join(broadcast_if_small(changed.select("source_name")), "source_name", "left_anti")
    np_ = store.new_path("current", batch_id)
    replaced.unionByName(changed.select("source_name", "source_id", "is_general", "fetch_id", "key")).write.parquet(np_)
    written["current"] = np_

    kept = ~F.col("allowlisted")
    summary = store.spark.read.parquet(cp).agg(
        F.count_if(kept).alias("all_count"),
        F.count_if(kept & (F.col("n_general") > 0)).alias("general_count"),
        F.count_if(F.col("allowlisted")).alias("allowlisted_count"),
    ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
    sm = store.new_path("summary", batch_id)
    summary.write.parquet(sm)
    written[store.part_key("summary", batch_id)] = sm
    written["summary_latest"] = sm
    recs.unpersist()
    changed.unpersist()
    return written


def current_summary(store: StateStore) -> DataFrame:
    return store.read("summary_latest").select("all_count", "general_count", "allowlisted_count")
