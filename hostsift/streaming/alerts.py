"""Announce each domain once, the first time a catalog feed is seen to list it.

Two streams work one after the other.  The first takes fetch records as they arrive, parses their bodies
and writes, for each micro-batch, every listed domain with the first record that yields it.  The second
reads those files in order and drops domains that it has seen, which Spark's deduplication state remembers
across restarts; its file sink keeps every alert exactly once.  A file names a domain once, so which record
an alert carries does not depend on how records fall into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.operators import extract, snapshots
from hostsift.operators.joins import broadcast_if_small
from hostsift.streaming.runner import append_available, foreach_available

ALERT_SCHEMA = "domain string, fetch_id bigint, source_name string, recorded_at timestamp"


def first_listings(records: DataFrame, catalog: DataFrame, feed_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """(domain, fetch_id, source_name, recorded_at): each domain's first record, allowlisted ones left out."""
    arrived = records.filter("error is null").join(broadcast_if_small(catalog.select("source_name")), "source_name")
    arrived = arrived.select("fetch_id", "source_name", "recorded_at").distinct()
    lines = snapshots.lines_of(feed_lines.select("fetch_id", "line_no", "line"), arrived, ("fetch_id", "source_name", "recorded_at"))
    record = F.struct("recorded_at", "fetch_id", "source_name")
    first = extract.extract_domains(lines).groupBy("domain").agg(F.min(record).alias("first"))
    kept = allow.flag_allowlisted(first, rules).filter("not allowlisted")
    return kept.select("domain", "first.fetch_id", "first.source_name", "first.recorded_at")


def run_alerts(fetches: DataFrame, catalog: DataFrame, feed_lines: DataFrame, rules: DataFrame, root: str) -> None:
    """Append the alerts that the records available now give rise to, then stop."""
    listings = os.path.join(root, "listings")

    def write_listings(batch: DataFrame, batch_id: int) -> None:
        first = first_listings(batch, catalog, feed_lines, rules)
        first.write.mode("overwrite").parquet(f"{listings}/batch_id={batch_id}")

    foreach_available(fetches, write_listings, root, "listings", "append")
    stream = fetches.sparkSession.readStream.schema(ALERT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(listings)
    append_available(stream.dropDuplicates(["domain"]), root, "alerts")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(root, "alerts"))
