"""The compile job: write tiers, hosts files, source report and summary for one compile.

Outputs land under one run folder.  Intermediate relations shared by several outputs are
persisted, and the tier positions are anchored in the shared checkpoint folder, so a lost
executor recomputes only its own partitions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.functions.time import from_micros
from hostsift.operators.ranking import sorted_positions
from hostsift.plans import export
from hostsift.plans.compile import Compilation
from hostsift.session import checkpoint_dir


def output_root(spark: SparkSession) -> str:
    """Where jobs write when no folder is given: ``hostsift.output.dir`` or the checkpoint folder."""
    root = spark.conf.get("hostsift.output.dir", None)
    return root or os.path.join(checkpoint_dir(spark), "hostsift-output")


def new_run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a result as the table ``name`` of a run folder and return what was written."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def generated_stamp(c: Compilation) -> str:
    """The header timestamp: the newest snapshot compiled, as UTC text (never the wall clock)."""
    newest = c.bodies.agg(F.unix_micros(F.max("fetched_at")).alias("t")).first().t
    return from_micros(newest).strftime("%Y-%m-%d %H:%M:%S UTC") if newest is not None else "no snapshots"


def positioned_tiers(c: Compilation) -> DataFrame:
    return sorted_positions(c.tiers, "tier", "domain")


def run_compile(c: Compilation, folder: str, generated_at: str | None = None) -> dict[str, str]:
    """Write every compile output under ``folder`` and return their paths.

    * ``tiers/tier=<all|general>``: sorted, deduplicated domains with their positions;
    * ``hosts/hosts`` and ``hosts/hosts_nsfw``: ordered text files;
    * ``source_report`` and ``summary``: Parquet tables.
    """
    c.persist_shared()
    try:
        paths = {k: os.path.join(folder, k) for k in ("tiers", "hosts", "source_report", "summary", "header")}
        summary = c.summary.cache()
        summary.write.parquet(paths["summary"])
        c.report.write.parquet(paths["source_report"])
        ranked = positioned_tiers(c)
        ranked.write.partitionBy("tier").parquet(paths["tiers"])
        spark = c.catalog.sparkSession
        written = spark.read.parquet(paths["tiers"])
        header = export.hosts_header(c.catalog, c.totals, summary).cache()
        header.write.parquet(paths["header"])
        lines = export.hosts_lines(header, written, generated_at or generated_stamp(c))
        hosts = export.write_hosts_files(lines, paths["hosts"])
        paths.update({f"hosts/{k}": v for k, v in hosts.items()})
        header.unpersist()
        summary.unpersist()
    finally:
        c.release_shared()
    return paths
