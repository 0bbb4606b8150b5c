"""Text-file inputs and outputs: landed feed bodies, observation files, domain lists.

Files are read with Spark's text reader, which splits large files across tasks.  A line's
position is recovered from the split it came from (``_metadata.file_block_start``) and its
index within the split, so neither ordering nor dense line numbers require a single task per
file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsift.operators.joins import broadcast_if_small
from hostsift.session import checkpoint_dir
from hostsift.sources import observations


def _qualify(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return _normal(str(fs.makeQualified(p).toString()))


def _normal(uri: str) -> str:
    return uri.replace("file:///", "file:/", 1)


def read_lines_with_position(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files with (file, block, idx) giving each line's place in its file."""
    return spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.regexp_replace(F.url_decode(F.col("_metadata.file_path")), "^file:/+", "file:/").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("idx"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds ``line_no`` (1-based within each file) to :func:`read_lines_with_position` output.

    One task reads a whole split, emitting its lines with consecutive ids, so a line's place in
    its split is its id minus the split's first id.  The lines of earlier splits of the same file
    are summed over a table with one row per split, so no file is gathered into one task.  That
    table is written once to the shared checkpoint folder, so sizing it for the join does not
    read the files again.
    """
    checkpoint_dir(lines.sparkSession)
    splits = lines.groupBy("file", "block").agg(F.min("idx").alias("idx0"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "block", "idx0", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    ).checkpoint(eager=True)
    numbered = lines.join(broadcast_if_small(offsets), ["file", "block"])
    return numbered.select(
        *lines.columns, (F.col("before") + F.col("idx") - F.col("idx0") + 1).cast("int").alias("line_no")
    )


def read_landed_feeds(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Lines of feed bodies landed as text files: ``landed`` has fetch_id, source_name, path.

    LF, CRLF and lone CR all end a line, and a leading byte-order mark is dropped, as Spark's
    text reader does.  Columns: fetch_id, source_name, line_no, line.
    """
    rows = landed.select("fetch_id", "source_name", "path").collect()
    if not rows:
        return spark.createDataFrame([], "fetch_id bigint, source_name string, line_no int, line string")
    index = spark.createDataFrame(
        [(r.fetch_id, r.source_name, _qualify(spark, r.path)) for r in rows], "fetch_id bigint, source_name string, file string"
    )
    lines = number_lines(read_lines_with_position(spark, [r.path for r in rows]))
    return lines.join(broadcast_if_small(index), "file").select("fetch_id", "source_name", "line_no", "line")


def inline_body_lines(bodies: DataFrame) -> DataFrame:
    """Lines of bodies held inline (``content``), split on LF; CR stays part of its line."""
    return bodies.select(
        "fetch_id", "source_name", F.posexplode(F.split("content", "\n", -1)).alias("pos", "line")
    ).select("fetch_id", "source_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def snapshot_bodies(bodies: DataFrame) -> DataFrame:
    """Snapshot records for inline bodies: SHA-256 hex of the UTF-8 text, line count and size."""
    return bodies.select(
        "fetch_id",
        "source_name",
        "url",
        "fetched_at",
        F.sha2("content", 256).alias("content_hash"),
        F.size(F.split("content", "\n", -1)).cast("bigint").alias("line_count"),
        F.octet_length("content").cast("bigint").alias("body_bytes"),
    )


def read_observation_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Observation rows from tab-separated text files (file_id is the file's position in ``paths``)."""
    ids = spark.createDataFrame([(i, _qualify(spark, p)) for i, p in enumerate(paths)], "file_id bigint, file string")
    lines = number_lines(read_lines_with_position(spark, paths)).join(F.broadcast(ids), "file")
    return observations.import_observations(lines.select("file_id", "line_no", "line"))


def write_domain_lists(tiers: DataFrame, folder: str) -> dict[str, str]:
    """One sorted, deduplicated text file set per tier under ``folder/<tier>``."""
    spark = tiers.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = {}
    for tier in ("all", "general"):
        path = os.path.join(folder, tier)
        (
            tiers.filter(F.col("tier") == tier)
            .select("domain")
            .distinct()
            .repartitionByRange(n, "domain")
            .sortWithinPartitions("domain")
            .write.text(path)
        )
        paths[tier] = path
    return paths


def hosts_from_domain_file(spark: SparkSession, domains_path: str, header: list[str], out_path: str) -> int:
    """Write a hosts file from a plain domain list, keeping its order; returns the domain count.

    Each non-blank stripped line becomes ``0.0.0.0 <domain>`` after the header and a blank line.
    """
    lines = read_lines_with_position(spark, [domains_path]).select(
        F.trim("line").alias("domain"), "file", "block", "idx"
    ).filter(F.col("domain") != "")
    head = spark.createDataFrame([(h, -2, i) for i, h in enumerate(header)] + [("", -1, 0)], "line string, block long, idx long")
    body = lines.select(F.concat(F.lit("0.0.0.0 "), "domain").alias("line"), "block", "idx")
    out = head.unionByName(body)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out.repartitionByRange(n, "block", "idx").sortWithinPartitions("block", "idx").select("line").write.text(out_path)
    return lines.count()
