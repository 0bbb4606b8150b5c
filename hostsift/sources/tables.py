"""Access to the compiler's stored tables, one Parquet dataset per table under a folder.

The tables:

* ``feed_sources``: the catalog as loaded (one row per catalog entry, positional ``source_id``);
* ``feed_fetches``: one record per fetch attempt; redelivered records are identical copies;
* ``feed_lines``: every stored body, one row per line (``fetch_id``, ``line_no``, ``line``);
* ``allowlist_lines``: the raw allowlist file, one row per line;
* ``allowlist_drafts``: proposed allowlist files, one row per line with its ``draft_id``;
* ``source_state``: per-feed state stored before the current span;
* ``observation_files``: pre-annotated tab-separated observation files, line by line;
* ``catalog_drafts``: catalog files as submitted, whole JSON text per row;
* ``compile_log``: the run log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feed_sources",
    "feed_fetches",
    "feed_lines",
    "allowlist_lines",
    "allowlist_drafts",
    "source_state",
    "observation_files",
    "catalog_drafts",
    "compile_log",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
