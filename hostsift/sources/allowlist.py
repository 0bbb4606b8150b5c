"""Allowlist rules: domains that must never be published, even if a feed lists them.

File format, one rule per line: surrounding whitespace is ignored; blank lines and lines starting
with ``#`` are skipped; rules are case-insensitive.  ``*.example.com`` is a wildcard covering
``example.com`` itself and every name below it on a label boundary; any other line is an exact
rule that removes only that name.  Inline comments are not stripped and any other ``*`` is a
literal character, so such rules simply match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.functions.text import strip_ws


def rule_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per rule line: the line's other columns plus rule_domain and is_wildcard."""
    s = F.lower(strip_ws(F.col(line_col)))
    others = [c for c in lines.columns if c != line_col]
    return (
        lines.select(*others, s.alias("_s"))
        .filter((F.col("_s") != "") & ~F.col("_s").startswith("#"))
        .select(
            *others,
            F.when(F.col("_s").startswith("*."), F.expr("substr(_s, 3)")).otherwise(F.col("_s")).alias("rule_domain"),
            F.col("_s").startswith("*.").alias("is_wildcard"),
        )
    )


def parse_allowlist(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct rules (rule_domain, is_wildcard) from a table of raw allowlist lines."""
    return rule_lines(lines.select(line_col), line_col).distinct()


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """Rules from an allowlist text file; a missing file gives no rules."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], "rule_domain string, is_wildcard boolean")
    return parse_allowlist(spark.read.text(path).withColumnRenamed("value", "line"))
