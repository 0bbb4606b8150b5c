"""Pre-annotated observation files: ``domain<TAB>source_id<TAB>flag`` per line.

Such files let a compile run from observations produced elsewhere.  A line must have exactly
three tab-separated fields (empty fields count); others are dropped as malformed.  The id must
be a decimal integer after trimming spaces; a single bad id rejects the whole file, since the
file's provenance can no longer be trusted.  Only a flag of exactly ``1`` marks a general
source (so ``1`` followed by a CR does not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def _fields(files: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    id_text = F.btrim(F.try_element_at(parts, F.lit(2)), F.lit(" "))
    return files.select(
        "file_id",
        "line_no",
        (F.size(parts) == 3).alias("well_formed"),
        F.try_element_at(parts, F.lit(1)).alias("domain"),
        id_text.alias("id_text"),
        F.try_element_at(parts, F.lit(3)).alias("flag"),
    ).withColumn("bad_id", F.col("well_formed") & ~F.col("id_text").rlike(_INTEGER))


def observation_file_errors(files: DataFrame) -> DataFrame:
    """Per file: lines, malformed lines dropped, whether it is rejected, and odd flags."""
    f = _fields(files)
    return f.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("well_formed")).alias("dropped"),
        F.bool_or("bad_id").alias("rejected"),
        F.count_if(F.col("well_formed") & ~F.col("flag").isin("1", "0")).alias("bad_flags"),
    )


def import_observations(files: DataFrame) -> DataFrame:
    """Observation rows of the accepted files: file_id, line_no, domain, source_id, is_general.

    Rejected files are removed with a semi-join on the (small) list of rejected file ids, so the
    row table is scanned once and never grouped.
    """
    f = _fields(files)
    rejected = f.filter("bad_id").select("file_id").distinct()
    kept = f.filter("well_formed").join(rejected, "file_id", "left_anti")
    return kept.select(
        "file_id",
        "line_no",
        "domain",
        F.col("id_text").try_cast("bigint").alias("source_id"),
        (F.col("flag") == "1").alias("is_general"),
    )


def rejected_observation_files(files: DataFrame) -> DataFrame:
    """Files rejected for a non-integer source id, with a reason naming the first bad line."""
    f = _fields(files).filter("bad_id")
    return f.groupBy("file_id").agg(
        F.concat(
            F.lit("non-integer source id on line "),
            F.min("line_no").cast("string"),
        ).alias("reason")
    )
