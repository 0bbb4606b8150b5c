"""Line cleaning and domain extraction, as narrow (shuffle-free) jobs over a table of lines.

Every stored line is classified once into one of five kinds: ``noise`` (blank, comment or
localhost entry), ``adblock``, ``hosts`` or ``bare`` (the syntax that yielded a domain), or
``unparsed`` (not noise, yet no publishable domain).  All per-line work is built-in string and
regex expressions, so it runs inside whole-stage code generation with no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.functions.domains import is_publishable, is_valid_domain, line_syntax, matched_name
from hostsift.functions.text import WHITESPACE_CLASS, is_noise, strip_ws


def drop_noise_lines(lines: DataFrame) -> DataFrame:
    """Lines that can carry a domain, stripped of surrounding whitespace (case kept)."""
    stripped = lines.withColumn("line", strip_ws("line"))
    return stripped.filter(~is_noise(F.col("line")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``stripped``, ``kind``, ``name`` (the matched name, case kept) and ``domain``.

    ``domain`` is the lower-cased name when it is publishable (a dot, at most 253 characters),
    else NULL.  The regex result is emitted through a one-element generator: without that
    barrier Catalyst would inline the extracting regex into every later filter that reads
    ``domain``, running it several times per line.
    """
    base = lines.withColumn("stripped", strip_ws("line")).withColumn("is_noise", is_noise(F.col("stripped")))
    base = base.withColumn("syntax", F.when(~F.col("is_noise"), line_syntax(F.col("stripped"))))
    parsed = base.select(
        "*",
        F.explode(F.array(F.when(~F.col("is_noise"), matched_name(F.col("stripped"), F.col("syntax"))))).alias("name"),
    )
    publishable = F.col("name").isNotNull() & is_publishable(F.col("name"))
    return (
        parsed.withColumn("domain", F.when(publishable, F.lower("name")))
        .withColumn(
            "kind",
            F.when(F.col("is_noise"), F.lit("noise"))
            .when(F.col("domain").isNotNull(), F.col("syntax"))
            .otherwise(F.lit("unparsed")),
        )
        .drop("is_noise")
    )


def extract_domains(lines: DataFrame) -> DataFrame:
    """One row per line that yields a domain; adds ``domain`` and ``format`` (its syntax)."""
    classified = classify_lines(lines)
    return classified.filter(F.col("domain").isNotNull()).withColumn("format", F.col("syntax")).drop(
        "stripped", "syntax", "name", "kind"
    )


def format_mix(classified: DataFrame, key: str = "source_name") -> DataFrame:
    """Per feed: how many lines are Adblock, hosts, bare, noise or unparsed (they sum to all)."""
    k = F.col("kind")
    return classified.groupBy(key).agg(
        F.count_if(k == "adblock").alias("adblock_lines"),
        F.count_if(k == "hosts").alias("hosts_lines"),
        F.count_if(k == "bare").alias("bare_lines"),
        F.count_if(k == "noise").alias("noise_lines"),
        F.count_if(k == "unparsed").alias("unparsed_lines"),
    )


def rejection_reason(stripped, name, syntax):
    """A short category for a line that is not noise yet yields no domain."""
    return (
        F.when(stripped.startswith("@@"), F.lit("exception rule"))
        .when(stripped.rlike(r"#[@?$%]?#"), F.lit("cosmetic rule"))
        .when((syntax == "adblock") & name.isNull(), F.lit("adblock rule without a plain domain"))
        .when((syntax == "hosts") & name.isNull(), F.lit("hosts entry without a name"))
        .when(name.isNotNull() & ~name.contains("."), F.lit("name without a dot"))
        .when(name.isNotNull(), F.lit("name longer than 253 characters"))
        .when(stripped.rlike(r"^[0-9a-fA-F:.]+" + WHITESPACE_CLASS), F.lit("non-sink address"))
        .when(stripped.rlike(WHITESPACE_CLASS), F.lit("text with spaces"))
        .when(stripped.contains("*"), F.lit("wildcard pattern"))
        .when(stripped.contains("/"), F.lit("path or url"))
        .otherwise(F.lit("not a domain name"))
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are not noise yet yield no domain, with the original line and a reason."""
    return classified.filter(F.col("kind") == "unparsed").withColumn(
        "reason", rejection_reason(F.col("stripped"), F.col("name"), F.col("syntax"))
    )


def invalid_names(classified: DataFrame) -> DataFrame:
    """Per feed and lower-cased name: names a syntax matched but the final check rejected."""
    bad = classified.filter(F.col("name").isNotNull() & F.col("domain").isNull())
    return bad.groupBy("source_name", F.lower("name").alias("name")).agg(F.count(F.lit(1)).alias("n"))


def domain_candidates(lines: DataFrame) -> DataFrame:
    """Distinct stripped lines that are non-empty and hold no whitespace, with their validity."""
    s = strip_ws("line")
    cands = lines.select(s.alias("candidate")).filter((F.col("candidate") != "") & ~F.col("candidate").rlike(WHITESPACE_CLASS))
    return cands.distinct().select("candidate", is_valid_domain(F.col("candidate")).alias("is_valid"))
