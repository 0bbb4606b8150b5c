"""Mixing document sources to target word counts by Pareto order sampling.

A document's size is its number of words (runs of characters other than ASCII white space; a null
text has none).  Sources, ordered by code point with null last, get the weights 1, 2, 3 in turn
and share the total size by weight.  A source's target stops at ``MAX_COPIES`` times its size;
what it cannot take is shared again by weight among the others.

A source whose target is f times its size takes every document floor(f) times for certain.  The
rest is a sample of fixed size in words: documents are ranked by their random odds u / (1 - u)
divided by their inclusion odds p / (1 - p), and the lowest ranks are taken until the words that
are left to take are reached.  u is a hash of the id, so reruns agree, and p is the source's
remaining share, optionally moved by a preference column.

The cut in the ranking is found from sums per source over 4,096 rank ranges, refined within the
range that holds the cut, so that no source is ever sorted or gathered in one place.  Documents
with the same id and preference share a rank and are taken or left together.  Empty documents and
sources without words take nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsift.llm.text import ensure_checkpoint_dir, read_table
from hostsift.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
LEVELS = 3
_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    With sources ordered by the factor at which they reach their limit, the limited ones are a
    prefix, so running sums give the common factor of the rest without iteration.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", ((F.row_number().over(ordered) - 1) % 3 + 1).cast("double"))
    # A source is limited while the factor that those from it onwards would share exceeds its own.
    limit = F.lit(float(MAX_COPIES)) * F.col("source_size")
    by_factor = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    sums = (
        weighed.withColumn("full_at", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("limited", F.sum(limit).over(by_factor.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open", F.sum("weight").over(by_factor.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("factor", (F.col("total") - F.coalesce("limited", F.lit(0.0))) / F.col("open"))
        .withColumn("common", F.max(F.when(F.col("factor") <= F.col("full_at"), F.col("factor"))).over(everything))
    )
    target = F.least(limit, F.col("common") * F.col("weight"))
    return sums.select("source", "source_size", target.alias("target"))


def _rank(preference: Column, share: Column) -> Column:
    """The Pareto ranking value mapped from its odds to the range 0 to 1."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id")), 11).cast("double") + 0.5) / F.lit(2.0**53)
    odds = u / (1 - u) / (share / (1 - share) * preference)
    return odds / (1 + odds)


def _plan(docs: DataFrame, preference: Column) -> DataFrame:
    """Per source: size, target, whole copies, remaining share and the rank up to which to sample."""
    ensure_checkpoint_dir(docs.sparkSession)
    slim = docs.select("source", "doc_id", word_count(F.col("text")).alias("size"), preference.alias("pref")).checkpoint()
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        source_targets(sizes)
        .withColumn("whole", F.floor(ratio))
        .withColumn("share", ratio - F.col("whole"))
        .withColumn("remaining", F.col("share") * F.col("source_size"))
        .withColumn("cut", F.lit(0.0))
        .checkpoint()
    )
    width = 1.0
    for _ in range(LEVELS):
        width /= _RANGES
        # Number the ranges from the cut found so far; ranks outside its last range are settled.
        named = broadcast_if_small(plan.filter("share > 0").select(F.col("source").alias("s"), "share", "cut"))
        at = F.floor((_rank(F.col("pref"), F.col("share")) - F.col("cut")) / width)
        ranged = slim.join(named, slim.source.eqNullSafe(F.col("s"))).select("s", "size", at.alias("at"))
        sums = ranged.filter(F.col("at").between(0, _RANGES - 1)).groupBy("s", "at").agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("s").orderBy("at")) - F.col("words")
        limits = plan.select(F.col("source").alias("p"), "remaining")
        reached = sums.withColumn("before", before).join(limits, F.col("s").eqNullSafe(F.col("p"))).filter("before <= remaining")
        last = reached.groupBy("s").agg(F.max(F.struct("at", "before", "words")).alias("m"))
        plan = (
            plan.join(last, plan.source.eqNullSafe(last.s), "left")
            .withColumn("cut", F.col("cut") + F.coalesce(F.col("m.at") * width, F.lit(0.0)))
            .withColumn("remaining", F.col("remaining") - F.coalesce("m.before", F.lit(0)))
            .select("source", "source_size", "target", "whole", "share", "remaining", "cut", F.col("m.words").alias("last"))
            .checkpoint()
        )
    # What is left in the last range is a single document or equal ranks: take it if that comes nearer.
    end = F.when(2 * F.col("remaining") >= F.col("last"), F.col("cut") + width).otherwise(F.col("cut"))
    return plan.select("source", "source_size", "target", "whole", "share", end.alias("cut"))


def mix_sources(docs: DataFrame, preference: Column | None = None) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies``; ``copies`` is how often the mix takes a row.

    Columns of ``docs`` with these names are replaced.  ``preference`` (positive, 1 where it is
    missing) multiplies a document's inclusion odds.
    """
    preferred = F.coalesce(preference.cast("double"), F.lit(1.0)) if preference is not None else F.lit(1.0)
    found = _plan(docs, preferred)
    plan = broadcast_if_small(found.select(F.col("source").alias("__source"), F.struct(*found.columns).alias("__plan")))
    share, part = F.col("__plan.share"), F.col("__plan")
    sampled = (share > 0) & (_rank(preferred, share) < part.cut)
    copies = F.when(F.col("__size") > 0, part.whole + F.coalesce(sampled.cast("long"), F.lit(0))).otherwise(0).cast("long")
    sized = docs.withColumn("__size", word_count(F.col("text")))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__copies", copies)
    return (
        joined.withColumn("size", F.col("__size")).withColumn("source_size", part.source_size)
        .withColumn("target", part.target).withColumn("copies", F.col("__copies"))
        .drop("__size", "__source", "__plan", "__copies")
    )


def by_length(text: Column) -> Column:
    """A preference for longer texts: inclusion odds grow with the logarithm of the length."""
    return F.log2(F.length(text) + 2.0)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that the mix of all sources takes from each document; longer ones are likelier to be taken."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, by_length(F.col("text"))).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
