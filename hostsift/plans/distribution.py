"""Getting the tiers to others: repairing outdated mirrors, and small filters for small devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.operators import digests, filters
from hostsift.plans import jobs, reports
from hostsift.plans.compile import Compilation
from hostsift.plans.refresh import REPLAY_AS_OF


def mirror_sync(spark: SparkSession, folder: str, mirrored_at=REPLAY_AS_OF) -> DataFrame:
    """Bring a copy of the tiers as of ``mirrored_at`` up to date by the parts that differ.

    Returns the digests compared.  Writes the publisher's tiers and digests and the repaired mirror, and
    fails if the repaired mirror's root digests are not the publisher's.
    """
    run = jobs.new_run_folder(spark, "mirror")
    published = jobs.publish(Compilation.from_tables(spark, folder).tiers, run, "tiers")
    mirror = jobs.publish(Compilation.from_tables(spark, folder, as_of=mirrored_at).tiers, run, "outdated")
    tree = jobs.publish(digests.digest_tree(published), run, "digests")
    compared = jobs.publish(digests.compare_trees(tree, digests.digest_tree(mirror)), run, "compared")
    repaired = jobs.publish(digests.repair(mirror, published, compared), run, "repaired")
    after = digests.compare_trees(tree, digests.digest_tree(repaired))
    if not after.filter("publisher_digest != mirror_digest").isEmpty():
        raise RuntimeError("the repaired mirror differs from the published tiers")
    return compared


def compact_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The names of the query log that each tier's filter lets through; the filters are written too."""
    run = jobs.new_run_folder(spark, "filters")
    tiers = jobs.publish(Compilation.from_tables(spark, folder).tiers, run, "tiers")
    built = jobs.publish(filters.build_filters(tiers), run, "filters")
    names = reports.query_log(spark, folder).select(F.col("domain").alias("name")).distinct()
    sizes = built.groupBy("tier").agg(F.sum(F.octet_length("bits")).cast("bigint").alias("filter_bytes"))
    listed = tiers.select("tier", F.col("domain").alias("name"), F.lit(True).alias("listed"))
    found = filters.accepted(names, built).join(listed, ["tier", "name"], "left").join(F.broadcast(sizes), "tier")
    return found.select("tier", "name", F.coalesce("listed", F.lit(False)).alias("is_listed"), "filter_bytes")
