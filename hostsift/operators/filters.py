"""Small filters that tell whether a name may be in a tier, for devices that cannot hold the list.

A tier's filter is a Bloom filter in segments.  A name's hash picks the segment and, in it, ``HASHES``
bits, which are set for all of the tier's domains; so no domain is missed, and about 3 in 1,000 other
names are let through.  Segments hold about ``SEGMENT_DOMAINS`` domains, so each is built by one task and
a device can fetch them one by one.  Asking takes the segments' bits and their number, not the tier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_DOMAIN = 12
HASHES = 8
SEGMENT_DOMAINS = 65_536

FILTER_SCHEMA = "tier string, segment bigint, segments bigint, bits binary"


def _key(name: str) -> Column:
    return F.xxhash64(F.lit("filter"), F.col(name)).alias("key")


def _places(keys: np.ndarray, size: int) -> np.ndarray:
    """The bits of each key in a segment of ``size`` bits, one column per hash."""
    keys = keys.astype(np.int64).view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return (((keys & np.uint64(0xFFFFFFFF))[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(size)).astype(np.int64)


def build_filters(tiers: DataFrame) -> DataFrame:
    """One row per tier and segment (FILTER_SCHEMA) from a table of distinct (tier, domain) rows."""
    sizes = tiers.groupBy("tier").agg(F.count("*").alias("n")).withColumn("segments", F.ceil(F.col("n") / SEGMENT_DOMAINS))
    placed = tiers.select("tier", _key("domain")).join(F.broadcast(sizes), "tier")
    placed = placed.withColumn("segment", F.pmod(F.xxhash64("key"), "segments"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        size = -(-BITS_PER_DOMAIN * int(first.n) // (8 * int(first.segments))) * 8
        bits = np.zeros(size, bool)
        bits[_places(rows["key"].to_numpy(), size)] = True
        return pd.DataFrame([(first.tier, first.segment, first.segments, np.packbits(bits).tobytes())], columns=["tier", "segment", "segments", "bits"])

    return placed.groupBy("tier", "segment").applyInPandas(build, FILTER_SCHEMA)


def accepted(names: DataFrame, filters: DataFrame) -> DataFrame:
    """(tier, name) for every distinct ``name`` that a tier's filter lets through."""
    sizes = filters.groupBy("tier").agg(F.first("segments").alias("segments"))
    tiers = F.explode(F.array(F.lit("all"), F.lit("general"))).alias("tier")
    asked = names.select("name", _key("name"), tiers).join(F.broadcast(sizes), "tier")
    asked = asked.withColumn("segment", F.pmod(F.xxhash64("key"), "segments"))

    def ask(rows: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        if segment.empty or rows.empty:
            return pd.DataFrame({"tier": [], "name": []}, dtype=object)
        bits = np.unpackbits(np.frombuffer(segment["bits"].iloc[0], np.uint8))
        return rows.loc[bits[_places(rows["key"].to_numpy(), len(bits))].all(axis=1), ["tier", "name"]]

    pairs = asked.groupBy("tier", "segment").cogroup(filters.groupBy("tier", "segment"))
    return pairs.applyInPandas(ask, "tier string, name string")
