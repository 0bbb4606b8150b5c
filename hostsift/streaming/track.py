"""Which records of a micro-batch are new, for jobs that keep their state in versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def new_records(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Records of the batch whose fetch id was never seen before (one copy each)."""
    return batch.dropDuplicates(["fetch_id"]).join(seen, "fetch_id", "left_anti")
