"""Join helpers: broadcast a dimension only when its size is proven small.

A broadcast copies one side to every executor, so it must never be applied to data that grows
with the input.  ``broadcast_if_small`` counts the candidate side (at most ``max_rows + 1``
rows are read for the check) and hints a broadcast only under the bound; above it the join
stays a shuffle join, which adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for dimension-like sides (catalog, allowlist, per-feed fetch lists).  Rows of
# these tables are narrow, so a million rows stays well under a hundred megabytes.
DIMENSION_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
