"""Per-feed state from a stream of hashed fetch records, as one query with keyed state.

The fetcher hashes every body it downloads, so its records carry ``content_hash``.  Over such a
stream the state merge needs no line table: redelivered records are dropped by streaming
deduplication on ``fetch_id``, stored state reaches each record through a stream-static join (one
row per feed, broadcast after a size check), and ``applyInPandasWithState`` keeps one state row
per feed.  Each micro-batch, a feed's records are taken in arrival order; a success at or before
the last applied (fetched_at, fetch_id) is late and only counted, others advance the fetch time
and count, and a different hash also the change time and count.  Failures change nothing.

The query appends one row per feed and micro-batch in which its state moved; the current state
is the newest row per feed over the stored state (:func:`current_state`).  The deduplication
runs without a watermark, since a redelivery may come at any time: its state keeps every fetch
id seen, one small row per fetch attempt (a few per feed and day), and the per-feed state is one
row per feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from hostsift.operators.joins import broadcast_if_small
from hostsift.streaming.runner import FETCH_SCHEMA, append_available

HASHED_FETCH_SCHEMA = FETCH_SCHEMA + ", content_hash string"

STATE_SCHEMA = (
    "url string, content_hash string, last_fetch_us bigint, last_changed_us bigint, fetch_count bigint, "
    "change_count bigint, late_ignored bigint, key_t bigint, key_id bigint"
)
UPDATE_SCHEMA = "source_name string, " + STATE_SCHEMA

TRACK_COLUMNS = [
    "source_name",
    "url",
    "content_hash",
    "last_fetch_at",
    "last_changed_at",
    "fetch_count",
    "change_count",
    "late_ignored",
]


def _value(x):
    return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x


def _int(x):
    x = _value(x)
    return None if x is None else int(x)


def _track(key: tuple, batches: Iterator[pd.DataFrame], group_state) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["r_us", "fetch_id"], kind="stable")
    if group_state.exists:
        url, digest, fetch_us, changed_us, fetches, changes, late, key_t, key_id = group_state.get
        cur = [url, digest, fetch_us, changed_us, fetches, changes]
        last = None if key_t is None else (key_t, key_id)
    else:
        first = rows.iloc[0]
        cur = None
        if _value(first["has_stored"]) is not None:
            cur = [
                _value(first["s_url"]),
                _value(first["s_hash"]),
                _int(first["s_fetch_us"]),
                _int(first["s_changed_us"]),
                _int(first["s_fetch_count"]),
                _int(first["s_change_count"]),
            ]
        late, last = 0, None
    moved = False
    for r in rows.itertuples(index=False):
        if not r.ok:
            continue
        k = (int(r.t_us), int(r.fetch_id))
        if last is not None and k <= last:
            late += 1
            moved = True
            continue
        last, moved = k, True
        if cur is None:
            cur = [r.url, r.content_hash, k[0], k[0], 1, 1]
            continue
        cur[2], cur[4] = k[0], (cur[4] or 0) + 1
        if cur[1] is None or cur[1] != r.content_hash:
            cur[1], cur[3], cur[5] = r.content_hash, k[0], (cur[5] or 0) + 1
    if not moved:
        return
    kept = (*cur, late, last[0], last[1])
    group_state.update(kept)
    yield pd.DataFrame([(key[0], *kept)], columns=[c.split()[0] for c in UPDATE_SCHEMA.split(", ")])


def _seed(stored: DataFrame) -> DataFrame:
    return stored.select(
        "source_name",
        F.col("url").alias("s_url"),
        F.col("content_hash").alias("s_hash"),
        F.unix_micros("last_fetch_at").alias("s_fetch_us"),
        F.unix_micros("last_changed_at").alias("s_changed_us"),
        F.col("fetch_count").alias("s_fetch_count"),
        F.col("change_count").alias("s_change_count"),
        F.lit(True).alias("has_stored"),
    )


def state_updates(hashed_fetches: DataFrame, stored_state: DataFrame) -> DataFrame:
    """Streaming DataFrame of per-feed state rows (UPDATE_SCHEMA), one per feed and batch it moved in.

    ``stored_state`` is the parsed stored state (static, one row per feed).
    """
    recs = hashed_fetches.dropDuplicates(["fetch_id"]).select(
        "source_name",
        "fetch_id",
        "url",
        F.unix_micros("fetched_at").alias("t_us"),
        F.unix_micros("recorded_at").alias("r_us"),
        F.col("error").isNull().alias("ok"),
        "content_hash",
    )
    joined = recs.join(broadcast_if_small(_seed(stored_state)), "source_name", "left")
    return joined.groupBy("source_name").applyInPandasWithState(
        _track, UPDATE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def with_stored_hashes(fetches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fetch records that lack their body's hash, with the one in the (static) snapshot table."""
    return fetches.join(snapshots.select("fetch_id", "content_hash"), "fetch_id", "left")


def run_tracking(hashed_fetches: DataFrame, stored_state: DataFrame, root: str) -> None:
    """Append the updates of every record available now to ``root/updates``, then stop."""
    append_available(state_updates(hashed_fetches, stored_state), root, "updates")


def current_state(updates: DataFrame, stored_state: DataFrame) -> DataFrame:
    """Stored state overlaid with each feed's newest update (TRACK_COLUMNS).

    Every update moves ``fetch_count + late_ignored`` forward, so the newest row of a feed has
    the largest sum.
    """
    newest = updates.groupBy("source_name").agg(
        F.max_by(F.struct(*[c for c in updates.columns if c != "source_name"]), F.col("fetch_count") + F.col("late_ignored")).alias("u")
    ).select(
        "source_name",
        "u.url",
        "u.content_hash",
        F.timestamp_micros("u.last_fetch_us").alias("last_fetch_at"),
        F.timestamp_micros("u.last_changed_us").alias("last_changed_at"),
        "u.fetch_count",
        "u.change_count",
        "u.late_ignored",
    )
    untouched = stored_state.join(newest.select("source_name"), "source_name", "left_anti").select(
        "source_name",
        "url",
        "content_hash",
        "last_fetch_at",
        "last_changed_at",
        F.col("fetch_count").cast("bigint"),
        F.col("change_count").cast("bigint"),
        F.lit(0).cast("bigint").alias("late_ignored"),
    )
    return newest.unionByName(untouched).select(*TRACK_COLUMNS)
