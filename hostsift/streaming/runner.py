"""Running a micro-batch processor over a stream of fetch records."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hostsift.streaming.store import StateStore

FETCH_SCHEMA = (
    "fetch_id bigint, source_name string, url string, fetched_at timestamp, recorded_at timestamp, "
    "http_status int, error string, byte_count bigint"
)


def fetch_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1, schema: str = FETCH_SCHEMA) -> DataFrame:
    """Fetch records landing as Parquet files in ``landing``, oldest file first; None takes all files at once."""
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(landing)


def _finish(writer: DataStreamWriter, root: str, name: str) -> None:
    query = writer.option("checkpointLocation", os.path.join(root, "checkpoints", name)).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def append_available(rows: DataFrame, root: str, name: str) -> None:
    """Append the rows of a stream, as far as available now, to the Parquet table ``root/name``."""
    _finish(rows.writeStream.format("parquet").option("path", os.path.join(root, name)).outputMode("append"), root, name)


def foreach_available(rows: DataFrame, process: Callable[[DataFrame, int], None], root: str, name: str, mode: str) -> None:
    """Hand each micro-batch of a stream and its number to ``process``, as far as available now."""
    _finish(rows.writeStream.foreachBatch(process).outputMode(mode), root, name)


def update_available(rows: DataFrame, root: str, name: str) -> None:
    """Write the rows each micro-batch changed, with its ``batch_id``; one that is run again replaces its own."""
    path = os.path.join(root, name)
    foreach_available(rows, lambda batch, i: batch.write.mode("overwrite").parquet(f"{path}/batch_id={i}"), root, name, "update")


def run_available(
    stream: DataFrame,
    store: StateStore,
    process: Callable[[DataFrame, int, StateStore], dict[str, str]],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything available now, one micro-batch at a time, then stop.

    ``process`` returns the state tables it wrote; the batch is committed after it returns and
    skipped if a restarted query replays an already-committed batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id):
            return
        written = process(batch, batch_id, store)
        store.commit(batch_id, written)

    _finish(stream.writeStream.foreachBatch(each), checkpoint, name)
