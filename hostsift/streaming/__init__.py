"""Structured Streaming jobs over arriving fetch records.

Each job reads fetch records as a stream and processes every micro-batch with ordinary
DataFrame operations in ``foreachBatch``.  State between micro-batches lives in versioned
Parquet tables (see :mod:`hostsift.streaming.store`); a micro-batch commits a manifest keyed by
its batch id, so a restarted query that replays a batch finds it committed and writes nothing
twice.  The query's own checkpoint tracks source offsets.
"""
