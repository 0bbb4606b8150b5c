"""Versioned state tables with per-micro-batch commits.

Every micro-batch writes new versions of the tables it changes into fresh folders, then writes
a manifest ``_commits/b=<batch id>`` naming the current folder of every table.  Readers follow
the newest manifest.  A micro-batch whose manifest exists is already done; a failed attempt
leaves folders no manifest names, which are never read.  Nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._manifest: dict[str, str] | None = None

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    def _commit_dir(self, batch_id: int) -> str:
        return os.path.join(self.root, "_commits", f"b={batch_id:012d}")

    def committed(self, batch_id: int) -> bool:
        return self._exists(os.path.join(self._commit_dir(batch_id), "_SUCCESS"))

    def last_batch(self) -> int | None:
        p, fs = self._fs_path(os.path.join(self.root, "_commits"))
        if not fs.exists(p):
            return None
        ids = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("b=") and fs.exists(self._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name[2:]))
        return max(ids) if ids else None

    def manifest(self) -> dict[str, str]:
        """Current table folders; loaded from the newest commit once, then kept up to date."""
        if self._manifest is None:
            last = self.last_batch()
            self._manifest = (
                {} if last is None else {r.name: r.path for r in self.spark.read.parquet(self._commit_dir(last)).collect()}
            )
        return dict(self._manifest)

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        path = self.manifest().get(name)
        if path is None:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(path)

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """All parts of an append-only table (one part per micro-batch that added rows)."""
        paths = [p for k, p in self.manifest().items() if k.startswith(name + "#")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def part_key(self, name: str, batch_id: int) -> str:
        return f"{name}#{batch_id:012d}"

    def new_path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"b={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def commit(self, batch_id: int, written: dict[str, str]) -> None:
        current = self.manifest()
        current.update(written)
        rows = sorted(current.items())
        self.spark.createDataFrame(rows, "name string, path string").coalesce(1).write.parquet(self._commit_dir(batch_id))
        self._manifest = current
