"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "hostsift") -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no web UI."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, for cutting lineage reliably.

    Jobs that must survive executor loss write intermediate results there (``checkpoint()``)
    instead of to machine-local storage.  The folder is the cluster's setting; callers that run
    without one (tests, notebooks) must set it with ``sparkContext.setCheckpointDir`` first.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder is set; call spark.sparkContext.setCheckpointDir(<shared folder>)"
        )
    return folder
