"""Spark session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(app: str = "assayframe", cores: int | str = "*", shuffle_partitions: int = 8,
                  memory: str = "16g") -> SparkSession:
    """A local session with AQE on, Arrow transfer on and the web UI off."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", memory)
            .getOrCreate())


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that persist tables (clean training sets, fitted state, model files,
    prediction stores) write below ``spark.checkpoint.dir`` so every executor
    sees the same path.  The setting must be present.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return "/".join([base.rstrip("/"), "assayframe", *parts])
