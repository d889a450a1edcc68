"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Hours, days and ISO text are all defined in UTC by the jobs, and Spark
    truncates timestamps in the session zone, so every entry point calls this.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    SparkContext).  Streaming checkpoints and materialised stages must live on
    storage every executor sees, so there is deliberately no local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/towerscope/{name}-{uuid.uuid4().hex[:12]}"
