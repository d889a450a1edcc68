"""The event archive: valid telemetry partitioned by event date.

Each micro-batch is one commit, identified by its batch id.  Rows land in
``event_date=D/batch_id=N`` folders that are staged and then renamed into
place, each at most once, so replaying batch N after a restart adds nothing
and nothing is ever deleted; a date-filtered read prunes to the requested
date folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.sinks.publish import commit_batch, commit_partitioned

ARCHIVE_EVENT_COLUMNS = [
    "tower_id", "operator", "radio", "lat", "lon", "area", "ts", "signal_strength", "latency_ms",
    "connected_users", "call_drop_rate", "is_peak_hour", "is_anomaly",
]


def archive_rows(valid: DataFrame) -> DataFrame:
    """Conform valid readings to archive rows; users widen to bigint."""
    return valid.select(
        *[F.col(c).cast("long").alias(c) if c == "connected_users" else F.col(c) for c in ARCHIVE_EVENT_COLUMNS],
        F.to_date("event_time").alias("event_date"),
    )


def write_archive_batch(valid_batch: DataFrame, batch_id: int, archive_dir: str, rejects_dir: str) -> None:
    """Commit one micro-batch of valid readings; rows without a tower id,
    which the archive requires, are set aside under ``rejects_dir``."""
    rows = archive_rows(valid_batch)
    commit_partitioned(rows.where(F.col("tower_id").isNotNull()), archive_dir, "event_date", batch_id)
    commit_batch(valid_batch.where(F.col("tower_id").isNull()), rejects_dir, batch_id)


def create_archive_table(spark, table: str) -> None:
    """Create a catalog archive table, partitioned by event date, if missing."""
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (
            tower_id BIGINT, operator STRING, radio STRING, lat DOUBLE, lon DOUBLE, area BIGINT,
            ts STRING, signal_strength DOUBLE, latency_ms DOUBLE, connected_users BIGINT,
            call_drop_rate DOUBLE, is_peak_hour BOOLEAN, is_anomaly BOOLEAN,
            event_date DATE, batch_id BIGINT)
        USING parquet PARTITIONED BY (event_date, batch_id)
    """)
