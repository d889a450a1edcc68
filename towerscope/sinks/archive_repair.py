"""Restore events that the archive missed, from the telemetry that is still kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions.parsing import iso_timestamp
from towerscope.functions.rules import utc_hour
from towerscope.sinks.archive import ARCHIVE_EVENT_COLUMNS, archive_rows
from towerscope.sinks.publish import commit_partitioned, finished_batches, subfolders


def _read(like: DataFrame, archive_dir: str) -> DataFrame:
    spark = like.sparkSession
    schema = f"{', '.join(f'{field.name} {field.dataType.simpleString()}' for field in like.schema)}, batch_id bigint"
    if not subfolders(spark, archive_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(archive_dir)


def repair_archive(valid: DataFrame, archive_dir: str) -> DataFrame:
    """Append the events of ``valid`` that the archive lacks; returns the counts of every UTC hour.

    Both are compared as a whole, copies counted, so nobody has to know when the archive's
    writer was down.  Added events get a batch number below zero, which no stream uses.  A run
    that fails half-way leaves whole date folders; the next one adds what is still missing.
    """
    spark = valid.sparkSession
    kept = archive_rows(valid).where(F.col("tower_id").isNotNull())
    archive = _read(kept, archive_dir)
    finished = [int(name.removeprefix("batch_id=")) for name in subfolders(spark, finished_batches(archive_dir))]
    number = min(archive.agg(F.min("batch_id")).first()[0] or 0, 0, *finished) - 1
    commit_partitioned(kept.select(*ARCHIVE_EVENT_COLUMNS, "event_date")
                       .exceptAll(archive.select(*ARCHIVE_EVENT_COLUMNS, "event_date")),
                       archive_dir, "event_date", number)

    hour = utc_hour(iso_timestamp(F.col("ts"))).alias("hour")
    added = (F.col("batch_id") == number).cast("int")
    counts = kept.select(hour, F.lit(1).alias("expected"), F.lit(0).alias("added"), F.lit(0).alias("archived")).unionByName(
        _read(kept, archive_dir).select(hour, F.lit(0).alias("expected"), added.alias("added"), F.lit(1).alias("archived")))
    return counts.groupBy("hour").agg(*(F.sum(name).alias(name) for name in ("expected", "added", "archived"))).select(
        "hour", "expected", (F.col("archived") - F.col("added")).alias("archived_before"), "added",
        F.col("archived").alias("archived_after"))
