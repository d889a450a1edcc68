"""File outputs: CSV snapshots and per-batch folders, written without
deleting anything (see ``sinks.publish``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerscope.sinks.publish import commit_batch, publish_version, read_latest

# Text is kept as it is: no trimming, and empty text stays apart from null.
CSV_WITH_HEADER = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                   "emptyValue": '""', "nullValue": ""}


def publish_csv(df: DataFrame, path: str) -> str:
    """Publish a CSV snapshot with a header as the next version of ``path``;
    readers of ``read_latest_csv`` see it as the replacement of the old one."""
    return publish_version(df, path, "csv", CSV_WITH_HEADER)


def read_latest_csv(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    return read_latest(spark, path, "csv", CSV_WITH_HEADER, schema)


def publish_parquet(df: DataFrame, path: str) -> str:
    return publish_version(df, path, "parquet")


def write_batch_folder(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Write one micro-batch under ``batch_id=N`` at most once, so a replay
    adds nothing."""
    return commit_batch(df, path, batch_id, fmt)
