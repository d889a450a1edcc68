"""The event archive: plain reads, reads as of a commit, and scans across a
schema change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.functions.parsing import iso_timestamp
from towerscope.schemas import ARCHIVE, ARCHIVE_COLUMNS
from towerscope.session import prepare
from towerscope.sources.tables import read_table


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event archive as a batch DataFrame."""
    return read_table(spark, data_dir, "event_archive")


def as_of_commit(archive: DataFrame, commit_id: int, column: str = "commit_id") -> DataFrame:
    """Rows written by commits up to and including ``commit_id``.  Archives
    written by this package name their commits ``batch_id``; on a folder
    partitioned by it the filter prunes whole commit folders."""
    return archive.where(F.col(column) <= F.lit(commit_id))


def with_event_time(archive: DataFrame) -> DataFrame:
    """Add ``event_time``, the archive's ``ts`` text read as ISO 8601."""
    return archive.withColumn("event_time", iso_timestamp(F.col("ts")))


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Scan an archive folder whose older files predate a column.

    Parquet schema merging reads the union of the files' columns; rows from
    files written before the column existed read null there.  Nothing is
    rewritten.
    """
    prepare(spark)
    df = spark.read.option("mergeSchema", True).parquet(path)
    cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in ARCHIVE.fields]
    out = df.select(*cols).select(*ARCHIVE_COLUMNS)
    return with_event_time(out).select(*ARCHIVE_COLUMNS[:9], "event_time", *ARCHIVE_COLUMNS[9:])


def add_column(spark: SparkSession, table: str, column: str, data_type: str) -> None:
    """Add a nullable column to a catalog table without rewriting its data."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {data_type})")
