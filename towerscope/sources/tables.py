"""Stored tables: one Parquet dataset per table name below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerscope.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a table's Parquet files as a stream (the offline stand-in for a topic).

    A table is one file or a folder of part files.  New files that appear there
    are picked up by later micro-batches; progress is tracked by the query's
    checkpoint.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of a table's stored files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def _is_folder(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()
