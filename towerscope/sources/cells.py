"""Cell inventory exports: headerless CSV, CSV with a header, or a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.schemas import RAW_CELL, RAW_CELL_COLUMNS
from towerscope.sources.tables import read_table
from towerscope.session import prepare


def read_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw export table, conformed to the declared schema."""
    df = read_table(spark, data_dir, "cell_export")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_CELL.fields])


def read_cell_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 14-column export (lon before lat), bound by position."""
    prepare(spark)
    return spark.read.schema(RAW_CELL).option("header", False).option("mode", "PERMISSIVE").csv(path)


def read_cell_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Export with a header row, bound by trimmed column name and cast to the
    declared types.  Unknown columns are dropped, missing ones read as null."""
    prepare(spark)
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    present = set(trimmed.columns)
    return trimmed.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in RAW_CELL.fields
    ])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["RAW_CELL_COLUMNS", "read_cell_export", "read_cell_csv", "read_cell_csv_with_header", "path_exists"]
