"""Merging the small files of a partitioned table.

The new files of a partition are written to a folder of their own; then the catalog is
told that the partition lies there.  That is one change per partition: a reader sees either
its old files or its new ones, and a run that fails before it changes nothing.  Old
files stay where they are for readers that have already listed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.session import run_dir

ROWS_PER_FILE = 1_000_000
# Name that Spark gives the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def file_counts(table: DataFrame, by: str) -> DataFrame:
    """``by``, ``rows`` and the sorted names of ``files`` for each partition."""
    per_file = table.groupBy(by, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    return per_file.groupBy(by).agg(F.sum("rows").alias("rows"), F.array_sort(F.collect_list("file")).alias("files"))


def compact_table(spark: SparkSession, table: str, by: str, rows_per_file: int = ROWS_PER_FILE) -> list:
    """Rewrite every partition of the catalog table ``table``, partitioned by ``by``, that has more files than needed.

    A partition gets one file per ``rows_per_file`` rows, never more files than before.  If rows are added to one
    while it is being rewritten, it keeps its old files until the next run.  Returns the values of the
    partitions that were replaced.
    """
    spark.catalog.refreshTable(table)
    source = spark.table(table)
    wanted = F.least(F.ceil(F.col("rows") / rows_per_file), F.size("files"))
    before = {row[by]: row for row in file_counts(source, by).withColumn("wanted", wanted)
              .where(F.col("wanted") < F.size("files")).collect()}
    if not before:
        return []
    plan = spark.createDataFrame([(value, row["wanted"]) for value, row in before.items()],
                                 f"_value {dict(source.dtypes)[by]}, _files bigint")
    folder = run_dir(spark, "compacted")
    # Equal rows may share a file; every file is written by one task.
    dealt = (source.join(F.broadcast(plan), F.col(by).eqNullSafe(F.col("_value")))
             .withColumn("_file", F.pmod(F.xxhash64(*source.columns), F.col("_files"))))
    (dealt.repartition(max(spark.sparkContext.defaultParallelism, sum(row["wanted"] for row in before.values())),
                       F.col(by), F.col("_file"))
     .select(*source.columns).write.partitionBy(by).parquet(folder))

    spark.catalog.refreshTable(table)
    now = {row[by]: row["files"] for row in file_counts(spark.table(table), by).collect()}
    written = {row[by]: row["rows"] for row in file_counts(
        spark.read.schema(source.schema).parquet(folder), by).collect()}
    replaced = []
    for value, row in before.items():
        if now.get(value) == row["files"] and written.get(value) == row["rows"]:
            name = NO_VALUE if value is None else str(value)
            spec = "null" if value is None else f"'{value}'"
            spark.sql(f"ALTER TABLE {table} PARTITION ({by} = {spec}) SET LOCATION '{folder}/{by}={name}'")
            replaced.append(value)
    spark.catalog.refreshTable(table)
    return replaced
