"""A stored table with one row per key, kept up to date by micro-batches.

Each batch writes only the rows it changes; readers take the latest row of every key.
The first batch of every SPAN writes the whole table, so readers look at no more than
the batches since then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.sinks.publish import commit_folder, subfolders

SPAN = 50


class KeyedTable:
    """Rows of ``schema`` below ``path``, one for each value of ``key``."""

    def __init__(self, path: str, key: str, schema: str):
        self.path, self.key, self.schema = path.rstrip("/"), key, schema

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as it is, or as it was before a batch."""
        spans = [int(name.removeprefix("span=")) for name in subfolders(spark, self.path) if name.startswith("span=")]
        if before is not None:
            spans = [span for span in spans if span * SPAN < before]
        if not spans:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, batch_id bigint").parquet(f"{self.path}/span={max(spans)}")
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        names = [name for name in rows.columns if name != "batch_id"]
        return rows.groupBy(self.key).agg(F.max_by(F.struct(*names), "batch_id").alias("row")).select("row.*")

    @staticmethod
    def is_full(batch_id: int) -> bool:
        """Whether this batch has to write every row of the table."""
        return batch_id % SPAN == 0

    def write_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Store the rows that a batch changes; a batch that is repeated changes nothing more."""
        return commit_folder(rows, f"{self.path}/span={batch_id // SPAN}", f"batch_id={batch_id}")
