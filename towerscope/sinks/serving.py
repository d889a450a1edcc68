"""Serving tables read by the live dashboard.

Rows get a positive unique ``id``, the write time ``created_at`` and the
``batch_id`` of the micro-batch that wrote them.  The file-backed table
keeps each batch in its own folder, written at most once (exactly once);
the JDBC writer appends, for databases reached over a driver jar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.sinks.publish import commit_batch

# id layout: batch_id + 1 above the row's number within its batch.
_BATCH_SHIFT = 38

REALTIME_ALERT_COLUMNS = [
    "tower_id", "operator", "area", "lat", "lon", "alert_type", "signal_strength", "latency_ms",
    "connected_users", "call_drop_rate",
]
ENRICHED_ALERT_COLUMNS = [
    "tower_id", "operator", "area", "alert_type", "weather_impact", "conclusion", "rain", "wind_speed",
    "cloud_cover",
]


def with_serving_keys(df: DataFrame, batch_id: int, clock=None) -> DataFrame:
    """Add id, created_at and batch_id.

    Rows are numbered through all partitions of the batch, so ids are unique
    however many there are; the driver sees one count per partition.  ``df`` is
    read twice and should be persisted.
    """
    placed = df.select("*", F.spark_partition_id().alias("_partition"),
                       F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    counts = sorted(tuple(row) for row in placed.groupBy("_partition").count().collect())
    first = (batch_id + 1) << _BATCH_SHIFT
    firsts = []
    for partition, count in counts:
        firsts.append((partition, first))
        first += count
    starts = df.sparkSession.createDataFrame(firsts, "_partition int, _first bigint")
    created = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return placed.join(F.broadcast(starts), "_partition").select(
        (F.col("_first") + F.col("_row")).alias("id"), *df.columns, created.alias("created_at"),
        F.lit(batch_id).cast("long").alias("batch_id"))


def realtime_alert_rows(feed: DataFrame) -> DataFrame:
    """Serving projection of the alert feed: outage rows keep area, operator
    and alert type only."""
    return feed.select(*REALTIME_ALERT_COLUMNS)


def enriched_alert_rows(enriched: DataFrame) -> DataFrame:
    """Serving projection of enriched alerts, with the weather flattened."""
    return enriched.select(
        "tower_id", "operator", "area", "alert_type",
        F.col("weather.weather_impact").alias("weather_impact"), "conclusion",
        F.col("weather.rain").alias("rain"), F.col("weather.wind_speed").alias("wind_speed"),
        F.col("weather.cloud_cover").alias("cloud_cover"),
    )


class FileServingTable:
    """A serving table stored as Parquet, one folder per batch; a replayed
    batch finds its folder committed and writes nothing."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            commit_batch(with_serving_keys(rows, batch_id).drop("batch_id"), self.path, batch_id)
        finally:
            rows.unpersist()

    def read(self, spark) -> DataFrame:
        return spark.read.parquet(self.path).drop("batch_id")


class JdbcServingTable:
    """A serving table in a database reached over JDBC (driver jar needed).

    Appends are at least once; ``batch_id`` is stored so that a reader can
    drop a batch written twice.  ``reset`` drops the table first, off by default.
    """

    def __init__(self, url: str, table: str, properties: dict | None = None, reset: bool = False):
        self.url, self.table, self.properties, self.reset = url, table, dict(properties or {}), reset

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        keyed = with_serving_keys(rows, batch_id)
        mode = "overwrite" if (self.reset and batch_id == 0) else "append"
        keyed.write.jdbc(self.url, self.table, mode=mode, properties=self.properties)

    def read(self, spark) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


def export_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a served copy of a mart over JDBC."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
