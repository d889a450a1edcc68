"""Live monitors over the telemetry stream: event-time windowed counts,
sliding signal levels, activity sessions and deduplication.

The watermark is always declared on all rows the lateness rule is measured
over (valid readings, or every reading with an event time), and row
conditions sit inside the aggregates, so quiet rows still advance event
time and close windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators import quality
from towerscope.schemas import DECODED_COLUMNS
from towerscope.sinks.files import write_batch_folder
from towerscope.sinks.publish import commit_partitioned, exists

DISORDER = rules.WATERMARK_DELAY


def _watermarked_valid(routed: DataFrame, delay: str = DISORDER) -> DataFrame:
    return quality.valid_rows(routed).where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)


def alert_counts_per_minute(routed: DataFrame, delay: str = DISORDER) -> DataFrame:
    """Alerts and alerting towers per 1-minute window and alert type.

    Healthy readings form a null alert-type group that is dropped by a test
    on an aggregate (``alerts > 0``).  A test on the grouping key itself
    would be pushed below the aggregate and the watermark, and only alerting
    readings would then advance event time.

    Alerts are counted per tower first, so no state row holds a set of towers.
    """
    alert_type = F.when(rules.is_alert(), rules.alert_type())
    minute = F.window("event_time", "1 minute").alias("w")
    return (
        _watermarked_valid(routed, delay)
        .withColumn("_type", alert_type)
        .groupBy(minute, F.col("_type").alias("alert_type"),
                 F.when(F.col("_type").isNotNull(), F.col("tower_id")).alias("_tower"))
        .agg(F.count(F.col("_type")).alias("_alerts"))
        .where(F.col("_alerts") > 0)
        .groupBy(F.window(F.window_time("w"), "1 minute").alias("w"), "alert_type")
        .agg(F.sum("_alerts").alias("alerts"), F.count("_tower").alias("towers"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "alert_type", "alerts", "towers")
    )


def approx_distinct_towers(routed: DataFrame, delay: str = DISORDER, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog sketch per operator and 10-minute window: state is a fixed
    few kilobytes per open window, unlike an exact tower set."""
    has_id = F.col("tower_id").isNotNull()
    return (
        _watermarked_valid(routed, delay)
        .groupBy("operator", F.window("event_time", rules.OUTAGE_WINDOW).alias("w"))
        .agg(F.count(F.when(has_id, 1)).alias("readings"), F.approx_count_distinct("tower_id", rsd).alias("towers_est"))
        .where(F.col("readings") > 0)
        .select("operator", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "towers_est")
    )


def dead_letter_rate(routed: DataFrame, delay: str = DISORDER) -> DataFrame:
    timed = routed.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    return quality.stream_quality_rate(timed)


def sliding_area_signal(routed: DataFrame, delay: str = DISORDER,
                        length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    return (
        _watermarked_valid(routed, delay)
        .groupBy("area", "operator", F.window("event_time", length, slide).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.size(F.collect_set("tower_id")).cast("long").alias("towers"),
            F.avg("signal_strength").alias("avg_signal"),
            F.min("signal_strength").alias("min_signal"),
        )
        .select("area", "operator", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "towers", "avg_signal", "min_signal")
    )


def tower_sessions(routed: DataFrame, delay: str = DISORDER, gap: str = "15 minutes") -> DataFrame:
    s = F.session_window("event_time", gap)
    return (
        _watermarked_valid(routed, delay)
        .where(F.col("tower_id").isNotNull())
        .groupBy("tower_id", s.alias("s"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(rules.is_alert(), 1)).alias("alert_readings"))
        .select("tower_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                "readings", "alert_readings")
    )


# --- deduplication --------------------------------------------------------------------------

DEDUP_HORIZON_HOURS = 1


def least_copies(decoded: DataFrame) -> DataFrame:
    """One row per (tower_id, event_time): the copy with the least
    (published_at, partition, offset).  ``min_by`` combines map-side."""
    rows = decoded.where(F.col("tower_id").isNotNull() & F.col("event_time").isNotNull())
    order = F.struct("published_at", "partition", "offset")
    return rows.groupBy("tower_id", "event_time").agg(
        F.min_by(F.struct(*[F.col(c) for c in DECODED_COLUMNS]), order).alias("_r")).select("_r.*")


# Keys of kept readings, stored by publish hour and micro-batch.
SEEN_KEYS = "tower_id bigint, event_time timestamp, pub_hour timestamp, batch_id bigint"


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, keys_dir: str,
                horizon_hours: int = DEDUP_HORIZON_HOURS) -> None:
    """Deduplicate one micro-batch against the keys kept in the last hour of
    publish time.  Keys are stored by publish hour, so only the folders
    within the horizon are read; batch folders are committed at most once,
    so a replay adds nothing."""
    best = least_copies(batch).persist()
    try:
        start = best.agg(F.min("published_at")).first()[0]
        fresh = best
        if start is not None and exists(spark, keys_dir):
            lower = F.date_trunc("hour", F.lit(start).cast("timestamp") - F.expr(f"INTERVAL {horizon_hours} HOURS"))
            recent = spark.read.schema(SEEN_KEYS).parquet(keys_dir) \
                .where((F.col("pub_hour") >= lower) & (F.col("batch_id") < batch_id)).select("tower_id", "event_time")
            fresh = best.join(recent, ["tower_id", "event_time"], "left_anti")
        write_batch_folder(fresh, out_dir, batch_id)
        keys = spark.read.parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}").select(
            "tower_id", "event_time", F.date_trunc("hour", "published_at").alias("pub_hour"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        commit_partitioned(keys, keys_dir, "pub_hour", batch_id)
    finally:
        best.unpersist()
