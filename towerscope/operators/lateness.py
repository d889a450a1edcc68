"""Arrival-time reports: publish delay per partition and hour, and the
readings an event-time watermark would leave out of outage windows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerscope.functions import rules
from towerscope.operators.selection import quantile_ranks, value_at_rank
from towerscope.tasks import ship_by_value

ALLOWED_DISORDER_SECONDS = 10
# Fields of a reading that the reports on late readings use, besides those that decide its route.
READING_FIELDS = ["tower_id", "area", "operator", "call_drop_rate"]


def publish_delay_profile(decoded: DataFrame) -> DataFrame:
    """Delay between event time and publish time per partition and hour, with
    exact 50th and 99th percentiles (value at rank ceil(q * n))."""
    keys = ["partition", "hour"]
    # Counted and then searched for ranks: stored, so that payloads are decoded once.
    delays = decoded.where(F.col("event_time").isNotNull()).select(
        "partition", rules.utc_hour("published_at").alias("hour"),
        ((F.unix_micros("published_at") - F.unix_micros("event_time")).cast("double") / 1e6).alias("delay"),
    ).checkpoint(eager=True)
    base = delays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > ALLOWED_DISORDER_SECONDS, 1)).alias("over_10s"),
    ).checkpoint(eager=True)
    ranks = quantile_ranks(base, keys, 0.5, "records").union(quantile_ranks(base, keys, 0.99, "records")).distinct()
    # The value at the lower rank is the smaller one; a small group has one rank for both.
    percentiles = value_at_rank(delays, keys, "delay", ranks).groupBy(*keys).agg(
        F.min("value_at_rank").alias("p50_delay"), F.max("value_at_rank").alias("p99_delay"))
    return base.join(percentiles, keys, "left").select(
        *keys, "records", "min_delay", "p50_delay", "p99_delay", "max_delay", "over_10s")


_AUDIT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("tower_id", T.LongType()), T.StructField("area", T.LongType()),
    T.StructField("operator", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()), T.StructField("signal_strength", T.DoubleType()),
    T.StructField("call_drop_rate", T.DoubleType()), T.StructField("_pid", T.IntegerType()),
    T.StructField("_max_before", T.TimestampType()),
])


_NONE = np.iinfo(np.int64).min


def _running_max_before(carries: dict):
    """Greatest event time among earlier rows of the publish order: the
    carry of earlier partitions, then a running maximum inside the
    partition (rows arrive sorted; Arrow batches are chained).  Times are
    handled as integer microseconds; a missing time is the smallest value."""
    cols = [f.name for f in _AUDIT_SCHEMA.fields]

    def run(batches):
        current = None
        for pdf in batches:
            if not len(pdf):
                continue
            if current is None:
                carry = carries.get(int(pdf["_pid"].iloc[0]))
                current = _NONE if carry is None else int(np.datetime64(carry, "us").astype(np.int64))
            times = pdf["event_time"].to_numpy(dtype="datetime64[us]").astype(np.int64)
            running = np.maximum.accumulate(times)
            before = np.empty_like(running)
            before[0] = current
            before[1:] = running[:-1]
            before = np.maximum(before, current)
            current = max(current, int(running[-1]))
            out = before.astype("datetime64[us]")
            out[before == _NONE] = np.datetime64("NaT")
            yield pdf.assign(_max_before=pd.Series(out, index=pdf.index))[cols]

    return run


def readings_on_arrival(routed: DataFrame, window: str = rules.OUTAGE_WINDOW,
                        delay_seconds: int = ALLOWED_DISORDER_SECONDS, partitions: int | None = None) -> DataFrame:
    """Valid readings with an event time, their outage window, the watermark they met and
    ``late``: whether their window had already closed when they arrived.

    The watermark seen by a reading is the greatest event time among valid
    readings published strictly before it (order: published_at, partition,
    offset) minus the allowed disorder.  That running maximum is a
    distributed prefix scan: rows are range-partitioned by the publish order
    (Spark samples the keys, so a burst of records in one minute is spread
    over many tasks), each partition's maximum is gathered (one value per
    partition), and each task continues from the maximum of the partitions
    before it.
    """
    spark = routed.sparkSession
    n = partitions or max(2, spark.sparkContext.defaultParallelism * 2)
    order = ["published_at", "partition", "offset"]
    # Choosing the ranges reads all readings once more than dealing them out: they are
    # stored first, so that payloads are decoded once.
    valid = routed.where(F.col("route") == rules.ROUTE_VALID).select(
        "partition", "offset", "tower_id", "area", "operator", "event_time", "published_at",
        "signal_strength", "call_drop_rate").checkpoint(eager=True)
    # Range partitions and their order are materialised once, so both passes
    # see the same partitions.
    ranged = valid.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    maxima = {r["_pid"]: r["m"] for r in ranged.groupBy("_pid").agg(F.max("event_time").alias("m")).collect()}
    carries, best = {}, None
    for pid in range(n):
        carries[pid] = best
        m = maxima.get(pid)
        if m is not None and (best is None or m > best):
            best = m
    scanned = ranged.mapInPandas(_running_max_before(carries), _AUDIT_SCHEMA)
    mark = F.col("_max_before") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (
        scanned.where(F.col("event_time").isNotNull())
        .withColumns({"watermark": mark, "_w": F.window("event_time", window)})
        .withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end"),
                      "late": F.coalesce(F.col("_w.end") <= F.col("watermark"), F.lit(False))})
        .drop("_pid", "_max_before", "_w")
    )


def late_reading_audit(routed: DataFrame, window: str = rules.OUTAGE_WINDOW,
                       delay_seconds: int = ALLOWED_DISORDER_SECONDS, partitions: int | None = None) -> DataFrame:
    """Valid readings whose outage window had already closed when they arrived."""
    return readings_on_arrival(routed, window, delay_seconds, partitions).where("late").select(
        "partition", "offset", "tower_id", "area", "operator", "event_time", "published_at", "window_start",
        "watermark", rules.counts_toward_outage().alias("counts_toward_outage"))


ship_by_value(__name__)
