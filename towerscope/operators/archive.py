"""Reports over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators.outages import regional_outages
from towerscope.operators.selection import value_at_rank
from towerscope.sources.archive import with_event_time


def lower_median_commit(archive: DataFrame) -> int | None:
    """The lower median of the distinct commit ids, selected exactly without
    gathering the ids in one task; returns a single scalar."""
    ids = archive.select("commit_id").where(F.col("commit_id").isNotNull()).distinct()
    n, least = ids.agg(F.count("*"), F.min("commit_id")).first()
    if n == 0:
        return None
    # selection works on doubles, which hold distances between ids exactly
    ids = ids.select((F.col("commit_id") - F.lit(least)).alias("commit_id"), F.lit(0).alias("_all"))
    k = (n + 1) // 2
    ranks = ids.sparkSession.range(1).select(F.lit(0).alias("_all"), F.lit(k).cast("long").alias("k"))
    row = value_at_rank(ids, ["_all"], "commit_id", ranks).first()
    return None if row is None else least + int(row["value_at_rank"])


def archive_daily_summary(archive: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Rows, towers, mean signal, anomalies and firmware coverage per event
    date and operator.  On an archive partitioned by ``event_date`` the date
    range is a partition filter, so only those dates are read."""
    df = archive
    if "event_date" not in df.columns:
        df = with_event_time(df).withColumn("event_date", F.to_date("event_time")).drop("event_time")
    if "firmware" not in df.columns:
        # Archives written before the firmware column existed read null there.
        df = df.withColumn("firmware", F.lit(None).cast("string"))
    if start_date is not None:
        df = df.where(F.col("event_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.where(F.col("event_date") <= F.lit(end_date).cast("date"))
    return df.groupBy("event_date", "operator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tower_id").alias("towers"),
        F.avg("signal_strength").alias("avg_signal"),
        F.count(F.when(F.col("is_anomaly"), 1)).alias("anomalies"),
        F.count(F.col("firmware")).alias("with_firmware"),
    )


def tower_change(history: DataFrame, live: DataFrame) -> DataFrame:
    """Archived and live readings of each tower side by side, in and out of peak hours.

    ``signal_t`` is Welch's t of the mean signal: strongly negative means worse than
    before.  Both sides are reduced in one aggregate, so no reading is joined.
    """
    measures = {"signal": "signal_strength", "latency": "latency_ms", "drop_rate": "call_drop_rate"}
    sides = {"history_": history, "": live.where(F.col("tower_id").isNotNull())}
    rows = [side.select("tower_id", "is_peak_hour", F.lit(prefix).alias("side"),
                        *(F.nanvl(column, F.lit(None).cast("double")).alias(column) for column in measures.values()))
            for prefix, side in sides.items()]

    def of(prefix: str, column: str):
        return F.when(F.col("side") == prefix, F.col(column))

    signal = {f: getattr(F, f) for f in ("count", "var_samp")}
    grouped = rows[0].unionByName(rows[1]).groupBy("tower_id", "is_peak_hour").agg(
        *(F.count(of(prefix, "side")).alias(f"{prefix}readings") for prefix in sides),
        *(F.avg(of(prefix, column)).alias(f"{prefix}avg_{name}")
          for name, column in measures.items() for prefix in sides),
        *(function(of(prefix, "signal_strength")).alias(f"{prefix}{name}")
          for name, function in signal.items() for prefix in sides))
    error = F.sqrt(F.try_divide("var_samp", "count") + F.try_divide("history_var_samp", "history_count"))
    return grouped.withColumn(
        "signal_t", F.try_divide(F.col("avg_signal") - F.col("history_avg_signal"), error)) \
        .drop(*(f"{prefix}{name}" for name in signal for prefix in sides))


def archive_outages_replay(archive: DataFrame) -> DataFrame:
    """The batch outage rule over archived readings with a readable time."""
    timed = with_event_time(archive).where(F.col("event_time").isNotNull() & rules.is_valid())
    return regional_outages(timed)
