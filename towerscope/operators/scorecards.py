"""Combined daily views over quality, alerting, outages and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators.alerts import tower_alerts_from_valid
from towerscope.operators.outages import regional_outages
from towerscope.operators.weather import enrich_alerts

KEY = ["operator", "day"]


def operator_daily_scorecard(routed: DataFrame, replies: DataFrame) -> DataFrame:
    """Per operator and UTC day of event time: records, valid readings, dead
    letters and their share, alerting readings and their share, outage
    windows that started that day, and alerts that weather explains.

    Every part is an aggregate to one row per (operator, day) before the
    parts are joined, so the joins see a few rows per operator and day.
    """
    timed = routed.where(F.col("event_time").isNotNull()).withColumn("day", rules.utc_date("event_time"))
    timed = timed.select("partition", "offset", "tower_id", "operator", "lat", "lon", "area", "ts", "event_time",
                         "signal_strength", "latency_ms", "connected_users", "call_drop_rate", "route", "day") \
        .checkpoint(eager=True)
    valid = timed.where(F.col("route") == rules.ROUTE_VALID)
    quality = timed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("route") == rules.ROUTE_VALID, 1)).alias("readings"),
        F.count(F.when(F.col("route") == rules.ROUTE_DEAD_LETTER, 1)).alias("dead_letters"),
        F.count(F.when((F.col("route") == rules.ROUTE_VALID) & rules.is_alert(), 1)).alias("alert_readings"),
    )
    outages = regional_outages(valid).groupBy("operator", rules.utc_date("window_start").alias("day")) \
        .agg(F.count(F.lit(1)).alias("outage_windows"))
    weather = enrich_alerts(tower_alerts_from_valid(valid), replies) \
        .where(rules.is_weather_related(F.col("weather.weather_impact"))) \
        .groupBy("operator", rules.utc_date("event_time").alias("day")) \
        .agg(F.count(F.lit(1)).alias("weather_related_alerts"))
    key = [F.col(f"q.{k}").eqNullSafe(F.col(f"o.{k}")) for k in KEY]
    key_w = [F.col(f"q.{k}").eqNullSafe(F.col(f"w.{k}")) for k in KEY]
    out = quality.alias("q").join(outages.alias("o"), key, "left").join(weather.alias("w"), key_w, "left")
    return out.select(
        F.col("q.operator").alias("operator"), F.col("q.day").alias("day"), "records", "readings", "dead_letters",
        (F.col("dead_letters").cast("double") * 100.0 / F.col("records").cast("double")).alias("dead_letter_pct"),
        "alert_readings",
        F.when(F.col("readings") > 0, F.col("alert_readings").cast("double") * 100.0 / F.col("readings").cast("double"))
        .alias("alert_pct"),
        F.coalesce(F.col("outage_windows"), F.lit(0)).cast("long").alias("outage_windows"),
        F.coalesce(F.col("weather_related_alerts"), F.lit(0)).cast("long").alias("weather_related_alerts"),
    )
