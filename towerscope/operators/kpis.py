"""Aggregate reports over valid telemetry: hourly and daily key figures,
alert rates, peak-hour comparison and agreement with the producer's label.

All of them are single grouped aggregates, planned by Spark as a partial
(map-side) aggregate, one shuffle on the grouping keys and a final
aggregate, so a tower that floods the topic costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from towerscope.functions import rules


def _alert_count():
    return F.count(F.when(rules.is_alert(), 1))


def alert_counts_hourly(alerts: DataFrame) -> DataFrame:
    """Alerts and alerting towers per operator, area, alert type and UTC hour."""
    return (
        alerts.where(F.col("event_time").isNotNull())
        .groupBy("operator", "area", "alert_type", rules.utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("tower_id").alias("towers"))
    )


def alert_rate_by_radio(valid: DataFrame) -> DataFrame:
    """Readings, alerting readings and their ratio per reported radio."""
    return (
        valid.groupBy("radio")
        .agg(F.count(F.lit(1)).alias("readings"), _alert_count().alias("alert_readings"))
        .withColumn("alert_rate", F.col("alert_readings").cast("double") / F.col("readings").cast("double"))
    )


def area_hourly_kpis(valid: DataFrame) -> DataFrame:
    """Readings, distinct towers, mean readings and alerting per area, operator and hour."""
    return (
        valid.where(F.col("event_time").isNotNull())
        .groupBy("area", "operator", rules.utc_hour("event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("tower_id").alias("towers"),
            F.avg("signal_strength").alias("avg_signal"),
            F.avg("latency_ms").alias("avg_latency"),
            F.avg("call_drop_rate").alias("avg_drop_rate"),
            _alert_count().alias("alert_readings"),
        )
    )


def tower_daily_kpis(valid: DataFrame) -> DataFrame:
    """Per tower and UTC day: counts, signal, latency, drop rate, load, alerts, first and last reading."""
    return (
        valid.where(F.col("tower_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("tower_id", rules.utc_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("signal_strength").alias("min_signal"),
            F.avg("signal_strength").alias("avg_signal"),
            F.avg("latency_ms").alias("avg_latency"),
            F.max("latency_ms").alias("max_latency"),
            F.avg("call_drop_rate").alias("avg_drop_rate"),
            F.max("connected_users").alias("max_users"),
            _alert_count().alias("alert_readings"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def peak_hour_kpis(valid: DataFrame, zone: str = rules.NETWORK_ZONE) -> DataFrame:
    """Readings in local peak hours against other hours, by event time."""
    peak = rules.is_peak_hour("event_time", zone)
    return (
        valid.where(F.col("event_time").isNotNull())
        .withColumn("peak", peak)
        .groupBy("operator", "peak")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("signal_strength").alias("avg_signal"),
            F.avg("latency_ms").alias("avg_latency"),
            F.avg(F.col("connected_users").cast("double")).alias("avg_users"),
            F.count(F.when(F.col("is_peak_hour").isNotNull() & (F.col("is_peak_hour") != F.col("peak")), 1))
            .alias("flag_mismatches"),
        )
    )


def rule_vs_label_agreement(valid: DataFrame) -> DataFrame:
    """The alert rule against the producer's anomaly label, per operator."""
    alerted = rules.is_alert()
    label = F.col("is_anomaly")
    agg = valid.groupBy("operator").agg(
        F.count(F.when(alerted & label, 1)).alias("true_pos"),
        F.count(F.when(alerted & ~label, 1)).alias("false_pos"),
        F.count(F.when(~alerted & label, 1)).alias("false_neg"),
        F.count(F.when(~alerted & ~label, 1)).alias("true_neg"),
        F.count(F.when(label.isNull(), 1)).alias("unlabeled"),
    )
    tp, fp, fn = F.col("true_pos").cast("double"), F.col("false_pos").cast("double"), F.col("false_neg").cast("double")
    return agg.select(
        "*",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def top_alerting_towers(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Worst towers per operator and day.  Alerts are first reduced to one
    row per (operator, day, tower); the rank window then sorts at most the
    towers of one operator-day, and Spark's window group limit trims each
    partition to the top k before the final ranking."""
    counts = (
        alerts.where(F.col("operator").isNotNull() & F.col("tower_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("operator", rules.utc_date("event_time").alias("day"), "tower_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    order = Window.partitionBy("operator", "day").orderBy(F.col("alerts").desc())
    return counts.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def approx_distinct_towers_by_area_hour(valid: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct towers per area, operator and hour.

    A sketch lists its towers while they are few and grows to ``2 ** log_size``
    registers at most, which gives a standard error below 1 %."""
    return (
        valid.where(F.col("event_time").isNotNull() & F.col("tower_id").isNotNull())
        .groupBy("area", "operator", rules.utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.hll_sketch_estimate(F.hll_sketch_agg("tower_id", log_size)).alias("towers_est"))
    )


def approx_latency_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches (rank error at most n / accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        valid.where(F.col("event_time").isNotNull())
        .groupBy("operator", rules.utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("operator", "hour", "readings",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def top_talkers(decoded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Towers sending at least ``min_share`` of all records with a tower id.

    Counts per tower are exact (a partial aggregate keeps one row per tower
    and task, so the heavy hitters themselves never skew the shuffle).  They are
    stored, so that the total is their sum and the topic is decoded once.
    """
    per_tower = decoded.where(F.col("tower_id").isNotNull()).groupBy("tower_id") \
        .agg(F.count(F.lit(1)).alias("messages_est")).checkpoint(eager=True)
    total = per_tower.agg(F.sum("messages_est")).first()[0]
    if not total:
        return per_tower.select("tower_id", "messages_est", F.lit(None).cast("double").alias("share_est")).limit(0)
    return (
        per_tower.where(F.col("messages_est") >= F.lit(min_share * total))
        .select("tower_id", "messages_est",
                (F.col("messages_est").cast("double") / F.lit(float(total))).alias("share_est"))
    )
