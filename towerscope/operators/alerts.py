"""Tower alerts, the shared alert feed and its JSON encoding (stream-safe)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators.quality import valid_rows
from towerscope.schemas import ALERT_JSON_KEYS, FEED_COLUMNS, TOWER_ALERT_COLUMNS

# ISO 8601 with microseconds, so encoded times decode to the same value.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def with_alert_flag(valid: DataFrame, name: str = "alerted") -> DataFrame:
    """Mark valid readings that raise a tower alert."""
    return valid.withColumn(name, rules.is_alert())


def tower_alerts_from_valid(valid: DataFrame) -> DataFrame:
    """One labelled alert per anomalous valid reading; no suppression."""
    return (
        valid.where(rules.is_alert())
        .withColumn("alert_type", rules.alert_type())
        .select(*TOWER_ALERT_COLUMNS)
    )


def tower_alerts(routed: DataFrame) -> DataFrame:
    """Alerts from routed readings (tower_alerts)."""
    return tower_alerts_from_valid(valid_rows(routed))


def alert_feed(alerts: DataFrame, outages: DataFrame) -> DataFrame:
    """Tower alerts and regional outages in one feed, matched by name and
    padded with nulls (regional_alert_feed)."""
    return alerts.unionByName(outages, allowMissingColumns=True).select(*FEED_COLUMNS)


def encode_alerts(feed: DataFrame) -> DataFrame:
    """One JSON object per feed row with every key present, nulls written as
    JSON null (encode_alert_json)."""
    record = F.struct(*[F.col(k) for k in ALERT_JSON_KEYS])
    return feed.select(
        F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}).alias("value")
    )


def recent_alerts(alerts: DataFrame, n: int = 50) -> DataFrame:
    """The n newest alerts of each operator by event time (recent_alerts).

    A per-operator top-n: Spark plans it as a window group limit, which keeps
    at most n rows per operator in each task before the shuffle, so a busy
    operator costs no more than a quiet one.
    """
    from pyspark.sql.window import Window

    order = Window.partitionBy("operator").orderBy(
        F.col("event_time").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    return (
        alerts.where(F.col("event_time").isNotNull() & F.col("operator").isNotNull())
        .withColumn("recency", F.row_number().over(order))
        .where(F.col("recency") <= n)
        .select("operator", "recency", "partition", "offset", "tower_id", "area", "event_time",
                "alert_type", "signal_strength", "latency_ms", "connected_users", "call_drop_rate")
    )
