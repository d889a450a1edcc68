"""Data-quality routing of decoded telemetry (stream-safe)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.schemas import DECODED_COLUMNS
from towerscope.sources.telemetry import decode

ROUTED_COLUMNS = DECODED_COLUMNS + ["route"]
# Fields that decide a record's route.
ROUTE_FIELDS = ["signal_strength", "latency_ms", "connected_users"]


def with_route(decoded: DataFrame) -> DataFrame:
    """Add ``route``: valid, dead_letter or unclassified.  The three routes
    partition the input; corrupt rows are unclassified."""
    return decoded.withColumn("route", rules.route())


def validate(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Decode topic records and route them (validate_tower_events).

    ``fields`` names the reading fields that a job uses besides those that decide the route.
    """
    return with_route(decode(messages, None if fields is None else {*fields, *ROUTE_FIELDS}))


def valid_rows(routed: DataFrame) -> DataFrame:
    """Rows routed valid."""
    return routed.where(F.col("route") == rules.ROUTE_VALID)


def dead_letter_rows(routed: DataFrame) -> DataFrame:
    """Rows routed to the dead-letter output."""
    return routed.where(F.col("route") == rules.ROUTE_DEAD_LETTER)


def valid_readings(messages: DataFrame) -> DataFrame:
    """Valid decoded readings of raw topic records."""
    return valid_rows(validate(messages))


def dead_letter_reasons(routed: DataFrame) -> DataFrame:
    """Dead letters per operator, UTC hour and broken rule; a row breaking two
    rules counts under both (dead_letter_reasons)."""
    reasons = F.array_compact(F.array(
        F.when(rules.signal_below_range(), F.lit("signal_below_range")),
        F.when(rules.signal_above_range(), F.lit("signal_above_range")),
        F.when(rules.latency_not_positive(), F.lit("latency_not_positive")),
        F.when(rules.users_negative(), F.lit("users_negative")),
    ))
    return (
        dead_letter_rows(routed)
        .select("operator", rules.utc_hour("event_time").alias("hour"), F.explode(reasons).alias("reason"))
        .groupBy("operator", "hour", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def corrupt_message_report(decoded: DataFrame) -> DataFrame:
    """Unusable records per partition and publish hour (corrupt_message_report)."""
    not_corrupt = ~F.col("corrupt")
    grouped = decoded.groupBy("partition", rules.utc_hour("published_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("corrupt"), 1)).alias("corrupt"),
        F.count(F.when(not_corrupt & F.col("event_time").isNull(), 1)).alias("no_event_time"),
        F.count(F.when(not_corrupt & F.col("tower_id").isNull(), 1)).alias("no_tower_id"),
        F.min(F.when(F.col("corrupt"), F.col("offset"))).alias("example_offset"),
    )
    return grouped.where((F.col("corrupt") + F.col("no_event_time") + F.col("no_tower_id")) > 0)


def stream_quality_rate(routed: DataFrame, window: str = rules.OUTAGE_WINDOW) -> DataFrame:
    """Rows per route and dead-letter share per event-time window (stream-safe
    when the input carries a watermark)."""
    w = F.window("event_time", window)
    return (
        routed.where(F.col("event_time").isNotNull())
        .groupBy(w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("route") == rules.ROUTE_VALID, 1)).alias("valid"),
            F.count(F.when(F.col("route") == rules.ROUTE_DEAD_LETTER, 1)).alias("dead_letter"),
            F.count(F.when(F.col("route") == rules.ROUTE_UNCLASSIFIED, 1)).alias("unclassified"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "rows", "valid", "dead_letter", "unclassified",
            (F.col("dead_letter").cast("double") * 100.0 / F.col("rows").cast("double")).alias("dead_letter_pct"),
        )
    )
