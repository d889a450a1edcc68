"""Outages looked at again: what late readings change, when each was published,
and whether the weather explains it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators.lateness import ALLOWED_DISORDER_SECONDS
from towerscope.operators.outages import outage_readings
from towerscope.operators.weather import LOCATION, attach_weather_asof
from towerscope.schemas import OUTAGE_COLUMNS
from towerscope.sources.weather import READING_NAMES, parse_replies

OUTAGE_KEY = ["area", "operator", "window_start"]
_GROUP = [*OUTAGE_KEY, "window_end"]
REFRESH_SECONDS = 5


def _same_outage(left: str, right: str) -> list[Column]:
    return [F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}")) for name in OUTAGE_KEY]


def outage_revisions(arrivals: DataFrame, min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """Final outages beside what the live job saw of them.

    ``arrivals`` are the readings of ``readings_on_arrival``.  They are combined per
    tower first, so a tower that floods a window adds one row to its group.
    """
    per_tower = arrivals.where(rules.counts_toward_outage()).groupBy(*_GROUP, "tower_id").agg(
        F.max(~F.col("late")).alias("live"), F.count(F.when(F.col("late"), 1)).alias("late_readings"),
        *(f(name).alias(f"{f.__name__}_{name}") for name in ("signal_strength", "call_drop_rate")
          for f in (F.sum, F.count)))
    final = per_tower.groupBy(*_GROUP).agg(
        F.count(F.when(F.col("live"), F.col("tower_id"))).alias("live_towers"),
        F.count("tower_id").alias("affected_towers"), F.sum("late_readings").alias("late_readings"),
        (F.sum("sum_signal_strength") / F.sum("count_signal_strength")).alias("avg_signal"),
        F.try_divide(F.sum("sum_call_drop_rate"), F.sum("count_call_drop_rate")).alias("avg_drop_rate"))
    return final.where(F.col("affected_towers") >= min_towers).withColumn(
        "revision", F.when(F.col("live_towers") < min_towers, "MISSED")
        .when(F.col("late_readings") > 0, "CHANGED").otherwise("UNCHANGED"))


def outage_corrections(published: DataFrame, revisions: DataFrame) -> DataFrame:
    """Outages that ``published`` lacks or states with other figures, as they should read."""
    def differs(name: str) -> Column:
        gap = F.abs(F.col(f"r.{name}") - F.col(f"p.{name}")) > 1e-9
        return F.coalesce(gap, ~F.col(f"r.{name}").eqNullSafe(F.col(f"p.{name}")))

    revised = revisions.where("revision <> 'UNCHANGED'").withColumn("alert_type", F.lit(rules.REGIONAL_OUTAGE))
    wrong = F.col("p.window_start").isNull() | differs("affected_towers") | differs("avg_signal") \
        | differs("avg_drop_rate")
    return (revised.alias("r").join(published.alias("p"), _same_outage("r", "p"), "left").where(wrong)
            .select(*(F.col(f"r.{name}") for name in OUTAGE_COLUMNS)))


def corrected_outages(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """``published`` with missed outages added and changed ones replaced."""
    kept = published.alias("p").join(corrections.alias("c"), _same_outage("p", "c"), "left_anti")
    return kept.select(*OUTAGE_COLUMNS).unionByName(corrections.select(*OUTAGE_COLUMNS))


def outage_emit_delay(arrivals: DataFrame, revisions: DataFrame,
                      delay_seconds: int = ALLOWED_DISORDER_SECONDS,
                      min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """Time from the end of each live outage window to its publication.

    A window is published by the first reading, of any tower, that lies
    ``delay_seconds`` beyond its end.  Readings are reduced to the earliest arrival per
    window they can close; what is put in order is one row per window of the history.
    """
    closes = F.window(F.col("event_time") - F.expr(f"INTERVAL {delay_seconds} SECONDS"), rules.OUTAGE_WINDOW)
    live = revisions.where(F.col("live_towers") >= min_towers).select(*_GROUP)
    first = arrivals.groupBy(closes.alias("w")).agg(F.min("published_at").alias("at")) \
        .select(F.col("w.start").alias("window_end"), "at")
    ends = live.select("window_end").distinct().withColumn("at", F.lit(None).cast("timestamp"))
    timeline = first.unionByName(ends).groupBy("window_end").agg(F.min("at").alias("at"))
    onwards = Window.orderBy(F.desc("window_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    published = timeline.select("window_end", F.min("at").over(onwards).alias("published_at")) \
        .where(F.col("published_at").isNotNull())
    delay = (F.unix_micros("published_at") - F.unix_micros("window_end")) / 1e6
    return live.join(published, "window_end").select(
        *_GROUP, "published_at", delay.alias("delay_seconds"),
        F.greatest(F.floor(delay / REFRESH_SECONDS), F.lit(0)).cast("bigint").alias("refreshes_missed"))


def outage_weather_causes(valid: DataFrame, replies: DataFrame, window: str = rules.OUTAGE_WINDOW,
                          min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """Weather at the degraded towers of each outage when its window ended.

    The impact found at most locations counts for the outage, the more severe one if
    tied.  Outages without a usable position have none.
    """
    located = (F.col("lat") != 0) & (F.col("lon") != 0)
    degraded = (
        outage_readings(valid)
        .select("area", "operator", F.window("event_time", window).alias("w"), "tower_id",
                *(F.when(located, F.col(name)).alias(name) for name in LOCATION))
        .select("area", "operator", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "tower_id", *LOCATION)
        .distinct().checkpoint(eager=True))
    outages = degraded.groupBy(*_GROUP).agg(F.countDistinct("tower_id").alias("affected_towers")) \
        .where(F.col("affected_towers") >= min_towers)
    places = degraded.where(F.col("lat").isNotNull()).select(*OUTAGE_KEY, *LOCATION).distinct()
    sites = outages.alias("o").join(places.alias("s"), _same_outage("o", "s"), "left") \
        .select("o.*", *(F.col(f"s.{name}") for name in LOCATION))
    parsed = parse_replies(replies.join(places.select(*LOCATION).distinct(), LOCATION, "left_semi"))
    weather = attach_weather_asof(sites, parsed, "window_end") \
        .withColumn("impact", F.when(F.col("lat").isNotNull(), rules.weather_impact()))
    counts = weather.groupBy(*_GROUP, "affected_towers").agg(
        F.count("lat").alias("locations"),
        *(F.count(F.when(F.col("impact") == level.upper(), 1)).alias(level) for level in ("high", "medium", "low")),
        F.count(F.when(F.coalesce(*(F.col(name).cast("double") for name in READING_NAMES)).isNull(), F.col("lat")))
        .alias("no_weather"))
    most = F.greatest("high", "medium", "low")
    impact = F.when(F.col("locations") > 0, F.when(F.col("high") == most, "HIGH")
                    .when(F.col("medium") == most, "MEDIUM").otherwise("LOW"))
    return counts.withColumn("weather_impact", impact).select(
        *_GROUP, "affected_towers", "locations", "high", "medium", "no_weather", "weather_impact",
        rules.weather_conclusion().alias("conclusion"))
