"""Regional outage detection and its follow-ups.

An outage is an area, operator and 10-minute event-time window (epoch
aligned, start inclusive) in which at least three distinct towers sent a
degraded valid reading (weak signal or high drop rate; latency ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from towerscope.functions import rules
from towerscope.schemas import OUTAGE_COLUMNS


def outage_readings(valid: DataFrame) -> DataFrame:
    """Valid readings with an event time that count toward an outage."""
    return valid.where(F.col("event_time").isNotNull() & rules.counts_toward_outage())


def outage_candidate_groups(valid: DataFrame, window: str = rules.OUTAGE_WINDOW,
                            min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """Every area, operator and window with degraded readings, before the
    tower-count test (outage_candidate_groups).

    The distinct tower count is planned as a two-level aggregate: readings
    are first combined per (group, tower) on the map side, so a tower that
    floods one group never ships its raw rows through the shuffle.
    """
    w = F.window("event_time", window)
    grouped = (
        outage_readings(valid)
        .groupBy("area", "operator", w.alias("w"))
        .agg(
            F.countDistinct("tower_id").alias("affected_towers"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("signal_strength").alias("avg_signal"),
            F.avg("call_drop_rate").alias("avg_drop_rate"),
        )
    )
    return grouped.select(
        "area", "operator",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "affected_towers", "readings", "avg_signal", "avg_drop_rate",
        (F.col("affected_towers") >= min_towers).alias("is_outage"),
    )


def regional_outages(valid: DataFrame, window: str = rules.OUTAGE_WINDOW,
                     min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """Batch outage rule over valid readings (regional_outages in batch)."""
    return (
        outage_candidate_groups(valid, window, min_towers)
        .where(F.col("is_outage"))
        .withColumn("alert_type", F.lit(rules.REGIONAL_OUTAGE))
        .select(*OUTAGE_COLUMNS)
    )


def streaming_regional_outages(valid: DataFrame, window: str = rules.OUTAGE_WINDOW,
                               delay: str = rules.WATERMARK_DELAY,
                               min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """Outage rule for a stream of valid readings, emitted once per window.

    The watermark is declared on all valid readings and the degradation test
    sits inside the aggregates rather than in a filter: a filter in front of
    the watermark would let only degraded readings advance event time, and a
    window followed by recovery would never close.  The exact distinct tower
    set is kept as a set in state, bounded by the towers of one group.
    """
    cond = rules.counts_toward_outage()
    w = F.window("event_time", window)
    grouped = (
        valid.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .groupBy("area", "operator", w.alias("w"))
        .agg(
            F.size(F.collect_set(F.when(cond, F.col("tower_id")))).cast("long").alias("affected_towers"),
            F.avg(F.when(cond, F.col("signal_strength"))).alias("avg_signal"),
            F.avg(F.when(cond, F.col("call_drop_rate"))).alias("avg_drop_rate"),
        )
    )
    return (
        grouped.where(F.col("affected_towers") >= min_towers)
        .select(
            "area", "operator",
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "affected_towers", "avg_signal", "avg_drop_rate",
            F.lit(rules.REGIONAL_OUTAGE).alias("alert_type"),
        )
    )


def outage_tower_members(valid: DataFrame, window: str = rules.OUTAGE_WINDOW,
                         min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """The towers behind each outage, with their degraded readings and worst
    signal (outage_tower_members).

    Per (group, tower) figures are one aggregate; the tower count per group
    is a window over those already-reduced rows, so no reading is joined back.
    """
    w = F.window("event_time", window)
    per_tower = (
        outage_readings(valid)
        .where(F.col("tower_id").isNotNull())
        .groupBy("area", "operator", w.alias("w"), "tower_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("signal_strength").alias("min_signal"))
    )
    group = Window.partitionBy("area", "operator", "w")
    return (
        per_tower.withColumn("_towers", F.count(F.lit(1)).over(group))
        .where(F.col("_towers") >= min_towers)
        .select("area", "operator", F.col("w.start").alias("window_start"), "tower_id", "readings", "min_signal")
    )


def _numbered_episodes(outages: DataFrame) -> DataFrame:
    """Outage windows with the number of their episode within area and operator.

    Outage rows are few (one per group and window at most), so the ordered
    window per area and operator stays small however much telemetry there is.
    """
    order = Window.partitionBy("area", "operator").orderBy("window_start")
    return outages.withColumn(
        "_new", F.coalesce(F.lag("window_end").over(order) != F.col("window_start"), F.lit(True)).cast("int")
    ).withColumn("_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def outage_episodes(outages: DataFrame) -> DataFrame:
    """Chain back-to-back outage windows of one area and operator into episodes."""
    return (
        _numbered_episodes(outages).groupBy("area", "operator", "_episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).alias("windows"),
            F.max("affected_towers").alias("max_affected_towers"),
            F.min("avg_signal").alias("min_avg_signal"),
        )
        .drop("_episode")
    )


RECOVERY_HORIZON_HOURS = 6


def outage_recovery(valid: DataFrame, horizon_hours: int = RECOVERY_HORIZON_HOURS) -> DataFrame:
    """For each outage episode, when its towers sent a healthy reading again.

    A tower recovers at its first valid reading at or after the episode end
    that does not count toward an outage, within ``horizon_hours``.  One row
    per episode: its towers, how many recovered, the last recovery and the
    minutes from episode end until every tower had recovered (null when some
    tower did not recover within the horizon).

    Towers find their episode by the outage window they were degraded in.
    Each member tower is expanded to the few hour buckets of its horizon and
    met with healthy readings by equality on (tower, hour), so no reading is
    paired with more than the episodes that need that hour of that tower.
    """
    key = ["area", "operator"]
    episode = Window.partitionBy(*key, "_episode")
    windows = _numbered_episodes(regional_outages(valid)).select(
        *key, "window_start", F.min("window_start").over(episode).alias("episode_start"),
        F.max("window_end").over(episode).alias("episode_end"))
    members = outage_tower_members(valid).select(*key, "window_start", "tower_id")
    cond = [F.col(f"e.{k}").eqNullSafe(F.col(f"m.{k}")) for k in [*key, "window_start"]]
    towers = (
        windows.alias("e").join(members.alias("m"), cond, "inner")
        .select(*[F.col(f"e.{k}").alias(k) for k in key], "e.episode_start", "e.episode_end", "m.tower_id")
        .distinct()
    )
    horizon = F.expr(f"INTERVAL {horizon_hours} HOURS")
    hours = towers.withColumn(
        "_hour", F.explode(F.sequence(F.date_trunc("hour", "episode_end"),
                                      F.date_trunc("hour", F.col("episode_end") + horizon), F.expr("INTERVAL 1 HOUR"))))
    healthy = (
        valid.where(F.col("tower_id").isNotNull() & F.col("event_time").isNotNull() & ~rules.counts_toward_outage())
        .select("tower_id", "event_time", F.date_trunc("hour", "event_time").alias("_hour"))
    )
    needed = hours.select("tower_id", "_hour").distinct()
    candidates = healthy.join(needed, ["tower_id", "_hour"], "left_semi")
    first = (
        hours.join(candidates, ["tower_id", "_hour"], "inner")
        .where((F.col("event_time") >= F.col("episode_end")) & (F.col("event_time") < F.col("episode_end") + horizon))
        .groupBy(*key, "episode_start", "episode_end", "tower_id")
        .agg(F.min("event_time").alias("_recovered_at"))
    )
    per_tower = towers.alias("t").join(
        first.alias("f"),
        [F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in [*key, "episode_start", "episode_end", "tower_id"]],
        "left",
    ).select("t.*", "f._recovered_at")
    out = per_tower.groupBy(*key, "episode_start", "episode_end").agg(
        F.count(F.lit(1)).alias("towers"),
        F.count("_recovered_at").alias("recovered_towers"),
        F.max("_recovered_at").alias("last_recovery"),
    )
    minutes = (F.unix_micros("last_recovery") - F.unix_micros("episode_end")).cast("double") / 6e7
    return out.withColumn("recovery_minutes", F.when(F.col("recovered_towers") == F.col("towers"), minutes))
