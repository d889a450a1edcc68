"""Cross-checks between telemetry and the tower inventory.

Telemetry is always reduced to one row per tower (or tower and hour) before
it meets the inventory, so joins see the inventory's cardinality on both
sides and a tower that floods the topic cannot skew them.  Join strategy is
left to Spark: AQE broadcasts the smaller side when its measured size
allows and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators.outages import outage_tower_members, regional_outages


def unknown_tower_readings(valid: DataFrame, towers: DataFrame) -> DataFrame:
    """Per tower missing from the inventory: readings, operators, first and last reading."""
    per_tower = valid.where(F.col("tower_id").isNotNull()).groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("operator").alias("operators"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    known = towers.select("tower_id").where(F.col("tower_id").isNotNull()).distinct()
    return per_tower.join(known, "tower_id", "left_anti")


def silent_towers(valid: DataFrame, towers: DataFrame) -> DataFrame:
    """Distinct inventory rows whose tower sent no valid reading."""
    reporting = valid.where(F.col("tower_id").isNotNull()).select("tower_id").distinct()
    return towers.distinct().join(reporting, "tower_id", "left_anti")


def telemetry_inventory_mismatch(valid: DataFrame, towers: DataFrame) -> DataFrame:
    """Readings of inventory towers whose operator, area and position match
    no inventory row of that tower (null equals null, exact text)."""
    attrs = ["operator", "area", "lat", "lon"]
    # Read twice below (distinct combinations, then the matching readings).
    valid = valid.select("partition", "offset", "tower_id", *attrs).checkpoint(eager=True)
    inv = towers.select("tower_id", *attrs).distinct()
    inv_ids = inv.select("tower_id").distinct()
    combos = valid.where(F.col("tower_id").isNotNull()).select("tower_id", *attrs).distinct() \
        .join(inv_ids, "tower_id", "left_semi")
    i = inv.alias("i")
    c = combos.alias("c")
    cond = [F.col("c.tower_id") == F.col("i.tower_id")] + [F.col(f"c.{a}").eqNullSafe(F.col(f"i.{a}")) for a in attrs]
    bad = c.join(i, cond, "left_anti")
    r = valid.alias("r")
    b = bad.alias("b")
    cond2 = [F.col("r.tower_id") == F.col("b.tower_id")] + [F.col(f"r.{a}").eqNullSafe(F.col(f"b.{a}")) for a in attrs]
    return r.join(b, cond2, "left_semi").select("partition", "offset", "tower_id", *attrs)


def reporting_coverage_hourly(valid: DataFrame, towers: DataFrame) -> DataFrame:
    """Share of each area and operator's inventory towers reporting per hour.

    The hour range is fetched first (two timestamps); each inventory group is
    then expanded over it with ``sequence``, so the grid is generated per
    group row rather than by joining two tables.
    """
    # Read twice below (hour range, reporting towers).
    timed = valid.where(F.col("event_time").isNotNull()).select("tower_id", "event_time").checkpoint(eager=True)
    span = timed.agg(rules.utc_hour(F.min("event_time")).alias("h0"), rules.utc_hour(F.max("event_time")).alias("h1")).first()
    inv = towers.where(F.col("tower_id").isNotNull()).select("area", "operator", "tower_id").distinct()
    groups = inv.groupBy("area", "operator").agg(F.count(F.lit(1)).alias("inventory_towers"))
    if span is None or span["h0"] is None:
        hours = F.array().cast("array<timestamp>")
    else:
        hours = F.sequence(F.lit(span["h0"]), F.lit(span["h1"]), F.expr("INTERVAL 1 HOUR"))
    grid = groups.select("area", "operator", "inventory_towers", F.explode(hours).alias("hour"))
    seen = timed.where(F.col("tower_id").isNotNull()) \
        .select("tower_id", rules.utc_hour("event_time").alias("hour")).distinct()
    reporting = inv.join(seen, "tower_id").groupBy("area", "operator", "hour") \
        .agg(F.countDistinct("tower_id").alias("reporting_towers"))
    key = [F.col("g.area").eqNullSafe(F.col("r.area")), F.col("g.operator").eqNullSafe(F.col("r.operator")),
           F.col("g.hour") == F.col("r.hour")]
    joined = grid.alias("g").join(reporting.alias("r"), key, "left")
    return joined.select(
        F.col("g.area").alias("area"), F.col("g.operator").alias("operator"), F.col("g.hour").alias("hour"),
        F.col("g.inventory_towers").alias("inventory_towers"),
        F.coalesce(F.col("r.reporting_towers"), F.lit(0)).cast("long").alias("reporting_towers"),
    ).withColumn("coverage_pct", F.col("reporting_towers").cast("double") * 100.0 / F.col("inventory_towers").cast("double"))


def tower_scorecard(valid: DataFrame, health: DataFrame) -> DataFrame:
    """Static health score beside observed alerting and outage involvement."""
    # Read twice below (per-tower counts, outage membership).
    valid = valid.select("tower_id", "area", "operator", "event_time", "signal_strength", "call_drop_rate",
                         "latency_ms").checkpoint(eager=True)
    static = health.where(F.col("tower_id").isNotNull()).groupBy("tower_id").agg(F.max("health_score").alias("health_score"))
    observed = valid.where(F.col("tower_id").isNotNull()).groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("_readings"), F.count(F.when(rules.is_alert(), 1)).alias("_alerts"))
    involvement = outage_tower_members(valid).groupBy("tower_id").agg(F.count(F.lit(1)).alias("_outages"))
    out = static.join(observed, "tower_id", "left").join(involvement, "tower_id", "left")
    readings = F.coalesce(F.col("_readings"), F.lit(0)).cast("long")
    alerts = F.coalesce(F.col("_alerts"), F.lit(0)).cast("long")
    return out.select(
        "tower_id", "health_score", readings.alias("readings"), alerts.alias("alert_readings"),
        F.when(readings > 0, alerts.cast("double") / readings.cast("double")).alias("alert_rate"),
        F.coalesce(F.col("_outages"), F.lit(0)).cast("long").alias("outage_windows"),
    )


def area_risk_vs_outages(risk: DataFrame, valid: DataFrame, alerts: DataFrame) -> DataFrame:
    """Risk rating per area beside its outage windows and alerting readings."""
    outs = regional_outages(valid).groupBy("area").agg(
        F.count(F.lit(1)).alias("_windows"), F.max("affected_towers").alias("max_affected_towers"))
    alert_counts = alerts.groupBy("area").agg(F.count(F.lit(1)).alias("_alerts"))
    return (
        risk.select("area", "risk_level", "risk_score")
        .join(outs, "area", "left").join(alert_counts, "area", "left")
        .select("area", "risk_level", "risk_score",
                F.coalesce(F.col("_windows"), F.lit(0)).cast("long").alias("outage_windows"),
                "max_affected_towers",
                F.coalesce(F.col("_alerts"), F.lit(0)).cast("long").alias("alert_readings"))
    )
