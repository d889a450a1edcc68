"""Which working towers still cover the places of a regional outage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators.outage_followups import OUTAGE_KEY
from towerscope.operators.towers import EARTH_RADIUS_M, haversine_m
from towerscope.operators.weather import LOCATION

AXES = ["x", "y", "z"]


def _on_globe(lat: str, lon: str) -> list[Column]:
    """A position in metres from the centre of the earth, where no pole or date line is special."""
    up, round_ = F.radians(lat), F.radians(lon)
    return [axis * EARTH_RADIUS_M for axis in (F.cos(up) * F.cos(round_), F.cos(up) * F.sin(round_), F.sin(up))]


def covering_towers(places: DataFrame, towers: DataFrame, same: list[str]) -> DataFrame:
    """Each place (``same``, lat, lon) with every tower in whose range it lies and whose ``same`` columns are equal.

    Towers are entered in cubes at least twice as wide as their range, so each lies in eight at
    most, and a place looks into one cube for each width in use.  No other pairs are made.
    """
    reach = F.col("range") + 1.0  # a metre more than needed, against rounding
    entered = towers.select("tower_id", *same, "range", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"),
                            F.ceil(F.log2(2 * reach)).alias("level"),
                            *(at.alias(axis) for axis, at in zip(AXES, _on_globe("lat", "lon"))))
    for axis in AXES:
        first, last = (F.floor(edge / F.pow(F.lit(2.0), "level")) for edge in (F.col(axis) - reach, F.col(axis) + reach))
        entered = entered.withColumn(axis, F.explode(F.sequence(first, last)))
    levels = F.broadcast(entered.select("level").distinct())  # one row per power of two among the ranges
    asked = places.crossJoin(levels).select("*", *(F.floor(at / F.pow(F.lit(2.0), "level")).alias(axis)
                                                   for axis, at in zip(AXES, _on_globe(*LOCATION))))
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"))
    return asked.join(entered, [*same, "level", *AXES]).withColumn("distance_m", distance) \
        .where(F.col("distance_m") <= F.col("range")).select(*same, *LOCATION, "tower_id", "distance_m")


def outage_backup_towers(valid: DataFrame, towers: DataFrame, window: str = rules.OUTAGE_WINDOW,
                         min_towers: int = rules.OUTAGE_MIN_TOWERS) -> DataFrame:
    """The nearest working tower of the same operator for each degraded place of each outage.

    A tower works in a window if it sent readings and none was degraded.  Readings are first
    combined per tower, place and window, which everything else is built on.  Places meet only
    towers that work in their window, and each task keeps the nearest it finds, so what is
    shuffled grows with the readings and not with the number of towers that cover a place.
    """
    seen = valid.where(F.col("event_time").isNotNull()).groupBy(
        "area", "operator", F.window("event_time", window).alias("w"), "tower_id", *LOCATION
    ).agg(F.max(rules.counts_toward_outage()).alias("bad")).withColumn("window_start", F.col("w.start")) \
        .drop("w").checkpoint(eager=True)
    degraded = seen.where("bad")
    outages = degraded.groupBy(*OUTAGE_KEY).agg(F.countDistinct("tower_id").alias("towers")) \
        .where(F.col("towers") >= min_towers)
    located = degraded.where((F.col("lat") != 0) & (F.col("lon") != 0)).select(*OUTAGE_KEY, *LOCATION).distinct()
    places = located.alias("p").join(outages.alias("o"), [F.col(f"p.{name}").eqNullSafe(F.col(f"o.{name}"))
                                                          for name in OUTAGE_KEY], "left_semi")
    working = seen.where(F.col("tower_id").isNotNull()).groupBy("tower_id", "window_start").agg(F.max("bad").alias("bad")) \
        .where("not bad").select("tower_id", "window_start") \
        .join(outages.select("window_start").distinct(), "window_start", "left_semi")
    same = ["operator", "window_start"]
    asked = places.where(F.col("operator").isNotNull()).select(*same, *LOCATION).distinct()
    nearest = covering_towers(asked, working.join(towers, "tower_id"), same).groupBy(*same, *LOCATION) \
        .agg(F.min(F.struct("distance_m", "tower_id")).alias("nearest"))
    return places.join(nearest, [*same, *LOCATION], "left").select(
        *OUTAGE_KEY, *LOCATION, F.col("nearest.tower_id").alias("backup_tower_id"), "nearest.distance_m")
