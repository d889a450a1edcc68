"""Dashboard layers over the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.functions import rules


def alert_map(realtime: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each served tower alert with the latest weather verdict for its tower
    and alert type, a map category and a marker colour.

    The enriched side is first reduced to one row per (tower, alert type)
    with ``max_by`` on (created_at, id), so the join is many-to-one and the
    row count equals the served alerts'.
    """
    latest = (
        enriched.where(F.col("tower_id").isNotNull())
        .groupBy("tower_id", "alert_type")
        .agg(F.max_by(F.struct("weather_impact", "conclusion"), F.struct("created_at", "id")).alias("_v"))
        .select("tower_id", "alert_type", "_v.weather_impact", "_v.conclusion")
    )
    out = realtime.where(F.col("tower_id").isNotNull()).join(latest, ["tower_id", "alert_type"], "left")
    category = rules.map_category("alert_type", "weather_impact")
    return out.select(
        "id", "tower_id", "operator", "area", "lat", "lon", "alert_type", "weather_impact", "conclusion",
        category.alias("category"), rules.map_colour(category).alias("colour"),
    )
