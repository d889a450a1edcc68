"""Inventory marts built from a tower file (any of the two cleaners' output).

Marts read only tower_id, operator, radio, lat, lon and area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from towerscope.functions import rules


def _radio_count(name: str):
    return F.count(F.when(F.col("radio") == name, 1))


def tower_health_scores(towers: DataFrame) -> DataFrame:
    """Score each tower by radio and operator, best first (tower_health_scores)."""
    return (
        towers.select(
            "tower_id", "operator", "radio", "lat", "lon", "area",
            rules.radio_score().alias("radio_score"),
            rules.operator_rank().alias("operator_rank"),
            rules.health_score().alias("health_score"),
        )
        .orderBy(F.col("health_score").desc())
    )


def operator_performance(towers: DataFrame) -> DataFrame:
    """Radio mix, areas and LTE rank per operator (operator_performance).

    The rank window runs over the aggregated rows, one per operator, so its
    single partition holds a handful of rows at any data size.
    """
    agg = towers.groupBy("operator").agg(
        F.count(F.lit(1)).alias("total_towers"),
        _radio_count("LTE").alias("lte_towers"),
        _radio_count("UMTS").alias("umts_towers"),
        _radio_count("GSM").alias("gsm_towers"),
        F.countDistinct("area").alias("areas_covered"),
    )
    pct = agg.select(
        "operator", "total_towers", "lte_towers", "umts_towers", "gsm_towers",
        rules.share_percent(F.col("lte_towers"), F.col("total_towers")).alias("lte_pct"),
        rules.share_percent(F.col("umts_towers"), F.col("total_towers")).alias("umts_pct"),
        rules.share_percent(F.col("gsm_towers"), F.col("total_towers")).alias("gsm_pct"),
        "areas_covered",
    )
    rank = F.rank().over(Window.orderBy(F.col("lte_pct").desc())).cast("long")
    return pct.withColumn("performance_rank", rank).orderBy("performance_rank", "operator")


def regional_risk_index(towers: DataFrame) -> DataFrame:
    """LTE coverage, risk level and risk score per area (regional_risk_index)."""
    agg = towers.groupBy("area").agg(
        F.count(F.lit(1)).alias("total_towers"),
        _radio_count("LTE").alias("lte_count"),
        _radio_count("UMTS").alias("umts_count"),
        _radio_count("GSM").alias("gsm_count"),
    )
    pct = rules.share_percent(F.col("lte_count"), F.col("total_towers"))
    return (
        agg.withColumn("lte_coverage_pct", pct)
        .withColumn("risk_level", rules.risk_level(F.col("lte_coverage_pct")))
        .withColumn("risk_score", rules.round_half_up(F.lit(100.0) - F.col("lte_coverage_pct")))
        .select("area", "total_towers", "lte_count", "umts_count", "gsm_count",
                "lte_coverage_pct", "risk_level", "risk_score")
        .orderBy(F.col("risk_score").desc(), "area")
    )


def health_by_operator(health: DataFrame) -> DataFrame:
    """Mean health score and tower count per operator (health_by_operator)."""
    return health.groupBy("operator").agg(
        F.count(F.lit(1)).alias("towers"),
        F.avg("health_score").alias("mean_health_score"),
    )
