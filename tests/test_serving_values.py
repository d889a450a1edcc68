"""What the dashboard's tables and files hold, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

from towerscope.operators.dashboard import alert_map
from towerscope.plans import inventory_jobs
from towerscope.schemas import RAW_CELL, WEATHER_REPLY
from towerscope.sinks.files import read_latest_csv
from towerscope.sinks.serving import enriched_alert_rows


def test_served_alerts_have_their_weather_at_the_top_level(spark):
    rows = [(7, "WE", 3, "WEAK_SIGNAL", (20.5, 41.0, 6.0, 90, "HIGH"), "why"), (8, None, None, "OVERLOADED", None, None)]
    enriched = spark.createDataFrame(
        rows, "tower_id bigint, operator string, area bigint, alert_type string, weather struct<temperature:double,"
        "wind_speed:double,rain:double,cloud_cover:int,weather_impact:string>, conclusion string")
    assert [tuple(row) for row in enriched_alert_rows(enriched).orderBy("tower_id").collect()] == [
        (7, "WE", 3, "WEAK_SIGNAL", "HIGH", "why", 6.0, 41.0, 90), (8, None, None, "OVERLOADED", None, None, None, None, None)]


def test_map_colours(spark):
    kinds = {"WEAK_SIGNAL": "yellow", "HIGH_DROP_RATE": "red", "HIGH_LATENCY": "orange", "OVERLOADED": "blue"}
    alerts = [(i, i, "WE", 1, 1.0, 1.0, kind) for i, kind in enumerate([*kinds, "WEAK_SIGNAL", "OVERLOADED", "WEAK_SIGNAL"])]
    realtime = spark.createDataFrame(alerts, "id bigint, tower_id bigint, operator string, area bigint, lat double, lon double, alert_type string")
    at = dt.datetime(2026, 3, 2)
    verdicts = [(1, 4, "WEAK_SIGNAL", "LOW", "a", at), (2, 4, "WEAK_SIGNAL", "MEDIUM", "b", at), (3, 5, "OVERLOADED", "HIGH", "c", at),
                (4, 6, "WEAK_SIGNAL", "LOW", "d", at)]
    enriched = spark.createDataFrame(
        verdicts, "id bigint, tower_id bigint, alert_type string, weather_impact string, conclusion string, created_at timestamp")
    got = {row["id"]: (row["category"], row["colour"]) for row in alert_map(realtime, enriched).collect()}
    assert got == dict(enumerate([*kinds.items(), ("WEATHER_RELATED", "purple"), ("WEATHER_RELATED", "purple"), ("WEAK_SIGNAL", "yellow")]))


def test_marts_are_rebuilt_as_tables(spark, tmp_path):
    database = f"marts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/marts'")
    schema = "tower_id bigint, operator string, radio string, lat double, lon double, area bigint"
    towers = [(1, "WE", "LTE", 30.0, 31.0, 10), (2, "WE", "GSM", 30.5, 31.5, 10), (3, None, "LTE", 30.5, 31.5, 11)]
    for rows in (towers[:1], towers):  # the second time replaces the first
        names = inventory_jobs.rebuild_marts(spark, spark.createDataFrame(rows, schema), database)
        assert {name: spark.table(name).count() for name in names} == {
            f"{database}.tower_health_scores": len(rows), f"{database}.operator_performance": len({row[1] for row in rows}),
            f"{database}.regional_risk_index": len({row[5] for row in rows})}
    risk = {row["area"]: (row["lte_coverage_pct"], row["risk_level"]) for row in spark.table(f"{database}.regional_risk_index").collect()}
    assert risk == {10: (50.0, "MEDIUM"), 11: (100.0, "LOW")}


def test_snapshot_holds_the_weather_at_the_towers(spark, tmp_path):
    cells = [("LTE", 602, 1, 10, 1, 0, 31.0, 30.0, 500, 1, 1, 0, 0, 0), ("GSM", 602, 2, 10, 2, 0, 31.5, 30.5, 500, 1, 1, 0, 0, 0)]
    spark.createDataFrame(cells, RAW_CELL).write.option("header", True).csv(f"{tmp_path}/export")
    assert inventory_jobs.run_refresh_towers(spark, f"{tmp_path}/export", f"{tmp_path}/towers")
    body = '{"current": {"temperature_2m": 21.5, "wind_speed_10m": 8, "rain": 0, "cloud_cover": 7}}'
    at = dt.datetime(2026, 3, 2, 11, 30)
    replies = spark.createDataFrame([(1, 30.0, 31.0, at, 200, body), (2, 30.5, 31.5, at, 0, None)], WEATHER_REPLY)
    assert inventory_jobs.run_weather_snapshot(spark, f"{tmp_path}/towers", replies, f"{tmp_path}/weather", "2026-03-02 12:00:00")
    rows = read_latest_csv(spark, f"{tmp_path}/weather").collect()
    assert [(row["tower_id"], row["temperature"], row["fetched_at"]) for row in rows] == [("1", "21.5", "2026-03-02T11:30:00.000000")]
