"""The live lookup asks each location once and yields replies that parse
like stored ones."""

from __future__ import annotations

import json
import time

from pyspark.sql import functions as F

from towerscope.operators.weather_lookup import fetch_alert_weather, lookup_current_weather
from towerscope.schemas import WEATHER_REPLY
from towerscope.sources.weather import parse_replies


def _fake_fetch(lat, lon):
    # Made-up service replies for the test: one location times out, one lacks a reading.
    if lat < 0:
        return 0, None
    current = {"temperature_2m": 20.5, "wind_speed_10m": 12.0, "rain": 0.4, "cloud_cover": 30}
    if lon > 100:
        current.pop("rain")
    return 200, json.dumps({"latitude": lat, "longitude": lon, "current": current})


def test_lookup_asks_each_location_once(spark):
    locations = spark.createDataFrame(
        [(30.0, 31.0), (30.0, 31.0), (-1.0, 31.0), (29.0, 120.0), (None, 31.0)], "lat double, lon double")
    replies = lookup_current_weather(locations.repartition(3), _fake_fetch, per_second=1000).persist()
    assert replies.count() == 3
    assert replies.select("request_id").distinct().count() == 3
    parsed = {(r["lat"], r["lon"]): r for r in parse_replies(replies).collect()}
    assert parsed[(30.0, 31.0)]["complete"] and parsed[(30.0, 31.0)]["temperature"] == 20.5
    assert parsed[(-1.0, 31.0)]["status"] == 0 and not parsed[(-1.0, 31.0)]["complete"]
    assert parsed[(29.0, 120.0)]["rain"] is None and parsed[(29.0, 120.0)]["wind_speed"] == 12.0
    assert replies.where(F.col("requested_at").isNull()).count() == 0


def test_slow_and_failing_requests_keep_their_location(spark, tmp_path):
    def fetch(lat, lon):
        # Made-up service: one location hangs, one fails, one is refused with a body.
        if lat == 1:
            time.sleep(30)
        if lat == 2:
            raise OSError("no route")
        return (500 if lat == 3 else 200), json.dumps({"current": {"temperature_2m": 1, "wind_speed_10m": 2, "rain": 3, "cloud_cover": 4}})

    stored = f"{tmp_path}/weather_replies.parquet"
    spark.createDataFrame([(41, 9.0, 9.0, None, 0, None)], WEATHER_REPLY).write.parquet(stored)
    alerts = spark.createDataFrame([(float(i), 1.0) for i in (0, 1, 2, 3, 4, 5, 5)] + [(None, 1.0)], "lat double, lon double")
    began = time.monotonic()
    got = {row["lat"]: row for row in fetch_alert_weather(alerts, stored, fetch, per_second=4, timeout=0.5).collect()}
    assert 1.2 <= time.monotonic() - began < 25  # five locations at four a second, none waited for
    assert {lat: (row["status"], row["rain"], row["complete"]) for lat, row in got.items()} == {
        1: (0, None, False), 2: (0, None, False), 3: (500, None, False), 4: (200, 3.0, True), 5: (200, 3.0, True)}
    ids = [row["request_id"] for row in spark.read.parquet(stored).collect()]
    assert len(set(ids)) == 6 and min(ids) == 41
