"""Towers that cover a place."""

from __future__ import annotations

from towerscope.operators.coverage import covering_towers


def test_places_meet_only_towers_of_their_operator_and_window(spark):
    places = spark.createDataFrame([("WE", 1, 30.0, 31.0), ("WE", 2, 30.0, 31.0)],
                                   "operator string, window int, lat double, lon double")
    towers = spark.createDataFrame([
        (10, "WE", 1, 30.001, 31.0, 500), (11, "WE", 2, 30.002, 31.0, 500), (12, "WE", 2, 30.1, 31.0, 500),
        (13, "Orange", 1, 30.0, 31.0, 500), (14, "WE", 1, 30.1, 31.0, 20_000),
    ], "tower_id bigint, operator string, window int, lat double, lon double, range int")
    found = covering_towers(places, towers, ["operator", "window"]).collect()
    assert sorted((row["window"], row["tower_id"]) for row in found) == [(1, 10), (1, 14), (2, 11)]
    assert {row["tower_id"]: round(row["distance_m"]) for row in found}[10] == 111
