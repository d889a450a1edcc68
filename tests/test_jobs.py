"""File-based inventory jobs end to end on files the test writes."""

from __future__ import annotations

from towerscope.plans import inventory_jobs
from towerscope.sinks.files import read_latest_csv
from towerscope.sinks.publish import latest_version
from towerscope.schemas import RAW_CELL

# Made-up export rows for the tests, not real cells.
ROWS = [
    ("LTE", 602, 2, 7, 1, 10, 31.2, 30.1, 1500, 20, 1, 1, 2, 0),
    ("GSM", 602, 7, 7, 2, 10, 31.3, 30.2, 1500, 20, 1, 1, 2, 0),
    ("UMTS", 601, 1, 8, 3, 10, 0.0, 30.3, 0, 20, 1, 1, 2, 0),
    ("LTE", 602, 3, 8, 4, 10, 31.4, 30.4, 900, 20, 1, 1, 2, 0),
]


def test_clean_and_refresh_jobs(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, RAW_CELL)
    raw.write.option("header", False).csv(str(tmp_path / "export"))
    report = inventory_jobs.run_clean_towers(spark, str(tmp_path / "export"), str(tmp_path / "towers"))
    assert report["funnel"] == {"total_rows": 4, "after_operator": 3, "after_coordinates": 2, "after_range": 2}
    assert {r["operator"]: r["towers"] for r in report["towers_per_operator"]} == {"Vodafone": 1, "e&": 1}
    assert read_latest_csv(spark, str(tmp_path / "towers_quarantine")).count() == 2

    assert not inventory_jobs.run_refresh_towers(spark, str(tmp_path / "missing"), str(tmp_path / "towers"))
    assert read_latest_csv(spark, str(tmp_path / "towers")).count() == 2
    raw.write.option("header", True).csv(str(tmp_path / "export_h"))
    assert inventory_jobs.run_refresh_towers(spark, str(tmp_path / "export_h"), str(tmp_path / "towers"))
    assert read_latest_csv(spark, str(tmp_path / "towers")).count() == 3
    # The earlier tower file is still there, as version 1.
    assert latest_version(spark, str(tmp_path / "towers")).endswith("version=2")
    assert spark.read.option("header", True).csv(str(tmp_path / "towers" / "_replaced" / "version=1")).count() == 2


def test_snapshot_job_skips_missing_towers(spark, sf0001, tmp_path):
    replies = spark.read.parquet(f"{sf0001}/weather_replies.parquet")
    assert not inventory_jobs.run_weather_snapshot(spark, str(tmp_path / "none"), replies, str(tmp_path / "snap"),
                                                   "2026-03-02 12:00:00")


def test_merge_job_publishes_only_changes(spark, tmp_path):
    from pyspark.sql import functions as F

    from towerscope.sinks.publish import latest_version, read_latest

    dim = str(tmp_path / "cells")
    first = spark.createDataFrame(ROWS, RAW_CELL)
    assert inventory_jobs.run_merge_cell_versions(spark, first, dim)
    assert not inventory_jobs.run_merge_cell_versions(spark, first, dim)
    assert latest_version(spark, dim).endswith("version=1")
    newer = first.where(F.col("cell") == 1).withColumn("updated", F.lit(99).cast("long")).withColumn("lat", F.lit(30.9))
    assert inventory_jobs.run_merge_cell_versions(spark, newer, dim)
    stored = read_latest(spark, dim)
    assert stored.count() == 4
    assert stored.where(F.col("cell") == 1).first()["lat"] == 30.9
