"""The two cleaners, the funnel, quarantine, sampling and cell versioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from towerscope.operators import towers
from tests.compare import assert_same_rows, rows_of_spark
from towerscope.schemas import RAW_CELL

# A made-up export row for the tests, not a real cell.
GOOD = ("LTE", 602, 2, 7, 1001, 10, 31.2, 30.1, 1500, 20, 1, 1700000000, 1770000000, 0)


def _with(**changes):
    row = dict(zip([f.name for f in RAW_CELL.fields], GOOD))
    row.update(changes)
    return tuple(row[f.name] for f in RAW_CELL.fields)


CASES = [  # change -> (kept by the initial load, kept by the refresh)
    (dict(net=10), (False, False)), (dict(net=11), (False, False)),
    (dict(net=7), (False, True)), (dict(net=None), (False, True)),
    (dict(mcc=601), (True, False)), (dict(mcc=None), (True, False)),
    (dict(lat=None), (False, False)), (dict(lon=None), (False, False)),
    (dict(lat=0.0), (False, True)), (dict(lon=0.0), (False, True)),
    (dict(range=0), (False, True)), (dict(range=None), (False, True)),
]


def test_the_two_cleaners_differ_as_specified(spark):
    for i, (change, (initial, refresh)) in enumerate(CASES):
        raw = spark.createDataFrame([_with(cell=i, **change)], RAW_CELL)
        assert (towers.clean_towers(raw).count() == 1) == initial, change
        assert (towers.refresh_towers(raw).count() == 1) == refresh, change
    twice = spark.createDataFrame([GOOD, GOOD], RAW_CELL)
    assert towers.clean_towers(twice).count() == 2 and towers.refresh_towers(twice).count() == 2
    unmapped = towers.refresh_towers(spark.createDataFrame([_with(net=7)], RAW_CELL)).first()
    assert unmapped["operator"] is None


def test_funnel_and_quarantine_account_for_every_row(spark, odd):
    from towerscope.sources.cells import read_cell_export

    raw = read_cell_export(spark, odd)
    funnel = towers.cleaning_funnel(raw).first()
    kept = towers.clean_towers(raw).count()
    assert funnel["total_rows"] >= funnel["after_operator"] >= funnel["after_coordinates"] >= funnel["after_range"]
    assert funnel["after_range"] == kept
    assert towers.quarantine_bad_cells(raw).count() + kept == raw.count()


def test_csv_readers_round_trip(spark, tmp_path):
    from towerscope.sinks.files import publish_csv
    from towerscope.sources.cells import read_cell_csv, read_cell_csv_with_header

    raw = spark.createDataFrame([GOOD, _with(cell=2, lat=None)], RAW_CELL)
    raw.write.mode("overwrite").option("header", False).csv(str(tmp_path / "plain"))
    assert_same_rows(rows_of_spark(read_cell_csv(spark, str(tmp_path / "plain"))), rows_of_spark(raw), "csv")
    spaced = raw.toDF(*[f" {c} " for c in raw.columns])
    folder = publish_csv(spaced, str(tmp_path / "header"))
    assert_same_rows(rows_of_spark(read_cell_csv_with_header(spark, folder)), rows_of_spark(raw), "csv header")


def test_sample_is_exact_and_repeatable(spark, sf001):
    from towerscope.plans import inputs

    clean = inputs.clean(spark, sf001)
    n = clean.count()
    a = towers.sample_towers(clean, 100, seed=3).collect()
    b = towers.sample_towers(clean, 100, seed=3).collect()
    assert len(a) == min(100, n) and sorted(map(str, a)) == sorted(map(str, b))
    population = {}
    for r in clean.collect():
        population[tuple(r)] = population.get(tuple(r), 0) + 1
    for r in a:
        population[tuple(r)] -= 1
        assert population[tuple(r)] >= 0
    assert towers.sample_towers(clean, n + 50).count() == n


def test_merge_keeps_newest_and_is_idempotent(spark, odd):
    from towerscope.sources.cells import read_cell_export

    raw = read_cell_export(spark, odd)
    once = towers.merge_cell_versions(None, raw)
    twice = towers.merge_cell_versions(once, raw)
    assert_same_rows(rows_of_spark(once), rows_of_spark(twice), "merge twice")
    key = towers.CELL_KEY
    assert once.count() == raw.select(*key).distinct().count()
    newest = raw.groupBy(*key).agg(F.max("updated").alias("u"))
    by_key = {tuple(r[k] for k in key): r["updated"] for r in once.collect()}
    for r in newest.collect():
        assert by_key[tuple(r[k] for k in key)] == r["u"]
    older = raw.withColumn("updated", F.col("updated") - 1)
    assert_same_rows(rows_of_spark(towers.merge_cell_versions(once, older)), rows_of_spark(once), "older versions")
