"""Decoding accepts only what is valid, and tables may consist of several files.

All payloads are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from towerscope.operators.archive import lower_median_commit
from towerscope.plans import streams
from towerscope.sinks import publish, serving
from towerscope.sinks.files import publish_csv
from towerscope.sources import telemetry, weather


def test_only_a_single_object_is_decoded(spark):
    good = '{"tower_id": 7, "latency_ms": 30}'
    rows = [(good, False), (f" {good}\n", False), ("{}", False), (f"{good} trailing", True), (good * 2, True),
            (f"{good}, {good}", True), (f"{good}] [{good}", True), ("", True), ("null", True), ("[1]", True),
            ('{"tower_id":2},"b":{"tower_id":3}', True), ('{"tower_id":4},"value":{"tower_id":5}', True),
            ('{"tower_id":4},{"_check":"1"}', True), ('{"tower_id":4},{"_check":"1"}] [{}', True), ('"a":1', True),
            ('{"latency_ms": NaN, "extra": {"a": [1, {}]}}', False), ("{", True), ("5", True), ("{},", True), (",{}", True)]
    messages = spark.createDataFrame([(0, i, None, p) for i, (p, _) in enumerate(rows)],
                                     "partition int, offset bigint, published_at timestamp, payload string")
    got = telemetry.decode(messages).orderBy("offset").select("corrupt").collect()
    assert [r[0] for r in got] == [bad for _, bad in rows]


def test_only_numbers_are_numbers(spark):
    values = {"30": 30.0, "3.5e1": 35.0, " 4 ": 4.0, "30d": None, "0x1p3": None, "Infinity": None, "NaN": None, "1e999": None}
    messages = spark.createDataFrame(
        [(0, i, None, f'{{"latency_ms": "{v}", "tower_id": "7f"}}') for i, v in enumerate(values)],
        "partition int, offset bigint, published_at timestamp, payload string")
    got = telemetry.decode(messages).orderBy("offset").collect()
    assert [r["latency_ms"] for r in got] == list(values.values())
    assert {r["tower_id"] for r in got} == {None}


def test_weather_body_with_text_after_it_is_not_read(spark):
    body = '{"current": {"temperature_2m": 1, "wind_speed_10m": 2, "rain": 0, "cloud_cover": 3}}'
    replies = spark.createDataFrame([(1, 0.0, 0.0, None, 200, body), (2, 0.0, 0.0, None, 200, body + " x")],
                                    "request_id bigint, lat double, lon double, requested_at timestamp, status int, body string")
    assert [r["complete"] for r in weather.parse_replies(replies).orderBy("request_id").collect()] == [True, False]


def test_stream_reads_a_table_of_several_files(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/tower_messages.parquet")
    messages.repartition(5).write.parquet(f"{tmp_path}/tower_messages.parquet")
    whole = streams.validate_tower_events(spark, sf0001)
    parts = streams.validate_tower_events(spark, str(tmp_path))
    assert parts.count() == messages.count()
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


def test_failed_rename_fails_the_batch_and_a_replay_completes_it(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, k string")
    fail = publish._rename

    def broken(*args):
        raise OSError("storage fault")

    monkeypatch.setattr(publish, "_rename", broken)
    with pytest.raises(OSError):
        publish.commit_partitioned(rows, str(tmp_path / "t"), "k", 0)
    monkeypatch.setattr(publish, "_rename", fail)
    publish.commit_partitioned(rows, str(tmp_path / "t"), "k", 0)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_serving_ids_over_many_partitions_and_long_text(spark, tmp_path):
    table = serving.FileServingTable(str(tmp_path / "served"))
    table.append_batch(spark.range(9000, numPartitions=4500).select(F.col("id").alias("n"), F.repeat(F.lit("x"), 300).alias("t")), 0)
    table.append_batch(spark.range(10).select(F.col("id").alias("n"), F.lit("y").alias("t")), 1)
    got = table.read(spark)
    assert got.count() == got.select("id").distinct().count() == 9010
    assert got.agg(F.min("id")).first()[0] > 0 and got.agg(F.max(F.length("t"))).first()[0] == 300


def test_csv_replaces_the_old_file_and_keeps_spaces(spark, tmp_path):
    path = str(tmp_path / "towers")
    publish_csv(spark.createDataFrame([("old",)], "t string"), path)
    publish_csv(spark.createDataFrame([("  new ",), ("",), (None,)], "t string"), path)
    got = spark.read.option("header", True).csv(path)
    assert {r["t"] for r in got.collect()} >= {"  new "} and got.where("t = 'old'").count() == 0


def test_median_of_large_commit_ids(spark):
    ids = [2 ** 60 + i for i in range(5)]
    assert lower_median_commit(spark.createDataFrame([(i,) for i in ids], "commit_id bigint")) == ids[2]
