"""Decoding telemetry: how often payloads are parsed, and over how many tasks a stream spreads them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from towerscope.operators import lateness, quality, sequences
from towerscope.operators.outage_followups import outage_emit_delay, outage_revisions
from towerscope.sources import telemetry
from towerscope.streaming import jobs


def _messages(spark, rows: int):
    return spark.range(rows).selectExpr(
        "0 as partition", "id as offset", "timestamp '2026-03-02 10:00:00' as published_at",
        """concat('{"tower_id": "', id, '", "signal_strength": -70.5, "latency_ms": 20, "connected_users": 7.0}') as payload""")


def test_payloads_are_parsed_and_converted_once(spark):
    valid = quality.valid_rows(quality.validate(_messages(spark, 20))).where(F.col("event_time").isNull())
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]
    assert {(row["tower_id"], row["signal_strength"], row["connected_users"]) for row in valid.collect()} \
        == {(i, -70.5, 7) for i in range(20)}


def test_a_large_topic_is_spread_over_more_tasks_than_cores(spark, tmp_path, monkeypatch):
    _messages(spark, 5000).write.parquet(f"{tmp_path}/tower_messages.parquet")
    monkeypatch.setattr(telemetry, "TASK_BYTES", 500)
    stream = telemetry.read_messages_stream(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    jobs.run_to_end(jobs.start_parquet_sink(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                            available_now=True, interval="1 second"))
    out = spark.read.parquet(f"{tmp_path}/out")
    assert out.count() == 5000
    assert out.select("task").distinct().count() > 2 * spark.sparkContext.defaultParallelism


def test_a_job_parses_only_the_fields_it_uses(spark):
    """The payloads are made up for the test."""
    payloads = ['{"tower_id": "5", "lat": {"a": 1}, "ts": "2026-03-02 10:00:00+02", "signal_strength": -70, "latency_ms": 2, "connected_users": 1}',
                '{"tower_id": 6, "lat": 30.5, "timestamp": "2026-03-02T10:00:00.5"}', '{"tower_id": 7, "lat": 30.5', None]
    messages = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(payloads)],
                                     "partition int, offset bigint, published_at timestamp, payload string")
    few, every = quality.validate(messages, ["tower_id"]), quality.validate(messages)
    assert "StructField(lat," not in few._jdf.queryExecution().executedPlan().toString()
    assert set(every.columns) - set(few.columns) == {
        "operator", "radio", "lat", "lon", "area", "call_drop_rate", "is_peak_hour", "is_anomaly"}
    assert few.orderBy("offset").collect() == every.select(*few.columns).orderBy("offset").collect()


def _counted(df):
    """The rows of ``df``, and a counter of how often they are produced."""
    produced = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            produced.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), produced


def emit_delay(arrivals):
    return outage_emit_delay(arrivals, outage_revisions(arrivals))


@pytest.mark.parametrize("report", [lambda rows: outage_revisions(lateness.readings_on_arrival(rows)),
                                    lateness.late_reading_audit,
                                    lambda rows: emit_delay(lateness.readings_on_arrival(rows)),
                                    sequences.reading_gaps, lateness.publish_delay_profile])
def test_reports_decode_their_readings_once(spark, report):
    rows, produced = _counted(quality.validate(_messages(spark, 300)).withColumn(
        "event_time", F.col("published_at") + F.make_dt_interval(secs=F.col("offset"))))
    report(rows).collect()
    assert produced.value == 300


@pytest.mark.parametrize("stored", [True, False])
def test_the_archive_keeps_only_batches_that_cost_decoding(spark, tmp_path, monkeypatch, stored):
    write, kept = jobs.archive_sink.write_archive_batch, []

    def watched(batch, *args):
        kept.append(batch.storageLevel.useMemory)
        write(batch, *args)

    monkeypatch.setattr(jobs.archive_sink, "write_archive_batch", watched)
    _messages(spark, 20).selectExpr("partition", "offset", "published_at", "if(offset < 5, replace(payload, 'tower_id', 'id'), payload) as payload") \
        .write.parquet(f"{tmp_path}/tower_messages.parquet")
    jobs.run_to_end(jobs.start_archive(quality.validate(telemetry.read_messages_stream(spark, str(tmp_path))), f"{tmp_path}/archive",
                                       f"{tmp_path}/rejects", f"{tmp_path}/checkpoint", stored=stored, available_now=True))
    assert kept == [not stored]
    assert (spark.read.parquet(f"{tmp_path}/archive").count(), spark.read.parquet(f"{tmp_path}/rejects").count()) == (15, 5)
