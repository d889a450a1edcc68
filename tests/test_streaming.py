"""Streaming jobs: stream equals batch, restarts add nothing, late data is
left out of windows only, and sinks are idempotent per micro-batch."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from towerscope.operators import alerts as alert_ops
from towerscope.operators import outages, quality
from towerscope.plans import batch, inputs, streams
from towerscope.schemas import TOWER_MESSAGE
from towerscope.session import run_dir
from towerscope.sources.telemetry import read_messages_stream
from towerscope.streaming import jobs, monitors
from towerscope.streaming.late_rows import LateRows


def test_quality_stream_equals_batch_and_restart_adds_nothing(spark, sf0001):
    base = run_dir(spark, "test_quality")
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        jobs.run_to_end(jobs.start_quality_routing(read_messages_stream(spark, sf0001), f"{base}/routes",
                                                   f"{base}/ck", available_now=True))
    streamed = spark.read.parquet(f"{base}/routes").select(*quality.ROUTED_COLUMNS)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch.validated_tower_events(spark, sf0001)), "routes")


def test_alert_stream_equals_batch(spark, sf0001):
    assert_same_rows(rows_of_spark(streams.tower_alerts(spark, sf0001)),
                     rows_of_spark(batch.tower_alerts_batch(spark, sf0001)), "alerts")


def _write_messages(spark, folder, rows):
    spark.createDataFrame(rows, TOWER_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _msg(offset, tower, t, signal, published):
    # Made-up telemetry record for the test.
    body = {"tower_id": tower, "operator": "Orange", "radio": "LTE", "lat": 30.0, "lon": 31.0, "area": 10,
            "timestamp": t.isoformat() + "+00:00", "signal_strength": signal, "latency_ms": 30.0,
            "connected_users": 100, "call_drop_rate": 0.02, "is_peak_hour": False, "is_anomaly": False}
    return (0, offset, published, json.dumps(body))


def test_outage_window_closes_and_late_rows_are_left_out(spark):
    base = run_dir(spark, "test_late")
    src = f"{base}/topic"
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    degraded = [_msg(i, 100 + i, t0 + dt.timedelta(minutes=i), -100.0, t0 + dt.timedelta(minutes=i)) for i in range(3)]
    healthy = [_msg(10, 200, t0 + dt.timedelta(minutes=10, seconds=11), -70.0, t0 + dt.timedelta(minutes=10, seconds=11))]
    late = [_msg(20, 300, t0 + dt.timedelta(minutes=5), -100.0, t0 + dt.timedelta(minutes=30))]
    spacer = [_msg(30, 201, t0 + dt.timedelta(minutes=31), -70.0, t0 + dt.timedelta(minutes=31))]
    _write_messages(spark, src, degraded)
    routed = quality.validate(spark.readStream.schema(TOWER_MESSAGE).option("maxFilesPerTrigger", 1).parquet(src))
    outs = jobs.outage_stream(routed)
    alerts_q = alert_ops.tower_alerts(routed)
    dropped = 0
    with LateRows(spark) as late_rows:
        for rows in [None, healthy, spacer, late]:
            if rows is not None:
                _write_messages(spark, src, rows)
            for name, df in (("outages", outs), ("alerts", alerts_q)):
                query = jobs.run_to_end(jobs.start_parquet_sink(df, f"{base}/{name}", f"{base}/ck_{name}",
                                                                available_now=True, interval="1 second"))
                if name == "outages":
                    dropped = late_rows.of(query)
    assert dropped == 1
    got = spark.read.parquet(f"{base}/outages").collect()
    assert len(got) == 1 and got[0]["affected_towers"] == 3
    # The late degraded reading still raises its tower alert.
    assert spark.read.parquet(f"{base}/alerts").where(F.col("tower_id") == 300).count() == 1


def test_outage_stream_within_lateness_rule(spark, sf001):
    streamed = {(r["area"], r["operator"], r["window_start"]): r for r in streams.regional_outages(spark, sf001).collect()}
    batch_rows = {(r["area"], r["operator"], r["window_start"]): r
                  for r in outages.regional_outages(inputs.valid(spark, sf001)).collect()}
    last = inputs.valid(spark, sf001).agg(F.max("event_time")).first()[0]
    for key, r in batch_rows.items():
        if r["window_end"] <= last - dt.timedelta(seconds=10):
            assert key in streamed
    assert set(streamed) <= set(batch_rows)


def test_archive_replay_adds_nothing(spark, sf0001):
    from towerscope.sinks.archive import write_archive_batch

    base = run_dir(spark, "test_archive")
    valid = inputs.valid(spark, sf0001)
    write_archive_batch(valid, 0, f"{base}/archive", f"{base}/rejects")
    write_archive_batch(valid, 0, f"{base}/archive", f"{base}/rejects")
    stored = spark.read.parquet(f"{base}/archive")
    assert stored.count() == valid.where(F.col("tower_id").isNotNull()).count()
    assert spark.read.parquet(f"{base}/rejects").count() == valid.where(F.col("tower_id").isNull()).count()
    one_day = stored.where(F.col("event_date") == dt.date(2026, 3, 2))
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_serving_ids_unique_and_replay_idempotent(spark, sf0001):
    from towerscope.sinks.serving import FileServingTable, realtime_alert_rows

    base = run_dir(spark, "test_serving")
    table = FileServingTable(f"{base}/t")
    feed = batch.regional_alert_feed_batch(spark, sf0001).repartition(3)
    for batch_id in (0, 1, 1):
        table.append_batch(realtime_alert_rows(feed), batch_id)
    stored = table.read(spark)
    n = feed.count()
    assert stored.count() == 2 * n
    assert stored.select("id").distinct().count() == 2 * n
    assert stored.where(F.col("id") <= 0).count() == 0


def test_dedup_keeps_least_copy(spark, sf001):
    from towerscope.sources.telemetry import decode, read_messages

    got = streams.dedup_readings(spark, sf001)
    decoded = decode(read_messages(spark, sf001))
    expected = monitors.least_copies(decoded)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), "dedup")


def test_encoded_alerts_decode_back(spark, sf0001):
    from towerscope.schemas import ALERT_JSON_KEYS

    feed = batch.regional_alert_feed_batch(spark, sf0001)
    encoded = alert_ops.encode_alerts(feed)
    schema = feed.select(*ALERT_JSON_KEYS).schema
    decoded = encoded.select(F.from_json("value", schema, {"timestampFormat": alert_ops.ISO_MICROS}).alias("r")).select("r.*")
    assert_same_rows(rows_of_spark(decoded), rows_of_spark(feed.select(*ALERT_JSON_KEYS)), "json law")
    keys = json.loads(encoded.where(F.col("value").contains("REGIONAL_OUTAGE")).first()["value"]).keys() \
        if encoded.where(F.col("value").contains("REGIONAL_OUTAGE")).count() else ALERT_JSON_KEYS
    assert list(keys) == ALERT_JSON_KEYS


def test_daily_summary_reads_only_requested_dates(spark, sf0001):
    from towerscope.operators.archive import archive_daily_summary
    from towerscope.sinks.archive import write_archive_batch

    base = run_dir(spark, "test_pruning")
    write_archive_batch(inputs.valid(spark, sf0001), 0, f"{base}/archive", f"{base}/rejects")
    stored = spark.read.parquet(f"{base}/archive")
    summary = archive_daily_summary(stored, "2026-03-02", "2026-03-02")
    plan = summary._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("PartitionFilters: [" in line and "event_date" in line.split("PartitionFilters: [")[1]
                        for line in scan)
    days = {r["event_date"] for r in summary.collect()}
    assert days <= {dt.date(2026, 3, 2)}


def test_archive_as_of_batch(spark, sf0001):
    from pyspark.sql import functions as F

    from towerscope.sinks.archive import write_archive_batch
    from towerscope.sources.archive import as_of_commit

    base = run_dir(spark, "test_as_of")
    valid = inputs.valid(spark, sf0001)
    first, second = valid.where(F.col("offset") % 2 == 0), valid.where(F.col("offset") % 2 == 1)
    write_archive_batch(first, 0, f"{base}/archive", f"{base}/rejects")
    write_archive_batch(second, 1, f"{base}/archive", f"{base}/rejects")
    stored = spark.read.parquet(f"{base}/archive")
    assert as_of_commit(stored, 0, "batch_id").count() == first.where(F.col("tower_id").isNotNull()).count()
    assert as_of_commit(stored, 1, "batch_id").count() == valid.where(F.col("tower_id").isNotNull()).count()
