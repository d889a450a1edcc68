"""The live path on records that keep arriving, with a stop in between."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from towerscope.operators import quality
from towerscope.operators.outages import streaming_regional_outages
from towerscope.operators.weather import enrich_alerts
from towerscope.operators.alerts import tower_alerts
from towerscope.schemas import TOWER_MESSAGE, WEATHER_REPLY
from towerscope.sources.telemetry import read_messages_stream
from towerscope.streaming import jobs
from towerscope.streaming.late_rows import LateRows
from towerscope.streaming.live_path import LivePath


def test_outputs_equal_the_batch_results(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/tower_messages.parquet").where("hour(published_at) between 6 and 11").persist()
    replies = spark.read.parquet(f"{sf0001}/weather_replies.parquet")
    topic, weather = f"{tmp_path}/in/tower_messages.parquet", f"{tmp_path}/in/weather_replies.parquet"
    for table, folder in ((messages, topic), (replies, weather)):
        table.limit(0).write.parquet(folder)

    def live():
        return LivePath(spark, read_messages_stream(spark, f"{tmp_path}/in"),
                        lambda: spark.read.schema(WEATHER_REPLY).parquet(weather), f"{tmp_path}/out", interval="0 seconds")

    path = live().start()  # before anything has arrived
    known_until = "2026-03-01"
    for hour in (8, 10, 12):
        if hour == 10:
            path.stop()
            path = live().start()
        now = f"2026-03-02 {hour:02}:00:00"  # replies and records of two hours arrive while the path runs
        replies.where(F.col("requested_at").between(known_until, now)).write.mode("append").parquet(weather)
        messages.where(F.hour("published_at").isin(hour - 2, hour - 1)).write.mode("append").parquet(topic)
        path.catch_up()
        known_until = f"2026-03-02 {hour:02}:00:00.000001"
    path.stop()

    routed = quality.validate(messages)
    alerts = tower_alerts(routed)
    out = f"{tmp_path}/out"
    assert {tuple(row) for row in spark.read.parquet(f"{out}/routes").groupBy("route").count().collect()} \
        == {tuple(row) for row in routed.groupBy("route").count().collect()}
    assert spark.read.parquet(f"{out}/archive").count() == routed.where("route = 'valid' and tower_id is not null").count()
    schema = "`partition` int, `offset` bigint, alert_type string, written_at string, window_end string"
    records = spark.read.text(f"{out}/topics/alerts").select(F.from_json("value", schema).alias("r")).select("r.*").persist()
    key = ["partition", "offset", "alert_type"]
    published = sorted(map(tuple, records.where("alert_type <> 'REGIONAL_OUTAGE'").select(key).collect()))
    assert published == sorted(map(tuple, alerts.select(key).collect()))
    assert records.where("written_at is null").count() == 0
    assert path.realtime.read(spark).count() == records.count()
    enriched = path.enriched.read(spark)
    assert enriched.count() == enrich_alerts(alerts, spark.read.parquet(weather)).count() > 0
    assert enriched.where("rain is not null").count() > 0


def test_late_rows_are_added_up_over_all_reports(spark, tmp_path):
    late = LateRows(spark)
    for i in range(250):
        operators = [SimpleNamespace(numRowsDroppedByWatermark=i % 2), SimpleNamespace(numRowsDroppedByWatermark=1)]
        late.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(id="a" if i < 200 else "b", stateOperators=operators)))
    assert late.of(SimpleNamespace(id="a")) == 300 and late.of(SimpleNamespace(id="b")) == 75

    # Made-up readings: the third and fourth file each bring one that its window no longer takes.
    for i, minute in enumerate((0, 55, 5, 1, 58)):
        payload = f'{{"tower_id": 1, "area": {i}, "signal_strength": -99, "latency_ms": 9, "connected_users": 1, "ts": "2026-03-02 10:{minute:02}:00"}}'
        spark.createDataFrame([(0, i, None, payload)], TOWER_MESSAGE).write.mode("append").parquet(f"{tmp_path}/messages")
        valid = quality.valid_readings(spark.readStream.schema(TOWER_MESSAGE).parquet(f"{tmp_path}/messages"))
        with late:
            query = jobs.run_to_end(jobs.start_parquet_sink(streaming_regional_outages(valid), f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                                            available_now=True, interval="1 second"))
            total = late.of(query)
    assert total == 2
