"""The tower map after records came in pieces and out of order equals one built from all of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from towerscope.operators import quality
from towerscope.schemas import TOWER_MESSAGE, WEATHER_REPLY
from towerscope.sinks import keyed
from towerscope.sources.tables import read_table_stream
from towerscope.sources.telemetry import read_messages_stream
from towerscope.streaming.jobs import run_to_end
from towerscope.streaming.tower_map import MARKER, map_readings, start_tower_map, tower_markers

TOWER_COLUMNS = [field.split()[0] for field in MARKER.split(", ")]


def test_map_in_pieces_equals_a_full_rebuild(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SPAN", 3)
    messages = spark.read.parquet(f"{sf0001}/tower_messages.parquet").where("hour(published_at) < 12")
    storm = F.when(F.col("status") == 200, '{"current": {"rain": 9}}')  # made-up weather, so that it matters to every alert
    replies = spark.read.parquet(f"{sf0001}/weather_replies.parquet").withColumn("body", storm)
    topic, weather = f"{tmp_path}/in/tower_messages.parquet", f"{tmp_path}/in/weather_replies.parquet"
    messages.limit(0).write.parquet(topic)
    replies.limit(0).write.parquet(weather)
    table = keyed.KeyedTable(f"{tmp_path}/map", "tower_id", MARKER)

    def stored_replies():
        return spark.read.schema(WEATHER_REPLY).parquet(weather)

    def catch_up():
        """Start the job anew, so every piece also tries a restart."""
        run_to_end(start_tower_map(quality.validate(read_messages_stream(spark, f"{tmp_path}/in")).where("route = 'valid'"),
                                   read_table_stream(spark, f"{tmp_path}/in", "weather_replies", WEATHER_REPLY),
                                   stored_replies, table, f"{tmp_path}/checkpoint", available_now=True))

    assert table.read(spark).count() == 0
    hour = F.hour("published_at")
    pieces = [hour.between(8, 11), hour < 4, hour.between(4, 7)]  # the newest records come first
    for i, piece in enumerate(pieces):
        messages.where(piece).write.mode("append").parquet(topic)
        catch_up()
        if i != 1:  # weather comes after the alerts that it belongs to
            replies.where(F.col("request_id") % 2 == i // 2).write.mode("append").parquet(weather)
            catch_up()

    expected = tower_markers(map_readings(quality.valid_readings(messages)), replies).select(*TOWER_COLUMNS)
    got = {row["tower_id"]: row for row in table.read(spark).select(*TOWER_COLUMNS).collect()}
    assert sorted(map(str, got.values())) == sorted(map(str, expected.collect()))
    assert any(row["category"] == "WEATHER_RELATED" for row in got.values())

    # a piece of one tower changes that tower's row only, and a repeated batch changes nothing
    one = min(got)
    payload = f'{{"tower_id": {one}, "signal_strength": -50, "latency_ms": 9, "connected_users": 1, "ts": "2026-03-03 10:00:00"}}'
    spark.createDataFrame([(0, 10**9, None, payload)], TOWER_MESSAGE).write.mode("append").parquet(topic)  # made up
    catch_up()
    after = {row["tower_id"]: row for row in table.read(spark).select(*TOWER_COLUMNS).collect()}
    assert {tower for tower in after if after[tower] != got.get(tower)} == {one} and after[one]["category"] == "HEALTHY"
    assert not table.write_batch(expected.limit(0), 3) and table.read(spark).count() == len(got)
