"""The dashboard's tower map, kept current while telemetry and weather arrive.

One marker per tower shows its newest reading.  A micro-batch looks again at the towers
it has readings of, and at alerting towers whose location has a new weather reply, so
the map equals one built from all records, in whatever order they came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerscope.functions import rules
from towerscope.operators.weather import LOCATION, attach_weather_asof
from towerscope.sinks.keyed import KeyedTable
from towerscope.sources.weather import parse_replies

READING = ["tower_id", "partition", "offset", "operator", "area", *LOCATION, "event_time", "alert_type"]
MARKER = ("tower_id bigint, partition int, offset bigint, operator string, area bigint, lat double, lon double, "
          "event_time timestamp, alert_type string, weather_impact string, conclusion string, category string, colour string")


def map_readings(valid: DataFrame) -> DataFrame:
    """Valid readings that can be a tower's newest, with the alert each raises."""
    alert = F.when(rules.is_alert(), rules.alert_type()).alias("alert_type")
    return valid.where("tower_id is not null and event_time is not null").select(*READING[:-1], alert)


def tower_markers(readings: DataFrame, replies: DataFrame) -> DataFrame:
    """One marker per tower from its newest reading, with the weather verdict on its alert."""
    newest = readings.groupBy("tower_id").agg(
        F.max_by(F.struct(*READING[1:]), F.struct("event_time", "partition", "offset")).alias("newest")) \
        .select("tower_id", "newest.*")
    judged = F.col("alert_type").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    places = newest.where(judged).select(*LOCATION).distinct()
    weather = attach_weather_asof(newest, parse_replies(replies.join(places, LOCATION, "left_semi")))
    marked = weather.withColumn("weather_impact", F.when(judged, rules.weather_impact()))
    category = F.coalesce(rules.map_category(), F.lit("HEALTHY"))
    return marked.select(*READING, "weather_impact", rules.weather_conclusion().alias("conclusion"),
                         category.alias("category"), rules.map_colour(category).alias("colour"))


def start_tower_map(valid: DataFrame, new_replies: DataFrame, replies: Callable[[], DataFrame], table: KeyedTable,
                    checkpoint: str, *, available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Keep ``table`` current from streams of valid readings and of weather replies.

    ``replies`` returns all replies stored so far; those in the stream say which locations to look at again.
    """
    changes = map_readings(valid).withColumn("is_reading", F.lit(True)).unionByName(
        new_replies.select(*LOCATION, F.lit(False).alias("is_reading")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            readings = batch.where("is_reading").select(*READING)
            known = table.read(batch.sparkSession, before=batch_id)
            if not table.is_full(batch_id):
                places = batch.where("not is_reading").select(*LOCATION).distinct()
                asked = known.where("alert_type is not null").join(places, LOCATION, "left_semi")
                known = known.join(readings.select("tower_id").distinct(), "tower_id", "left_semi").unionByName(
                    asked.select(*known.columns))
            touched = readings.unionByName(known.select(*READING)).persist()
            table.write_batch(tower_markers(touched, replies()), batch_id)
            touched.unpersist()
        finally:
            batch.unpersist()

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
