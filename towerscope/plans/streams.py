"""Named queries that run as Structured Streaming jobs.

Each function follows the stored telemetry topic as a stream, runs the job
with an ``availableNow`` trigger into a fresh folder below the shared
checkpoint folder, and returns the job's output read back as a table: the
content a consumer of the output would see after the whole stream.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerscope.operators import quality
from towerscope.operators.incidents import incident_records, latest_incidents
from towerscope.schemas import (ALERT_JSON_KEYS, DECODED_COLUMNS, FEED_COLUMNS, OUTAGE_COLUMNS, TOWER_ALERT_COLUMNS,
                                WEATHER_REPLY)
from towerscope.session import run_dir
from towerscope.sinks.keyed import KeyedTable
from towerscope.sinks.serving import FileServingTable
from towerscope.sources.tables import read_table_stream
from towerscope.sources.telemetry import decode, read_messages_stream
from towerscope.sources.weather import read_replies
from towerscope.streaming import jobs, monitors
from towerscope.streaming.late_rows import LateRows
from towerscope.streaming.tower_map import MARKER, start_tower_map

log = logging.getLogger(__name__)


def _routed_stream(spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None) -> DataFrame:
    return quality.validate(read_messages_stream(spark, data_dir), fields)


def _routed_once(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """The topic routed into a folder, followed as a stream.

    Jobs with several branches read this output, so the raw records are decoded once.
    """
    jobs.run_to_end(jobs.start_quality_routing(read_messages_stream(spark, data_dir), f"{base}/routes",
                                               f"{base}/checkpoints/quality", available_now=True))
    return jobs.read_routed_stream(spark, f"{base}/routes")


def _read_json_records(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    text = spark.read.text(folder)
    return text.select(F.from_json("value", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
                       .alias("r")).select("r.*")


def _json_topic_job(spark: SparkSession, name: str, stream: DataFrame, columns: list[str]) -> DataFrame:
    base = run_dir(spark, name)
    schema = stream.select(*columns).schema
    with LateRows(spark) as late_rows:
        query = jobs.run_to_end(jobs.start_json_topic(stream, columns, f"{base}/topic", f"{base}/checkpoint",
                                                      available_now=True))
        late = late_rows.of(query)
    if late:
        log.warning("%s: %d rows arrived after their window closed and were left out", name, late)
    return _read_json_records(spark, f"{base}/topic", schema)


def _parquet_job(spark: SparkSession, name: str, stream: DataFrame, mode: str = "append") -> DataFrame:
    base = run_dir(spark, name)
    jobs.run_to_end(jobs.start_parquet_sink(stream, f"{base}/out", f"{base}/checkpoint",
                                            available_now=True, interval="5 seconds", mode=mode))
    return spark.read.parquet(f"{base}/out")


def validate_tower_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming quality job: every record routed to valid, dead_letter or
    unclassified, written as three outputs and read back together."""
    base = run_dir(spark, "validate_tower_events")
    jobs.run_to_end(jobs.start_quality_routing(read_messages_stream(spark, data_dir), f"{base}/routes",
                                               f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/routes").select(*quality.ROUTED_COLUMNS)


def tower_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alert job: alerts published as JSON records, read back typed."""
    alerts = jobs.tower_alert_stream(_routed_stream(spark, data_dir))
    return _json_topic_job(spark, "tower_alerts", alerts, TOWER_ALERT_COLUMNS)


def regional_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming outage job with a 10-second watermark; each window is
    published once, when it closes."""
    outages = jobs.outage_stream(_routed_stream(spark, data_dir))
    return _json_topic_job(spark, "regional_outages", outages, OUTAGE_COLUMNS)


def regional_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming feed of tower alerts and regional outages, published as JSON records and read back typed."""
    feed = jobs.feed_stream(_routed_once(spark, data_dir, run_dir(spark, "regional_alert_feed_routes")))
    return _json_topic_job(spark, "regional_alert_feed", feed, FEED_COLUMNS)


def encode_alert_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert topic's records: one JSON text per feed row, nulls kept."""
    base = run_dir(spark, "encode_alert_json")
    feed = jobs.feed_stream(_routed_once(spark, data_dir, base))
    jobs.run_to_end(jobs.start_json_topic(feed, ALERT_JSON_KEYS, f"{base}/topic", f"{base}/checkpoint",
                                          available_now=True))
    return spark.read.text(f"{base}/topic")


def _enrichment_run(spark: SparkSession, data_dir: str, name: str, serve: bool):
    base = run_dir(spark, name)
    alerts = jobs.tower_alert_stream(_routed_stream(spark, data_dir))
    table = FileServingTable(f"{base}/enriched_alerts_table") if serve else None
    schema = alerts.select(*TOWER_ALERT_COLUMNS).schema
    jobs.run_to_end(jobs.start_enrichment(alerts, read_replies(spark, data_dir), f"{base}/topic",
                                          f"{base}/checkpoint", table, available_now=True))
    return base, schema, table


WEATHER_STRUCT = T.StructType([
    T.StructField("temperature", T.DoubleType()), T.StructField("wind_speed", T.DoubleType()),
    T.StructField("rain", T.DoubleType()), T.StructField("cloud_cover", T.IntegerType()),
    T.StructField("weather_impact", T.StringType()),
])


def enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming enrichment: alerts with weather, impact and conclusion,
    published as JSON records and read back typed."""
    base, schema, _ = _enrichment_run(spark, data_dir, "enriched_alerts", serve=False)
    full = T.StructType(schema.fields + [T.StructField("weather", WEATHER_STRUCT),
                                         T.StructField("conclusion", T.StringType())])
    return _read_json_records(spark, f"{base}/topic", full)


def serve_enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming enrichment writing every enriched alert to the enriched serving table."""
    _, _, table = _enrichment_run(spark, data_dir, "serve_enriched_alerts", serve=True)
    return table.read(spark).select("id", "tower_id", "operator", "area", "alert_type", "weather_impact",
                                    "conclusion", "rain", "wind_speed", "cloud_cover", "created_at")


def serve_realtime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming feed writing every alert to the realtime serving table."""
    base = run_dir(spark, "serve_realtime_alerts")
    table = FileServingTable(f"{base}/realtime_alerts_table")
    feed = jobs.feed_stream(_routed_once(spark, data_dir, base))
    jobs.run_to_end(jobs.start_serving(feed, table, f"{base}/checkpoint", available_now=True))
    return table.read(spark).select("id", "tower_id", "operator", "area", "lat", "lon", "alert_type",
                                    "signal_strength", "latency_ms", "connected_users", "call_drop_rate",
                                    "created_at")


def archive_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming archive of valid readings, partitioned by event date, one commit per micro-batch."""
    base = run_dir(spark, "archive_valid_events")
    jobs.run_to_end(jobs.start_archive(_routed_stream(spark, data_dir), f"{base}/archive", f"{base}/rejects",
                                       f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/archive").select(
        "tower_id", "operator", "radio", "lat", "lon", "area", "ts", "signal_strength", "latency_ms",
        "connected_users", "call_drop_rate", "is_peak_hour", "is_anomaly", "event_date",
        F.col("batch_id").cast("long").alias("batch_id"))


def tower_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents, one row each, from a tower's first bad reading to its recovery."""
    records = incident_records(quality.valid_rows(_routed_stream(spark, data_dir)))
    return latest_incidents(_json_topic_job(spark, "tower_incidents", records, records.columns))


def stream_alert_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alert counts per 1-minute window and alert type."""
    return _parquet_job(spark, "stream_alert_counts_per_minute",
                        monitors.alert_counts_per_minute(_routed_stream(spark, data_dir)))


def stream_approx_distinct_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live estimate of distinct reporting towers per operator and 10-minute window."""
    return _parquet_job(spark, "stream_approx_distinct_towers",
                        monitors.approx_distinct_towers(_routed_stream(spark, data_dir)))


def stream_dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live share of telemetry failing validation per 10-minute window."""
    return _parquet_job(spark, "stream_dead_letter_rate", monitors.dead_letter_rate(_routed_stream(spark, data_dir)))


def stream_sliding_area_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 10-minute signal level per area and operator, sliding every 5 minutes."""
    return _parquet_job(spark, "stream_sliding_area_signal",
                        monitors.sliding_area_signal(_routed_stream(spark, data_dir)))


def stream_tower_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live activity sessions per tower (readings less than 15 minutes apart).

    Each task merges its readings into sessions before the shuffle, so a tower that
    floods the topic sends a few sessions instead of all its readings.
    """
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return _parquet_job(spark, "stream_tower_sessions", monitors.tower_sessions(_routed_stream(spark, data_dir)))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming removal of resent telemetry: one row per tower reading."""
    base = run_dir(spark, "dedup_readings")
    decoded = decode(read_messages_stream(spark, data_dir)).select(*DECODED_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        monitors.dedup_batch(spark, batch, batch_id, f"{base}/readings", f"{base}/keys")

    query = decoded.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start()
    jobs.run_to_end(query)
    return spark.read.parquet(f"{base}/readings").select(*DECODED_COLUMNS)


def live_telemetry_flow(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The whole live path as restartable streams, chained through outputs:

    raw records -> quality routing (valid / dead letter / quarantine)
    valid events -> archive (by event date) | alert feed -> realtime serving table
    tower alerts -> weather enrichment -> enriched serving table

    Each stage has its own checkpoint below ``base``; rerunning with the same
    ``base`` resumes every stage.  Returns one row per output with its row count.
    """
    base = base or run_dir(spark, "live_telemetry_flow")
    routed = _routed_once(spark, data_dir, base)
    realtime = FileServingTable(f"{base}/serving/realtime_alerts")
    enriched = FileServingTable(f"{base}/serving/enriched_alerts")
    started = [
        jobs.start_archive(routed, f"{base}/archive", f"{base}/archive_rejects", f"{base}/checkpoints/archive",
                           stored=True, available_now=True),
        jobs.start_serving(jobs.feed_stream(routed), realtime, f"{base}/checkpoints/serving", available_now=True),
        jobs.start_enrichment(jobs.tower_alert_stream(routed), read_replies(spark, data_dir),
                              f"{base}/topics/enriched_alerts", f"{base}/checkpoints/enrichment", enriched,
                              available_now=True),
    ]
    for q in started:
        jobs.run_to_end(q)
    outputs = {
        "valid_events": spark.read.parquet(f"{base}/routes").where(F.col("route") == "valid"),
        "dead_letter_queue": spark.read.parquet(f"{base}/routes").where(F.col("route") == "dead_letter"),
        "quarantine": spark.read.parquet(f"{base}/routes").where(F.col("route") == "unclassified"),
        "archive": spark.read.parquet(f"{base}/archive"),
        "realtime_alerts": realtime.read(spark),
        "enriched_alerts": enriched.read(spark),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_anomaly_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Streaming scores of valid readings by the saved anomaly classifier.

    ``model_dir`` names a saved model; without one, the classifier is trained and saved first.
    """
    from pyspark.ml import PipelineModel

    from towerscope.operators.learning import READING_FIELDS, score_anomalies
    from towerscope.plans.batch import anomaly_label_classifier
    from towerscope.sinks.publish import exists

    if model_dir is None:
        model_dir = f"{run_dir(spark, 'anomaly_model')}/model"
        untrained = anomaly_label_classifier(spark, data_dir, model_dir)
        if not exists(spark, model_dir):  # no reading has a time
            return untrained.selectExpr("partition", "offset", "cast(null as bigint) as tower_id",
                                        "cast(null as timestamp) as event_time", "probability", "predicted")
    valid = quality.valid_rows(_routed_stream(spark, data_dir, ["tower_id", *READING_FIELDS])) \
        .where(F.col("event_time").isNotNull())
    scores = score_anomalies(PipelineModel.load(model_dir), valid, ("partition", "offset", "tower_id", "event_time"))
    return _parquet_job(spark, "live_anomaly_scoring", scores)


def alert_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of the dashboard, read from the two serving tables that the
    live path's serving streams write."""
    from towerscope.operators.dashboard import alert_map as build_map

    base = run_dir(spark, "alert_map")
    routed = _routed_once(spark, data_dir, base)
    realtime = FileServingTable(f"{base}/serving/realtime_alerts")
    enriched = FileServingTable(f"{base}/serving/enriched_alerts")
    started = [
        jobs.start_serving(jobs.feed_stream(routed), realtime, f"{base}/checkpoints/serving", available_now=True),
        jobs.start_enrichment(jobs.tower_alert_stream(routed), read_replies(spark, data_dir),
                              f"{base}/topics/enriched_alerts", f"{base}/checkpoints/enrichment", enriched,
                              available_now=True),
    ]
    for q in started:
        jobs.run_to_end(q)
    return build_map(realtime.read(spark), enriched.read(spark))


def live_tower_map(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The tower map: each tower's newest reading, alert and weather verdict, kept current by a stream.

    The map is a stored table below ``base``; a further run with the same folder takes up new records only.
    """
    base = base or run_dir(spark, "live_tower_map")
    table = KeyedTable(f"{base}/tower_map", "tower_id", MARKER)
    jobs.run_to_end(start_tower_map(
        quality.valid_rows(_routed_stream(spark, data_dir, TOWER_ALERT_COLUMNS)),
        read_table_stream(spark, data_dir, "weather_replies", WEATHER_REPLY),
        lambda: read_replies(spark, data_dir), table, f"{base}/checkpoint", available_now=True))
    return table.read(spark)
