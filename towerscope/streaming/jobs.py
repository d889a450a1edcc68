"""Streaming jobs of the live path.

Sources are streaming DataFrames of topic records (Kafka, or a folder of
Parquet files offline).  Append-mode file sinks are exactly once through
their commit log; ``foreachBatch`` writers are idempotent per batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerscope.functions import rules
from towerscope.operators import alerts as alert_ops
from towerscope.operators import quality
from towerscope.operators.outages import streaming_regional_outages
from towerscope.operators.weather import enrich_alerts
from towerscope.schemas import TOWER_ALERT_COLUMNS, TOWER_MESSAGE
from towerscope.sinks import archive as archive_sink
from towerscope.sinks import serving
from towerscope.sinks.publish import make_folder
from towerscope.sinks.topics import KafkaTopic, publish_records

ROUTE_TOPICS = {"valid": "valid_events", "dead_letter": "dead_letter_queue", "unclassified": "quarantine"}


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- quality routing -------------------------------------------------------------

def start_quality_routing(messages: DataFrame, out_dir: str, checkpoint: str, *,
                          available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Route every record to valid, dead_letter or unclassified and write the
    three outputs as ``route=`` folders of one exactly-once file sink.
    Unclassified rows keep their raw payload for inspection."""
    routed = quality.validate(messages)
    rows = routed.withColumn("payload", F.when(F.col("route") == rules.ROUTE_UNCLASSIFIED, F.col("payload")))
    writer = (
        rows.writeStream.format("parquet").partitionBy("route")
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(out_dir)


def start_quality_routing_kafka(messages: DataFrame, bootstrap_servers: str, checkpoint: str, *,
                                interval: str = "1 second") -> StreamingQuery:
    """The same routing onto three Kafka topics, chosen per row."""
    routed = quality.validate(messages)
    topic = F.element_at(F.create_map(*[x for kv in ROUTE_TOPICS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]),
                         F.col("route"))
    value = F.when(F.col("route") == rules.ROUTE_UNCLASSIFIED, F.col("payload")).otherwise(
        F.to_json(F.struct(*[F.col(c) for c in quality.ROUTED_COLUMNS if c not in ("route",)]),
                  {"ignoreNullFields": "false", "timestampFormat": alert_ops.ISO_MICROS}))
    return (
        routed.select(topic.alias("topic"), value.alias("value"))
        .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    )


def read_routed_stream(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Follow the routing output as a stream (only committed files are read).

    The folder need not exist yet.  The sink's log is made first, as without one the
    reader would take files that are still being written."""
    make_folder(spark, f"{routed_dir}/_spark_metadata")
    schema = quality.validate(spark.createDataFrame([], TOWER_MESSAGE)).schema
    return spark.readStream.schema(schema).parquet(routed_dir).select(*quality.ROUTED_COLUMNS)


# --- alerts and outages ----------------------------------------------------------------

def _json_records(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.to_json(F.struct(*[F.col(c) for c in columns]),
                               {"ignoreNullFields": "false", "timestampFormat": alert_ops.ISO_MICROS}).alias("value"))


def start_text_sink(df: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool,
                    interval: str, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("text").option("checkpointLocation", checkpoint).outputMode(mode)
    return _trigger(writer, available_now, interval).start(out_dir)


def start_parquet_sink(df: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool,
                       interval: str, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(mode)
    return _trigger(writer, available_now, interval).start(out_dir)


def tower_alert_stream(routed: DataFrame) -> DataFrame:
    return alert_ops.tower_alerts(routed)


def outage_stream(routed: DataFrame) -> DataFrame:
    return streaming_regional_outages(quality.valid_rows(routed))


def feed_stream(routed: DataFrame) -> DataFrame:
    """Tower alerts and outages in one append-mode stream."""
    return alert_ops.alert_feed(tower_alert_stream(routed), outage_stream(routed))


def start_json_topic(df: DataFrame, columns: list[str], out_dir: str, checkpoint: str, *,
                     available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Publish rows as JSON text records (a folder standing in for a topic)."""
    return start_text_sink(_json_records(df, columns), out_dir, checkpoint,
                           available_now=available_now, interval=interval)


# --- enrichment, serving and archive (foreachBatch) ---------------------------------------

def start_enrichment(alerts: DataFrame, replies: DataFrame | Callable[[], DataFrame], topic: str | KafkaTopic,
                     checkpoint: str, serving_table=None, *, available_now: bool = False,
                     interval: str = "5 seconds") -> StreamingQuery:
    """Enrich each micro-batch of tower alerts with the stored weather
    replies (each distinct location and hour looked up once per batch),
    publish them as JSON records and, optionally, serve them.

    ``replies`` may be a function, which is called for every micro-batch: a reply that
    was stored while the job runs then counts for the alerts that follow it."""
    enriched_cols = TOWER_ALERT_COLUMNS + ["weather", "conclusion"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times (keys, lookup, join): keep it
        # for the batch only; a lost executor recomputes it from the source.
        batch = batch.persist()
        stored = replies() if callable(replies) else replies
        enriched = enrich_alerts(batch, stored, materialise=False).persist()
        try:
            publish_records(_json_records(enriched, enriched_cols), topic, batch_id)
            if serving_table is not None:
                serving_table.append_batch(serving.enriched_alert_rows(enriched), batch_id)
        finally:
            enriched.unpersist()
            batch.unpersist()

    writer = alerts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_alert_outputs(feed: DataFrame, columns: list[str], topic: str | KafkaTopic, table, checkpoint: str, *,
                        available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Publish every alert of the feed as a JSON record and append it to the realtime serving table.

    One query does both, so the outage windows are kept in state once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish_records(_json_records(batch, columns), topic, batch_id)
            table.append_batch(serving.realtime_alert_rows(batch), batch_id)
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_serving(feed: DataFrame, table, checkpoint: str, *, available_now: bool = False,
                  interval: str = "5 seconds") -> StreamingQuery:
    """Append every alert of the feed to the realtime serving table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(serving.realtime_alert_rows(batch), batch_id)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_archive(routed: DataFrame, archive_dir: str, rejects_dir: str, checkpoint: str, *, stored: bool = False,
                  available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Commit every micro-batch of valid readings to the archive.

    A micro-batch is read for its archived rows and for its rejects.  It is kept in between, unless
    ``stored`` says that ``routed`` follows stored columns: picking the rejects there again is cheaper."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not stored:
            batch = batch.persist()
        try:
            archive_sink.write_archive_batch(batch, batch_id, archive_dir, rejects_dir)
        finally:
            if not stored:
                batch.unpersist()

    writer = quality.valid_rows(routed).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
