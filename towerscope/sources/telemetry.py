"""Telemetry records: read from a topic or table and decode JSON payloads.

Decoding never fails: a payload that is not a JSON object is flagged
``corrupt`` and yields nulls; every field is read as text first and then
converted, so numbers written as strings are kept and bad values become null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerscope.functions.parsing import coerce, iso_timestamp, strict_json
from towerscope.schemas import DECODED_COLUMNS, READING_FIELDS, TOWER_MESSAGE
from towerscope.sources.tables import read_table, read_table_stream, table_bytes

# Stored bytes of the topic for each task of a stream; payloads take about eight times that in memory.
TASK_BYTES = 16 << 20

def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored telemetry topic as a batch DataFrame.

    Decoding JSON is the costliest step of every telemetry job.  When the
    stored files split into fewer tasks than the cluster has cores (a small
    topic dump), records are spread evenly first; large inputs already split
    into many file ranges and are left as they are.
    """
    df = read_table(spark, data_dir, "tower_messages")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores, "partition", "offset")
    return df


def read_messages_stream(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None, spread: bool = True) -> DataFrame:
    """The stored telemetry topic followed as a stream.

    A topic dump holds few large files, so each micro-batch is spread over
    the cluster's cores (hashing partition and offset) before decoding, and
    over more tasks than that where the dump is large.
    """
    stream = read_table_stream(spark, data_dir, "tower_messages", TOWER_MESSAGE, max_files_per_trigger)
    if spread:
        tasks = max(spark.sparkContext.defaultParallelism, table_bytes(spark, data_dir, "tower_messages") // TASK_BYTES)
        stream = stream.repartition(tasks, "partition", "offset")
    return stream


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a telemetry topic on Kafka (needs the Kafka connector jar).

    Returns the same four columns as the stored topic.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        # Split topic partitions into at least one task per core, so a
        # 3-partition topic does not decode on 3 cores.
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .load()
    )
    return from_kafka_records(raw)


def from_kafka_records(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("payload"),
    )


def parse_payload(payload: Column, fields: Iterable[str]) -> Column:
    """Payload text to a struct of text fields, those named and the time; null unless it is one JSON object."""
    return strict_json(payload, T.StructType([T.StructField(name, T.StringType()) for name in (*fields, "ts", "timestamp")]))


def event_ts_text(parsed: Column) -> Column:
    """Key ts when non-null and non-empty, else key timestamp."""
    ts = parsed.getField("ts")
    return F.when(ts.isNotNull() & (ts != ""), ts).otherwise(parsed.getField("timestamp"))


def decode(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Decode topic records into typed readings (decode_telemetry).

    Works on batch and streaming input; one output row per record, repeats
    kept.  Every value is read as text and converted field by field, so a
    quoted number or a bad value never voids the rest of its record.

    ``fields`` names the reading fields that a job uses (default: all).  The others are
    skipped in the payload and have no column, which saves most of their cost.

    Parse and conversion are wrapped in a one-element ``explode``: Catalyst
    cannot push filters on decoded fields (routes, alerts) through a generator,
    so it never copies them into a filter condition or below a repartition, and
    every payload is parsed and converted exactly once.
    """
    wanted = {name: t for name, t in READING_FIELDS if fields is None or name in fields}
    columns = [name for name in DECODED_COLUMNS if name in wanted or name not in dict(READING_FIELDS)]

    def reading(p: Column) -> Column:
        ts = event_ts_text(p)
        return F.when(p.isNotNull(), F.struct(
            *(coerce(p.getField(name), t).alias(name) for name, t in wanted.items()),
            ts.alias("ts"), iso_timestamp(ts).alias("event_time")))

    # As a lambda the conversions stay small pieces of code, which the JVM compiles; written
    # out in a row they make one method that is too long for it.
    readings = F.transform(F.array(parse_payload(F.col("payload"), wanted)), reading)
    decoded = messages.select("partition", "offset", "published_at", "payload", F.explode(readings).alias("_r"))
    return decoded.select("*", F.col("_r").isNull().alias("corrupt"), "_r.*").select(*columns, "payload")


def decoded_columns(df: DataFrame) -> DataFrame:
    """Drop helper columns, keeping the decode_telemetry columns."""
    return df.select(*DECODED_COLUMNS)
