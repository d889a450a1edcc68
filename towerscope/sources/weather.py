"""Stored replies of the current-weather service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerscope.functions.parsing import coerce, strict_json
from towerscope.sources.tables import read_table

# Reply body: only the four readings of the current object are read; text first.
REPLY_BODY = T.StructType([
    T.StructField("current", T.StructType([
        T.StructField("temperature_2m", T.StringType()),
        T.StructField("wind_speed_10m", T.StringType()),
        T.StructField("rain", T.StringType()),
        T.StructField("cloud_cover", T.StringType()),
    ])),
])

# Reading name in our tables, key in the reply, type.
READINGS = [
    ("temperature", "temperature_2m", T.DoubleType()),
    ("wind_speed", "wind_speed_10m", T.DoubleType()),
    ("rain", "rain", T.DoubleType()),
    ("cloud_cover", "cloud_cover", T.IntegerType()),
]
READING_NAMES = [r[0] for r in READINGS]


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather replies as a batch DataFrame."""
    return read_table(spark, data_dir, "weather_replies")


def current_object(body: Column) -> Column:
    """The reply body's ``current`` object, every reading as text."""
    return strict_json(body, REPLY_BODY).getField("current")


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per reply with the four readings, ``has_current`` and ``complete``
    (parse_weather_replies, plus has_current for lookups)."""
    # One-element explode: filters on the readings stay above the parse, so
    # each body is parsed once (see sources.telemetry.decode).
    df = replies.select("*", F.explode(F.array(current_object(F.col("body")))).alias("_cur"))
    readings = [coerce(F.col("_cur").getField(key), t).alias(name) for name, key, t in READINGS]
    out = df.select(
        "request_id", "lat", "lon", "requested_at", "status",
        *readings,
        F.col("_cur").isNotNull().alias("has_current"),
    )
    complete = (F.col("status") == 200) & F.col("temperature").isNotNull() & F.col("wind_speed").isNotNull() \
        & F.col("rain").isNotNull() & F.col("cloud_cover").isNotNull()
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))
