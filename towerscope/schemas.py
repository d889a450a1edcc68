"""Declared record schemas, in Spark DDL order.

Each record is declared once here and reused by batch readers, stream
readers and writers, so no job ever infers a schema from data.
"""

from pyspark.sql import types as T

# A telemetry topic record as the broker delivers it.
TOWER_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Typed fields of a telemetry payload, in output order (ts handled apart).
READING_FIELDS = [
    ("tower_id", T.LongType()),
    ("operator", T.StringType()),
    ("radio", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("area", T.LongType()),
    ("signal_strength", T.DoubleType()),
    ("latency_ms", T.DoubleType()),
    ("connected_users", T.IntegerType()),
    ("call_drop_rate", T.DoubleType()),
    ("is_peak_hour", T.BooleanType()),
    ("is_anomaly", T.BooleanType()),
]

# Columns of a decoded reading (decode_telemetry).
DECODED_COLUMNS = [
    "partition", "offset", "published_at", "tower_id", "operator", "radio", "lat", "lon",
    "area", "ts", "event_time", "signal_strength", "latency_ms", "connected_users",
    "call_drop_rate", "is_peak_hour", "is_anomaly", "corrupt",
]

# Raw cell export: 14 columns, lon before lat.
RAW_CELL = T.StructType([
    T.StructField("radio", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("net", T.IntegerType()),
    T.StructField("area", T.LongType()),
    T.StructField("cell", T.LongType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("range", T.IntegerType()),
    T.StructField("samples", T.IntegerType()),
    T.StructField("changeable", T.IntegerType()),
    T.StructField("created", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("averageSignal", T.IntegerType()),
])
RAW_CELL_COLUMNS = [f.name for f in RAW_CELL.fields]

# Tower file of the initial load and of the refresh.
CLEAN_TOWER_COLUMNS = ["tower_id", "radio", "operator", "net", "lat", "lon", "range", "area"]
REFRESHED_TOWER_COLUMNS = ["tower_id", "operator", "radio", "lat", "lon", "area"]

# Stored reply of the current-weather service.
WEATHER_REPLY = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Event archive rows.
ARCHIVE = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tower_id", T.LongType()),
    T.StructField("operator", T.StringType()),
    T.StructField("radio", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("area", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("signal_strength", T.DoubleType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("connected_users", T.LongType()),
    T.StructField("call_drop_rate", T.DoubleType()),
    T.StructField("is_peak_hour", T.BooleanType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("firmware", T.StringType()),
])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

# Tower alert columns (tower_alerts).
TOWER_ALERT_COLUMNS = [
    "partition", "offset", "tower_id", "operator", "lat", "lon", "area", "ts", "event_time",
    "signal_strength", "latency_ms", "connected_users", "call_drop_rate", "alert_type",
]

# Regional outage columns (regional_outages).
OUTAGE_COLUMNS = [
    "area", "operator", "window_start", "window_end", "affected_towers", "avg_signal",
    "avg_drop_rate", "alert_type",
]

# The shared alert feed: tower alerts padded with outage measures.
FEED_COLUMNS = TOWER_ALERT_COLUMNS + [
    "window_start", "window_end", "affected_towers", "avg_signal", "avg_drop_rate",
]

# Keys of an encoded alert record on the alert topic.
ALERT_JSON_KEYS = [
    "tower_id", "operator", "lat", "lon", "area", "ts", "signal_strength", "latency_ms",
    "connected_users", "call_drop_rate", "alert_type", "window_start", "window_end",
    "affected_towers", "avg_signal", "avg_drop_rate",
]
