"""towerscope: cell-network telemetry analytics on Apache Spark.

The package validates tower telemetry, raises tower and regional alerts,
attributes alerts to weather, cleans tower inventories, builds inventory marts
and writes archive and serving tables.  Every rule is a Spark Column
expression or a DataFrame -> DataFrame function, so the same code runs in
batch over stored tables and inside Structured Streaming queries.

Layout:
    functions/  Column-level rules (validation, alert labels, weather impact, ...)
    sources/    Readers and decoders for telemetry, cell exports, weather, archive
    operators/  DataFrame -> DataFrame jobs (quality, alerts, outages, marts, ...)
    sinks/      Writers: CSV snapshots, archive table, serving tables, JSON records
    streaming/  Structured Streaming jobs built from the same operators
    plans/      One function per named query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
