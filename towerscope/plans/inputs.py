"""Shared building blocks of the named queries: each returns a lazy
DataFrame over the stored tables, so queries compose without re-reading."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from towerscope.operators import marts, quality, towers
from towerscope.operators.alerts import tower_alerts
from towerscope.operators.outages import regional_outages
from towerscope.schemas import TOWER_ALERT_COLUMNS
from towerscope.sources.cells import read_cell_export
from towerscope.sources.telemetry import read_messages
from towerscope.sources.weather import parse_replies, read_replies


def routed(spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None) -> DataFrame:
    return quality.validate(read_messages(spark, data_dir), fields)


def valid(spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None) -> DataFrame:
    return quality.valid_rows(routed(spark, data_dir, fields))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tower_alerts(routed(spark, data_dir, TOWER_ALERT_COLUMNS))


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_outages(valid(spark, data_dir))


def raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cell_export(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return towers.clean_towers(raw_cells(spark, data_dir))


def health(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.tower_health_scores(clean(spark, data_dir))


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_replies(spark, data_dir)


def parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_replies(replies(spark, data_dir))
