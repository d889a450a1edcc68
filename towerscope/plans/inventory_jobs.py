"""File-based inventory jobs: the monthly and initial tower loads, the
hourly weather snapshot and the mart rebuilds, as a scheduler would call
them.  Each reads its inputs from paths, writes its outputs and returns a
small report; none collects data rows.

Replacing a file means publishing its next version (``sinks.publish``):
readers take the newest version, and earlier ones are left in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.operators import marts, outage_followups, towers, weather
from towerscope.sinks.files import publish_csv, read_latest_csv
from towerscope.schemas import RAW_CELL
from towerscope.sinks.publish import latest_version, publish_version, read_latest
from towerscope.sources.cells import path_exists, read_cell_csv, read_cell_csv_with_header
from towerscope.session import prepare


def run_clean_towers(spark: SparkSession, export_csv: str, tower_dir: str,
                     quarantine_dir: str | None = None) -> dict:
    """Initial load: headerless export in, tower file (CSV with a header) out
    as the next version of ``tower_dir``, dropped rows published beside it
    with their reason.  Returns the cleaning funnel and the towers per
    operator (a few rows each)."""
    prepare(spark)
    raw = read_cell_csv(spark, export_csv)
    clean = towers.clean_towers(raw)
    publish_csv(clean, tower_dir)
    publish_csv(towers.quarantine_bad_cells(raw), quarantine_dir or f"{tower_dir.rstrip('/')}_quarantine")
    funnel = towers.cleaning_funnel(raw).first().asDict()
    published = read_latest_csv(spark, tower_dir, clean.schema)
    per_operator = [r.asDict() for r in towers.operator_tower_counts(published).collect()]
    return {"funnel": funnel, "towers_per_operator": per_operator}


def run_refresh_towers(spark: SparkSession, export_csv: str, tower_dir: str) -> bool:
    """Monthly refresh: publish a new tower file from an export with a header.
    Does nothing, and returns False, when the export is missing."""
    prepare(spark)
    if not path_exists(spark, export_csv):
        return False
    publish_csv(towers.refresh_towers(read_cell_csv_with_header(spark, export_csv)), tower_dir)
    return True


def run_weather_snapshot(spark: SparkSession, tower_dir: str, replies: DataFrame, snapshot_dir: str,
                         run_time: str, k: int = 100, seed: int = 0) -> bool:
    """Hourly snapshot for up to k sampled towers; does nothing when no tower
    file has been published."""
    prepare(spark)
    if latest_version(spark, tower_dir) is None:
        return False
    tower_file = read_latest_csv(spark, tower_dir).select(
        F.col("tower_id").cast("long"), "operator", F.col("lat").cast("double"), F.col("lon").cast("double"))
    publish_csv(weather.weather_snapshot(tower_file, replies, run_time, k, seed), snapshot_dir)
    return True


def rebuild_marts(spark: SparkSession, tower_file: DataFrame, database: str | None = None) -> list[str]:
    """Rebuild the three marts as catalog tables, replacing the old ones."""
    prepare(spark)
    prefix = f"{database}." if database else ""
    built = {
        "tower_health_scores": marts.tower_health_scores(tower_file),
        "operator_performance": marts.operator_performance(tower_file),
        "regional_risk_index": marts.regional_risk_index(tower_file),
    }
    for name, df in built.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{prefix}{name}")
    return [f"{prefix}{n}" for n in built]


def run_merge_cell_versions(spark: SparkSession, export: DataFrame, dimension_dir: str) -> bool:
    """Merge an export into the stored cell dimension (newest version of each
    cell key).  A new version of the dimension is published only when the
    merge changes it, so rerunning with the same input leaves it as it is.
    Returns whether a new version was published."""
    prepare(spark)
    stored = read_latest(spark, dimension_dir, "parquet", schema=RAW_CELL)
    return _publish_change(towers.merge_cell_versions(stored, export), stored, dimension_dir)


def run_extend_cell_history(spark: SparkSession, export: DataFrame, history_dir: str) -> bool:
    """Add an export's cell versions to the stored history, and return whether that changed it."""
    prepare(spark)
    stored = read_latest(spark, history_dir)
    return _publish_change(towers.cell_history(stored, export), stored, history_dir)


def run_correct_outages(spark: SparkSession, revisions: DataFrame, outage_dir: str) -> bool:
    """Add missed outages to the published ones and replace those that late readings
    changed.  Returns whether anything had to be corrected."""
    prepare(spark)
    published = read_latest(spark, outage_dir)
    corrections = outage_followups.outage_corrections(published, revisions).checkpoint(eager=True)
    if corrections.isEmpty():
        return False
    publish_version(outage_followups.corrected_outages(published, corrections), outage_dir)
    return True


def _publish_change(merged: DataFrame, stored: DataFrame | None, folder: str) -> bool:
    if stored is not None:
        changed = merged.exceptAll(stored).limit(1).count() + stored.exceptAll(merged).limit(1).count()
        if changed == 0:
            return False
    publish_version(merged, folder)
    return True
