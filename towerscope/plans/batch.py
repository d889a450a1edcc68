"""Named batch queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.operators import alerts as alert_ops
from towerscope.operators import archive as archive_ops
from towerscope.operators import coverage, inventory_checks, kpis, lateness, sequences
from towerscope.operators import marts, outage_followups, outages, quality, towers, weather
from towerscope.plans import inputs
from towerscope.schemas import DECODED_COLUMNS, TOWER_ALERT_COLUMNS
from towerscope.sources.archive import as_of_commit, read_archive
from towerscope.sources.telemetry import decode, read_messages

# Default run time of the hourly weather snapshot (UTC).
SNAPSHOT_RUN_TIME = "2026-03-02 12:00:00"


# --- telemetry quality ---------------------------------------------------------

def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry record decoded into typed fields with a corrupt flag."""
    return decode(read_messages(spark, data_dir)).select(*DECODED_COLUMNS)


def validated_tower_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded record with its route (batch form of the quality job)."""
    return inputs.routed(spark, data_dir).select(*quality.ROUTED_COLUMNS)


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per operator, UTC hour and broken validation rule."""
    return quality.dead_letter_reasons(inputs.routed(spark, data_dir))


def corrupt_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records per topic partition and publish hour, by kind of defect, with an example offset."""
    return quality.corrupt_message_report(decode(read_messages(spark, data_dir)))


# --- alerts and outages ----------------------------------------------------------

def tower_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled alert per anomalous valid reading (batch form)."""
    return inputs.alerts(spark, data_dir)


def regional_outages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional outages over all valid readings (batch form, nothing late)."""
    return inputs.outages(spark, data_dir)


def regional_alert_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower alerts and regional outages in one feed (batch form)."""
    return alert_ops.alert_feed(inputs.alerts(spark, data_dir), inputs.outages(spark, data_dir))


def encode_alert_json_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert feed encoded as JSON records (batch form)."""
    return alert_ops.encode_alerts(regional_alert_feed_batch(spark, data_dir))


def outage_candidate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area, operator and 10-minute window with degraded readings, before the three-tower test."""
    return outages.outage_candidate_groups(inputs.valid(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back outage windows of one area and operator merged into episodes."""
    return outages.outage_episodes(inputs.outages(spark, data_dir))


def outage_tower_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The towers behind each regional outage, with their degraded readings and worst signal."""
    return outages.outage_tower_members(inputs.valid(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The newest n tower alerts of each operator by event time."""
    return alert_ops.recent_alerts(inputs.alerts(spark, data_dir), n)


def outage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional outages that late readings add or change, against what the live job published."""
    return outage_followups.outage_revisions(lateness.readings_on_arrival(inputs.routed(spark, data_dir, lateness.READING_FIELDS)))


def outage_emit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its end each regional outage window is published."""
    arrivals = lateness.readings_on_arrival(inputs.routed(spark, data_dir, lateness.READING_FIELDS))
    return outage_followups.outage_emit_delay(arrivals, outage_followups.outage_revisions(arrivals))


def outage_weather_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the weather at its towers explains each regional outage."""
    return outage_followups.outage_weather_causes(inputs.valid(spark, data_dir), inputs.replies(spark, data_dir))


def outage_backup_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest working tower that still covers each place of a regional outage."""
    return coverage.outage_backup_towers(inputs.valid(spark, data_dir), inputs.clean(spark, data_dir))


# --- inventory -------------------------------------------------------------------------

def clean_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial inventory load: cells of known operators, located and with a positive range."""
    return inputs.clean(spark, data_dir)


def refresh_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inventory refresh under its own rules (country code, excluded networks, null coordinates)."""
    return towers.refresh_towers(inputs.raw_cells(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows left after each step of the initial inventory load."""
    return towers.cleaning_funnel(inputs.raw_cells(spark, data_dir))


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows the initial load drops, with the first rule each fails."""
    return towers.quarantine_bad_cells(inputs.raw_cells(spark, data_dir))


def operator_tower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towers per operator in the cleaned inventory, largest first."""
    return towers.operator_tower_counts(inputs.clean(spark, data_dir))


def sample_towers(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 0) -> DataFrame:
    """An exact-size, seeded sample of cleaned towers without replacement."""
    return towers.sample_towers(inputs.clean(spark, data_dir), k, seed)


def co_located_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned towers grouped by exact coordinates into sites."""
    return towers.co_located_sites(inputs.clean(spark, data_dir))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the raw export: nulls, zeros and distinct values."""
    return towers.export_quality_report(inputs.raw_cells(spark, data_dir))


def merge_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every cell record of the export (merge into an empty
    dimension)."""
    return towers.merge_cell_versions(None, inputs.raw_cells(spark, data_dir))


def tower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each cell record of the export, with its validity."""
    return towers.cell_history(None, inputs.raw_cells(spark, data_dir))


# --- marts --------------------------------------------------------------------------------

def tower_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health mart: radio score, operator rank and health score per cleaned tower."""
    return inputs.health(spark, data_dir)


def operator_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator mart: radio mix, LTE share, areas covered and LTE rank."""
    return marts.operator_performance(inputs.clean(spark, data_dir))


def regional_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area risk mart: LTE coverage, risk level and risk score per area."""
    return marts.regional_risk_index(inputs.clean(spark, data_dir))


def health_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health score and tower count per operator."""
    return marts.health_by_operator(inputs.health(spark, data_dir))


# --- weather ----------------------------------------------------------------------------------

def parse_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four current-weather readings of every stored reply, with a completeness flag."""
    return inputs.parsed_replies(spark, data_dir).drop("has_current")


def latest_weather_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest usable reply per exact location: the lookup table for enrichment."""
    return weather.latest_weather_per_location(inputs.parsed_replies(spark, data_dir))


def weather_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, partial and failed weather lookups per request hour."""
    return weather.weather_lookup_failures(inputs.parsed_replies(spark, data_dir))


def weather_lookup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct located alert positions, each to be looked up once."""
    return weather.weather_lookup_locations(inputs.alerts(spark, data_dir))


def enriched_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located tower alerts with as-of weather, impact and conclusion (batch form)."""
    return weather.enrich_alerts(inputs.alerts(spark, data_dir), inputs.replies(spark, data_dir))


def weather_attribution_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each operator's located alerts that weather explains."""
    return weather.weather_attribution_by_operator(enriched_alerts_batch(spark, data_dir))


def weather_impact_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched alerts per area, operator, day and weather impact."""
    return weather.weather_impact_by_area(enriched_alerts_batch(spark, data_dir))


def weather_alert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether bad weather raises each operator's alert rate, healthy readings included."""
    return weather.weather_alert_risk(inputs.valid(spark, data_dir), inputs.replies(spark, data_dir))


def weather_snapshot(spark: SparkSession, data_dir: str, run_time: str = SNAPSHOT_RUN_TIME,
                     k: int = 100, seed: int = 0) -> DataFrame:
    """Weather at up to k sampled towers as of a run time."""
    return weather.weather_snapshot(inputs.clean(spark, data_dir), inputs.replies(spark, data_dir), run_time, k, seed)


# --- telemetry reports ----------------------------------------------------------------------


def alert_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume per operator, area, alert type and UTC hour."""
    return kpis.alert_counts_hourly(inputs.alerts(spark, data_dir))


def alert_rate_by_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid readings that raise an alert, per reported radio."""
    return kpis.alert_rate_by_radio(inputs.valid(spark, data_dir))


def area_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load, distinct towers, mean readings and alerting per area and operator."""
    return kpis.area_hourly_kpis(inputs.valid(spark, data_dir))


def tower_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily key figures of every tower from its valid readings."""
    return kpis.tower_daily_kpis(inputs.valid(spark, data_dir))


def peak_hour_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in local peak hours against other hours, per operator, by event time."""
    return kpis.peak_hour_kpis(inputs.valid(spark, data_dir))


def rule_vs_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the alert rule against the producer's label."""
    return kpis.rule_vs_label_agreement(inputs.valid(spark, data_dir))


def top_alerting_towers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k worst towers of each operator per day by alerts (ties share a rank)."""
    return kpis.top_alerting_towers(inputs.alerts(spark, data_dir), k)


def approx_distinct_towers_by_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting towers per area, operator and hour."""
    return kpis.approx_distinct_towers_by_area_hour(inputs.valid(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per operator and hour."""
    return kpis.approx_latency_quantiles(inputs.valid(spark, data_dir))


def approx_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towers that send at least 1 % of all telemetry records."""
    return kpis.top_talkers(decode(read_messages(spark, data_dir)))


def publish_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish delay per topic partition and hour, with exact percentiles."""
    return lateness.publish_delay_profile(decode(read_messages(spark, data_dir)))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings that arrive after their outage window has closed."""
    return lateness.late_reading_audit(inputs.routed(spark, data_dir, lateness.READING_FIELDS))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence of each tower between consecutive readings."""
    return sequences.reading_gaps(inputs.valid(spark, data_dir))


def signal_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean signal per tower and its change since the previous reporting hour."""
    return sequences.signal_trend_hourly(inputs.valid(spark, data_dir))


def alert_flapping_towers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Towers whose readings switch between alerting and healthy at least k times."""
    return sequences.alert_flapping_towers(inputs.valid(spark, data_dir), k)


def tower_signal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive per-tower signal baseline with readings far below it flagged."""
    return sequences.tower_signal_baseline(inputs.valid(spark, data_dir, ["tower_id"]))


def tower_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per tower over all valid readings (batch form)."""
    return sequences.tower_sessions(inputs.valid(spark, data_dir))


# --- telemetry against the inventory -------------------------------------------------------

def unknown_tower_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towers reporting valid telemetry that the cleaned inventory lacks."""
    return inventory_checks.unknown_tower_readings(inputs.valid(spark, data_dir), inputs.clean(spark, data_dir))


def silent_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned inventory towers that sent no valid telemetry."""
    return inventory_checks.silent_towers(inputs.valid(spark, data_dir), inputs.clean(spark, data_dir))


def telemetry_inventory_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings whose operator, area or position matches no inventory row of the tower."""
    return inventory_checks.telemetry_inventory_mismatch(inputs.valid(spark, data_dir), inputs.clean(spark, data_dir))


def reporting_coverage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each area and operator's inventory towers reporting in each hour."""
    return inventory_checks.reporting_coverage_hourly(inputs.valid(spark, data_dir), inputs.clean(spark, data_dir))


def tower_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static health score beside observed alerting and outage involvement, per tower."""
    return inventory_checks.tower_scorecard(inputs.valid(spark, data_dir), inputs.health(spark, data_dir))


def area_risk_vs_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's risk rating beside the outages and alerts it had."""
    # Outages and alerts both come from the valid readings: decode once.
    valid = inputs.valid(spark, data_dir, TOWER_ALERT_COLUMNS).select(
        "partition", "offset", "tower_id", "operator", "lat", "lon", "area", "ts", "event_time", "signal_strength",
        "latency_ms", "connected_users", "call_drop_rate").checkpoint(eager=True)
    return inventory_checks.area_risk_vs_outages(
        marts.regional_risk_index(inputs.clean(spark, data_dir)), valid, alert_ops.tower_alerts_from_valid(valid))


# --- archive ----------------------------------------------------------------------------------

def archive_as_of_commit(spark: SparkSession, data_dir: str, commit_id: int | None = None) -> DataFrame:
    """The archive as it stood after a commit (default: the lower median of
    the distinct commit ids)."""
    archive = read_archive(spark, data_dir)
    if commit_id is None:
        commit_id = archive_ops.lower_median_commit(archive)
        if commit_id is None:
            return archive.limit(0)
    return as_of_commit(archive, commit_id)


def archive_daily_summary(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Daily archive summary per operator, optionally for a date range."""
    return archive_ops.archive_daily_summary(read_archive(spark, data_dir), start_date, end_date)


def archive_outages_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional outage rule replayed over the archive."""
    return archive_ops.archive_outages_replay(read_archive(spark, data_dir))


def tower_change_since_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings of each tower beside its archived ones, to find towers that got worse."""
    return archive_ops.tower_change(read_archive(spark, data_dir), inputs.valid(spark, data_dir))


# --- learned models -------------------------------------------------------------------------

def anomaly_label_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn the producer's anomaly label from readings before 16:00 UTC and
    score every reading from then on; the model is saved for live scoring in
    ``model_dir``, which must not exist yet."""
    from towerscope.operators import learning
    from towerscope.session import run_dir

    # Decoded once and cut from the JSON parsing lineage: training reads the
    # rows many times.
    valid = (
        inputs.valid(spark, data_dir, learning.READING_FIELDS).where(F.col("event_time").isNotNull())
        .select("partition", "offset", "event_time", "radio", "signal_strength", "latency_ms",
                "connected_users", "call_drop_rate", "is_anomaly")
        .checkpoint(eager=True)
    )
    cutoff = learning.telemetry_day_cutoff(valid)
    if cutoff is None:
        return spark.createDataFrame([], "partition int, offset bigint, probability double, predicted boolean")
    model = learning.train_anomaly_model(valid.where(F.col("event_time") < cutoff))
    model.save(model_dir or f"{run_dir(spark, 'anomaly_model')}/model")
    return learning.score_anomalies(model, valid.where(F.col("event_time") >= cutoff))


def tower_behaviour_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster tower-days by signal, latency, load, drop rate and alerting."""
    from towerscope.operators import learning

    # k-means reads its input once per iteration: materialise the small
    # profile table instead of re-decoding telemetry each time.
    profiles = learning.tower_day_profiles(inputs.valid(spark, data_dir)).checkpoint(eager=True)
    return learning.cluster_towers(profiles, k)


def export_marts(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                 jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Copy the three inventory marts to the serving store, replacing the
    served copies (over JDBC when a URL is given, else as Parquet tables
    below ``target_dir``); returns one row per mart with its row count as
    read back from the served copy.  File copies are published as a new
    version each time; nothing is deleted."""
    from towerscope.session import run_dir
    from towerscope.sinks.files import publish_parquet
    from towerscope.sinks.serving import export_table_jdbc

    towers_df = inputs.clean(spark, data_dir)
    built = {
        "tower_health_scores": marts.tower_health_scores(towers_df),
        "operator_performance": marts.operator_performance(towers_df),
        "regional_risk_index": marts.regional_risk_index(towers_df),
    }
    base = target_dir or run_dir(spark, "served_marts")
    counts = []
    for name, df in built.items():
        if jdbc_url:
            export_table_jdbc(df, jdbc_url, name, properties)
            served = spark.read.jdbc(jdbc_url, name, properties=dict(properties or {}))
        else:
            served = spark.read.parquet(publish_parquet(df, f"{base}/{name}"))
        counts.append(served.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def operator_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality, alerting, outage and weather figures per operator."""
    from towerscope.operators.scorecards import operator_daily_scorecard as build

    return build(inputs.routed(spark, data_dir), inputs.replies(spark, data_dir))


def outage_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outage episode: affected towers, how many sent a healthy reading
    within six hours of its end, and the minutes until all of them had."""
    # Episodes, members and healthy readings all come from the valid readings.
    valid = inputs.valid(spark, data_dir).select(
        "tower_id", "operator", "area", "event_time", "signal_strength", "call_drop_rate", "latency_ms"
    ).checkpoint(eager=True)
    return outages.outage_recovery(valid)


def weather_reply_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located tower alert, the age of the weather reply behind its
    attribution, and whether it is stale or failed."""
    return weather.weather_reply_staleness(inputs.alerts(spark, data_dir), inputs.replies(spark, data_dir))


def cell_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose newest export version moved or changed range against the
    previous version."""
    return towers.cell_position_changes(inputs.raw_cells(spark, data_dir))
