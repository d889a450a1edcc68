"""Weather lookups, alert enrichment and weather reports.

Lookups are answered from stored replies of the weather service.  Picking
"the latest reply at or before a time" for every alert is an as-of join;
Spark has none, so it is built from equi-joins on (location, hour bucket):

* for each location and hour that has alerts, the replies requested in that
  hour are gathered into a short sorted list (bounded by the request rate,
  not by telemetry volume), and the latest reply before the hour is carried
  forward within each (location, day) and across days through one summary
  row per day;
* each alert then meets exactly one lookup row and picks the last list entry
  requested at or before its event time.

No alert is paired with more than one row, so a hot tower's alerts never
multiply, and the lookup side can be broadcast by AQE when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from towerscope.functions import rules
from towerscope.schemas import TOWER_ALERT_COLUMNS
from towerscope.sources.weather import READING_NAMES, parse_replies

LOCATION = ["lat", "lon"]
ISO_LOCAL_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def latest_weather_per_location(parsed: DataFrame) -> DataFrame:
    """Newest usable reply per exact location (latest_weather_per_location).

    Usable: status 200 with a current object.  ``max_by`` on (requested_at,
    request_id) is combined map-side, so a location asked every few minutes
    adds one partial row per task, not all its replies.
    """
    usable = parsed.where((F.col("status") == 200) & F.col("has_current"))
    row = F.struct("request_id", "requested_at", *READING_NAMES)
    return (
        usable.groupBy(*LOCATION)
        .agg(F.max_by(row, F.struct("requested_at", "request_id")).alias("_r"))
        .select(*LOCATION, "_r.*")
    )


def latest_reply_before(parsed: DataFrame, at) -> DataFrame:
    """Per location, the latest reply (any status) requested at or before ``at``."""
    row = F.struct("request_id", "requested_at", "status", *READING_NAMES)
    return (
        parsed.where(F.col("requested_at") <= F.lit(at).cast("timestamp"))
        .groupBy(*LOCATION)
        .agg(F.max_by(row, F.struct("requested_at", "request_id")).alias("_r"))
        .select(*LOCATION, "_r.*")
    )


def _reply_struct() -> F.Column:
    return F.struct(
        F.col("requested_at"), F.col("request_id"), F.col("status"),
        *[F.col(n) for n in READING_NAMES],
    )


def asof_reply_lookup(keys: DataFrame, parsed: DataFrame) -> DataFrame:
    """For each (lat, lon, _bucket) key: ``_candidates``, the replies that can
    answer an event inside that hour, sorted by (requested_at, request_id):
    the latest reply before the hour, then the replies within it."""
    replies = parsed.select(*LOCATION, "requested_at", "request_id", "status", *READING_NAMES)
    bucketed = replies.withColumn("_bucket", F.date_trunc("hour", "requested_at"))

    in_bucket = (
        bucketed.join(keys, [*LOCATION, "_bucket"], "left_semi")
        .groupBy(*LOCATION, "_bucket")
        .agg(F.array_sort(F.collect_list(_reply_struct())).alias("_inside"))
    )

    # Carry forward the latest reply strictly before each needed hour, in two
    # levels so no task orders more than one day of one site: within each
    # (site, day) by an ordered window, and from earlier days through one
    # summary row per (site, day).  Key rows sort before replies of the same
    # instant, so a reply at the hour's first microsecond belongs to that
    # hour's own list.
    site_replies = replies.join(keys.select(*LOCATION).distinct(), LOCATION, "left_semi") \
        .withColumn("_day", F.date_trunc("day", "requested_at"))
    timeline = (
        site_replies.select(*LOCATION, "_day", F.col("requested_at").alias("_t"), F.lit(1).alias("_kind"),
                            _reply_struct().alias("_reply"))
        .unionByName(
            keys.select(*LOCATION, F.date_trunc("day", "_bucket").alias("_day"), F.col("_bucket").alias("_t"),
                        F.lit(0).alias("_kind"), F.lit(None).cast(_reply_schema(parsed)).alias("_reply"))
        )
    )
    within_day = Window.partitionBy(*LOCATION, "_day").orderBy("_t", "_kind", "_reply.request_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_last = site_replies.groupBy(*LOCATION, "_day").agg(
        F.max_by(_reply_struct(), F.struct("requested_at", "request_id")).alias("_last"))
    key_days = keys.select(*LOCATION, F.date_trunc("day", "_bucket").alias("_day")).distinct()
    # Days with keys but no replies still need the carry from earlier days.
    day_rows = key_days.join(day_last.select(*LOCATION, "_day", "_last"), [*LOCATION, "_day"], "full")
    before_day = Window.partitionBy(*LOCATION).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = day_rows.withColumn("_prior", F.last("_last", ignorenulls=True).over(before_day)) \
        .select(*LOCATION, "_day", "_prior")
    carried = (
        timeline.withColumn("_same_day", F.last("_reply", ignorenulls=True).over(within_day))
        .where(F.col("_kind") == 0)
        .join(prior, [*LOCATION, "_day"], "left")
        .select(*LOCATION, F.col("_t").alias("_bucket"),
                F.coalesce(F.col("_same_day"), F.col("_prior")).alias("_carry"))
    )

    lookup = keys.join(carried, [*LOCATION, "_bucket"], "left").join(in_bucket, [*LOCATION, "_bucket"], "left")
    candidates = F.concat(
        F.when(F.col("_carry").isNotNull(), F.array(F.col("_carry"))).otherwise(F.array().cast(T.ArrayType(_reply_schema(parsed)))),
        F.coalesce(F.col("_inside"), F.array().cast(T.ArrayType(_reply_schema(parsed)))),
    )
    return lookup.select(*LOCATION, "_bucket", candidates.alias("_candidates"))


def _reply_schema(parsed: DataFrame) -> T.StructType:
    return parsed.select(_reply_struct().alias("r")).schema["r"].dataType


def attach_weather_asof(events: DataFrame, parsed: DataFrame, time_col: str = "event_time",
                        with_reply: bool = False) -> DataFrame:
    """Add the four readings of the latest reply for the event's exact lat/lon
    requested at or before its time (ties: larger request_id).  Readings are
    null when the time is null, no reply qualifies or the reply failed.
    ``with_reply`` also adds the chosen reply's ``reply_requested_at`` and
    ``reply_status`` (whatever its status)."""
    keyed = events.withColumn("_bucket", F.date_trunc("hour", F.col(time_col)))
    keys = (
        keyed.where(F.col("_bucket").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(*LOCATION, "_bucket").distinct()
    )
    lookup = asof_reply_lookup(keys, parsed)
    joined = keyed.join(lookup, [*LOCATION, "_bucket"], "left")
    t = F.col(time_col)
    chosen = F.try_element_at(F.filter(F.col("_candidates"), lambda r: r["requested_at"] <= t), F.lit(-1))
    ok = F.coalesce(chosen.getField("status") == 200, F.lit(False))
    readings = [F.when(ok, chosen.getField(n)).alias(n) for n in READING_NAMES]
    extra = [chosen.getField("requested_at").alias("reply_requested_at"),
             chosen.getField("status").alias("reply_status")] if with_reply else []
    return joined.select(*[F.col(c) for c in events.columns], *readings, *extra)


def located_alerts(alerts: DataFrame) -> DataFrame:
    """Tower alerts with both coordinates present and non-zero; outage rows
    never qualify."""
    return alerts.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    )


def enrich_alerts(alerts: DataFrame, replies: DataFrame, materialise: bool = True) -> DataFrame:
    """Weather, impact and conclusion for each located alert (enriched_alerts).

    Replies are restricted to the alerts' locations before their bodies are
    parsed, so a micro-batch parses only the replies it can use.  The alerts
    feed the location keys, the lookup and the final join; they are
    materialised once in the shared checkpoint folder rather than derived
    from the raw records for each use.  A streaming micro-batch, which its
    caller keeps in memory for the batch, passes ``materialise=False``.
    """
    located = located_alerts(alerts).select(*TOWER_ALERT_COLUMNS)
    if materialise:
        located = located.checkpoint(eager=True)
    sites = located.select(*LOCATION).distinct()
    parsed = parse_replies(replies.join(sites, LOCATION, "left_semi"))
    with_weather = attach_weather_asof(located, parsed)
    impact = rules.weather_impact("rain", "wind_speed", "cloud_cover")
    return with_weather.select(
        *TOWER_ALERT_COLUMNS,
        F.struct(
            F.col("temperature"), F.col("wind_speed"), F.col("rain"), F.col("cloud_cover"),
            impact.alias("weather_impact"),
        ).alias("weather"),
        rules.weather_conclusion(impact).alias("conclusion"),
    )


def flatten_enriched(enriched: DataFrame) -> DataFrame:
    """Lift the nested weather readings to top-level columns."""
    return enriched.select(
        "*",
        F.col("weather.weather_impact").alias("weather_impact"),
        F.col("weather.rain").alias("rain"),
        F.col("weather.wind_speed").alias("wind_speed"),
        F.col("weather.cloud_cover").alias("cloud_cover"),
        F.col("weather.temperature").alias("temperature"),
    )


def weather_lookup_locations(alerts: DataFrame) -> DataFrame:
    """Distinct located alert positions, each to be looked up once."""
    return located_alerts(alerts).groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("tower_id").alias("towers"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def weather_snapshot(towers: DataFrame, replies: DataFrame, run_time, k: int = 100, seed: int = 0) -> DataFrame:
    """Weather at a sample of up to k towers as of ``run_time`` (weather_snapshot).

    The sample has at most k rows, so it is broadcast both to restrict the
    replies to sampled sites before aggregating and for the final join.
    """
    from towerscope.operators.towers import sample_towers

    sample = sample_towers(towers, k, seed).select("tower_id", "operator", "lat", "lon")
    sites = F.broadcast(sample.select(*LOCATION).distinct())
    parsed = parse_replies(replies.join(sites, LOCATION, "left_semi"))
    latest = latest_reply_before(parsed, run_time).where(F.col("status") == 200)
    return (
        F.broadcast(sample).join(latest, LOCATION, "inner")
        .select(
            "tower_id", "operator", "lat", "lon", "temperature", "wind_speed", "rain", "cloud_cover",
            F.date_format("requested_at", ISO_LOCAL_MICROS).alias("fetched_at"),
        )
    )


def weather_lookup_failures(parsed: DataFrame) -> DataFrame:
    """Complete, partial and failed lookups per request hour."""
    ok = F.col("status") == 200
    return parsed.groupBy(rules.utc_hour("requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("complete"), 1)).alias("complete"),
        F.count(F.when(ok & ~F.col("complete"), 1)).alias("partial"),
        F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("failed"),
    )


def weather_attribution_by_operator(enriched: DataFrame) -> DataFrame:
    """Share of each operator's located alerts that weather explains."""
    w = F.col("weather")
    no_weather = w.temperature.isNull() & w.wind_speed.isNull() & w.rain.isNull() & w.cloud_cover.isNull()
    agg = enriched.groupBy("operator").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(rules.is_weather_related(w.weather_impact), 1)).alias("weather_related"),
        F.count(F.when(no_weather, 1)).alias("no_weather"),
    )
    return agg.withColumn("weather_pct", rules.share_percent(F.col("weather_related"), F.col("alerts")))


def weather_impact_by_area(enriched: DataFrame) -> DataFrame:
    """Alerts per area, operator, day and weather impact."""
    return enriched.groupBy(
        "area", "operator", rules.utc_date("event_time").alias("day"),
        F.col("weather.weather_impact").alias("weather_impact"),
    ).agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("tower_id").alias("towers"))


STALE_AFTER_MINUTES = 240.0


def weather_reply_staleness(alerts: DataFrame, replies: DataFrame,
                            stale_after_minutes: float = STALE_AFTER_MINUTES) -> DataFrame:
    """For each located tower alert, the age of the weather reply its
    attribution rests on: the latest reply for its location at or before its
    event time (any status).  ``stale`` marks alerts without a usable reply
    or with one older than ``stale_after_minutes``."""
    located = located_alerts(alerts).select(*TOWER_ALERT_COLUMNS).checkpoint(eager=True)
    sites = located.select(*LOCATION).distinct()
    parsed = parse_replies(replies.join(sites, LOCATION, "left_semi"))
    joined = attach_weather_asof(located, parsed, with_reply=True)
    age = (F.unix_micros("event_time") - F.unix_micros("reply_requested_at")).cast("double") / 6e7
    impact = rules.weather_impact("rain", "wind_speed", "cloud_cover")
    return joined.select(
        "partition", "offset", "tower_id", "operator", "area", "event_time", "reply_requested_at", "reply_status",
        age.alias("staleness_minutes"), impact.alias("weather_impact"),
        (~F.coalesce(F.col("reply_status") == 200, F.lit(False)) | (age > stale_after_minutes)).alias("stale"),
    )


def weather_alert_risk(valid: DataFrame, replies: DataFrame) -> DataFrame:
    """Alert rate of each operator's located readings in each kind of weather, beside its rate in mild weather.

    Readings without any weather count as ``UNKNOWN``, not as mild.
    """
    sites = valid.where((F.col("lat") != 0) & (F.col("lon") != 0)).select(
        *LOCATION, "operator", "event_time", rules.is_alert().cast("int").alias("alert")).checkpoint(eager=True)
    parsed = parse_replies(replies.join(sites.select(*LOCATION).distinct(), LOCATION, "left_semi"))
    unknown = F.coalesce(*(F.col(name).cast("double") for name in READING_NAMES)).isNull()
    rates = attach_weather_asof(sites, parsed).groupBy(
        "operator", F.when(unknown, F.lit("UNKNOWN")).otherwise(rules.weather_impact()).alias("weather_impact")
    ).agg(F.count("*").alias("readings"), F.sum("alert").alias("alert_readings")) \
        .withColumn("alert_rate", F.col("alert_readings") / F.col("readings"))
    mild = F.max(F.when(F.col("weather_impact") == "LOW", F.col("alert_rate"))).over(Window.partitionBy("operator"))
    return rates.withColumn("rate_ratio", F.try_divide(F.col("alert_rate"), mild))
