"""Business rules of the telemetry system as Column expressions.

Thresholds default to the values the live system uses and can be overridden
per call.  Nulls follow SQL three-valued logic unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation range: signal in [-120, 0] dBm, latency above 0 ms, users at least 0.
SIGNAL_MIN = -120.0
SIGNAL_MAX = 0.0

# Alert thresholds: weak signal below -90 dBm, drop rate above 5 % (a fraction),
# latency above 200 ms, overload above 800 users.
WEAK_SIGNAL_DBM = -90.0
HIGH_DROP_RATE = 0.05
HIGH_LATENCY_MS = 200.0
OVERLOAD_USERS = 800

# Regional outage: at least 3 degraded towers per area, operator and 10-minute window.
OUTAGE_MIN_TOWERS = 3
OUTAGE_WINDOW = "10 minutes"
WATERMARK_DELAY = "10 seconds"

# Network code to operator name (Egypt, MCC 602).
OPERATOR_BY_NET = {1: "Orange", 2: "Vodafone", 3: "e&", 4: "WE"}
EGYPT_MCC = 602
EXCLUDED_NETS_ON_REFRESH = (10, 11)

# Health mart: radio score LTE 4, UMTS 3, GSM 2, anything else 1; health = 25 x score.
RADIO_SCORE = {"LTE": 4, "UMTS": 3, "GSM": 2}
OTHER_RADIO_SCORE = 1
HEALTH_PER_RADIO_POINT = 25.0
# Fixed operator ranking used by the health mart.
OPERATOR_RANK = {"Vodafone": 1, "e&": 2, "Orange": 3, "WE": 4}

# Regional risk: LTE coverage of at least 70 % is LOW risk, at least 40 % MEDIUM, else HIGH.
RISK_LOW_FROM_PCT = 70.0
RISK_MEDIUM_FROM_PCT = 40.0

# Weather impact: HIGH if rain > 5 mm or wind > 40 km/h; MEDIUM if rain > 1 mm,
# wind > 20 km/h or cloud cover > 80 %; otherwise LOW.  Missing readings count as 0.
HIGH_RAIN_MM = 5.0
HIGH_WIND_KMH = 40.0
MEDIUM_RAIN_MM = 1.0
MEDIUM_WIND_KMH = 20.0
MEDIUM_CLOUD_PCT = 80
# Conclusion stated for each weather impact level.
CONCLUSION_BY_IMPACT = {
    "LOW": "Technical issue — not weather related",
    "MEDIUM": "Weather may be a partial cause",
    "HIGH": "Weather is the main cause of the issue",
}

# Dashboard map: weather-related alerts are purple; otherwise colour by alert type.
WEATHER_RELATED = "WEATHER_RELATED"
MAP_COLOUR = {
    "WEATHER_RELATED": "purple",
    "WEAK_SIGNAL": "yellow",
    "HIGH_DROP_RATE": "red",
    "HIGH_LATENCY": "orange",
    "OVERLOADED": "blue",
}

# Local peak hours (7-9 and 17-19 inclusive) in the network's zone.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
NETWORK_ZONE = "Africa/Cairo"

ROUTE_VALID = "valid"
ROUTE_DEAD_LETTER = "dead_letter"
ROUTE_UNCLASSIFIED = "unclassified"
REGIONAL_OUTAGE = "REGIONAL_OUTAGE"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _true(cond: Column) -> Column:
    """A condition that is false, not null, when its inputs are null."""
    return F.coalesce(cond, F.lit(False))


# --- validation -----------------------------------------------------------

def is_valid(signal="signal_strength", latency="latency_ms", users="connected_users") -> Column:
    s, l, u = _c(signal), _c(latency), _c(users)
    return _true(s.between(SIGNAL_MIN, SIGNAL_MAX) & (l > 0) & (u >= 0))


def signal_below_range(signal="signal_strength") -> Column:
    return _true(_c(signal) < SIGNAL_MIN)


def signal_above_range(signal="signal_strength") -> Column:
    return _true(_c(signal) > SIGNAL_MAX)


def latency_not_positive(latency="latency_ms") -> Column:
    return _true(_c(latency) <= 0)


def users_negative(users="connected_users") -> Column:
    return _true(_c(users) < 0)


def is_dead_letter(signal="signal_strength", latency="latency_ms", users="connected_users") -> Column:
    """A row with at least one reading definitely out of range."""
    return (
        signal_below_range(signal) | signal_above_range(signal)
        | latency_not_positive(latency) | users_negative(users)
    )


def route(signal="signal_strength", latency="latency_ms", users="connected_users") -> Column:
    """valid, dead_letter or unclassified (nulls that break no rule, corrupt rows)."""
    return (
        F.when(is_valid(signal, latency, users), F.lit(ROUTE_VALID))
        .when(is_dead_letter(signal, latency, users), F.lit(ROUTE_DEAD_LETTER))
        .otherwise(F.lit(ROUTE_UNCLASSIFIED))
    )


# --- alerts ------------------------------------------------------------------

def is_weak_signal(signal="signal_strength", threshold=WEAK_SIGNAL_DBM) -> Column:
    return _true(_c(signal) < threshold)


def is_high_drop_rate(drop="call_drop_rate", threshold=HIGH_DROP_RATE) -> Column:
    return _true(_c(drop) > threshold)


def is_high_latency(latency="latency_ms", threshold=HIGH_LATENCY_MS) -> Column:
    return _true(_c(latency) > threshold)


def is_alert(signal="signal_strength", drop="call_drop_rate", latency="latency_ms") -> Column:
    """A valid reading that raises a tower alert."""
    return is_weak_signal(signal) | is_high_drop_rate(drop) | is_high_latency(latency)


def counts_toward_outage(signal="signal_strength", drop="call_drop_rate") -> Column:
    """A degraded reading for the regional outage rule; latency does not count."""
    return is_weak_signal(signal) | is_high_drop_rate(drop)


def alert_type(signal="signal_strength", users="connected_users",
               drop="call_drop_rate", latency="latency_ms") -> Column:
    """First match wins; DEGRADED is unreachable for rows that pass is_alert."""
    s, u, d, l = _c(signal), _c(users), _c(drop), _c(latency)
    return (
        F.when((s < WEAK_SIGNAL_DBM) & (u > OVERLOAD_USERS), F.lit("OVERLOADED"))
        .when(s < WEAK_SIGNAL_DBM, F.lit("WEAK_SIGNAL"))
        .when(d > HIGH_DROP_RATE, F.lit("HIGH_DROP_RATE"))
        .when(l > HIGH_LATENCY_MS, F.lit("HIGH_LATENCY"))
        .otherwise(F.lit("DEGRADED"))
    )


# --- lookups -----------------------------------------------------------------

def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def operator_name(net="net") -> Column:
    """Network code to operator name; unknown or null codes give null."""
    return _lookup(OPERATOR_BY_NET, _c(net))


def radio_score(radio="radio") -> Column:
    """Case-sensitive: only LTE, UMTS and GSM score above 1."""
    return F.coalesce(_lookup(RADIO_SCORE, _c(radio)), F.lit(OTHER_RADIO_SCORE)).cast("int")


def health_score(radio="radio") -> Column:
    return (radio_score(radio) * F.lit(HEALTH_PER_RADIO_POINT)).cast("double")


def operator_rank(operator="operator") -> Column:
    return _lookup(OPERATOR_RANK, _c(operator)).cast("int")


# --- arithmetic --------------------------------------------------------------

def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round a non-negative double half up, on the double's value.

    ``floor(x * 10^d + 0.5) / 10^d`` keeps 23 of 4000 (0.575, stored just
    below) at 0.57, as a decimal-free double rounding should.
    """
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def share_percent(part: Column, total: Column, digits: int = 2) -> Column:
    """part * 100 / total as a double, rounded half up."""
    return round_half_up(part.cast("double") * F.lit(100.0) / total.cast("double"), digits)


def risk_level(lte_pct: Column) -> Column:
    return (
        F.when(lte_pct >= RISK_LOW_FROM_PCT, F.lit("LOW"))
        .when(lte_pct >= RISK_MEDIUM_FROM_PCT, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


# --- weather -----------------------------------------------------------------

def weather_impact(rain="rain", wind="wind_speed", cloud="cloud_cover") -> Column:
    r = F.coalesce(_c(rain), F.lit(0.0))
    w = F.coalesce(_c(wind), F.lit(0.0))
    c = F.coalesce(_c(cloud), F.lit(0))
    return (
        F.when((r > HIGH_RAIN_MM) | (w > HIGH_WIND_KMH), F.lit("HIGH"))
        .when((r > MEDIUM_RAIN_MM) | (w > MEDIUM_WIND_KMH) | (c > MEDIUM_CLOUD_PCT), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def weather_conclusion(impact="weather_impact") -> Column:
    return _lookup(CONCLUSION_BY_IMPACT, _c(impact))


def is_weather_related(impact="weather_impact") -> Column:
    return _true(_c(impact).isin("MEDIUM", "HIGH"))


def map_category(alert_type_col="alert_type", impact="weather_impact") -> Column:
    return F.when(is_weather_related(impact), F.lit(WEATHER_RELATED)).otherwise(_c(alert_type_col))


def map_colour(category="category") -> Column:
    return _lookup(MAP_COLOUR, _c(category))


# --- time --------------------------------------------------------------------

def is_peak_hour(ts: Column | str, zone: str = NETWORK_ZONE) -> Column:
    """Local peak hour of an event time, in the given zone."""
    t = _c(ts)
    return F.when(t.isNotNull(), F.hour(F.from_utc_timestamp(t, zone)).isin(*PEAK_HOURS))


def utc_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _c(ts))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))
