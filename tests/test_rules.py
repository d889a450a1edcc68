"""Boundary cases of the validation, alert, outage, weather and mart rules,
on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators import alerts as alert_ops
from towerscope.operators import marts, outages, quality
from towerscope.schemas import TOWER_MESSAGE
from towerscope.sources.telemetry import decode

# (signal, latency, users, drop rate) -> (route, alert type or None, counts toward an outage)
VALIDATION_CASES = [
    ((-70, 30, 100, 0.02), ("valid", None, False)),
    ((-120, 30, 100, 0.02), ("valid", "WEAK_SIGNAL", True)),
    ((-120.01, 30, 100, 0.02), ("dead_letter", None, False)),
    ((0, 30, 0, 0.02), ("valid", None, False)),
    ((0.01, 30, 100, 0.02), ("dead_letter", None, False)),
    ((-70, 0, 100, 0.02), ("dead_letter", None, False)),
    ((-70, 30, -1, 0.02), ("dead_letter", None, False)),
    ((None, 30, 100, 0.02), ("unclassified", None, False)),
    ((None, -1, 100, 0.02), ("dead_letter", None, False)),
    ((-90, 200, 900, 0.05), ("valid", None, False)),
    ((-90.01, 30, 800, 0.02), ("valid", "WEAK_SIGNAL", True)),
    ((-90.01, 30, 801, 0.02), ("valid", "OVERLOADED", True)),
    ((-70, 30, 100, 0.0501), ("valid", "HIGH_DROP_RATE", True)),
    ((-70, 200.01, 100, 0.02), ("valid", "HIGH_LATENCY", False)),
    ((-95, 300, 100, 0.2), ("valid", "WEAK_SIGNAL", True)),
    ((-70, 300, 100, 0.2), ("valid", "HIGH_DROP_RATE", True)),
    ((-70, 250, 100, None), ("valid", "HIGH_LATENCY", False)),
    ((-70, 30, 100, 1.5), ("valid", "HIGH_DROP_RATE", True)),
]


# Payloads and records below are made up for the tests, not real telemetry.
def _messages(spark, payloads, start=dt.datetime(2026, 3, 2, 10, 0, 0)):
    rows = [(0, i, start + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOWER_MESSAGE)


def _payload(signal, latency, users, drop, tower=1, ts="2026-03-02T10:00:00.000000+00:00", **extra):
    body = {"tower_id": tower, "operator": "Orange", "radio": "LTE", "lat": 30.0, "lon": 31.0, "area": 10,
            "timestamp": ts, "signal_strength": signal, "latency_ms": latency, "connected_users": users,
            "call_drop_rate": drop, "is_peak_hour": False, "is_anomaly": False}
    body.update(extra)
    return json.dumps(body)


def test_validation_alert_and_outage_boundaries(spark):
    payloads = [_payload(*case) for case, _ in VALIDATION_CASES]
    routed = quality.validate(_messages(spark, payloads))
    out = routed.select(
        "offset", "route",
        F.when((F.col("route") == "valid") & rules.is_alert(), rules.alert_type()).alias("alert"),
        ((F.col("route") == "valid") & rules.counts_toward_outage()).alias("outage"),
    ).orderBy("offset").collect()
    got = [(r["route"], r["alert"], r["outage"]) for r in out]
    assert got == [expected for _, expected in VALIDATION_CASES]


def test_routes_partition_input_and_degraded_never_emitted(spark, sf0001):
    from towerscope.plans import inputs

    routed = inputs.routed(spark, sf0001)
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert set(counts) <= {"valid", "dead_letter", "unclassified"}
    assert sum(counts.values()) == spark.read.parquet(f"{sf0001}/tower_messages.parquet").count()
    assert alert_ops.tower_alerts(routed).where(F.col("alert_type") == "DEGRADED").count() == 0


def test_decoding_odd_payloads(spark):
    # Made-up payloads covering the decoder's defects, not real telemetry.
    payloads = [
        '{"tower_id": 5, "operator": "WE"',                     # truncated
        "{}",                                                   # empty object
        "",                                                     # empty line
        "[1, 2]",                                               # not an object
        _payload(-70, 30, 100, 0.02, extra_key="x" * 5000),     # extra key
        _payload("-71.5", 30, "7", 0.02, tower="42"),           # quoted numbers
        _payload(-70, 30, 100, 0.02).replace('"latency_ms": 30', '"latency_ms": NaN'),
        _payload(-70, 30, 100, 0.02).replace('"timestamp"', '"ts"').replace(
            "2026-03-02T10:00:00.000000+00:00", "2026-03-02 10:00:00.250"),
        _payload(-70, 30, 100, 0.02, ts="02/03/2026 10:00:00"),
        _payload(-70, 30, 100, 0.02, ts="N/A"),
        _payload(-70, 30, 100, 0.02, ts="2026-03-02T12:00:00+02:00"),
    ]
    rows = decode(_messages(spark, payloads)).orderBy("offset").collect()
    assert [r["corrupt"] for r in rows] == [True, False, True, True] + [False] * 7
    assert all(r["tower_id"] is None and r["ts"] is None for r in rows[:4])
    assert rows[4]["signal_strength"] == -70.0
    assert (rows[5]["signal_strength"], rows[5]["connected_users"], rows[5]["tower_id"]) == (-71.5, 7, 42)
    assert rows[6]["latency_ms"] is None
    assert rows[7]["event_time"] == dt.datetime(2026, 3, 2, 10, 0, 0, 250000)
    assert rows[8]["event_time"] is None and rows[9]["event_time"] is None
    assert rows[10]["event_time"] == dt.datetime(2026, 3, 2, 10, 0, 0)


OUTAGE_ROWS = [  # tower, operator, time, signal, drop, latency
    (1, "Orange", "10:00:00", -100, 0.02, 30),
    (1, "Orange", "10:02:00", -96, 0.02, 30),
    (6, "WE", "10:03:00", -100, 0.02, 30),
    (2, "Orange", "10:05:00", -80, 0.10, 30),
    (4, "Orange", "10:06:00", -70, 0.02, 300),
    (3, "Orange", "10:09:59.999", -92, 0.06, 30),
    (5, "Orange", "10:10:00", -100, 0.02, 30),
    (9, "Orange", "10:10:11", -70, 0.02, 30),
]


def _outage_payloads(rows):
    out = []
    for tower, op, t, sig, drop, lat in rows:
        body = json.loads(_payload(sig, lat, 100, drop, tower=tower, ts=f"2026-03-02T{t}+00:00"))
        body["operator"] = op
        out.append(json.dumps(body))
    return out


def test_outage_window_edges(spark):
    valid = quality.valid_rows(quality.validate(_messages(spark, _outage_payloads(OUTAGE_ROWS))))
    rows = outages.regional_outages(valid).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["area"], r["operator"], r["affected_towers"]) == (10, "Orange", 3)
    assert (r["window_start"], r["window_end"]) == (dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 10))
    assert abs(r["avg_signal"] - -92.0) < 1e-9 and abs(r["avg_drop_rate"] - 0.05) < 1e-12
    without_third = [row for row in OUTAGE_ROWS if row[0] != 3]
    valid2 = quality.valid_rows(quality.validate(_messages(spark, _outage_payloads(without_third))))
    assert outages.regional_outages(valid2).count() == 0


WEATHER_CASES = [
    ((5.01, 0.0, 0), "HIGH"), ((None, 40.1, 0), "HIGH"), ((5.0, 40.0, 100), "MEDIUM"),
    ((1.01, 0.0, 0), "MEDIUM"), ((0.0, 20.1, 0), "MEDIUM"), ((0.0, 0.0, 81), "MEDIUM"),
    ((1.0, 20.0, 80), "LOW"), ((None, None, None), "LOW"),
]


def test_weather_impact_and_conclusion(spark):
    df = spark.createDataFrame([c for c, _ in WEATHER_CASES], "rain double, wind_speed double, cloud_cover int")
    got = [r[0] for r in df.select(rules.weather_impact()).collect()]
    assert got == [e for _, e in WEATHER_CASES]
    conc = df.limit(1).select(rules.weather_conclusion(F.lit("LOW"))).first()[0]
    assert conc == "Technical issue — not weather related"


def _towers(spark, radios_by_operator):
    rows, i = [], 0
    for op, area, radios in radios_by_operator:
        for radio in radios:
            rows.append((i, op, radio, 30.0, 31.0, area))
            i += 1
    return spark.createDataFrame(rows, "tower_id bigint, operator string, radio string, lat double, lon double, area bigint")


def test_mart_rounding_risk_and_rank(spark):
    towers = _towers(spark, [
        ("A", 1, ["LTE"] * 7 + ["GSM"] * 3),
        ("B", 2, ["LTE"] * 2 + ["UMTS"] * 3),
        ("C", 3, ["LTE", "GSM", "GSM"]),
        ("D", 4, ["GSM"] * 4),
        ("E", 5, ["LTE"] * 23 + ["GSM"] * 3977),
    ])
    risk = {r["area"]: (r["lte_coverage_pct"], r["risk_level"], r["risk_score"])
            for r in marts.regional_risk_index(towers).collect()}
    assert risk[1] == (70.0, "LOW", 30.0)
    assert risk[2] == (40.0, "MEDIUM", 60.0)
    assert risk[3] == (33.33, "HIGH", 66.67)
    assert risk[4] == (0.0, "HIGH", 100.0)
    assert risk[5][0] == 0.57
    ranked = _towers(spark, [("X", 1, ["LTE", "GSM"]), ("Y", 1, ["LTE", "GSM"]), ("Z", 1, ["LTE", "GSM", "GSM", "GSM"])])
    ranks = {r["operator"]: r["performance_rank"] for r in marts.operator_performance(ranked).collect()}
    assert ranks == {"X": 1, "Y": 1, "Z": 3}
    health = _towers(spark, [("Vodafone", 1, ["LTE", "UMTS", "GSM", "NR", None, "lte"])])
    scores = [r["health_score"] for r in marts.tower_health_scores(health).orderBy("tower_id").collect()]
    assert scores == [100.0, 75.0, 50.0, 25.0, 25.0, 25.0]
