"""Per-tower ordered computations against plain Python over the same rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from towerscope.functions import rules
from towerscope.operators import lateness, sequences
from towerscope.plans import inputs


@pytest.fixture(scope="module")
def valid_pdf(spark, sf001):
    valid = inputs.valid(spark, sf001).withColumn("alerted", rules.is_alert())
    return valid.select("tower_id", "event_time", "partition", "offset", "signal_strength", "alerted",
                        "published_at").toPandas()


def _timed(pdf):
    return pdf[pdf.tower_id.notna() & pdf.event_time.notna()]


def test_reading_gaps(spark, sf001, valid_pdf):
    got = {r["tower_id"]: r for r in sequences.reading_gaps(inputs.valid(spark, sf001)).collect()}
    for tower, g in _timed(valid_pdf).groupby("tower_id"):
        times = sorted(set(g.event_time))
        row = got[tower]
        assert row["readings"] == len(times)
        if len(times) == 1:
            assert row["max_gap_seconds"] is None and row["gap_start"] is None
            continue
        gaps = [((b - a).total_seconds(), a) for a, b in zip(times, times[1:])]
        best = max(g_ for g_, _ in gaps)
        start = min(a for g_, a in gaps if g_ == best)
        assert math.isclose(row["max_gap_seconds"], best, rel_tol=1e-12)
        assert pd.Timestamp(row["gap_start"]) == pd.Timestamp(start)


def test_alert_flapping(spark, sf001, valid_pdf):
    got = {r["tower_id"]: r for r in sequences.alert_flapping_towers(inputs.valid(spark, sf001), 10).collect()}
    expected = {}
    for tower, g in _timed(valid_pdf).groupby("tower_id"):
        states = list(g.sort_values(["event_time", "partition", "offset"]).alerted)
        flips = sum(1 for a, b in zip(states, states[1:]) if a != b)
        if flips >= 10:
            expected[tower] = (len(states), sum(states), flips)
    assert {t: (r["readings"], r["alert_readings"], r["transitions"]) for t, r in got.items()} == expected


def test_signal_baseline_matches_sequential(spark, sf001, valid_pdf):
    got = sequences.tower_signal_baseline(inputs.valid(spark, sf001)).toPandas()
    got_by_key = {}
    for r in got.itertuples():
        got_by_key.setdefault((r.partition, r.offset), []).append(
            (r.baseline_before, r.baseline_after, bool(r.flagged)))
    expected_by_key = {}
    for tower, g in _timed(valid_pdf).groupby("tower_id"):
        b = None
        for r in g.sort_values(["event_time", "partition", "offset"], kind="mergesort").itertuples():
            s = r.signal_strength
            before = b
            b = s if b is None else 0.9 * b + 0.1 * s
            flagged = before is not None and s - before < -15
            expected_by_key.setdefault((r.partition, r.offset), []).append((before, b, flagged))
    assert set(got_by_key) == set(expected_by_key)

    def close(x, y):
        if x is None or (isinstance(x, float) and math.isnan(x)):
            return y is None or (isinstance(y, float) and math.isnan(y))
        return y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)

    for key, want in expected_by_key.items():
        def order(t):
            missing = t[0] is None or (isinstance(t[0], float) and math.isnan(t[0]))
            return (not missing, round(t[1], 6), 0.0 if missing else round(t[0], 6))

        have = sorted(got_by_key[key], key=order)
        want = sorted(want, key=order)
        assert len(have) == len(want), key
        for (hb, ha, hf), (wb, wa, wf) in zip(have, want):
            assert close(hb, wb) and close(ha, wa) and hf == wf, (key, have, want)


def test_sessions_split_at_fifteen_minutes(spark, sf001, valid_pdf):
    got = sorted((r["tower_id"], r["session_start"], r["readings"])
                 for r in sequences.tower_sessions(inputs.valid(spark, sf001)).collect())
    expected = []
    for tower, g in _timed(valid_pdf).groupby("tower_id"):
        times = sorted(g.event_time)
        start, n = times[0], 1
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() >= 900:
                expected.append((tower, start, n))
                start, n = b, 1
            else:
                n += 1
        expected.append((tower, start, n))
    assert [(t, pd.Timestamp(s), n) for t, s, n in got] == [(t, pd.Timestamp(s), n) for t, s, n in sorted(expected)]


def test_late_reading_audit(spark, sf001):
    routed = inputs.routed(spark, sf001)
    got = sorted((r["partition"], r["offset"]) for r in lateness.late_reading_audit(routed).collect())
    v = routed.where("route = 'valid'").select("partition", "offset", "published_at", "event_time").toPandas()
    v = v.sort_values(["published_at", "partition", "offset"], kind="mergesort")
    running, expected = None, []
    for r in v.itertuples():
        if r.event_time is not None and not pd.isna(r.event_time) and running is not None:
            mark = running - pd.Timedelta(seconds=10)
            end = pd.Timestamp(r.event_time).floor("10min") + pd.Timedelta(minutes=10)
            if end <= mark:
                expected.append((r.partition, r.offset))
        if not pd.isna(r.event_time):
            running = r.event_time if running is None else max(running, r.event_time)
    assert got == sorted(expected)


def test_publish_delay_exact_percentiles(spark, sf001):
    from towerscope.sources.telemetry import decode, read_messages

    decoded = decode(read_messages(spark, sf001))
    got = {(r["partition"], r["hour"]): r for r in lateness.publish_delay_profile(decoded).collect()}
    pdf = decoded.where("event_time is not null").select("partition", "published_at", "event_time").toPandas()
    pdf["hour"] = pdf.published_at.dt.floor("h")
    pdf["delay"] = (pdf.published_at - pdf.event_time).dt.total_seconds()
    assert len(got) == pdf.groupby(["partition", "hour"]).ngroups
    for (p, h), g in pdf.groupby(["partition", "hour"]):
        d = sorted(g.delay)
        n = len(d)
        row = got[(p, h.to_pydatetime())]
        assert row["records"] == n and row["over_10s"] == sum(x > 10 for x in d)
        for q, col in ((0.5, "p50_delay"), (0.99, "p99_delay")):
            assert math.isclose(row[col], d[math.ceil(q * n) - 1], rel_tol=1e-9, abs_tol=1e-6)


def test_value_at_rank_on_skewed_group(spark):
    from pyspark.sql import functions as F

    from towerscope.operators.selection import GATHER_AT_MOST, value_at_rank

    n = GATHER_AT_MOST * 3
    df = spark.range(n).select(F.lit(1).alias("g"), (F.col("id") % 997 * 1.5 + F.col("id") / n).alias("v"))
    values = sorted(r[0] for r in df.select("v").collect())
    ranks = spark.createDataFrame([(1, k) for k in (1, 2, n // 2, n - 1, n)], "g int, k long")
    got = {r["k"]: r["value_at_rank"] for r in value_at_rank(df, ["g"], "v", ranks).collect()}
    assert got == {k: values[k - 1] for k in (1, 2, n // 2, n - 1, n)}
