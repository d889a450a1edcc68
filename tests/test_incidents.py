"""Tower incidents against a reading-by-reading walk, however the stream is cut."""

from __future__ import annotations

import datetime as dt
import json
import random

from towerscope.operators import quality
from towerscope.operators.incidents import incident_records, latest_incidents
from towerscope.schemas import TOWER_MESSAGE
from towerscope.streaming import jobs

START = dt.datetime(2026, 3, 2)


def made_up_messages():
    """Readings of a few towers in published order, with repeats and readings without a tower."""
    rng, rows = random.Random(6), []
    for i in range(400):
        tower = rng.choice([1, 1, 1, 2, 3, None])
        reading = {"tower_id": tower, "signal_strength": rng.choice([-60, -60, -95, -101, -130]), "latency_ms": rng.choice([30, 30, 250]),
                   "connected_users": 900 if i % 7 else 10, "call_drop_rate": 0.01}
        rows.append((i % 3, i // 3, START + dt.timedelta(seconds=i // 2), json.dumps(reading)))
        if i % 20 == 0:
            rows.append(rows[-1])
    return sorted(rows, key=lambda row: (row[2], row[0], row[1]))


def expected(rows):
    incidents, open_ = {}, {}
    for partition, offset, at, payload in rows:
        r = json.loads(payload)
        tower, signal = r["tower_id"], r["signal_strength"]
        if tower is None or not -120 <= signal <= 0:
            continue
        if signal < -90 or r["latency_ms"] > 200:
            kind = ("OVERLOADED" if r["connected_users"] > 800 else "WEAK_SIGNAL") if signal < -90 else "HIGH_LATENCY"
            key = open_.setdefault(tower, (partition, offset))
            start = incidents.setdefault(key, [tower, at, None, 0, kind, 0.0])
            start[3] += 1
            start[5] = min(start[5], float(signal))
        elif tower in open_:
            incidents[open_.pop(tower)][2] = at
    return {(*key, *values) for key, values in incidents.items()}


def test_incidents_survive_cuts_and_stops(spark, tmp_path):
    rows = made_up_messages()
    want = expected(rows)
    assert any(row[4] is None for row in want) and sum(row[5] for row in want) > len(want) > 20
    for cuts in ([len(rows)], [1, 70, 71, 250, len(rows)]):
        base = f"{tmp_path}/{len(cuts)}"
        for low, high in zip([0, *cuts], cuts):  # every part is a run of its own from the same checkpoint
            spark.createDataFrame(rows[low:high], TOWER_MESSAGE).write.mode("append").parquet(f"{base}/messages")
            valid = quality.valid_readings(spark.readStream.schema(TOWER_MESSAGE).parquet(f"{base}/messages"))
            jobs.run_to_end(jobs.start_parquet_sink(incident_records(valid), f"{base}/out", f"{base}/checkpoint",
                                                    available_now=True, interval="1 second"))
        records = spark.read.parquet(f"{base}/out")
        assert {tuple(row) for row in latest_incidents(records).collect()} == want
        events = {row["event"]: row["count"] for row in records.groupBy("event").count().collect()}
        assert events["opened"] == len(want) and events["closed"] == sum(row[4] is not None for row in want)
