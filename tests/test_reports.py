"""Approximate reports within their tolerances, learned models against
their quality bars, archive reads and the weather snapshot."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.operators import kpis
from towerscope.plans import batch, inputs


def test_approx_distinct_within_five_percent(spark, sf001):
    valid = inputs.valid(spark, sf001)
    est = {(r["area"], r["operator"], r["hour"]): r for r in kpis.approx_distinct_towers_by_area_hour(valid).collect()}
    exact = (valid.where(F.col("event_time").isNotNull() & F.col("tower_id").isNotNull())
             .groupBy("area", "operator", rules.utc_hour("event_time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("tower_id").alias("d")).collect())
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r["area"], r["operator"], r["hour"])]
        assert e["readings"] == r["n"]
        assert abs(e["towers_est"] - r["d"]) <= math.ceil(0.05 * r["d"])


def test_approx_quantile_ranks(spark, sf001):
    valid = inputs.valid(spark, sf001)
    got = {(r["operator"], r["hour"]): r for r in kpis.approx_latency_quantiles(valid).collect()}
    pdf = valid.where("event_time is not null").select("operator", rules.utc_hour("event_time").alias("hour"),
                                                       "latency_ms").toPandas()
    for (op, hour), g in pdf.groupby(["operator", "hour"], dropna=False):
        vals = sorted(g.latency_ms)
        n = len(vals)
        row = got[(None if op != op else op, hour.to_pydatetime())]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_talkers_exact_threshold(spark, sf001):
    from towerscope.sources.telemetry import decode, read_messages

    decoded = decode(read_messages(spark, sf001)).where(F.col("tower_id").isNotNull())
    n = decoded.count()
    counts = {r["tower_id"]: r["count"] for r in decoded.groupBy("tower_id").count().collect()}
    got = {r["tower_id"]: r for r in batch.approx_top_talkers(spark, sf001).collect()}
    assert set(got) == {t for t, c in counts.items() if c >= 0.01 * n}
    for t, r in got.items():
        assert counts[t] <= r["messages_est"] <= counts[t] + 0.001 * n


def test_archive_as_of_median_commit(spark, sf001):
    archive = spark.read.parquet(f"{sf001}/event_archive.parquet")
    ids = sorted(r[0] for r in archive.select("commit_id").distinct().collect())
    v = ids[(len(ids) - 1) // 2]
    got = batch.archive_as_of_commit(spark, sf001)
    assert got.count() == archive.where(F.col("commit_id") <= v).count()
    assert got.agg(F.max("commit_id")).first()[0] == v
    assert batch.archive_as_of_commit(spark, sf001, ids[0] - 1).count() == 0
    assert batch.archive_as_of_commit(spark, sf001, ids[-1]).count() == archive.count()


def test_evolved_scan_reads_null_before_the_change(spark, sf0001):
    from towerscope.sources.archive import read_evolved
    from towerscope.session import run_dir

    archive = spark.read.parquet(f"{sf0001}/event_archive.parquet")
    first = archive.where(F.col("firmware").isNotNull()).agg(F.min("commit_id")).first()[0]
    path = run_dir(spark, "test_evolved")
    archive.where(F.col("commit_id") < first).drop("firmware").write.parquet(f"{path}/p=0")
    archive.where(F.col("commit_id") >= first).write.parquet(f"{path}/p=1")
    scanned = read_evolved(spark, path)
    assert scanned.count() == archive.count()
    assert scanned.where((F.col("commit_id") < first) & F.col("firmware").isNotNull()).count() == 0
    assert scanned.where(F.col("firmware").isNotNull()).count() == archive.where(F.col("firmware").isNotNull()).count()


def test_weather_snapshot_rows_follow_their_tower(spark, sf001):
    snap = batch.weather_snapshot(spark, sf001)
    rows = snap.collect()
    assert 0 < len(rows) <= 100
    replies = spark.read.parquet(f"{sf001}/weather_replies.parquet") \
        .where(F.col("requested_at") <= F.lit("2026-03-02 12:00:00").cast("timestamp"))
    for r in rows[:10]:
        latest = replies.where((F.col("lat") == r["lat"]) & (F.col("lon") == r["lon"])) \
            .orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).first()
        assert latest["status"] == 200
        assert r["fetched_at"].startswith(latest["requested_at"].strftime("%Y-%m-%dT%H:%M:%S"))


def test_anomaly_classifier_quality(spark, sf001):
    scored = batch.anomaly_label_classifier(spark, sf001)
    valid = inputs.valid(spark, sf001).where("event_time is not null").withColumn("alerted", rules.is_alert())
    joined = scored.join(valid.select("partition", "offset", "is_anomaly", "alerted").dropDuplicates(["partition", "offset"]),
                         ["partition", "offset"]).where("is_anomaly is not null").toPandas()
    assert len(joined) > 0
    pos = joined[joined.is_anomaly].probability.to_numpy()
    neg = joined[~joined.is_anomaly].probability.to_numpy()
    wins = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
    auc = wins / (len(pos) * len(neg))
    accuracy = (joined.predicted == joined.is_anomaly).mean()
    rule_accuracy = (joined.alerted == joined.is_anomaly).mean()
    assert auc >= 0.95 and accuracy >= rule_accuracy - 0.01, (auc, accuracy, rule_accuracy)
