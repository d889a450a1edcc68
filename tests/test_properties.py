"""Properties that hold whatever the data: row preservation of lookups,
complementary mart figures, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from towerscope.plans import batch, streams


def test_alert_map_keeps_one_row_per_served_alert(spark, sf0001):
    from towerscope.operators.dashboard import alert_map
    from towerscope.sinks.serving import FileServingTable
    from towerscope.session import run_dir
    from towerscope.streaming import jobs
    from towerscope.sources.weather import read_replies

    base = run_dir(spark, "test_map")
    routed = streams._routed_stream(spark, sf0001)
    realtime = FileServingTable(f"{base}/rt")
    enriched = FileServingTable(f"{base}/en")
    for q in (jobs.start_serving(jobs.feed_stream(routed), realtime, f"{base}/ck1", available_now=True),
              jobs.start_enrichment(jobs.tower_alert_stream(routed), read_replies(spark, sf0001), f"{base}/topic",
                                    f"{base}/ck2", enriched, available_now=True)):
        jobs.run_to_end(q)
    served = realtime.read(spark)
    layer = alert_map(served, enriched.read(spark))
    assert layer.count() == served.where(F.col("tower_id").isNotNull()).count()
    assert layer.where(F.col("category").isNull()).count() == 0


def test_risk_score_complements_coverage(spark, sf001):
    rows = batch.regional_risk_index(spark, sf001).collect()
    assert rows and all(abs(r["risk_score"] + r["lte_coverage_pct"] - 100.0) < 1e-9 for r in rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of_spark(batch.regional_outages_batch(spark, sf001)),
                            rows_of_spark(batch.reading_gaps(spark, sf001))))
        assert_same_rows(results[0][0], results[1][0], "outages")
        assert_same_rows(results[0][1], results[1][1], "gaps")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
