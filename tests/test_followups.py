"""Corrections of published outages, the growing cell history and live scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from towerscope.plans import batch, inputs, streams
from towerscope.plans.inventory_jobs import run_correct_outages, run_extend_cell_history
from towerscope.schemas import OUTAGE_COLUMNS
from towerscope.session import run_dir
from towerscope.sinks.publish import publish_version, read_latest


def test_published_outages_are_corrected_once(spark, sf001):
    revisions = batch.outage_revisions(spark, sf001).checkpoint(eager=True)
    live = revisions.where("live_towers >= 3").withColumns(
        {"affected_towers": F.col("live_towers"), "alert_type": F.lit("REGIONAL_OUTAGE")})
    folder = run_dir(spark, "test_outages")
    publish_version(live.select(*OUTAGE_COLUMNS), folder)
    assert run_correct_outages(spark, revisions, folder)
    assert not run_correct_outages(spark, revisions, folder)
    final = inputs.outages(spark, sf001).select(*OUTAGE_COLUMNS)
    assert_same_rows(rows_of_spark(read_latest(spark, folder).select(*OUTAGE_COLUMNS)), rows_of_spark(final))


def test_cell_history_grows_in_any_order(spark, sf001):
    cells = inputs.raw_cells(spark, sf001)
    newer = F.col("updated") > cells.agg(F.avg("updated")).first()[0]
    folder = run_dir(spark, "test_history")
    assert run_extend_cell_history(spark, cells.where(newer), folder)
    assert run_extend_cell_history(spark, cells.where(~newer), folder)
    assert not run_extend_cell_history(spark, cells, folder)
    assert_same_rows(rows_of_spark(read_latest(spark, folder)), rows_of_spark(batch.tower_history(spark, sf001)))
    current = read_latest(spark, folder).where("is_current").select(*cells.columns)
    assert_same_rows(rows_of_spark(current), rows_of_spark(batch.merge_cell_versions(spark, sf001)))


def test_saved_classifier_scores_the_stream(spark, sf001):
    model = f"{run_dir(spark, 'test_model')}/model"
    stored = {(r.partition, r.offset): r.probability
              for r in batch.anomaly_label_classifier(spark, sf001, model).collect()}
    live = streams.live_anomaly_scoring(spark, sf001, model)
    assert live.count() == inputs.valid(spark, sf001).where("event_time is not null").count()
    scores = {(r.partition, r.offset): r.probability for r in live.collect()}
    assert stored and all(abs(scores[key] - value) < 1e-9 for key, value in stored.items())
