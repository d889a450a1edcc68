"""An archive with a gap gets back exactly the events it lacks, also after a repair that stopped half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from towerscope.operators import quality
from towerscope.sinks import publish
from towerscope.sinks.archive import ARCHIVE_EVENT_COLUMNS, archive_rows, write_archive_batch
from towerscope.sinks.archive_repair import repair_archive


def test_missing_events_come_back_once(spark, odd, tmp_path, monkeypatch):
    valid = quality.valid_readings(spark.read.parquet(f"{odd}/tower_messages.parquet")).persist()
    archive = f"{tmp_path}/archive"
    write_archive_batch(valid.where("hour(published_at) not in (10, 11) and offset % 7 > 0"), 0, archive, f"{tmp_path}/rejects")
    before = spark.read.parquet(archive).count()

    rename, done = publish._rename, []

    def fails_on_second_folder(*args):
        if done:
            raise OSError("the storage is away")
        done.append(args)
        return rename(*args)

    monkeypatch.setattr(publish, "_rename", fails_on_second_folder)
    with pytest.raises(OSError):
        repair_archive(valid, archive)
    monkeypatch.undo()
    half = spark.read.parquet(archive).count()

    expected = archive_rows(valid).where("tower_id is not null").select(*ARCHIVE_EVENT_COLUMNS).persist()
    report = repair_archive(valid, archive).collect()
    restored = spark.read.parquet(archive).select(*ARCHIVE_EVENT_COLUMNS)
    assert before < half < restored.count() == expected.count()
    assert restored.exceptAll(expected).isEmpty()
    assert all(row["archived_before"] + row["added"] == row["archived_after"] == row["expected"] for row in report)
    assert sum(row["added"] for row in report) == expected.count() - half
    assert repair_archive(valid, archive).agg(F.sum("added")).first()[0] == 0
    valid.unpersist()


def test_an_archive_can_be_rebuilt_from_nothing(spark, odd, tmp_path):
    valid = quality.valid_readings(spark.read.parquet(f"{odd}/tower_messages.parquet"))
    assert repair_archive(valid.limit(0), f"{tmp_path}/archive").count() == 0
    report = repair_archive(valid, f"{tmp_path}/archive").agg(F.sum("added"), F.sum("expected"), F.sum("archived_before")).first()
    assert report[0] == report[1] > 0 and report[2] == 0
