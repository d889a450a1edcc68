"""Compaction keeps every row and replaces a partition's files at once."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from towerscope.sinks import compaction


@pytest.fixture
def table(spark, tmp_path):
    """A table of three days, one of them unknown, in four appends."""
    rows = spark.range(1200).select(
        (F.col("id") % 50).alias("tower_id"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("reading"),
        F.expr("case id % 3 when 0 then date'2026-03-01' when 1 then date'2026-03-02' end").alias("day"))
    name = f"small_files_{uuid.uuid4().hex[:8]}"
    rows.limit(0).write.partitionBy("day").option("path", f"{tmp_path}/table").saveAsTable(name)
    for _ in range(4):
        rows.repartition(2).write.insertInto(name)
    return name


def contents(spark, name):
    return sorted(map(str, spark.table(name).collect()))


def test_rows_stay_and_files_become_few(spark, table):
    before = contents(spark, table)
    assert set(compaction.compact_table(spark, table, "day", 800)) == {row.day for row in spark.table(table).select("day").distinct().collect()}
    assert contents(spark, table) == before
    counts = compaction.file_counts(spark.table(table), "day").collect()
    assert all(row["rows"] == 1600 and len(row["files"]) <= 2 for row in counts)
    compaction.compact_table(spark, table, "day")
    assert {len(row["files"]) for row in compaction.file_counts(spark.table(table), "day").collect()} == {1}
    assert compaction.compact_table(spark, table, "day") == [] and contents(spark, table) == before
    spark.table(table).limit(5).write.insertInto(table)
    assert spark.table(table).count() == len(before) + 5


def test_a_partition_that_grows_meanwhile_keeps_its_files(spark, table, monkeypatch):
    before = contents(spark, table)
    counts, calls = compaction.file_counts, []

    def with_late_rows(source, by):
        if len(calls) == 1:  # the second look, after the new files were written
            spark.sql(f"insert into {table} values (1, 2, date'2026-03-01')")
            source = spark.table(table)
        calls.append(by)
        return counts(source, by)

    monkeypatch.setattr(compaction, "file_counts", with_late_rows)
    assert len(compaction.compact_table(spark, table, "day")) == 2
    assert len(contents(spark, table)) == len(before) + 1


def test_a_failed_run_changes_nothing(spark, table, monkeypatch):
    before = compaction.file_counts(spark.table(table), "day").orderBy("day").collect()
    monkeypatch.setattr(compaction, "run_dir", lambda spark, name: "no-such-store://folder")
    with pytest.raises(Exception):
        compaction.compact_table(spark, table, "day")
    assert compaction.file_counts(spark.table(table), "day").orderBy("day").collect() == before
