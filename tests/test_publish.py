"""Writers never delete: batches commit once, replacements add versions."""

from __future__ import annotations

from towerscope.sinks import publish


def test_commit_batch_once(spark, tmp_path):
    root = str(tmp_path / "t")
    first = spark.range(5).toDF("x")
    assert publish.commit_batch(first, root, 0)
    assert not publish.commit_batch(spark.range(50).toDF("x"), root, 0)
    assert spark.read.parquet(root).count() == 5


def test_commit_partitioned_replay(spark, tmp_path):
    root = str(tmp_path / "p")
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v int, k string")
    assert publish.commit_partitioned(df, root, "k", 7) == 2
    assert publish.commit_partitioned(df, root, "k", 7) == 0
    back = spark.read.parquet(root)
    assert back.count() == 3 and set(back.columns) == {"v", "k", "batch_id"}


def test_versions_accumulate(spark, tmp_path):
    root = str(tmp_path / "v")
    publish.publish_version(spark.range(2).toDF("x"), root)
    publish.publish_version(spark.range(3).toDF("x"), root)
    assert publish.read_latest(spark, root).count() == 3
    assert spark.read.parquet(root).count() == 3  # a plain read does not see the replaced version
    assert spark.read.parquet(f"{root}/_replaced/version=1").count() == 2  # which is kept
