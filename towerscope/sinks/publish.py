"""Writes that never delete.

* ``commit_folder`` writes a DataFrame into a hidden staging folder and then
  renames it to its final name; if the final folder already exists (an
  earlier attempt of the same micro-batch committed it) nothing is written,
  so replays add nothing.
* ``commit_partitioned`` does the same for one batch split by a partition
  column (``col=V/batch_id=N``), renaming each partition's folder into place.
* ``publish_version`` "replaces" a file by publishing the next
  ``version=N`` folder and moving the earlier ones to ``_replaced``, which no
  reader looks into; ``read_latest`` reads the newest complete version.

Readers skip names starting with ``_``, so staging folders are never read.
Nothing here removes a file or folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STAGING = "_staging"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if fs.exists(d):
        return False
    if not fs.rename(s, d):
        raise OSError(f"{src} could not be renamed to {dst}")
    return True


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def _staging_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{STAGING}/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str, fmt: str, options: dict | None, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def commit_folder(df: DataFrame, root: str, name: str, fmt: str = "parquet", options: dict | None = None) -> bool:
    """Write ``df`` as ``root/name`` unless that folder already exists."""
    spark = df.sparkSession
    final = f"{root.rstrip('/')}/{name}"
    if exists(spark, final):
        return False
    staging = _staging_path(root, name)
    _write(df, staging, fmt, options)
    return _rename(spark, staging, final)


def commit_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> bool:
    """One micro-batch as ``root/batch_id=N``, written at most once."""
    return commit_folder(df, root, f"batch_id={batch_id}", fmt, options)


def finished_batches(root: str) -> str:
    """Where ``commit_partitioned`` notes the batches it has finished, those without rows included."""
    return f"{root.rstrip('/')}/{STAGING}/committed"


def commit_partitioned(df: DataFrame, root: str, column: str, batch_id: int, fmt: str = "parquet") -> int:
    """One micro-batch split by ``column`` as ``root/column=V/batch_id=N``.

    Each value's folder is renamed into place only if it is not there yet,
    so a replay after a partial commit completes it without duplicates.
    Returns the number of folders committed.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    marker = f"{finished_batches(root)}/batch_id={batch_id}"
    if exists(spark, marker):
        return 0
    staging = _staging_path(root, f"batch_id={batch_id}")
    _write(df.drop("batch_id") if "batch_id" in df.columns else df, staging, fmt, None, [column])
    committed = 0
    for child in subfolders(spark, staging):
        if child.startswith(f"{column}="):
            committed += _rename(spark, f"{staging}/{child}", f"{root}/{child}/batch_id={batch_id}")
    fs, m = _fs(spark, marker)
    fs.mkdirs(m)
    return committed


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for child in subfolders(spark, path):
        if child.startswith("version="):
            try:
                out.append(int(child.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def publish_version(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Publish ``df`` as the next ``path/version=N`` and return its folder."""
    spark = df.sparkSession
    staging = _staging_path(path, "version")
    _write(df, staging, fmt, options)
    while True:
        current = _versions(spark, path)
        final = f"{path.rstrip('/')}/version={(current[-1] + 1) if current else 1}"
        if _rename(spark, staging, final):
            for version in current:  # kept, but out of sight of a plain read of the folder
                _rename(spark, f"{path.rstrip('/')}/version={version}", f"{path.rstrip('/')}/_replaced/version={version}")
            return final


def latest_version(spark: SparkSession, path: str) -> str | None:
    current = _versions(spark, path)
    return f"{path.rstrip('/')}/version={current[-1]}" if current else None


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                schema=None) -> DataFrame | None:
    """The newest published version of ``path``, or None when there is none."""
    folder = latest_version(spark, path)
    if folder is None:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)
