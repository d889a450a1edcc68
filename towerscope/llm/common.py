"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from towerscope.session import run_dir

#: What one batch becomes: its columns as lists or arrays.
Columns = dict[str, object]


def map_batches(df: DataFrame, schema: str | StructType,
                start: Callable[[], Callable[[pa.RecordBatch | None], Iterator[Columns]]],
                *, ends: bool = False, rows: int = 1000) -> DataFrame:
    """Rows of ``schema`` from the Arrow batches of ``df``.

    ``start`` runs once in each task and returns the function that turns one
    batch into any number of output batches, so set-up work (models, tokenizers)
    is not repeated for every batch.  It gets at most ``rows`` rows at a time, which
    bounds what a worker holds as Python objects.  With ``ends`` it is called once
    more with None after the last batch, to return what it held back.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        parts = (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))
        for batch in chain(parts, [None] if ends else []):
            for columns in work(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)
        pa.default_memory_pool().release_unused()  # workers live on between tasks

    return df.mapInArrow(run, struct)


def replace_columns(batch: pa.RecordBatch, **new: object) -> Columns:
    """The columns of ``batch`` with some of them replaced."""
    return {name: new.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before them, and several readers share one computation.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
