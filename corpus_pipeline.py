"""From raw documents to packed training windows.

Every stage takes the documents its predecessor kept, and is stored before the next
one reads it.  All but the last return documents with the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerscope.llm import decontamination, packing, secrets, simhash, weak_quality
from towerscope.llm.common import stored
from towerscope.llm.tokens import tokenizer_path


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier takes for junk."""
    return weak_quality.good_documents(docs, weak_quality.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.without_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts in training windows of related documents."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of ``documents`` in a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
