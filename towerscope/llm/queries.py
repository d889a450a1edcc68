"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerscope.llm import (decontamination, length_histogram, nearest_vectors as vectors, outliers, packing,
                            repeated_passages, secrets, simhash, site_templates, token_alignment, toxicity, weak_quality)
from towerscope.llm.tokens import tokenizer_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = site_templates.page_texts(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that are passages of benchmark items."""
    return decontamination.leak_digest(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of being good prose for every document, learnt from rules of thumb."""
    docs = _table(spark, data_dir, "documents")
    return weak_quality.quality_scores(docs, weak_quality.train(docs))


def _ids_checksum(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the documents lies in training windows of related documents."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_path(), _ids_checksum, "ids_crc32 bigint")


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens kept and lost at every context limit."""
    counts = length_histogram.count_lengths(_table(spark, data_dir, "documents"), tokenizer_path())
    return length_histogram.limit_table(counts)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeated_passages.without_repeats(
        _table(spark, data_dir, "documents"), repeated_passages.digest, repeated_passages.DIGEST)


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose statistics are unlike those of their language and source."""
    return outliers.judge(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.digest(secrets.secret_findings(_table(spark, data_dir, "documents")))


def toxicity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.digest(simhash.near_duplicates(_table(spark, data_dir, "documents")))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return token_alignment.alignment_digest(_table(spark, data_dir, "documents"), *token_alignment.tokenizer_paths())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return vectors.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                                      F.col("id") % 100 == 0)
