"""Exact token totals, quantiles and truncated totals for every context limit.

Documents are counted by encoded length once; sums over the longer lengths then
answer each limit without touching the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerscope.llm.common import Columns, map_batches, stored
from towerscope.llm.tokens import encoder

#: Lengths are summed in ranges of this many first, so no task holds all of them.
RANGE = 4096


def count_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``length``, ``documents``: how many rows encode to each number of tokens.

    A null or empty text has length 0.  Each batch is counted before the shuffle,
    so copies and frequent lengths travel as one row.
    """
    def start():
        tokens = encoder(tokenizer)

        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = Counter(tokens.lengths(texts).tolist())
            yield {"length": list(counts), "documents": list(counts.values())}
        return work

    counted = map_batches(docs.select("text"), "length bigint, documents bigint", start)
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def limit_table(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    longer_documents counts documents beyond the limit, tokens_within is the total
    left when every document is cut to the limit, tokens_cut is what that loses,
    and quantile is the share of documents no longer than the limit.  An empty
    input gives no rows.
    """
    lengths = stored(lengths, "lengths")  # read twice; the texts are encoded once
    ranges = lengths.withColumn("range", F.floor(F.col("length") / RANGE))
    sums = ranges.groupBy("range").agg(F.sum("documents").alias("d"),
                                       F.sum(F.col("documents") * F.col("length")).alias("t"))
    beyond = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = sums.select("range", F.coalesce(F.sum("d").over(beyond), F.lit(0)).alias("later_d"),
                        F.coalesce(F.sum("t").over(beyond), F.lit(0)).alias("later_t"),
                        F.sum("d").over(whole).alias("all_d"), F.sum("t").over(whole).alias("all_t"))
    above = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_d") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.col("later_t") + F.coalesce(
        F.sum(F.col("documents") * F.col("length")).over(above), F.lit(0))
    return (ranges.join(later, "range")
            .withColumns({"longer_documents": longer, "longer_tokens": longer_tokens})
            .withColumn("tokens_cut", F.col("longer_tokens") - F.col("longer_documents") * F.col("length"))
            .select("length", "documents", "longer_documents",
                    (F.col("all_t") - F.col("tokens_cut")).alias("tokens_within"), "tokens_cut",
                    F.col("all_t").alias("tokens_total"),
                    (1 - F.col("longer_documents") / F.col("all_d")).alias("quantile")))
