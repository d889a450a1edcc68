"""Exact order statistics without gathering a group in one place.

``value_at_rank`` finds, for every group, the value at a given 1-based rank
of the group's values sorted ascending.  It narrows a value range per group
by histogram passes: each pass counts the group's values in 1,024 equal-width
buckets (a map-side combined aggregate) and keeps the bucket holding the
rank.  Once a group's bucket holds few values, or a single value, those
values are gathered and indexed.  A group therefore never has more than a
bounded number of values in one task, however large or skewed it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKETS = 1024
GATHER_AT_MOST = 20000
MAX_PASSES = 8


def value_at_rank(df: DataFrame, keys: list[str], value: str, ranks: DataFrame) -> DataFrame:
    """``ranks`` holds ``keys`` plus ``k`` (1-based rank); returns keys, k and
    ``value_at_rank``.  Null values are ignored; groups whose k falls outside
    1..n get null."""
    # Every pass reads the values again: keep only (keys, value), written once
    # to the shared checkpoint folder, instead of recomputing the input.
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v")) \
        .checkpoint(eager=True)
    bounds = values.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                        F.count(F.lit(1)).alias("_n"))
    state = ranks.join(bounds, keys, "inner").where((F.col("k") >= 1) & (F.col("k") <= F.col("_n"))) \
        .select(*keys, "k", F.col("k").alias("_r"), "_lo", "_hi", F.col("_n").alias("_m"))
    done_parts = []
    for _ in range(MAX_PASSES):
        state = state.checkpoint(eager=True)
        settled = (F.col("_lo") == F.col("_hi")) | (F.col("_m") <= GATHER_AT_MOST)
        done_parts.append(state.where(settled))
        open_ = state.where(~settled)
        if open_.isEmpty():
            break
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(BUCKETS))
        bucket = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(BUCKETS - 1)).cast("int")
        counts = (
            values.join(open_, keys, "inner")
            .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
            .groupBy(*keys, "k", "_r", bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi"))
        )
        w = Window.partitionBy(*keys, "k").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.withColumn("_cum", F.sum("_c").over(w))
        state = (
            cum.where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
            .select(*keys, "k", (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
                    F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi"), F.col("_c").alias("_m"))
        )
    else:
        done_parts.append(state)
    settled = done_parts[0]
    for part in done_parts[1:]:
        settled = settled.unionByName(part)
    single = settled.where(F.col("_lo") == F.col("_hi")).select(*keys, "k", F.col("_lo").alias("value_at_rank"))
    several = settled.where(F.col("_lo") != F.col("_hi"))
    gathered = (
        values.join(several, keys, "inner")
        .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy(*keys, "k", "_r")
        .agg(F.array_sort(F.collect_list("_v")).alias("_vals"))
        .select(*keys, "k", F.element_at("_vals", F.col("_r").cast("int")).alias("value_at_rank"))
    )
    return single.unionByName(gathered)


def quantile_ranks(counts: DataFrame, keys: list[str], q: float, n_col: str = "n") -> DataFrame:
    """Rank ceil(q * n) per group, for use with ``value_at_rank``."""
    return counts.select(*keys, F.ceil(F.lit(q) * F.col(n_col)).cast("long").alias("k"))
