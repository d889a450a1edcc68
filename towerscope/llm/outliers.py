"""Reject documents whose statistics lie far from those of their language and source.

Each group's centre and spread come from a minimum-covariance-determinant estimate:
from a robust start, the closest three quarters of the group are re-estimated until
no group's spread shrinks any more, so junk cannot stretch the limits it is judged by.
Distances are counted in narrow classes, which makes every step one pre-aggregated pass.

A source of any size is judged by itself.  What few documents can't tell is taken from
the language: every estimate counts PRIOR further documents like those at its core.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerscope.llm.common import Columns, map_batches, stored
from towerscope.llm.textstats import STATISTICS, text_statistics

#: Share of a group that its estimate rests on.
CORE_SHARE = 0.75
#: Re-estimation ends when no group's log-determinant falls by more than this, or after MAX_STEPS.
SETTLED = 0.05
MAX_STEPS = 8
#: Documents of the language that each source's estimate is given beside its own.
PRIOR = 50
#: How far beyond the upper quartile of its group a document may lie, in distances
#: between the quartiles, all taken of the logarithm of squared distances.
REACH = 2.0
#: Spread that every statistic is granted, however alike the documents are.
FLOOR = 0.03
#: Words added to each document, so that rates of short ones vary as little as others.
DAMPING = 25

_RATES = ("n_symbols", "n_upper_words", "n_adjacent_repeats", "n_marks", "n_repeat_words")
DIMENSIONS = len(_RATES) + 1
GROUP = ("lang", "source")
_PAIRS = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def transformed(stats: tuple[int, ...]) -> list[float]:
    """Square roots of damped rates per word, and the log of the mean word length."""
    stat = dict(zip(STATISTICS, stats))
    words = stat["n_words"] + DAMPING
    return [*(math.sqrt(stat[name] / words) for name in _RATES),
            math.log((stat["word_chars"] + 5 * DAMPING) / words)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each row's whole text, the base rules' verdict and the transformed vector."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            stats = [text_statistics(text) for text in batch.column("text").to_pylist()]
            named = {name: [row[STATISTICS.index(name)] for row in stats] for name in _BASE}
            failed = [words < 10 or 100 * repeated > 20 * words
                      for words, repeated in zip(named["n_words"], named["n_repeat_words"])]
            vectors = np.array([transformed(row) for row in stats]).reshape(-1, DIMENSIONS)
            yield {**{name: batch.column(name) for name in ("doc_id", "lang", "source")}, **named,
                   "base_failed": failed, **{f"x{i}": vectors[:, i] for i in range(DIMENSIONS)}}
        return work

    counts = ", ".join(f"{name} bigint" for name in _BASE)
    vector = ", ".join(f"x{i} double" for i in range(DIMENSIONS))
    return map_batches(docs.select("doc_id", "text", "lang", "source"),
                       f"doc_id bigint, lang string, source string, {counts}, base_failed boolean, {vector}", start)


def _blended(total: Column, n: str = "n") -> Column:
    """The mean of ``total`` over ``n`` documents of a group and PRIOR average ones of its language."""
    language = Window.partitionBy("lang")
    return (total + PRIOR * F.sum(total).over(language) / F.sum(n).over(language)) / (F.col(n) + PRIOR)


def _shape(rows: DataFrame) -> DataFrame:
    """Centre, inverse spread and its log-determinant for each group, from its means."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            centre = np.array(batch.column("centre").to_pylist(), float).reshape(-1, DIMENSIONS)
            products = np.array(batch.column("products").to_pylist(), float).reshape(-1, len(_PAIRS))
            spread = np.zeros((len(centre), DIMENSIONS, DIMENSIONS))
            for k, (i, j) in enumerate(_PAIRS):
                spread[:, i, j] = spread[:, j, i] = products[:, k] - centre[:, i] * centre[:, j]
            spread += FLOOR ** 2 * np.eye(DIMENSIONS)
            full = np.linalg.inv(spread)
            inverse = np.stack([full[:, i, j] * (1 if i == j else 2) for i, j in _PAIRS], axis=1)
            yield {**{name: batch.column(name) for name in GROUP}, "centre": list(centre), "inverse": list(inverse),
                   "size": np.linalg.slogdet(spread)[1]}
        return work

    return map_batches(rows, "lang string, source string, centre array<double>, inverse array<double>, size double", start)


def _with_distance(stats: DataFrame, shapes: DataFrame) -> DataFrame:
    away = [F.col(f"x{i}") - F.col("centre")[i] for i in range(DIMENSIONS)]
    squared = sum((F.col("inverse")[k] * away[i] * away[j] for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))
    return stats.join(shapes, [*GROUP], "left").withColumn("distance", F.greatest(squared, F.lit(0.0)))


def _core(measured: DataFrame) -> DataFrame:
    """Means over the closest CORE_SHARE of each group, cut at a class of distances."""
    nearness = F.floor(16 * F.log2(F.col("distance") + 1e-3))
    classes = measured.groupBy(*GROUP, nearness.alias("class")).agg(
        F.count("*").alias("n"),
        *(F.sum(f"x{i}").alias(f"s{i}") for i in range(DIMENSIONS)),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in _PAIRS))
    group, language = Window.partitionBy(*GROUP), Window.partitionBy("lang")
    before = group.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    closer = F.coalesce(F.sum("n").over(before), F.lit(0))
    edged = (classes.withColumns({"all": F.sum("n").over(group), "closer": closer})
             .withColumn("edge", F.max(F.when(F.col("closer") < CORE_SHARE * F.col("all"), F.col("class"))).over(group)))
    # the edge of a small group leans on those of its language, or a single document would be its own core
    usual = F.sum(F.col("n") * F.col("edge")).over(language) / F.sum("n").over(language)
    edge = (F.col("all") * F.col("edge") + PRIOR * usual) / (F.col("all") + PRIOR)
    inside = edged.withColumn("inside", F.col("class") <= F.ceil(edge))
    sums = inside.groupBy(*GROUP).agg(*(F.sum(F.when(F.col("inside"), F.col(name)).otherwise(0)).alias(name)
                                        for name in ("n", *classes.columns[4:])))
    return sums.select(*GROUP, F.array(*(_blended(F.col(f"s{i}")) for i in range(DIMENSIONS))).alias("centre"),
                       F.array(*(_blended(F.col(f"p{i}_{j}")) for i, j in _PAIRS)).alias("products"))


def _first_shapes(passed: DataFrame) -> DataFrame:
    """Medians and quartiles of each statistic, which junk hardly moves."""
    quarters = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 2000).alias(f"q{i}") for i in range(DIMENSIONS)]
    groups = passed.groupBy(*GROUP).agg(F.count("*").alias("n"), *quarters)
    low, middle, high = ([_blended(F.col("n") * F.col(f"q{i}")[k]) for i in range(DIMENSIONS)] for k in range(3))
    variance = [F.pow((high[i] - low[i]) / 1.35, F.lit(2)) + FLOOR ** 2 for i in range(DIMENSIONS)]
    return groups.select(
        *GROUP, F.array(*middle).alias("centre"),
        F.array(*(1 / variance[i] if i == j else F.lit(0.0) for i, j in _PAIRS)).alias("inverse"),
        sum(map(F.log, variance), F.lit(0.0)).alias("size"))


def _settled_shapes(passed: DataFrame) -> DataFrame:
    shapes = stored(_first_shapes(passed), "shapes")
    for step in range(MAX_STEPS):
        last, shapes = shapes, stored(_shape(_core(_with_distance(passed, shapes))), "shapes")
        shrunk = last.select(*GROUP, F.col("size").alias("before")).join(shapes, [*GROUP]) \
            .agg(F.max(F.col("before") - F.col("size"))).first()[0]
        if step and (shrunk is None or shrunk <= SETTLED):  # the first shapes are no estimates of the same kind
            break
    return shapes


def _limits(measured: DataFrame) -> DataFrame:
    """The largest squared distance kept in each group, from the quartiles of its own distances."""
    logs = measured.groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.percentile_approx(F.log(F.col("distance") + 1e-3), [0.25, 0.75], 2000).alias("q"))
    low, high = (_blended(F.col("n") * F.col("q")[i]) for i in range(2))
    return logs.select(*GROUP, F.exp(high + REACH * (high - low)).alias("max_distance"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``distance``, ``max_distance`` and ``kept``.

    A document is kept if it passes the base rules and its squared distance from its
    group is at most ``max_distance``, the group's limit.  Null texts have no words and
    fail the base rules.  Null languages and sources form groups of their own, as if
    empty.  Groups in which every document fails the base rules have no distances.

    The shapes and limits hold one row per group and are stored, so Spark knows their size
    and sends them to all tasks while they are small; documents of a hot source then stay
    where they are.
    """
    stats = stored(document_statistics(docs).withColumns({name: F.coalesce(name, F.lit("")) for name in GROUP}),
                   "statistics")
    passed = stats.where("not base_failed")
    shapes = _settled_shapes(passed)
    limits = stored(_limits(_with_distance(passed, shapes)), "limits")
    return _with_distance(stats, shapes.join(limits, [*GROUP])).select(
        "doc_id", *_BASE, "base_failed", "distance", "max_distance",
        (~F.col("base_failed") & (F.col("distance") <= F.col("max_distance"))).alias("kept"))
