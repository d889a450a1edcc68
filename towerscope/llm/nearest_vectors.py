"""Nearest neighbours of vectors by a forest of random-projection trees.

Every inner node of a tree halves its vectors at the median of their projections onto
the line through two random ones.  The forest is fitted to a bounded sample, then every
vector goes to one leaf of each tree.  A query takes leaves from one priority queue over
all trees, those behind the nearest boundaries first, and is compared exactly with all
vectors in them.  How many leaves a query needs depends on the data, so it is measured:
for a few queries the true neighbours are found among all vectors, and the search goes as
deep as it takes to find the wanted share of them.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import map_batches, stored

TREES = 3
#: Vectors a leaf holds on average, and leaves of a tree at most; beyond that a leaf is dealt into parts.
LEAF_ROWS, MOST_LEAVES = 1024, 4096
#: Vectors the trees are fitted to.
SAMPLE_ROWS = 50_000
#: Queries whose true neighbours are found to set the depth of the search, and the share it has to find.
TRIAL_QUERIES, RECALL = 200, 0.95


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


class Tree:
    """A complete binary tree; node i has the children 2i + 1 (not above its cut) and 2i + 2."""

    def __init__(self, vectors: np.ndarray, depth: int, rng: np.random.Generator):
        self.inner = 2 ** depth - 1
        self.lines = np.zeros((self.inner, vectors.shape[1]))
        self.cuts = np.zeros(self.inner)
        node = np.zeros(len(vectors), np.int64)
        for level in range(depth):
            first = 2 ** level - 1
            nodes = np.arange(first, 2 * first + 1)
            shuffled = np.lexsort((rng.random(len(node)), node))
            start = np.searchsorted(node[shuffled], nodes)
            end = np.append(start[1:], len(node))
            ends = [shuffled[np.clip(at, 0, len(node) - 1)] for at in (start, np.minimum(start + 1, end - 1))]
            self.lines[nodes] = vectors[ends[0]] - vectors[ends[1]]
            along = np.einsum("ij,ij->i", vectors, self.lines[node])
            ordered = along[np.lexsort((along, node))]
            self.cuts[nodes] = ordered[np.clip((start + end - 1) // 2, 0, len(node) - 1)]
            node = 2 * node + 1 + (along > self.cuts[node])
        length = np.linalg.norm(self.lines, axis=1)
        self.scale = 1 / np.where(length > 0, length, 1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector, numbered from 0."""
        node = np.zeros(len(vectors), np.int64)
        while self.inner and node[0] < self.inner:
            node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, self.lines[node]) > self.cuts[node])
        return node - self.inner


class Forest:
    """Trees that are searched together."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.trees = [Tree(sample, depth, rng) for _ in range(trees)]
        self.n_leaves = 2 ** depth

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """A row per vector with its leaf in every tree; leaves are numbered through all trees."""
        return np.stack([tree.leaves(vectors) + i * self.n_leaves for i, tree in enumerate(self.trees)], axis=1)

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The ``visits`` leaves whose boundaries are nearest to ``query``, from all trees."""
        queue = [(0.0, i, 0) for i in range(len(self.trees))]
        found: list[int] = []
        while queue and len(found) < visits:
            distance, i, node = heapq.heappop(queue)
            tree = self.trees[i]
            while node < tree.inner:
                margin = float(tree.lines[node] @ query) - tree.cuts[node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(distance, abs(margin) * tree.scale[node]), i, 4 * node + 3 - near))
                node = near
            found.append(node - tree.inner + i * self.n_leaves)
        return found


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Squared distances of all queries to all vectors, up to rounding."""
    return np.maximum((queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * queries @ vectors.T, 0)


def _closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``vectors``, the ``k`` nearest to every query but itself: numbers of query and vector, and the distance."""
    near = _distances(queries, vectors)
    near[query_ids[:, None] == ids] = np.inf
    limit = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    query, vector = np.nonzero((near <= (limit * (1 + 1e-9) + 1e-12)[:, None]) & np.isfinite(near))
    exact = np.sqrt(((queries[query] - vectors[vector]) ** 2).sum(1))
    order = np.lexsort((ids[vector], exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], vector[first], exact[first]


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part.  Only rows whose id repeats are shuffled."""
    x = F.col("vector")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(whole & F.exists(x, lambda v: v != 0), F.lit(False))))
    repeated = stored(rows.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    merged = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.join(repeated, "id", "left_anti").union(merged)


def _without_excess_copies(points: DataFrame, k: int) -> DataFrame:
    """Of equal vectors, those with the k + 1 smallest ids: no other can be among the k nearest of any query."""
    by_vector = points.select("id", F.xxhash64("vector").alias("hash"))
    order = F.row_number().over(_window("hash", "id"))
    last = by_vector.withColumn("n", order).where(F.col("n") <= k + 1).where(F.col("n") == k + 1)
    last = stored(last.select("hash", F.col("id").alias("last")), "copied-vectors")
    return (points.withColumn("hash", F.xxhash64("vector")).join(last, "hash", "left")
            .where("last is null or id <= last").select("id", "vector"))


def _window(by: str, order: str):
    from pyspark.sql.window import Window
    return Window.partitionBy(by).orderBy(order)


def _top(rows: DataFrame, k: int) -> DataFrame:
    """``found``: the k nearest of each query, sorted; a leaf gives k at most, so the sets stay small."""
    return rows.groupBy("query").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("score", "id"))), 1, k).alias("found"))


def _needed_visits(points: DataFrame, forest: Forest, trial: list, k: int, recall: float) -> int:
    """Leaves a search has to visit to find ``recall`` of the true neighbours of the trial queries."""
    query_ids = np.array([row.id for row in trial])
    queries = np.array([row.vector for row in trial], np.float64)

    def start():
        def work(batch):
            ids = batch.column("id").to_numpy()
            query, vector, score = _closest(query_ids, queries, ids, _matrix(batch.column("vector")), k)
            yield {"query": query, "score": score, "id": ids[vector]}
        return work

    best = _top(map_batches(points, "query bigint, score double, id bigint", start, rows=4096), k)
    true = best.select("query", F.explode("found.id").alias("id")).join(points, "id").collect()
    if not true:
        return 1
    leaves = forest.leaves(np.array([row.vector for row in true], np.float64))
    total = forest.n_leaves * len(forest.trees)
    place = np.empty((len(trial), total), np.int64)
    for i, query in enumerate(queries):
        place[i, forest.search(query, total)] = np.arange(total)
    needed = np.sort(place[np.array([row["query"] for row in true])[:, None], leaves].min(axis=1))
    return int(needed[math.ceil(recall * len(needed)) - 1]) + 1


def nearest_neighbours(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int = 10,
                       *, leaf_rows: int = LEAF_ROWS, recall: float = RECALL) -> DataFrame:
    """The k nearest vectors of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``, the Euclidean distance.

    ``is_query`` is a condition on the column ``id``.  Ties go to the smaller id.  Rows with a null id, and
    vectors that are null, empty, all zero or hold a null or non-finite component, take no part; nor do vectors of
    another length than most.  Rows that share an id count as one, with the least of their vectors.  A query
    without any other vector has no rows.
    """
    points = _usable(vectors, id_column, vector_column)
    common = points.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], empty)
    points = points.where(F.size("vector") == common["length"])
    queries = points.where(is_query)
    trial = queries.orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).collect()
    if not trial:
        return vectors.sparkSession.createDataFrame([], empty)
    n = common["count"]
    kept = _without_excess_copies(points, k)
    sample = kept.where(F.xxhash64("id") % max(1, n // SAMPLE_ROWS) == 0).limit(2 * SAMPLE_ROWS).select("vector")
    sample = _matrix(sample.toArrow().column("vector").combine_chunks())
    depth = max(0, min(math.ceil(math.log2(n / leaf_rows)), int(math.log2(MOST_LEAVES)),
                       int(math.log2(len(sample) / 8 + 1))))
    forest = Forest(sample, depth)
    visits = _needed_visits(kept, forest, trial, k, recall)
    parts = math.ceil(n / (forest.n_leaves * 2 * leaf_rows))

    def placing(search: bool):
        def start():
            def work(batch):
                ids, matrix = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
                if search:
                    leaves = [forest.search(query, visits) for query in matrix]
                    row = np.repeat(np.arange(len(ids)), [len(found) for found in leaves])
                    leaf = np.concatenate(leaves)
                    row, leaf, part = np.repeat(row, parts), np.repeat(leaf, parts), np.tile(np.arange(parts), len(row))
                else:
                    leaves = forest.leaves(matrix)
                    row, leaf = np.repeat(np.arange(len(ids)), leaves.shape[1]), leaves.ravel()
                    part = ids[row] % parts
                yield {"leaf": leaf, "part": part, "id": ids[row], "vector": batch.column("vector").take(pa.array(row))}
            return work
        return start

    vector_type = dict(points.dtypes)["vector"]
    placed = f"leaf bigint, part bigint, id bigint, vector {vector_type}"
    in_leaves = map_batches(kept, placed, placing(False)).groupBy("leaf", "part")
    asked = map_batches(queries, placed, placing(True)).groupBy("leaf", "part")

    def compare(asking: pa.Table, members: pa.Table) -> pa.Table:
        out = []
        if asking.num_rows and members.num_rows:
            ids, matrix = members["id"].to_numpy(), _matrix(members["vector"].combine_chunks())
            for at in range(0, asking.num_rows, 1000):
                some = asking.slice(at, 1000)
                query_ids = some["id"].to_numpy()
                query, vector, score = _closest(query_ids, _matrix(some["vector"].combine_chunks()), ids, matrix, k)
                out.append(pa.table({"query": query_ids[query], "score": score, "id": ids[vector]}))
        return pa.concat_tables(out) if out else pa.table(
            {"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "id": pa.array([], pa.int64())})

    found = _top(asked.cogroup(in_leaves).applyInArrow(compare, "query bigint, score double, id bigint"), k)
    return (found.select(F.col("query").alias("query_id"), F.posexplode("found").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias("vec_id"), "near.score"))
