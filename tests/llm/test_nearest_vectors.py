"""Nearest neighbours against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from towerscope.llm.nearest_vectors import nearest_neighbours

SCHEMA = "id bigint, v array<float>, query string, score int, leaf int"


def table(spark, vectors):
    rows = [(i, v, "x", 1, 2) for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force(vectors, k, every):
    usable = {}
    for i, v in sorted(((i, v) for i, v in vectors if i is not None and v and None not in v), reverse=True):
        if all(map(math.isfinite, v)) and any(v):
            usable[i] = v
    return {q: sorted((math.dist(v, usable[q]), i) for i, v in usable.items() if i != q)[:k]
            for q in usable if q % every == 0}


def found(df):
    out = {}
    for row in df.orderBy("query_id", "rank").collect():
        near = out.setdefault(row.query_id, [])
        near.append((row.score, row.vec_id))
        assert row.rank == len(near)
    return out


def test_small_tables_are_searched_whole(spark):
    rng = random.Random(3)
    vectors = [(i, [float(rng.randint(-2, 2)) for _ in range(3)]) for i in range(150)]
    vectors += [(200 + i, [1.0, 1.0, 0.5]) for i in range(30)]  # more copies than neighbours asked for
    vectors += [(300, None), (310, []), (320, [0.0, 0.0, 0.0]), (330, [1.0, None, 1.0]), (340, [1.0, math.nan, 1.0]),
                (350, [math.inf, 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), vectors[10], vectors[10], (20, [9.0, 9.0, 9.0])]
    got = found(nearest_neighbours(table(spark, vectors), "id", "v", F.expr("id % 10 = 0"), 5))
    assert got == brute_force(vectors, 5, 10)


def test_most_neighbours_are_found_in_many_leaves(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 3) for _ in range(12)] for _ in range(25)]
    vectors = [(i, [single_precision(x + rng.gauss(0, 1)) for x in rng.choice(centres)]) for i in range(3000)]
    got = found(nearest_neighbours(table(spark, vectors), "id", "v", F.expr("id % 50 = 0"), 10, leaf_rows=40))
    want = brute_force(vectors, 10, 50)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert got.keys() == want.keys() and all(len(near) == 10 for near in got.values())
    assert hits >= 0.9 * 10 * len(want)


def single_precision(x):
    """The number as a column of single precision holds it."""
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_tables_without_neighbours(spark):
    for vectors in ([], [(0, None)], [(0, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 3.0])]):
        assert found(nearest_neighbours(table(spark, vectors), "id", "v", F.expr("id % 50 = 0"))) == {}
    few = [(0, [1.0, 2.0]), (1, [1.0, 4.0]), (2, [1.0, 3.0]), (3, [1.0, 2.0, 3.0])]
    assert found(nearest_neighbours(table(spark, few), "id", "v", F.expr("id = 0"))) == {0: [(1.0, 2), (2.0, 1)]}
