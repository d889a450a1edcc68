"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints are compared only where they may be close.  Their bits are dealt into
parts, correlated ones together, and every part gets a threshold of its own such that
two fingerprints within the allowed distance must agree within some part's threshold
(the general pigeonhole principle).  The thresholds are those with the least expected
work.  Fingerprints that meet in a part are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from towerscope.llm.common import Columns, map_batches, stored
from towerscope.llm.components import component_roots

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Fingerprints that a task takes from a bucket at once; those of larger buckets meet in pairs of blocks.
BUCKET_ROWS = 16_384
#: Work of sending a fingerprint to a part, in comparisons of two fingerprints.
SENDING_COST = 300

_BYTE_COUNTS = np.uint64(0x0101010101010101)


def bit_totals(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many hashes of each group have each bit set; groups start at ``starts``.

    Eight counters share a 64-bit number while at most 255 hashes are added to them.
    """
    sizes = np.diff(np.append(starts, len(hashes)))
    blocks = -(-sizes // 255)
    first_block = np.cumsum(blocks) - blocks
    block = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    block_starts = np.repeat(starts, blocks) + 255 * block
    totals = np.zeros((len(starts), BITS), np.int64)
    for bit in range(8):
        spread = (hashes >> np.uint64(bit)) & _BYTE_COUNTS
        counts = np.add.reduceat(spread, block_starts).view(np.uint8).reshape(-1, 8)
        totals[:, bit::8] = np.add.reduceat(counts.astype(np.int64), first_block)
    return totals


def fingerprints_of(texts: list[str | None]) -> np.ndarray:
    """Unsigned fingerprints: a bit is set if it is in over half of the shingles' hashes.

    Words are split at ASCII white space, A to Z in lower case.  A text of fewer words
    than a shingle is hashed as a whole; one without words, or null, gets 0.
    """
    hashes: list[int] = []
    starts, rows = [], []
    for row, text in enumerate(texts):
        words = text.encode().lower().split() if text else []
        if not words:
            continue
        rows.append(row)
        starts.append(len(hashes))
        joined = b" ".join(words)
        if len(words) <= SHINGLE_WORDS:
            hashes.append(xxh64_intdigest(joined, SEED))
            continue
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        begins = [0, *ends[:-SHINGLE_WORDS].tolist()]
        hashes.extend([xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(begins, (ends[SHINGLE_WORDS - 1:] - 1).tolist())])
    found = np.zeros(len(texts), np.uint64)
    if rows:
        first = np.array(starts)
        sizes = np.diff(np.append(first, len(hashes)))
        majority = 2 * bit_totals(np.array(hashes, np.uint64), first) > sizes[:, None]
        found[rows] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return found


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint``, as a signed 64-bit number, of each row's whole text."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = batch.column("text").to_pylist()
            yield {"doc_id": batch.column("doc_id"), "fingerprint": fingerprints_of(texts).view(np.int64)}
        return work

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, fingerprint bigint", start)


def bit_agreement(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits the share in which both are equal."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            prints = batch.column("fingerprint").to_numpy()
            signs = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * 2.0 - 1
            yield {"pair": np.arange(BITS * BITS), "total": (signs.T @ signs).ravel()}
        return work

    totals = np.zeros(BITS * BITS)
    counted = map_batches(distinct, "pair int, total double", start).groupBy("pair").agg(F.sum("total").alias("total"))
    for row in counted.collect():
        totals[row["pair"]] = row["total"]
    n = int(totals[0])
    return n, (totals.reshape(BITS, BITS) / max(n, 1) + 1) / 2


def grouped_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each filled with those most tied to its first."""
    tied = np.abs(agreement - 0.5)
    left, groups = list(range(len(agreement))), []
    for part in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) / part:
            closest = max(left, key=lambda bit: tied[bit, group].sum())
            left.remove(closest)
            group.append(closest)
        groups.append(group)
    return groups


def _meeting_chance(group: list[int], agreement: np.ndarray, threshold: int) -> float:
    """Chance that two fingerprints differ in at most ``threshold`` bits of the group.

    Ties between bits count as if the group had fewer of them.
    """
    tied = (2 * agreement[np.ix_(group, group)] - 1) ** 2
    free = len(group) ** 2 / max(len(group), tied.sum())
    return min(1.0, sum(comb(len(group), k) for k in range(threshold + 1)) / 2 ** free)


def allocate(n: int, agreement: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Parts with their thresholds; parts that need no look are left out.

    The thresholds of m parts, each -1 or more, must add up to distance - m + 1.
    Dynamic programming over the parts finds the cheapest ones for every m, counting
    the fingerprints sent to each part and the pairs expected to meet there.
    """
    n = max(n, 1)  # without fingerprints every plan would cost nothing, also one of 40,000 probes
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for m in range(1, distance + 2):
        groups = grouped_bits(agreement, m)
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            after: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in plans.items():
                for threshold in range(-1, distance + 1):
                    sent = sum(comb(len(group), k) for k in range(threshold + 1))
                    new = cost + n * sent * SENDING_COST + (
                        n * n / 2 * _meeting_chance(group, agreement, 2 * threshold) if threshold >= 0 else 0)
                    total = used + threshold
                    if total not in after or new < after[total][0]:
                        after[total] = new, [*chosen, *([(group, threshold)] if threshold >= 0 else [])]
            plans = after
        found = plans[distance - m + 1]
        if best is None or found[0] < best[0]:
            best = found
    return best[1]


def _signed(mask: int) -> int:
    return mask - 2 ** BITS if mask >= 2 ** (BITS - 1) else mask


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    return _signed(sum(1 << bit for bit in bits))


def _bucket_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the close fingerprints of a bucket, as few as that takes."""
    links, left = [], prints.view(np.uint64)
    while len(left):
        root, queue, left = int(left[:1].view(np.int64)[0]), [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= MAX_DISTANCE
            if near.any():
                links += [(root, other) for other in left[near].view(np.int64).tolist()]
                queue += list(left[near])
                left = left[~near]
    return links


def _links_within(rows: DataFrame) -> DataFrame:
    """Links between fingerprints that share a bucket, given by ``mask`` and ``value``."""
    def start():
        held = [np.empty((0, 3), np.int64)]

        def linked(table: np.ndarray) -> Columns:
            edges = np.flatnonzero((table[1:, :2] != table[:-1, :2]).any(1)) + 1
            bounds = np.concatenate([[0], edges, [len(table)]]) if len(table) else np.zeros(1, np.int64)
            sizes, prints = np.diff(bounds), np.ascontiguousarray(table[:, 2])
            bucket = np.repeat(np.arange(len(sizes)), sizes)
            close = np.zeros(len(sizes), bool)
            for shift in range(1, min(int(sizes.max(initial=0)), 32)):
                same = bucket[shift:] == bucket[:-shift]
                near = np.bitwise_count((prints[shift:] ^ prints[:-shift]).view(np.uint64)) <= MAX_DISTANCE
                close[bucket[shift:][same & near]] = True
            close |= sizes > 32
            found = [link for k in np.flatnonzero(close)
                     for link in _bucket_links(prints[bounds[k]:bounds[k + 1]])]
            return {"a": [a for a, _ in found], "b": [b for _, b in found]}

        def work(batch: pa.RecordBatch | None) -> Iterator[Columns]:
            if batch is None:
                yield linked(held[0])
                return
            new = np.column_stack([column.to_numpy() for column in batch.columns])
            table = np.concatenate([held[0], new])
            last = np.flatnonzero((table[:, :2] != table[-1:, :2]).any(1))
            cut = last[-1] + 1 if len(last) else 0
            held[0] = table[cut:]
            yield linked(table[:cut])
        return work

    ordered = rows.repartition("mask", "value").sortWithinPartitions("mask", "value").select("mask", "value", "fingerprint")
    return map_batches(ordered, "a bigint, b bigint", start, ends=True)


def close_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within MAX_DISTANCE of each other.

    The fingerprints of a bucket of more than BUCKET_ROWS are dealt into blocks, and
    every two blocks meet in a task of their own.
    """
    n, agreement = bit_agreement(distinct)
    probes = [F.struct(F.lit(_mask(group)).alias("mask"),
                       ((F.col("fingerprint").bitwiseXOR(F.lit(_mask(flipped))))
                        .bitwiseAND(F.lit(_mask(group)))).alias("value"))
              for group, threshold in allocate(n, agreement)
              for size in range(threshold + 1) for flipped in combinations(group, size)]
    rows = distinct.select("fingerprint", F.explode(F.array(*probes)).alias("probe")).select("probe.*", "fingerprint")
    large = stored(rows.groupBy("mask", "value").count().where(F.col("count") > BUCKET_ROWS).select(
        "mask", "value", F.ceil(F.col("count") / BUCKET_ROWS).alias("blocks")), "buckets")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    paired = (rows.join(large, ["mask", "value"])
              .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select(F.xxhash64("mask", "value").alias("mask"),
                      (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("value"),
                      "fingerprint"))
    return _links_within(rows.join(large, ["mask", "value"], "left_anti").union(paired))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, ``fingerprint`` (signed) and ``component_id`` for each row of ``docs``.

    component_id is the smallest doc_id that can be reached over fingerprints at most
    MAX_DISTANCE bits apart.  Texts without words share fingerprint 0 and are linked
    like any other; null ids are never the smallest.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = component_roots(close_links(distinct.select("fingerprint")))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest doc_id.

    Repeated rows of that document stay, as do documents without an id.
    """
    leading = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(leading, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def digest(groups: DataFrame) -> DataFrame:
    """``near_duplicates`` with fingerprints as 16 lowercase hexadecimal digits."""
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
