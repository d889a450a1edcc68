"""Remove long byte strings that occur more than once in a corpus.

Comparing every passage of LENGTH bytes with all others would shuffle one row per byte.
Every passage therefore contributes a sampled position: the 64-byte string with the
smallest hash within it.  Equal passages choose equal samples, so the samples divide the
passages into buckets.  Most buckets hold one run of passages or only copies of the same
surroundings and are settled by hashes alone; only for the others are the surroundings
fetched and the hashes of their passages sorted, one bucket at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from towerscope.llm.common import Columns, map_batches, stored

#: Bytes that two places must have in common to be removed.
LENGTH = 400
#: Bytes of a sampled string; every passage of LENGTH bytes holds WIDTH of them.
SAMPLE = 64
WIDTH = LENGTH - SAMPLE + 1
#: Different surroundings of one sample that are sorted in one task; the passages of
#: larger buckets are dealt over the cluster.
BUCKET_RUNS = 50_000
#: Bytes of surroundings sorted at a time.
SORTED_BYTES = 1_000_000

_BASE = 0x5851F42D4C957F2D
_PLACE = np.uint64(511)
_CODES = np.random.default_rng(1).integers(1, 2 ** 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash's base and of its inverse, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * _powers.shape[1], 1 << 16)
        steps = np.array([[_BASE], [pow(_BASE, -1, 2 ** 64)]], np.uint64).repeat(size, axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


class Ranks:
    """Hashes of any substrings of a text, each in a few operations."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers_to(len(data) + 1)[0, :len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of the bytes from each ``start`` to ``end``."""
        code = (self.sums[end] - self.sums[start]) * _powers[1, :len(self.sums)][start]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0x9E3779B97F4A7C15)
        return code ^ (code >> np.uint64(29))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def suffix_runs(data: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of consecutive passages that share their sample.

    ``first`` and ``last`` are the places where the run's passages start, ``sample`` the
    sample's hash, ``context`` that of all bytes of the run, and ``recurs`` tells that
    the sample occurs at several places of the run, whose passages may then equal each other.
    """
    ranks = Ranks(data)
    n = len(data) - SAMPLE + 1
    codes = ranks.of(slice(0, n), slice(SAMPLE, SAMPLE + n)) & ~_PLACE
    place = np.arange(n, dtype=np.uint64) & _PLACE
    least = _window_minimum(codes | place, WIDTH)
    other = _window_minimum(codes | (_PLACE - place), WIDTH)
    recurs = (least ^ other) & _PLACE != _PLACE
    sample = least >> np.uint64(9)
    new = np.concatenate([[True], (sample[1:] != sample[:-1])])
    # one place leaves the passage just as the next enters it
    recurs[1:] |= ~new[1:] & (((least[1:] ^ least[:-1]) & _PLACE) != 0)
    new[::4096] = True  # a text of one repeated word is a single run
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(sample)) - 1
    return {"sample": sample[first].view(np.int64), "first": first, "last": last,
            "context": ranks.of(first, last + LENGTH).view(np.int64),
            "recurs": np.logical_or.reduceat(recurs, first)}


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _runs(docs: DataFrame) -> DataFrame:
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            keys = batch.column("key").to_numpy()
            found = [(key, suffix_runs(data)) for key, text in zip(keys, batch.column("text").to_pylist())
                     if len(data := _bytes(text)) >= LENGTH]
            if found:
                yield {"key": np.repeat([key for key, _ in found], [len(runs["first"]) for _, runs in found]),
                       **{name: np.concatenate([runs[name] for _, runs in found]) for name in found[0][1]}}
        return work

    return map_batches(docs.select("key", "text"), "key bigint, sample bigint, first int, last int, "
                                                   "context bigint, recurs boolean", start)


def _settled(runs: DataFrame) -> DataFrame:
    """What is known of each text's runs that may hold repeated passages.

    ``whole`` runs occur twice with all their bytes.  ``sorted`` ones have to be sorted
    with others of their bucket; of equal runs one is enough.  ``large`` marks buckets
    of more than BUCKET_RUNS different runs.
    """
    contexts = runs.groupBy("sample", "context").agg(
        F.count("*").alias("copies"), F.max("recurs").alias("recurs"), F.min(F.struct("key", "first")).alias("chosen"))
    buckets = (contexts.groupBy("sample").agg(F.count("*").alias("different"), F.sum("copies").alias("all"),
                                              F.max("recurs").alias("any_recurs"))
               .where("all > 1 or any_recurs").select("sample", "different"))
    known = contexts.join(buckets, "sample").select(
        "sample", "context", (F.col("copies") > 1).alias("whole"), "chosen",
        (F.expr("different > 1") | F.expr("copies = 1 and recurs")).alias("sorted"),
        (F.col("different") > BUCKET_RUNS).alias("large"))
    joined = runs.join(known, ["sample", "context"])
    run = F.struct("first", "last", "sample", "whole", "large",
                   (F.col("sorted") & (F.struct("key", "first") == F.col("chosen"))).alias("sorted"))
    return joined.groupBy("key").agg(F.collect_list(run).alias("runs"))


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes of runs that have to be sorted, by sample."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            rows = [(run["sample"], key, run["first"], run["whole"], run["large"],
                     data[run["first"]:run["last"] + LENGTH])
                    for key, text, runs in zip(*(batch.column(name).to_pylist() for name in ("key", "text", "runs")))
                    if runs and any(run["sorted"] for run in runs)
                    for data in [(text or "").encode()] for run in runs if run["sorted"]]
            names = ("sample", "key", "first", "whole", "large", "data")
            yield dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}
        return work

    return map_batches(texts.select("key", "text", "runs"), "sample bigint, key bigint, first int, whole boolean, "
                                                            "large boolean, data binary", start)


def _passage_ranks(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every passage in the given surroundings, its row and its place there."""
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    count = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(data)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = place + (np.cumsum(sizes) - sizes)[row]
    return Ranks(np.frombuffer(b"".join(data), np.uint8)).of(start, start + LENGTH), row, place


def _sorted_buckets(surroundings: DataFrame) -> DataFrame:
    """``key``, ``place`` of passages that equal another one of their bucket."""
    def start():
        held: dict[str, list] = {"sample": [], "key": [], "first": [], "data": []}

        def repeated(n: int) -> Columns:
            """Sort the passages of the first ``n`` rows held, whole buckets all, by their hashes."""
            now = {name: values[:n] for name, values in held.items()}
            for values in held.values():
                del values[:n]
            if not n:
                return {"key": [], "place": []}
            ranks, row, place = _passage_ranks(now["data"])
            order = np.argsort(ranks, kind="stable")
            same = ranks[order[1:]] == ranks[order[:-1]]
            found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            return {"key": np.array(now["key"], np.int64)[row[found]],
                    "place": np.array(now["first"], np.int64)[row[found]] + place[found]}

        def work(batch: pa.RecordBatch | None) -> Iterator[Columns]:
            if batch is None:
                yield repeated(len(held["key"]))
                return
            size = sum(map(len, held["data"]))
            for row in zip(*(batch.column(name).to_pylist() for name in held)):
                if size >= SORTED_BYTES and row[0] != held["sample"][-1]:
                    yield repeated(len(held["key"]))
                    size = 0
                for values, value in zip(held.values(), row):
                    values.append(value)
                size += len(row[-1])
        return work

    rows = surroundings.repartition("sample").sortWithinPartitions("sample").select("sample", "key", "first", "data")
    return map_batches(rows, "key bigint, place bigint", start, ends=True)


def _dealt_buckets(surroundings: DataFrame) -> DataFrame:
    """The same for large buckets: their passages are counted by hash over the cluster."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            if batch.num_rows:
                ranks, row, place = _passage_ranks(batch.column("data").to_pylist())
                yield {"rank": ranks.view(np.int64), "key": batch.column("key").to_numpy()[row],
                       "place": batch.column("first").to_numpy()[row] + place}
        return work

    passages = map_batches(surroundings.select("key", "first", "data"), "rank bigint, key bigint, place bigint", start)
    recurring = passages.groupBy("rank").count().where("count > 1").select("rank")
    return passages.join(recurring, "rank").select("key", "place")


def removed_runs(places: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of the bytes covered by passages that start at ``places``."""
    places = np.unique(places)
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > LENGTH)
    return list(zip(places[np.append(0, breaks + 1)].tolist(),
                    (places[np.append(breaks, len(places) - 1)] + LENGTH).tolist()))


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` less the bytes of all spans."""
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done:start])
        done = end
    return b"".join([*kept, data[done:]])


def without_repeats(docs: DataFrame, outcome: Callable[[bytes, list[tuple[int, int]]], tuple],
                    schema: str = "text string, spans array<struct<start: bigint, end: bigint>>") -> DataFrame:
    """doc_id and the ``outcome`` of each row of ``docs``, in columns of ``schema``.

    ``outcome`` gets a text's UTF-8 bytes and the spans of them that repeated passages
    cover, ends exclusive.  Repeated rows repeat each other's passages.  Passages are
    judged on the texts as given, may overlap, and never reach into another text.  Null
    texts are empty.  Texts shorter than LENGTH bytes have no spans.
    """
    texts = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    runs = stored(_settled(stored(_runs(texts), "suffix-runs")), "settled-runs")
    with_runs = texts.join(runs, "key", "left")
    surroundings = _surroundings(with_runs)
    places = _sorted_buckets(surroundings.where("not large")).union(_dealt_buckets(surroundings.where("large")))
    found = places.groupBy("key").agg(F.collect_set("place").alias("places"))
    struct = StructType.fromDDL(f"doc_id bigint, {schema}")

    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            rows = []
            for text, runs, places in zip(*(batch.column(name).to_pylist() for name in ("text", "runs", "places"))):
                starts = [np.arange(run["first"], run["last"] + 1) for run in runs or () if run["whole"]]
                starts.append(np.array(places or (), np.int64))
                rows.append(outcome((text or "").encode(), removed_runs(np.concatenate(starts))))
            yield dict(zip(struct.names, (batch.column("doc_id"), *zip(*rows))))
        return work

    return map_batches(with_runs.join(found, "key", "left").select("doc_id", "text", "runs", "places"), struct, start)


def kept_text(data: bytes, spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """What is left as text, less characters that a span cuts through, and the spans."""
    return (without_spans(data, spans).decode(errors="ignore"),
            [{"start": start, "end": end} for start, end in spans])


def digest(data: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    """Sizes of a text and of what is removed, number of spans, and a hash of the rest."""
    kept = without_spans(data, spans)
    return len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()


DIGEST = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
