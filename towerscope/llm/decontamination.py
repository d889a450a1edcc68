"""Find and remove passages of benchmark items in training documents.

Each shard of documents gets a full-text index, in which all phrases of the benchmark
are searched at once.  Only stretches of words that the benchmark knows, long enough
for its shortest phrase, are indexed: no phrase can occur elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import Columns, map_batches
from towerscope.llm.fm_index import FMIndex

#: Consecutive words of an item that count as a leak; shorter items count as a whole.
WINDOW = 10
#: Benchmark words that are sent to the tasks at a time; larger benchmarks take more passes.
BLOCK_WORDS = 2_000_000
#: Words indexed at a time within a task.
SHARD_WORDS = 4_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z in lower case; none for null."""
    return text.encode().translate(_LOWER).split() if text else []


@dataclass
class Phrases:
    """A block of the benchmark: its words' numbers and the distinct phrases to search."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    owners: dict[tuple[int, ...], set[str]] = field(default_factory=dict)
    n_words: int = 0

    def add(self, item_id: str, words: list[bytes]) -> None:
        ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
        for start in range(max(1, len(ids) - WINDOW + 1)):
            self.owners.setdefault(tuple(ids[start:start + WINDOW]), set()).add(item_id)
        self.n_words += len(ids)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases aligned to the right, and their lengths."""
        lengths = np.fromiter(map(len, self.owners), np.int64, len(self.owners))
        padded = np.zeros((len(self.owners), WINDOW), np.int64)
        for row, phrase in zip(padded, self.owners):
            row[WINDOW - len(phrase):] = phrase
        return padded, lengths


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark in blocks of about BLOCK_WORDS words; items without words are left out."""
    block = Phrases()
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row["text"])
        if words:
            block.add(row["item_id"] or "", words)
        if block.n_words >= BLOCK_WORDS:
            yield block
            block = Phrases()
    yield block


def find_phrases(documents: list[np.ndarray], phrases: Phrases, table: tuple[np.ndarray, np.ndarray]
                 ) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Merged spans of leaked words, and the items they come from, for each document.

    Documents are given as the numbers of their words, 0 for words the benchmark lacks.
    """
    padded, lengths = table
    results: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in documents]
    if not len(padded) or not documents:
        return results
    starts = np.cumsum([0, *(len(ids) + 1 for ids in documents)])
    ids = np.zeros(starts[-1] + 1, np.int64)
    for start, document in zip(starts, documents):
        ids[start + 1:start + 1 + len(document)] = document
    # a run of known words lies between two zeros; index runs that can hold a phrase
    edges = np.flatnonzero(ids == 0)
    long = np.flatnonzero(np.diff(edges) > lengths.min())
    if not len(long):
        return results
    size = edges[long + 1] - edges[long]
    place = np.arange(size.sum()) + np.repeat(edges[long] + 1 - np.cumsum(size) + size, size)
    index = FMIndex(ids[place])
    low, high = index.search(padded, lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(padded)), count)
    rows = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    begin = place[index.locate(rows)]
    document = np.searchsorted(starts, begin, side="left") - 1

    owners = list(phrases.owners.values())
    order = np.lexsort((begin, document))
    for d, b, p in zip(document[order].tolist(), begin[order].tolist(), phrase[order].tolist()):
        spans, items = results[d]
        first = b - int(starts[d]) - 1
        last = first + int(lengths[p])
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
        else:
            spans.append((first, last))
        items |= owners[p]
    return results


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _search(texts: list[str | None], phrases: Phrases, table: tuple[np.ndarray, np.ndarray]
            ) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
    """Number of words, spans and items of each text, indexing about SHARD_WORDS at a time."""
    shard: list[np.ndarray] = []
    waiting = 0
    for text in texts:
        words = words_of(text)
        shard.append(np.fromiter((phrases.numbers.get(word, 0) for word in words), np.int32, len(words)))
        waiting += len(words)
        if waiting >= SHARD_WORDS:
            yield from ((len(ids), *found) for ids, found in zip(shard, find_phrases(shard, phrases, table)))
            shard, waiting = [], 0
    yield from ((len(ids), *found) for ids, found in zip(shard, find_phrases(shard, phrases, table)))


_FOUND = "n_words bigint, spans array<struct<first: bigint, last: bigint>>, items array<string>"


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a column ``row``, with what they share with the benchmark.

    ``spans`` are merged ranges of word numbers, ``last`` exclusive, that lie in any
    occurrence of a phrase; ``items`` are the items it comes from.  Null texts and
    items have no words; an empty benchmark finds nothing.
    """
    frame = docs.select(F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("cast(array() as array<struct<first: bigint, last: bigint>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in phrase_blocks(benchmark):
        frame = _with_block(frame, docs.sparkSession.sparkContext.broadcast(block))
    return frame


def _with_block(frame: DataFrame, block) -> DataFrame:
    def start():
        phrases = block.value
        table = phrases.table()

        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = batch.column("row").field("text").to_pylist()
            found = list(_search(texts, phrases, table))
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            spans, items = [], []
            for (_, new_spans, new_items), (old_spans, old_items) in zip(found, earlier):
                both = _merged([*((span["first"], span["last"]) for span in old_spans), *new_spans])
                spans.append([{"first": first, "last": last} for first, last in both])
                items.append(sorted({*old_items, *new_items}))
            yield {"row": batch.column("row"), "n_words": [n for n, _, _ in found],
                   "spans": spans, "items": items}
        return work

    return map_batches(frame, frame.schema, start, rows=4000)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` less the characters from the first to the last word of each span."""
    words = [match.span() for match in _WORD.finditer(text)]
    kept, done = [], 0
    for first, last in spans:
        kept.append(text[done:words[first][0]])
        done = words[last - 1][1]
    return "".join([*kept, text[done:]])


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the leaked passages, ``n_chars`` brought up to date where text went.

    All rows stay, also those left without text; clean ones are unchanged.
    """
    columns = docs.columns

    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            row = batch.column("row")
            texts, sizes = row.field("text").to_pylist(), row.field("n_chars").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    texts[i] = without_words(texts[i], [(span["first"], span["last"]) for span in spans])
                    sizes[i] = len(texts[i])
            yield {name: {"text": texts, "n_chars": sizes}.get(name, row.field(name)) for name in columns}
        return work

    return map_batches(leaks(docs, benchmark), docs.schema, start)


def leak_digest(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, its words, those leaked, and the leaked items with their hash."""
    found = leaks(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"])
    return found.select(
        F.col("row.doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "items")
