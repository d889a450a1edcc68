"""Pack documents into training windows together with documents about the same things.

Documents are ordered over the whole corpus by the words that say most of what they are
about, and indexed in shards of that order.  Each window is started by a seed document, and the
shard's BM25 index returns the closest documents not used yet, which fill the window
in turn.  What does not fit goes on in the next window, so windows are always full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import Columns, map_batches, stored
from towerscope.llm.tokens import encoder

WINDOW = 2048
#: Id that ends every document.
END_ID = 1
#: Token ids that a shard holds, after which its index is built and its documents packed.
SHARD_TOKENS = 1_500_000
#: Ids rarer than this share count alike: their documents fit in a shard together.
RARE_SHARE = 0.002
#: Ids that a document is ordered by; later ones divide large groups.
SIGNATURE_IDS = 4
#: Documents whose ids are counted in one go.
SIGNED_AT_ONCE = 200
#: Ids in more than this share of a shard's documents have their weights in a full matrix.
COMMON_SHARE = 1 / 8
K1, B = 1.2, 0.75


class LexicalIndex:
    """BM25 postings over the token ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        self.n = len(documents)
        lengths = np.fromiter(map(len, documents), np.int64, self.n)
        owner = np.repeat(np.arange(self.n), lengths)
        ids = np.concatenate([*documents, np.empty(0, np.int32)]).astype(np.int64)
        pairs, counts = np.unique(ids * self.n + owner, return_counts=True)
        term, self.document = np.divmod(pairs, max(self.n, 1))
        self.starts = np.searchsorted(term, np.arange(term.max(initial=0) + 2))
        frequency = np.diff(self.starts)
        idf = np.log1p((self.n - frequency + 0.5) / (frequency + 0.5))
        damping = K1 * (1 - B + B * lengths / max(lengths.mean() if self.n else 1, 1))
        self.weight = idf[term] * counts * (K1 + 1) / (counts + damping[self.document])
        order = np.argsort(self.document, kind="stable")
        self.terms, self.term_starts = term[order], np.searchsorted(self.document[order], np.arange(self.n + 1))
        common = np.flatnonzero(frequency > COMMON_SHARE * self.n)
        self.row = np.full(len(frequency), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), self.n), np.float32)
        held = self.row[term] >= 0
        self.matrix[self.row[term[held]], self.document[held]] = self.weight[held]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for all words of ``seed``."""
        terms = self.terms[self.term_starts[seed]:self.term_starts[seed + 1]]
        rows = self.row[terms]
        rare = terms[rows < 0]
        sizes = self.starts[rare + 1] - self.starts[rare]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rare] - np.cumsum(sizes) + sizes, sizes)
        return (np.bincount(self.document[at], self.weight[at], minlength=self.n)
                + self.matrix[rows[rows >= 0]].sum(axis=0))


@dataclass
class Piece:
    """Consecutive ids of a document and their place in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def reading_order(documents: list[np.ndarray]) -> Iterator[int]:
    """Documents in the order in which they fill windows.

    The document that starts a window is its seed; the best unused neighbours follow
    until the window is full.  Without any neighbour the next unused document follows.
    """
    index = LexicalIndex(documents)
    unused = np.ones(len(documents), bool)
    next_unused, filled, seed, scores = 0, 0, -1, None
    while True:
        best = -1
        if seed >= 0:
            if scores is None:
                scores = index.scores(seed)
            scores[~unused] = 0
            best = int(scores.argmax())
            best = best if scores[best] > 0 else -1
        if best < 0:
            while next_unused < len(documents) and not unused[next_unused]:
                next_unused += 1
            if next_unused == len(documents):
                return
            best = next_unused
        unused[best] = False
        yield best
        filled += len(documents[best])
        if filled >= WINDOW or seed < 0:  # the rest of this document starts the next window
            filled, seed, scores = filled % WINDOW, best, None


def pack_shard(documents: list[np.ndarray]) -> list[Piece]:
    """Pieces of all documents in full windows; the last one is cut into powers of two.

    Every id lies in exactly one piece and no sequence needs padding.
    """
    total = sum(map(len, documents))
    sizes = [WINDOW] * (total // WINDOW)
    sizes += [1 << bit for bit in reversed(range(WINDOW.bit_length())) if total % WINDOW >> bit & 1]
    pieces, sequence, offset = [], 0, 0
    for document in reading_order(documents):
        start = 0
        while start < len(documents[document]):
            length = min(len(documents[document]) - start, sizes[sequence] - offset)
            pieces.append(Piece(document, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0
    return pieces


def distinct_ids(rows: pa.Array, id_type: np.dtype, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct token ids: the document's number in ``rows``, the id, and how often it occurs there."""
    documents = [np.frombuffer(row.as_buffer(), id_type) for row in rows]
    owner = np.repeat(np.arange(len(documents)) * size, list(map(len, documents)))
    pairs, counts = np.unique(np.concatenate([*documents, np.empty(0, id_type)]) + owner, return_counts=True)
    return *np.divmod(pairs, size), counts


def document_shares(encoded: DataFrame, tokenizer: str) -> np.ndarray:
    """Share of all documents that hold each token id; ``encoded`` has the ids of each as bytes."""
    size = encoder(tokenizer).size

    def start():
        id_type, found = encoder(tokenizer).id_type, np.zeros(size, np.int64)

        def work(batch: pa.RecordBatch | None) -> Iterator[Columns]:
            if batch is None:
                held = np.flatnonzero(found)
                yield {"id": held, "documents": found[held]}
                return
            _, terms, _ = distinct_ids(batch.column("ids"), id_type, size)
            found[:] += np.bincount(terms, minlength=size)
        return work

    counts = (map_batches(encoded.select("ids"), "id int, documents bigint", start, ends=True, rows=SIGNED_AT_ONCE)
              .groupBy("id").agg(F.sum("documents").alias("documents")).toArrow())
    shares = np.zeros(size)
    shares[counts["id"].to_numpy()] = counts["documents"].to_numpy()
    return shares / max(shares[END_ID], 1)


def signatures(rows: pa.Array, id_type: np.dtype, shares: np.ndarray) -> list[bytes]:
    """The ids that say most of what each document is about: frequent in it, rare elsewhere."""
    owner, terms, counts = distinct_ids(rows, id_type, len(shares))
    weight = -np.log(np.clip(shares, RARE_SHARE, 1))[terms] * counts / (counts + K1)
    starts = np.searchsorted(owner, np.arange(len(rows)))
    sizes = np.diff(starts, append=len(owner))
    best = np.zeros((len(rows), SIGNATURE_IDS), ">u4")
    for place in range(SIGNATURE_IDS):
        highest = np.flatnonzero(weight == np.repeat(np.maximum.reduceat(weight, starts), sizes))
        first = highest[np.searchsorted(highest, starts)]
        best[:, place], weight[first] = terms[first], -1
    return [ids[:size].tobytes() for ids, size in zip(best, sizes)]


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids``, as bytes, of every document."""
    def start():
        tokens = encoder(tokenizer)

        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {"doc_id": batch.column("doc_id"),
                   "ids": [np.append(tokens.encode(text or ""), END_ID).astype(tokens.id_type).tobytes()
                           for text in batch.column("text").to_pylist()]}
        return work

    return stored(map_batches(docs.select("doc_id", "text"), "doc_id bigint, ids binary", start), "token-ids")


def by_content(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids``, as bytes, of every document, ordered so that those about the same things are close.

    Ranges of that order are of similar size: large groups are divided by further ids,
    and copies of one document by doc_id.
    """
    encoded = encoded_documents(docs, tokenizer)
    shares = document_shares(encoded, tokenizer)

    def start():
        id_type = encoder(tokenizer).id_type

        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {"doc_id": batch.column("doc_id"), "signature": signatures(batch.column("ids"), id_type, shares),
                   "ids": batch.column("ids")}
        return work

    signed = map_batches(encoded, "doc_id bigint, signature binary, ids binary", start, rows=SIGNED_AT_ONCE)
    return signed.repartitionByRange("signature", "doc_id").sortWithinPartitions("signature", "doc_id")


def pack(docs: DataFrame, tokenizer: str, content: Callable[[np.ndarray], object] = np.asarray,
         content_column: str = "ids array<int>") -> DataFrame:
    """One row per piece: doc_id, start, length, its content, doc_tokens, sequence_id and offset.

    ``content`` turns a piece's ids into the value of ``content_column``.  A null or
    empty text is a document of the end id alone.  Repeated rows are packed each.
    sequence_id is unique over all tasks: the task's number comes first, then a count.
    """
    name = content_column.split()[0]

    def start():
        id_type = encoder(tokenizer).id_type
        ids: list[object] = []
        documents: list[np.ndarray] = []
        held, sequences = [0], [TaskContext.get().partitionId() << 33]

        def packed() -> Columns:
            pieces = pack_shard(documents)
            columns = {
                "doc_id": [ids[piece.document] for piece in pieces],
                "start": [piece.start for piece in pieces], "length": [piece.length for piece in pieces],
                name: [content(documents[piece.document][piece.start:piece.start + piece.length])
                       for piece in pieces],
                "doc_tokens": [len(documents[piece.document]) for piece in pieces],
                "sequence_id": [sequences[0] + piece.sequence for piece in pieces],
                "offset": [piece.offset for piece in pieces]}
            sequences[0] += pieces[-1].sequence + 1 if pieces else 0
            ids.clear(), documents.clear()
            held[0] = 0
            return columns

        def work(batch: pa.RecordBatch | None) -> Iterator[Columns]:
            if batch is None:
                yield packed()
                return
            for doc_id, row in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids.append(doc_id)
                documents.append(np.frombuffer(row.as_buffer(), id_type).astype(np.int32))
                held[0] += len(documents[-1])
                if held[0] >= SHARD_TOKENS:
                    yield packed()
        return work

    return map_batches(by_content(docs, tokenizer).select("doc_id", "ids"),
                       f"doc_id bigint, start bigint, length bigint, {content_column}, doc_tokens bigint, "
                       "sequence_id bigint, offset bigint", start, ends=True)
