"""How the tokens of two tokenizers overlap, by merging the byte offsets where they end.

The ends of both token sequences of many texts are merged into one order.  The path of the
merge is cut into pieces of equal length: where each piece starts follows from a binary
search along a diagonal, whatever the lengths of the texts.  All pieces are then walked at
once, and every step gives at most one pair of overlapping tokens.  A place where both
sequences end a token closes a group; groups that reach over several pieces are joined by
counting the closed ones from the first piece on.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import sentencepiece
from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import map_batches, stored
from towerscope.llm.tokens import RANK_FILE, byte_encoding

#: Files of the tokenizers in the folder TOKENIZER_DIR names: byte-level BPE, and pieces with byte fallback.
BYTE_FILE, PIECE_FILE = RANK_FILE, "piece_bpe_32k.model"
#: Steps of the merge in one piece of its path.
PIECE_STEPS = 64
#: Characters of text merged at once, and tokens of words that a worker remembers.
BATCH_CHARS, CACHED_TOKENS = 1_000_000, 4_000_000
#: Pairs a task counts before it hands them on, and the most pairs whose counts every task holds.
COUNTED_PAIRS, KNOWN_PAIRS = 2_000_000, 2_000_000
#: A pair is one number, the a id times this plus the b id; no vocabulary is larger.
IDS = 1 << 20

_ADJACENT_SPACE = re.compile(r"\s\s|\x00")


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The two tokenizer files in ``folder``, or in the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise PySparkValueError("give the folder of the tokenizer files or set TOKENIZER_DIR to it")
    return os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)


class _Side:
    """Tokens of all remembered words for one tokenizer: ids, lengths in bytes, where each word starts."""

    def __init__(self, bytes_of_token: list[int]):
        self.token_bytes = np.array(bytes_of_token, np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts = array("i"), array("q", [0])

    def add(self, ids: list[int]) -> None:
        self.ids.extend(ids)
        self.starts.append(len(self.ids))

    def tokens(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of words, and how many tokens each word has."""
        starts = np.array(self.starts, np.int64)
        counts = starts[words + 1] - starts[words]
        last = np.cumsum(counts)
        at = np.arange(last[-1] if len(last) else 0) + np.repeat(starts[words] - last + counts, counts)
        return np.array(self.ids, np.int32)[at], counts


class Tokens(NamedTuple):
    """Token ids of several texts one after the other, and where each text's tokens start."""
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray


class PairEncoder:
    """Encodes texts, each after a space, with both tokenizers; special tokens are plain text.

    Neither tokenizer joins text across a lone space or line feed, so texts are cut there
    and each word is encoded once; a text with adjacent white space is encoded as a whole.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self._bytes, vocabulary = byte_encoding(byte_file)
        self._a_bytes = [0] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._a_bytes[number] = len(token)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        model = self._pieces
        self._piece_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
        self.a, self.b = _Side(self._a_bytes), _Side([len(piece) for piece in self._piece_bytes])
        self._word: dict[str, int] = {}
        self._changed: set[int] = set()

    def _forget(self) -> None:
        self._word.clear()
        self._changed.clear()
        self.a.forget()
        self.b.forget()

    def _learn(self, words: list[str]) -> None:
        b = self._pieces.encode(["\n" + word for word in words], num_threads=1)  # after a line feed no space is added
        for word, b_ids in zip(words, b):
            number = self._word[word] = len(self._word)
            a_ids, b_ids = self._bytes.encode_ordinary(word), b_ids[2:]
            self.a.add(a_ids)
            self.b.add(b_ids)
            text = word.encode()
            if (b"".join(map(self._piece_bytes.__getitem__, b_ids)) != text
                    or sum(map(self._a_bytes.__getitem__, a_ids)) != len(text)):
                self._changed.add(number)

    def encode(self, texts: list[str | None]) -> Tokens:
        """Tokens of all texts; none for one that is null, empty or changed by a tokenizer."""
        if len(self.a.ids) > CACHED_TOKENS:
            self._forget()
        words: list[str] = []
        bounds = [0]
        for text in texts:
            if text:
                text = f" {text}"
                words += [text] if _ADJACENT_SPACE.search(text) else (
                    text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))
            bounds.append(len(words))
        unknown = set(words).difference(self._word)
        if unknown:
            self._learn(list(unknown))
        numbers = np.fromiter(map(self._word.__getitem__, words), np.int64, len(words))
        starts = np.array(bounds)
        if self._changed:
            changed = np.concatenate([[0], np.cumsum(np.isin(numbers, list(self._changed)))])
            sizes = np.diff(starts)
            whole = changed[starts[1:]] == changed[starts[:-1]]
            numbers = numbers[np.repeat(whole, sizes)]
            starts = np.concatenate([[0], np.cumsum(sizes * whole)])
        a, a_counts = self.a.tokens(numbers)
        b, b_counts = self.b.tokens(numbers)
        a_starts, b_starts = (np.concatenate([[0], np.cumsum(counts)])[starts] for counts in (a_counts, b_counts))
        return Tokens(a, b, np.cumsum(self.a.token_bytes[a]), np.cumsum(self.b.token_bytes[b]), a_starts, b_starts)


@lru_cache(maxsize=1)
def _encoder(byte_file: str, piece_file: str) -> PairEncoder:
    """The worker's encoder; tasks that follow reuse it."""
    return PairEncoder(byte_file, piece_file)


class Overlaps(NamedTuple):
    """Positions of overlapping tokens, and which tokens end a group."""
    a: np.ndarray
    b: np.ndarray
    a_closes: np.ndarray
    b_closes: np.ndarray


def _path_points(a_ends: np.ndarray, b_ends: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the first ``steps`` merged ends come from a, where a goes first on ties."""
    low, high = np.maximum(0, steps - len(b_ends)), np.minimum(steps, len(a_ends))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        more = open_ & (a_ends[np.minimum(middle, len(a_ends) - 1)] <= b_ends[np.where(open_, steps - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, piece_steps: int = PIECE_STEPS) -> Overlaps:
    """Merge two rising lists of byte offsets with the same last one into pairs of tokens that overlap."""
    n_steps = len(a_ends) + len(b_ends)
    if not n_steps:
        none = np.zeros(0, np.int64)
        return Overlaps(none, none, none == 1, none == 1)
    first = np.arange(0, n_steps, piece_steps)
    i = _path_points(a_ends, b_ends, first)
    j = first - i
    a_limits, b_limits = np.append(a_ends, a_ends[-1] + 1), np.append(b_ends, b_ends[-1] + 1)
    a_begins = np.concatenate([[0], a_ends])
    at_a, at_b = np.empty((2, len(first), piece_steps), np.int64)
    for step in range(piece_steps):  # all pieces take the same step; the last one may stand still at the end
        at_a[:, step], at_b[:, step] = i, j
        from_a = a_limits[i] <= b_limits[j]
        i = np.minimum(i + from_a, len(a_ends))
        j = np.minimum(j + ~from_a, len(b_ends))
    at_a, at_b = at_a.ravel()[:n_steps], at_b.ravel()[:n_steps]
    linked = a_begins[at_a] < b_limits[at_b]
    linked &= (at_a < len(a_ends)) & (at_b < len(b_ends))
    at_a, at_b = at_a[linked], at_b[linked]
    closing = a_ends[at_a] == b_ends[at_b]
    a_closes, b_closes = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a_closes[at_a[closing]] = b_closes[at_b[closing]] = True
    return Overlaps(at_a, at_b, a_closes, b_closes)


@lru_cache(maxsize=1)
def _written(n_ids: int) -> np.ndarray:
    """Every id in decimal after nothing, a comma, a semicolon and a bar."""
    return np.array([[before + str(i) for i in range(n_ids)] for before in ("", ",", ";", "|")], object)


def _group_texts(tokens: Tokens, links: Overlaps, n_ids: int) -> list[str]:
    """For each text its groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in their order."""
    a_group = np.cumsum(links.a_closes) - links.a_closes
    b_group = np.cumsum(links.b_closes) - links.b_closes
    a_first = np.concatenate([[0], np.flatnonzero(links.a_closes) + 1])
    b_first = np.concatenate([[0], np.flatnonzero(links.b_closes) + 1])
    a_index, b_index = np.arange(len(tokens.a)), np.arange(len(tokens.b))
    a_before = np.where(a_index == a_first[a_group], 2, 1)
    a_before[tokens.a_starts[:-1][tokens.a_starts[1:] > tokens.a_starts[:-1]]] = 0
    b_before = np.where(b_index == b_first[b_group], 3, 1)
    out = np.empty(len(tokens.a) + len(tokens.b), object)
    written = _written(n_ids)
    out[a_index + b_first[a_group]] = written[a_before, tokens.a]
    out[b_index + a_first[b_group + 1]] = written[b_before, tokens.b]
    bounds = (tokens.a_starts + tokens.b_starts).tolist()
    out = out.tolist()
    return ["".join(out[low:high]) for low, high in zip(bounds, bounds[1:])]


def _portions(texts: list[str | None]) -> list[slice]:
    """Slices of ``texts`` of a limited length in sum; a longer text stands alone."""
    cuts, size = [0], 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > BATCH_CHARS and i > cuts[-1]:
            cuts.append(i)
            size = len(text or "")
    return [slice(low, high) for low, high in zip(cuts, [*cuts[1:], len(texts)])]


def _linked_pairs(tokens: Tokens, links: Overlaps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct id pairs of each text: number of the text, pair, and how many links it has there."""
    text = np.searchsorted(tokens.a_starts, links.a, side="right") - 1
    pair = tokens.a[links.a].astype(np.int64) * IDS + tokens.b[links.b]
    distinct, n = np.unique(text * IDS ** 2 + pair, return_counts=True)
    return distinct // IDS ** 2, distinct % IDS ** 2, n


def pair_counts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``pair`` and ``n``, in how many documents its two tokens overlap."""
    def start():
        encoder, held = _encoder(byte_file, piece_file), []

        def merged():
            pairs, numbers = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
            distinct, place = np.unique(pairs, return_inverse=True)
            held[:] = [(distinct, np.bincount(place, numbers).astype(np.int64))]
            return distinct

        def work(batch):
            texts = [] if batch is None else batch.column("text").to_pylist()
            for part in _portions(texts) if texts else []:
                tokens = encoder.encode(texts[part])
                held.append(np.unique(_linked_pairs(tokens, overlaps(tokens.a_ends, tokens.b_ends))[1], return_counts=True))
            full = sum(len(pairs) for pairs, _ in held) > COUNTED_PAIRS
            if held and (batch is None or full and len(merged()) > COUNTED_PAIRS // 2):
                merged()
                yield {"pair": held[0][0], "n": held[0][1]}
                held.clear()
        return work
    parts = map_batches(docs.select("text"), "pair bigint, n bigint", start, ends=True)
    return parts.groupBy("pair").agg(F.sum("n").alias("n"))


def _most_common(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and counts of all pairs from some count on, so many that at most ``most`` qualify."""
    sizes = {row.power: row.pairs for row in
             counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).collect()}
    least, total = 64, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    table = counts.where(F.floor(F.log2("n")) >= least).toArrow()
    pairs, n = table["pair"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(pairs)
    return pairs[order], n[order]


def alignments(docs: DataFrame, byte_file: str, piece_file: str, describe: Callable[[str], object] = str,
               described: str = "groups string", *, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """How the tokens of the byte-level tokenizer (a) and the piece tokenizer (b) overlap in each document.

    One row per row of ``docs`` with ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, stretches between
    places where both end a token; ``n_links``, pairs of overlapping tokens; ``n_best``, the links whose pair of ids
    is in as many documents as any with the same a id; ``count_sum``, the sum of these numbers of documents over all links;
    and what ``describe`` makes of the groups, written ``a1,a2|b1;a3|b2``.  Texts that are null, empty or
    changed by a tokenizer have no tokens.  Repeated rows and ids are separate documents.

    Every task holds the counts of the most common pairs, ``known_pairs`` at most; links of other pairs are joined
    with theirs.
    """
    counts = stored(pair_counts(docs, byte_file, piece_file), "pair-counts")
    best = counts.groupBy(F.floor(F.col("pair") / IDS).alias("a")).agg(F.max("n").alias("best"))
    held = best.toArrow()  # one row per id of the vocabulary at most
    most = np.zeros(IDS, np.int64)
    most[held["a"].to_numpy()] = held["best"].to_numpy()
    most = most[:np.flatnonzero(most).max(initial=-1) + 1]
    pairs, numbers = _most_common(counts, known_pairs)
    schema = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
              f"{described}, rare_pairs array<bigint>, rare_links array<bigint>")
    column = described.split()[0]

    def start():
        encoder = _encoder(byte_file, piece_file)
        n_ids = max(len(encoder.a.token_bytes), len(encoder.b.token_bytes))

        def work(batch):
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for part in _portions(texts) if texts else []:
                tokens = encoder.encode(texts[part])
                n = len(texts[part])
                links = overlaps(tokens.a_ends, tokens.b_ends)
                text, pair, n_links = _linked_pairs(tokens, links)
                place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
                count = numbers[place[known]]
                is_best = count == most[pair[known] // IDS]
                rare, rare_text = np.flatnonzero(~known), text[~known]
                rare = np.split(rare, np.searchsorted(rare_text, np.arange(1, n)))
                closed = np.concatenate([[0], np.cumsum(links.a_closes)])[tokens.a_starts]

                def per_text(weights, of=text):
                    sums = np.zeros(n, np.int64)
                    np.add.at(sums, of, weights)
                    return sums

                yield {
                    "doc_id": ids[part.start:part.stop], "n_a": np.diff(tokens.a_starts), "n_b": np.diff(tokens.b_starts),
                    "n_groups": np.diff(closed), "n_links": per_text(n_links),
                    "n_best": per_text(n_links[known] * is_best, text[known]),
                    "count_sum": per_text(n_links[known] * count, text[known]),
                    column: [describe(groups) for groups in _group_texts(tokens, links, n_ids)],
                    "rare_pairs": [pair[rows] for rows in rare], "rare_links": [n_links[rows] for rows in rare],
                }
        return work

    found = map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "alignments")
    rest = (found.select("row", F.explode(F.arrays_zip("rare_pairs", "rare_links")).alias("link"))
            .select("row", F.col("link.rare_pairs").alias("pair"), F.col("link.rare_links").alias("links"))
            .join(counts, "pair")
            .join(best, F.floor(F.col("pair") / IDS) == F.col("a"))
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("n") * F.col("links")).alias("more_count")))
    more = found.join(rest, "row", "left")
    return more.select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                       (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                       (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), column)


def _hashed(groups: str) -> str:
    return sha256(groups.encode()).hexdigest() if groups else ""


def alignment_digest(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``alignments`` with the SHA-256 of the groups in place of the groups."""
    return alignments(docs, byte_file, piece_file, _hashed, "groups_sha256 string")
