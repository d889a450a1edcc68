"""Separate prose from junk with a classifier that learns from rules of thumb.

Overlapping heuristic labellers vote good, bad or abstain on every document.
Expectation-maximisation estimates how reliable each one is from how they agree,
and the resulting probabilities train a linear scorer over hashed word shapes,
which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import Columns, map_batches
from towerscope.llm.linear import LinearScorer, Sample, fit
from towerscope.llm.textstats import STATISTICS, text_statistics

BAD, GOOD, ABSTAIN = 0, 1, 2
#: Documents that the scorer is fitted on, at most.
TRAINING_ROWS = 6_000
#: Documents are dropped if the scorer gives them less than this chance of being good.
THRESHOLD = 0.3

#: A count and the share of a document's words above which its labeller votes bad.
LABELLERS = {
    "symbols": ("n_symbols", 0.1),
    "shouting": ("n_upper_words", 0.3),
    "exclaiming": ("n_marks", 0.6),
    "stutter": ("n_adjacent_repeats", 0.08),
    "repeated_passages": ("n_repeat_words", 0.4),
}
#: Below this many words a document is too short to judge its sentences or vocabulary.
ENOUGH_WORDS = 30


def votes(stats: tuple[int, ...]) -> tuple[int, ...]:
    """Each labeller's vote on a document with these STATISTICS; a text without words gets none.

    Those in LABELLERS vote bad or abstain.  Three more look for sentence ends, for
    variety of words, and for plain prose, which alone is evidence of a good document.
    """
    stat = dict(zip(STATISTICS, stats))
    words = stat["n_words"]
    if not words:
        return (ABSTAIN,) * (len(LABELLERS) + 3)
    share = {name: stat[name] / words for name in STATISTICS}
    long = words >= ENOUGH_WORDS
    plain = (share["n_symbols"] < 0.02 and share["n_adjacent_repeats"] < 0.02
             and share["n_upper_words"] < 0.1 and 0.02 < share["n_marks"] < 0.5)
    return (*(BAD if share[name] > limit and words > 5 else ABSTAIN for name, limit in LABELLERS.values()),
            BAD if long and share["n_marks"] < 0.02 else ABSTAIN,
            BAD if long and share["n_distinct_words"] < 0.3 * min(1.0, (1000 / words) ** 0.5) else ABSTAIN,
            GOOD if plain else ABSTAIN)


def estimate_posteriors(counts: dict[tuple[int, ...], int], steps: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of being good for each pattern of votes.

    Expectation-maximisation of the two classes' shares and of every labeller's
    chance to cast each vote on each class.  It starts from calling a document bad if
    anybody does: each labeller knows one kind of junk only and abstains on the others.
    """
    if not counts:
        return {}
    patterns = np.array(list(counts))
    n = np.array(list(counts.values()), float)
    cast = np.stack([patterns == vote for vote in (BAD, GOOD, ABSTAIN)], axis=2).astype(float)
    good = np.where(cast[:, :, BAD].any(1), 0.1, 0.9)
    for _ in range(steps):
        share = np.stack([n * (1 - good), n * good])
        chance = np.einsum("cp,plv->clv", share, cast) + 0.5
        chance /= chance.sum(2, keepdims=True)
        logs = np.einsum("clv,plv->cp", np.log(chance), cast) + np.log(share.sum(1) + 1)[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return dict(zip(counts, good.tolist()))


_SHAPES = bytes(
    ord("0") if chr(c).isdigit() and c < 128 else ord("A") if 65 <= c <= 90 else ord("a") if c >= 128
    or 97 <= c <= 122 else c for c in range(256))


#: Added to the number of words, so that a few words are no strong evidence.
DAMPING = 5


def shape_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes of a text's word endings, each with its share of the words.

    Letters and digits are reduced to their class; a word that repeats the one
    before it also counts as a shape of its own.  A text without words has none.
    """
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    ends: dict[bytes, int] = {}
    for end in [word[-4:] for word in raw.translate(_SHAPES).split()]:
        ends[end] = ends.get(end, 0) + 1
    ends[b"repeated word"] = sum(map(bytes.__eq__, words, words[1:]))
    return (np.fromiter(map(crc32, ends), np.int64, len(ends)),
            np.fromiter(ends.values(), float, len(ends)) / (len(words) + DAMPING))


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearScorer:
    """A scorer fitted on at most ``training_rows`` documents, chosen by a hash of their id.

    The labellers' reliability is estimated from the votes on all documents; what
    reaches the driver is one count per pattern of votes.
    """
    def cast_votes():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {"votes": [votes(text_statistics(text)) for text in batch.column("text").to_pylist()]}
        return work

    counted = map_batches(docs.select("text"), "votes array<int>", cast_votes).groupBy("votes").count()
    counts = {tuple(row["votes"]): row["count"] for row in sorted(counted.collect())}
    posterior = estimate_posteriors(counts)

    def describe():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = batch.column("text").to_pylist()
            ids, values = zip(*map(shape_features, texts)) if texts else ((), ())
            yield {"features": ids, "values": values,
                   "good": [posterior.get(votes(text_statistics(text)), 0.5) for text in texts]}
        return work

    # twice the share wanted, so that the rows sorted for the exact bound are few
    share = min(1.0, 2 * training_rows / max(1, sum(counts.values())))
    key = F.xxhash64(F.coalesce("doc_id", F.lit(0)))
    sample = (docs.select("doc_id", "text").where(F.pmod(key, F.lit(10**6)) < share * 10**6)
              .orderBy(key, "doc_id", "text").limit(training_rows))
    rows = map_batches(sample, "features array<bigint>, values array<double>, good double", describe).toArrow()
    features, values = (rows[name].combine_chunks() for name in ("features", "values"))
    return fit(Sample.of([row.values.to_numpy() for row in features], [row.values.to_numpy() for row in values]),
               rows["good"].to_numpy())


def _score(scorer: LinearScorer, texts: list[str | None]) -> np.ndarray:
    ids, values = zip(*map(shape_features, texts)) if texts else ((), ())
    return scorer.score(Sample.of(list(ids), list(values)))


def quality_scores(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """doc_id, the chance that the document is good, and whether to keep it.

    One row per row of ``docs``, judged by its whole text.  A text without words
    (null, empty, only white space) has nothing to keep and gets 0.
    """
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = batch.column("text").to_pylist()
            good = _score(scorer, texts) * [bool(text and text.strip()) for text in texts]
            yield {"doc_id": batch.column("doc_id"), "p_good": good, "kept": good >= THRESHOLD}
        return work

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, p_good double, kept boolean", start)


def good_documents(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """The rows of ``docs`` that ``quality_scores`` keeps, with all their columns."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = batch.column("text").to_pylist()
            good = (_score(scorer, texts) >= THRESHOLD) & [bool(text and text.strip()) for text in texts]
            kept = batch.filter(pa.array(good, pa.bool_()))
            yield {name: kept.column(i) for i, name in enumerate(kept.schema.names)}
        return work

    return map_batches(docs, docs.schema, start)
