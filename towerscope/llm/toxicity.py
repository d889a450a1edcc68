"""Score toxicity categories one after another with a chain of linear classifiers.

Each category's classifier sees the hashed words of a text and the probabilities of
the categories before it.  While fitting, those probabilities come from folds that
did not see the row, so later classifiers learn from errors as they will meet them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.llm.common import Columns, map_batches
from towerscope.llm.linear import LinearScorer, Sample, fit

#: Kinds of toxic text, told apart by which of its language's marked words it holds.
KINDS = ("kind_1", "kind_2")
#: Standard errors by which a word must be more frequent in a language's toxic texts to be marked.
MARK_EVIDENCE = 3.0
#: Labelled rows that the chain is fitted on, at most.
TRAINING_ROWS = 8_000
FOLDS = 3
#: Standard errors by which a word's share must differ between the classes to be learnt from.
LEAST_EVIDENCE = 2.0
#: Numbers of first bytes of a word that are taken for its stems.
STEM_BYTES = (5, 7, 9)

_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of the stems of longer ones, case ignored.

    Inflected and compound forms of a rare word share a stem.  A null text has none.
    """
    words = set((text or "").lower().encode().translate(_SEPARATORS).split())
    words.update([word[:size] + b"-" for size in STEM_BYTES for word in words if len(word) > size])
    return np.unique(np.fromiter(map(crc32, words), np.int64, len(words)))


def _features(texts: list[str | None]) -> Sample:
    ids = [word_hashes(text) for text in texts]
    return Sample.of(ids, [np.ones(len(row)) for row in ids])


@dataclass
class ToxicityChain:
    """Fitted classifiers in the order of their categories."""

    categories: list[str]
    scorers: list[LinearScorer]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, one column per category."""
        sample = _features(texts)
        found = np.zeros((len(texts), 0))
        for scorer in self.scorers:
            found = np.column_stack([found, scorer.score(sample, found)])
        return found


def fit_chain(texts: list[np.ndarray], targets: dict[str, np.ndarray]) -> ToxicityChain:
    """Fit the chain on word hashes of texts; ``targets`` holds 0/1 labels by category."""
    sample = Sample.of(texts, [np.ones(len(row)) for row in texts])
    fold = np.arange(sample.n_rows) % FOLDS
    earlier, scorers = np.zeros((sample.n_rows, 0)), []
    for i, target in enumerate(targets.values()):
        scorers.append(fit(sample, target, earlier, least_evidence=LEAST_EVIDENCE))
        if i + 1 < len(targets):
            held_out = np.zeros(sample.n_rows)
            for k in range(FOLDS):
                part = fit(sample, target, earlier, chosen=fold != k, least_evidence=LEAST_EVIDENCE)
                held_out[fold == k] = part.score(sample, earlier)[fold == k]
            earlier = np.column_stack([earlier, held_out])
    return ToxicityChain(list(targets), scorers)


def kinds_of(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Labels of KINDS for labelled texts of one language, one row per text.

    The marked words are divided into two groups that go together least.  A toxic text
    belongs to the kind of each group that it holds a word of, and half to both without any.
    """
    rows = np.repeat(np.arange(len(words)), [len(row) for row in words])
    names, column = np.unique(np.concatenate([*words, np.empty(0, np.int64)]), return_inverse=True)
    n_toxic, n_other = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    in_toxic = np.bincount(column, toxic[rows], len(names)) / n_toxic
    in_other = np.bincount(column, 1 - toxic[rows], len(names)) / n_other
    error = np.sqrt(((in_toxic + in_other) / 2 + 1 / len(words)) * (1 / n_toxic + 1 / n_other))
    evidence = (in_toxic - in_other) / error
    marks = np.flatnonzero(evidence >= MARK_EVIDENCE)
    place = np.full(len(names), -1)
    place[marks] = np.arange(len(marks))
    known = place[column] >= 0
    held = np.zeros((len(words), len(marks)), np.float32)
    held[rows[known], place[column[known]]] = 1
    first = np.ones(len(marks), bool)
    if len(marks) > 1:
        among = held[toxic > 0]
        among = among - among.mean(axis=0) - among.mean(axis=1, keepdims=True) + among.mean()
        direction = np.linalg.eigh(among.T @ among)[1][:, -1]
        first = direction * direction[evidence[marks].argmax()] >= 0
    found = np.column_stack([held[:, first].any(axis=1), held[:, ~first].any(axis=1)])
    return toxic[:, None] * np.where(found.any(axis=1, keepdims=True), found, 0.5)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """A chain fitted on at most ``training_rows`` labelled documents, chosen by a hash of
    their id.  Categories are KINDS, learnt from the labels in every language, then
    ``toxic`` itself."""
    chosen = (labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows))

    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "lang": batch.column("lang"),
                   "words": [word_hashes(text) for text in batch.column("text").to_pylist()]}
        return work

    labelled = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(labelled, "doc_id bigint, toxic int, lang string, words array<bigint>", start).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")  # the same model whatever the task order
    column = rows["words"].combine_chunks()
    words = [column[int(i)].values.to_numpy() for i in order]
    toxic = (rows["toxic"].to_numpy()[order] > 0).astype(float)
    langs = np.array([lang or "" for lang in rows["lang"].to_pylist()], object)[order]
    kinds = np.zeros((len(words), len(KINDS)))
    for lang in set(langs):
        chosen = np.flatnonzero(langs == lang)
        kinds[chosen] = kinds_of([words[i] for i in chosen], toxic[chosen])
    return fit_chain(words, dict(zip(KINDS, kinds.T)) | {"toxic": toxic})


def toxicity_scores(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """doc_id, a probability per category and ``is_toxic``, one row per row of ``docs``.

    Whole texts are scored.  A null or empty text has no words and gets the chain's
    answer for that; without any labelled row all probabilities are 0.5 and no
    document counts as toxic.
    """
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            found = chain.score(batch.column("text").to_pylist())
            yield {"doc_id": batch.column("doc_id"),
                   **{f"p_{name}": found[:, i] for i, name in enumerate(chain.categories)},
                   "is_toxic": found[:, -1] > threshold}
        return work

    schema = ", ".join(f"p_{name} double" for name in chain.categories)
    return map_batches(docs.select("doc_id", "text"), f"doc_id bigint, {schema}, is_toxic boolean", start)
