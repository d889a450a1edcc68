"""Periodic runs against a word-by-word search, on texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from towerscope.llm.periodic_runs import Run, WORD, find_runs, run_digest, without_repetition, _numbered
from tests.llm.conftest import rows_of, SCHEMA


def slow_runs(words):
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted(Run(start, end - start, period) for (start, end), period in found.items())


def patchwork(rng):
    """Random words between repeats of short phrases, some cut short."""
    words = []
    while len(words) < rng.choice([5, 40, 250, 700]):
        phrase = [f"w{rng.randrange(rng.choice([2, 3, 500]))}" for _ in range(rng.randint(1, 60))]
        words += [phrase[i % len(phrase)] for i in range(rng.randint(1, rng.choice([1, 6]) * len(phrase)))]
    return words


def test_runs_equal_those_of_a_slow_search():
    rng = random.Random(11)
    texts = [patchwork(rng) for _ in range(250)] + [["a"] * n for n in (1, 23, 24, 25, 500)]
    texts.append((["a"] * 200 + ["b"]) * 4 + ["a"] * 700)
    n_runs = 0
    for words in texts:
        assert find_runs(_numbered(words)) == slow_runs(words)
        n_runs += len(find_runs(_numbered(words)))
    assert n_runs > 100


def test_long_periods_in_a_very_long_text():
    words = [str(i % 33_333) for i in range(100_001)] + ["end"] + ["x", "y"] * 20_000
    assert find_runs(_numbered(words)) == [Run(0, 100_001, 33_333), Run(100_002, 40_000, 2)]


def test_digest_names_the_run_with_most_periods(spark):
    phrase = "one two three four five six seven"
    texts = [None, "", " \t ", "plain words only", f"start {' '.join([phrase] * 4)} end", "la " * 30 + phrase, f"{phrase} " * 4 + "no " * 24]
    rows = {r.doc_id: r for r in run_digest(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert [rows[i].n_runs for i in range(7)] == [0, 0, 0, 0, 1, 1, 2]
    assert rows[0].start is None and rows[0].runs_sha256 == rows[3].runs_sha256
    assert tuple(rows[4])[2:6] == (1, 28, 7, 4000)
    assert tuple(rows[5])[2:6] == (0, 30, 1, 30000)
    assert tuple(rows[6])[2:6] == (28, 24, 1, 24000)
    assert rows[0].collapsed_sha256 == rows[2].collapsed_sha256 != rows[3].collapsed_sha256


def test_repeats_are_cut_to_their_first_period(spark, docs, no_docs, texts):
    kept = without_repetition(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    same = "same " * 300
    before = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    for row in kept.where("doc_id is not null").collect():
        runs = slow_runs(WORD.findall(before[row.doc_id] or "")) if len(before[row.doc_id] or "") < 3000 else []
        if before[row.doc_id] == same:
            assert row.text == "same"
        elif not runs and len(before[row.doc_id] or "") < 3000:
            assert row.text == before[row.doc_id]
    assert run_digest(no_docs).count() == without_repetition(no_docs).count() == 0
    assert kept.where(F.col("text").isNull()).count() == docs.where(F.col("text").isNull()).count()
