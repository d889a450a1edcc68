"""Small documents made up for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, row int, page int, count int"


def rows_of(texts):
    """Rows of documents with further columns whose names the operators also use."""
    return [(i, text, "en" if i % 3 else None, "a" if i % 2 else None, None if text is None else len(text), "k", 1, 2, 3)
            for i, text in enumerate(texts)]


def sentence(rng: random.Random, words: int = 40) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(3, 120)) for _ in range(60)]
    shared = sentence(rng, 90)
    return [*plain, None, "", " \n ", "é ü ñ", "one", *plain[:5], *(f"{text} {shared} {text[::-1]}" for text in plain[5:12]),
            " ".join(plain) * 2, "same " * 300, plain[0] + " extra"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = rows_of(texts)
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], *rows[4][2:])], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
