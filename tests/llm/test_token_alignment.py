"""Overlaps of tokens against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from towerscope.llm.token_alignment import alignment_digest, alignments, overlaps, tokenizer_paths
from tests.llm.conftest import SCHEMA, rows_of


def test_pieces_of_any_length_give_all_overlaps():
    rng = random.Random(2)
    for case in range(300):
        size = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size})) for _ in "ab")
        spans = [list(zip([0, *ends[:-1]], ends)) for ends in (a.tolist(), b.tolist())]
        want = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if max(x[0], y[0]) < min(x[1], y[1])]
        got = overlaps(a, b, rng.choice([1, 2, 3, 7, 64]))
        assert list(zip(got.a.tolist(), got.b.tolist())) == want
        assert set(a[got.a_closes]) == set(b[got.b_closes]) == set(a) & set(b)


def slow_alignments(texts, rank_file, piece_file):
    """Both token sequences of each text, walked token by token; the other file of the same vocabulary gives the ids."""
    byte_file = rank_file.replace(".tiktoken", ".json")
    tokenizer, model = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    tokenizer.encode_special_tokens = True
    results = []
    for text in texts:
        links, groups, n = [], [], (0, 0)
        whole = f" {text}".encode() if text else b""
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        a_bytes = [len(tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(b_bytes) == whole and sum(a_bytes) == len(whole) and whole:
            n = len(a), len(b)
            a_ends, b_ends = np.cumsum(a_bytes).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
            b_at = 0
            for i, end in enumerate(a_ends):
                begin = a_ends[i - 1] if i else 0
                while b_ends[b_at] <= begin:
                    b_at += 1
                j = b_at
                while j < len(b) and (b_ends[j - 1] if j else 0) < end:
                    links.append((a[i], b[j]))
                    j += 1
            both = sorted(set(a_ends) & set(b_ends))
            for low, high in zip([0, *both], both):
                inside = [",".join(str(t) for t, end in zip(ids, ends) if low < end <= high) for ids, ends in ((a, a_ends), (b, b_ends))]
                groups.append("|".join(inside))
        results.append((n, links, groups))
    documents = Counter(pair for _, links, _ in results for pair in set(links))
    best = Counter()
    for (x, y), count in documents.items():
        best[x] = max(best[x], count)
    return [(*n, len(groups), len(links), sum(documents[pair] == best[pair[0]] for pair in links),
             sum(documents[pair] for pair in links), ";".join(groups)) for n, links, groups in results]


@pytest.fixture(scope="module")
def odd_texts(texts):
    return [*texts[:30], None, "", " ", "a  b", "   x", " \n y", "tab\there", "line\n\nline", "a\r\nb", "ends ", "▁ a", "x\0y", "été 東京 🙂",
            "<|endoftext|> </s> <0x41>", "don't we'll", "12345 67", "\n", "\nx", "a  b", "unbroken" * 400, texts[0]]


@pytest.mark.parametrize("known", [0, 50, 10 ** 6])
def test_counts_and_groups_equal_a_slow_comparison(spark, odd_texts, known):
    files = tokenizer_paths()
    docs = spark.createDataFrame(rows_of(odd_texts), SCHEMA).repartition(3)
    rows = {row.doc_id: tuple(row)[1:] for row in alignments(docs, *files, known_pairs=known).collect()}
    want = slow_alignments(odd_texts, *files)
    for i, text in enumerate(odd_texts):
        assert rows[i] == want[i], text
    assert sum(row[0] == 0 for row in want) == 3 and len(rows) == len(odd_texts)


def test_empty_tables_and_repeated_rows(spark, docs, no_docs):
    files = tokenizer_paths()
    assert alignment_digest(no_docs, *files).count() == 0
    rows = alignment_digest(docs, *files)
    assert rows.count() == docs.count() and rows.where("groups_sha256 = ''").count() == docs.where("coalesce(text, '') = ''").count()
