"""Operators with one right result, against plain computations over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from math import comb

import numpy as np
import pytest
import xxhash

from towerscope.llm import decontamination, length_histogram, packing, repeated_passages, simhash
from towerscope.llm.fm_index import FMIndex, suffix_array

from .conftest import SCHEMA, rows_of


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_index_finds_every_phrase():
    rng = np.random.default_rng(0)
    words = np.append(np.where(rng.random(400) < 0.1, 0, rng.integers(1, 4, 400)), 0)
    assert len(set(suffix_array(words).tolist())) == len(words)
    index = FMIndex(words)
    for length in (1, 2, 5):
        phrase = rng.integers(1, 5, length)
        padded = np.concatenate([np.zeros(5 - length, int), phrase])[None]
        low, high = index.search(padded, np.array([length]))
        expected = [i for i in range(len(words) - length + 1) if (words[i:i + length] == phrase).all()]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == expected


def test_suffixes_are_ordered_with_words_numbered_beyond_the_length():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(2, 40))
        words = np.append(np.where(rng.random(n) < 0.2, 0, rng.integers(1, 10 ** 6, 8)[rng.integers(0, 8, n)]), 0)
        ends = np.cumsum(words == 0)  # every end is a symbol of its own
        symbols = [(0, int(end)) if word == 0 else (1, int(word)) for word, end in zip(words, ends)]
        assert suffix_array(words).tolist() == sorted(range(len(words)), key=lambda i: symbols[i:])


def test_leaks_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(2)
    prose = [" ".join(f"w{word}" for word in rng.integers(0, 50_000, 60)) for _ in range(80)]
    benchmark = spark.createDataFrame([(i, text[100:260]) for i, text in enumerate(prose[:40:2])], "item_id bigint, text string")
    docs = spark.createDataFrame(rows_of([*prose, " ".join(prose), "short", None]), SCHEMA)
    results = [sorted(map(str, decontamination.leak_digest(docs.repartition(n), benchmark).collect())) for n in (1, 60)]
    assert results[0] == results[1] and sum("contaminated=True" in row for row in results[0]) == 21


def test_the_end_token_in_a_text(tokenizer):
    from tokenizers import Tokenizer

    from towerscope.llm.tokens import TextEncoder

    reference, ours = Tokenizer.from_file(tokenizer.replace(".tiktoken", ".json")), TextEncoder(tokenizer)
    for text in ("<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|><|endoftext|>b", "a  <|endoftext|>\n\nb", "<|endoftext", ""):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids and ours.lengths([text]).tolist() == [len(ids)]


def test_leaked_words(spark, docs, texts, no_docs, monkeypatch):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [(1, " ".join(texts[0].split()[:14])), (2, texts[-3][300:500]), (3, "ONE"), (3, "one"), (4, None), (5, "..."),
             (None, "é ü"), (6, texts[1].upper())]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[i:i + 10]), set()).add("" if item is None else str(item))
    for block_words in (2_000_000, 15):  # one pass, and several
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = decontamination.leak_digest(docs, benchmark).collect()
        assert len(got) == docs.count()
        for row in got:
            words, hit, found = split(texts[4 if row["doc_id"] is None else row["doc_id"]]), set(), set()
            for window, owners in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        found |= owners
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
            assert row["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    clean = decontamination.decontaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert not clean.where("text is not null and n_chars <> length(text)").count()
    assert not decontamination.leak_digest(docs, benchmark.limit(0)).where("contaminated").count()
    assert decontamination.leak_digest(no_docs, benchmark).count() == 0


@pytest.mark.parametrize("bucket_runs", [50_000, 1])
def test_repeated_passages(docs, texts, no_docs, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_passages, "BUCKET_RUNS", bucket_runs)
    data = {i: (text or "").encode() for i, text in enumerate(texts)}
    data[None] = data[4]
    rows = [row["doc_id"] for row in docs.select("doc_id").collect()]
    seen = Counter(data[i][at:at + 400] for i in rows for at in range(len(data[i]) - 399))
    got = repeated_passages.without_repeats(docs, repeated_passages.digest, repeated_passages.DIGEST).collect()
    assert len(got) == len(rows)
    for row in got:
        text, covered = data[row["doc_id"]], np.zeros(len(data[row["doc_id"]]), bool)
        for at in range(len(text) - 399):
            if seen[text[at:at + 400]] > 1:
                covered[at:at + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered])
        starts = int((np.diff(np.concatenate([[0], covered])) == 1).sum()) if len(text) else 0
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (
            len(text), int(covered.sum()), starts, hashlib.sha256(kept).hexdigest())
    assert repeated_passages.without_repeats(no_docs, repeated_passages.kept_text).count() == 0


def test_repeats_within_one_text(spark):
    rng = np.random.default_rng(2)
    lines = {period: "".join(map(chr, rng.integers(97, 123, period - 1))) + "\n" for period in (336, 337, 338)}
    docs = spark.createDataFrame([(period, line * 3) for period, line in lines.items()], "doc_id bigint, text string")
    got = repeated_passages.without_repeats(docs, repeated_passages.digest, repeated_passages.DIGEST).collect()
    assert {row["doc_id"]: row["n_removed"] for row in got} == {period: 3 * period for period in lines}


def test_near_duplicate_groups(docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)  # some buckets fit, others are dealt into blocks

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.digest(simhash.near_duplicates(docs)).collect()
    assert len(got) == docs.count()
    for row in got:
        i = 4 if row["doc_id"] is None else row["doc_id"]
        assert (int(row["fingerprint"], 16), row["component_id"]) == (prints[i], group[i])
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {*group.values(), None}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_thresholds_cover_the_distance():
    for n in (0, 10, 10 ** 6, 10 ** 10):
        plan = simhash.allocate(n, np.full((64, 64), 0.5) + np.eye(64) / 2)
        skipped = 64 - sum(len(group) for group, _ in plan)
        assert skipped or sum(threshold + 1 for _, threshold in plan) == simhash.MAX_DISTANCE + 1
        assert sum(comb(len(group), k) for group, threshold in plan for k in range(threshold + 1)) < 1000


def test_packing_and_lengths(docs, texts, no_docs, tokenizer):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer.replace(".tiktoken", ".json"))
    ids = {i: [*reference.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    ids[None] = ids[4]
    pieces = packing.pack(docs, tokenizer).collect()
    sequences: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])):
        assert piece["offset"] == sequences.get(piece["sequence_id"], 0)
        sequences[piece["sequence_id"]] = piece["offset"] + piece["length"]
        assert piece["ids"] == ids[piece["doc_id"]][piece["start"]:piece["start"] + piece["length"]]
    assert all(size <= 2048 and size.bit_count() == 1 for size in sequences.values())
    rows = [row["doc_id"] for row in docs.select("doc_id").collect()]
    assert sum(sequences.values()) == sum(len(ids[i]) for i in rows)
    assert packing.pack(no_docs, tokenizer).count() == 0

    lengths = [len(ids[i]) - 1 for i in rows]
    table = length_histogram.limit_table(length_histogram.count_lengths(docs, tokenizer)).collect()
    assert {row["length"]: row["documents"] for row in table} == Counter(lengths)
    for row in table:
        assert row["tokens_within"] == sum(min(n, row["length"]) for n in lengths)
        assert row["longer_documents"] == sum(n > row["length"] for n in lengths)
    assert length_histogram.limit_table(length_histogram.count_lengths(no_docs, tokenizer)).count() == 0


def test_windows_hold_related_documents(spark, tokenizer):
    rng = np.random.default_rng(4)
    words = ["".join(map(chr, rng.integers(97, 123, 6))) for _ in range(660)]
    # 16 subjects with 10 words each, and 8 documents on each that are far apart in the table
    texts = [" ".join(words[i] for i in np.where(rng.random(90) < 0.3, doc % 16 * 10 + rng.integers(0, 10, 90),
                                                 rng.integers(160, 660, 90))) for doc in range(128)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartitionByRange(8, "doc_id")
    windows: dict[int, set] = {}
    for piece in packing.pack(docs, tokenizer).collect():
        windows.setdefault(piece["sequence_id"], set()).add(piece["doc_id"])
    pairs = [(a, b) for window in windows.values() for a in window for b in window if a < b]
    assert sum(a % 16 == b % 16 for a, b in pairs) > len(pairs) / 2


def test_neighbours_are_sought_with_all_words():
    rare, common = np.arange(100, 130), np.arange(200, 210)
    index = packing.LexicalIndex([np.append(rare, common), rare, common, common, np.arange(300, 310), np.arange(400, 410)])
    assert (index.scores(0)[:4] > 0).all() and not index.scores(0)[4:].any()


def test_every_document_counts_for_the_shares_of_tokens(spark, tokenizer):
    docs = spark.range(12_000).selectExpr("id as doc_id", "if(id % 3000 = 7, 'one zebra, two zebra', 'one') as text")
    encoded = packing.encoded_documents(docs.unionAll(spark.sql("select null, null")), tokenizer)
    shares = packing.document_shares(encoded, tokenizer)
    zebra, one = (packing.encoder(tokenizer).encode(text)[0] for text in (" zebra", "one"))
    assert (shares * 12_001).round(6)[[zebra, one, packing.END_ID]].tolist() == [4, 12_000, 12_001]
