"""Packing: no piece lost, no gap or overlap, tokens as the tokenizer gives them, and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.queries import packed_sequences
from shelfwise.llm.sequence_packing import _reduce, joined_sequences, pack_documents, plan_sequences

rng = random.Random(11)


@lru_cache(maxsize=None)
def fewest(lengths: tuple[int, ...], room: int, capacity: int) -> int:
    """The fewest further sequences for some lengths (descending), when ``room`` is left in an open one."""
    if not lengths:
        return 0
    longest, rest = lengths[0], lengths[1:]
    if room == 0:
        return 1 + fewest(rest, capacity - longest, capacity)
    best = fewest(lengths, 0, capacity)  # close the open sequence
    for i, n in enumerate(lengths):
        if n <= room and (i == 0 or lengths[i - 1] != n):
            best = min(best, fewest(lengths[:i] + lengths[i + 1 :], room - n, capacity))
    return best


def test_fixed_sets_never_cost_a_sequence():
    for _ in range(150):
        capacity = rng.choice((10, 13, 20))
        low = rng.choice((1, 2, 4, 5))
        lengths = tuple(sorted((rng.randint(low, capacity) for _ in range(9)), reverse=True))
        left = dict(Counter(lengths))
        fixed = sum(times for times, _ in _reduce(left, capacity))
        rest = tuple(sorted((n for n, c in left.items() for _ in range(c)), reverse=True))
        assert fixed + fewest(rest, 0, capacity) == fewest(lengths, 0, capacity)


def test_plan_holds_every_piece_and_wastes_little():
    for low in (1, 40, 400):
        counts = Counter(min(2048, low + int(rng.expovariate(1 / 300))) for _ in range(20_000))
        plan, held = plan_sequences(counts, 2048), Counter()
        for times, pattern in plan:
            assert times > 0 and sum(pattern) <= 2048
            for n in pattern:
                held[n] += times
        assert held == counts
        assert sum(times for times, _ in plan) <= 1.06 * sum(n * c for n, c in counts.items()) / 2048 + 1
    assert plan_sequences({}) == []


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_come_back_whole(spark, tokenizer_file):
    marks = ["don't", "É.", "a", " ", "\n", "...", "?!)", "12", "<|endoftext|>", " ", "日本", "́", "'ll", "x-y", "Σ"]
    texts = [None, "", " ", "one", "one", "word " * 700, *("".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(60))]
    rows = [(i % 60, t, "a", "b", 1) for i, t in enumerate(texts)]  # some ids stand twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, sequence_id string, part int")
    packed = pack_documents(docs, tokenizer_file, capacity=64, keep_ids=True).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, at // 64, at, tuple(ids[at : at + 64])) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in packed) == expected
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed)

    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    joined = joined_sequences(spark.createDataFrame(packed)).collect()
    assert {r.sequence_id: len(r.ids) for r in joined} == filled


def test_a_very_long_text_and_an_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([("x", "ab1 " * 300_000)], "doc_id string, text string")
    packed = pack_documents(docs, tokenizer_file).agg({"length": "sum", "sequence_id": "max"}).first()
    assert packed["sum(length)"] == 600_001 and packed["max(sequence_id)"] == 600_001 // 2048
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_job_covers_the_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    packed = packed_sequences(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.select("doc_id").distinct().count() == spark.read.parquet(f"{folder}/documents.parquet").count()
