"""Collocations against a brute-force count of every phrase."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from shelfwise.llm.collocations import find_collocations
from shelfwise.llm.queries import collocations

rng = random.Random(12)
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows: list[tuple[str | None, str | None]], least: int = 10, top: int = 2000) -> list[tuple]:
    """All phrases counted in plain Python."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        found = []
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        for phrase, a in candidates.items():
            holders = [c for longer, c in candidates.items() if len(longer) > len(phrase) == 2 and phrase in (longer[:2], longer[1:])]
            if 100 * max(holders, default=0) >= 50 * a > 0 and holders:
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def found_in(df) -> list[tuple]:
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_equals_brute_force_on_odd_texts(spark):
    words = ["the", "The", "of", "new", "york", "york.", "a,b", "été", "É", "x\x00", "日本", "#"]
    marks = [" ", " ", " ", " ", "\t", "  ", "\n", ". "]
    texts = [None, "", " ", ".", "new york new york " * 9, *("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(150))]
    rows = [(t, rng.choice(["en", "fr", None])) for t in texts for _ in range(2)]
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, word string, count int")
    assert found_in(find_collocations(docs)) == expected(rows)
    assert found_in(find_collocations(docs, per_language=3)) == expected(rows, top=3)
    assert find_collocations(docs.limit(0)).count() == 0


def test_a_very_long_text(spark):
    text = " ".join(rng.choice("abcdefgh") for _ in range(200_000))
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    assert found_in(find_collocations(docs)) == expected([(text, "en")])


def test_job_equals_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()
    assert found_in(collocations(spark, folder)) == expected([(r.text, r.lang) for r in documents])
