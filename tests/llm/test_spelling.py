"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfwise.llm.spelling_variants import _near_words, spelling_variants
from shelfwise.llm.stored import store

rng = random.Random(13)
COLUMNS = ["word", "n", "n_near", "form", "form_n", "root"]


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts: list[str | None]) -> list[tuple]:
    runs = Counter()
    for text in texts:
        runs.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in runs.items() if len(word) >= 5 and count >= 3}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_apart(w, x)] for w in n}
    best = {w: min(found, key=lambda x: (-n[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}

    def last(word: str) -> str:
        return last(form[word]) if word in form else word

    return sorted((w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), last(w)) for w in n)


def edited(word: str) -> str:
    at, letter = rng.randrange(len(word) + 1), rng.choice("abé×")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


def test_equals_all_pairs(spark):
    parts = ["th", "er", "on", "é", "an", "re", "a", "aa", "÷", "É"]
    words = {"".join(rng.choice(parts) for _ in range(rng.randint(2, 6))) for _ in range(150)}
    words |= {edited(w) for w in words for _ in range(4)} | {edited(edited(w)) for w in [*words][:100]} | {"a" * 400, "a" * 401, "a" * 300 + "b" + "a" * 99}
    tokens = [w for w in sorted(words) for _ in range(rng.choice((2, 3, 3, 4, 6, 9, 14, 30)))]
    rng.shuffle(tokens)
    marks = [" ", "\n", ", ", "¿", "1", "'", "ń"]
    texts = ["".join(w + rng.choice(marks) for w in tokens[i : i + 50]) for i in range(0, len(tokens), 50)] + [None, "", "Thereon THEREON", " 12 "]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = sorted(tuple(r[c] for c in COLUMNS) for r in spelling_variants(docs).collect())
    assert found == expected(texts)
    assert sum(r[3] is not None for r in found) > 50
    assert spelling_variants(docs.limit(0)).count() == 0


def test_no_list_of_words_is_sent_to_every_executor(spark, capsys):
    words = spark.createDataFrame([("green", 9), ("greem", 3), ("house", 5)], "word string, n long")
    _near_words(store(words, "words")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
