"""Personal data against plain regular expressions, on made-up addresses and numbers and on very long texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

from shelfwise.llm.personal_data import KINDS, find_personal_data
from shelfwise.llm.queries import personal_data

rng = random.Random(6)
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text: str | None) -> dict[str, list[tuple[int, int]]]:
    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) < 256 for p in value.split("."))
        return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits))

    return {k: [m.span() for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in FORMS.items()}


def spans(row) -> dict[str, list[tuple[int, int]]]:
    return {k: [(s.start, s.stop) for s in row[k]] for k in KINDS}


def test_known_formats_equal_plain_patterns(spark):
    bits = ["a@b.c", "@", ".", "-", "+49 30 1234567", "+", "4111 1111 1111 1111", "10.0.0.1", "256.1.1.1", "é", "x", "7", " ", " ", "日 ", "(0)", "12345"]
    texts = [None, "", *("".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(600))]
    docs = spark.createDataFrame([(i // 2, t, "k", 3) for i, t in enumerate(texts)], "doc_id long, text string, kind string, row int")
    found = sorted((r.doc_id, str(spans(r))) for r in find_personal_data(docs).collect())
    assert found == sorted((i // 2, str(expected(t))) for i, t in enumerate(texts))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_identifiers_are_found_through_a_chain_of_patterns(spark):
    # made-up accounts: "reach me at" is known from emails, and leads to "member code" and then to "ticket for"
    keys = [f"{'long' * 30}{i}x" for i in range(5)]
    texts = [f"please reach me at u{i}@mail.example" for i in range(9)]
    texts += [f"please reach me at {k}" for k in keys] + [f"my member code {k}" for k in keys] + ["my member code zz-0099"]
    texts += ["a ticket for zz-0099", *(f"a ticket for {k}" for k in keys), "a ticket for new-77-key", "in the year abc1999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    other = {texts[r.doc_id]: [s.value for s in r.other] for r in find_personal_data(docs).collect()}
    assert other["a ticket for new-77-key"] == ["new-77-key"] and other["my member code zz-0099"] == ["zz-0099"]
    assert other["in the year abc1999"] == [] and other[texts[0]] == []


def test_time_follows_the_length_of_a_text(spark):
    def seconds(text: str, **places: list[tuple[int, int]]) -> float:
        began = time.time()
        (row,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert spans(row) == {k: places.get(k, []) for k in KINDS}
        return time.time() - began

    seconds("warm up a@b.c", email=[(8, 13)])
    seconds("a@b" + ".c1" * 50_000 + " 10.0.0.1", email=[(0, 150_003)], ip=[(150_004, 150_012)])
    seconds("1" * 300_000 + "+" * 1000 + "a" * 300_000)
    some = seconds(" ".join(f"word{i}" for i in range(100_000)))
    assert seconds(" ".join(f"word{i}" for i in range(1_000_000))) < 12 * some + 5


def test_job_digests(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = expected(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(found[k]) for k in KINDS]
        written = ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in found[k])
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest() and r.spans.startswith(written)
