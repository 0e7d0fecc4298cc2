"""Text operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, repeated_passages, toxicity
from shelfwise.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from shelfwise.llm.host_rules import judge_texts
from shelfwise.llm.mixing import mix_sources, mixed_documents
from shelfwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from shelfwise.llm.personal_data import find_personal_data
from shelfwise.llm.repeated_passages import remove_repeated_passages
from shelfwise.llm.sharding import plan_shards, shard_documents
from shelfwise.llm.toxicity import drop_toxic, toxicity_scores, train_toxicity_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shared string"
rng = random.Random(5)
BASE = [" ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(40)) for _ in range(60)) for _ in range(8)]


def edited(text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


TEXTS = [*BASE, *(edited(rng.choice(BASE), rng.randrange(6)) for _ in range(40)), BASE[0], BASE[0].upper(), None, "", "  \n", "one", "one", "x " * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "a", "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(documents):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in TEXTS]
    sets = [{*zip(w, w[1:])} if len(w) > 1 else {*map(tuple, [w] if w else [])} for w in words]
    root = list(range(len(sets)))
    for _ in sets:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, 2).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = drop_near_duplicates(documents, 2)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {*root}


def without_repeats(texts: list[str | None]) -> dict[int, str]:
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at : at + 20]), (i, at)) != (i, at):
                keep[at : at + 20] = [False] * 20
        expected[i] = " ".join(w for w, k in zip(words, keep) if k)
    return expected


def test_repeated_passages_equal_brute_force(documents):
    assert {r.doc_id: r.text for r in remove_repeated_passages(documents).collect()} == without_repeats(TEXTS)


def test_a_common_phrase_spreads_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 100)
    monkeypatch.setattr(repeated_passages, "FREQUENT", 100)
    phrase, some = BASE[0].split()[:15], random.Random(7)
    texts = []
    for i in range(600):
        before, after = ([f"w{some.randrange(10**6)}" for _ in range(20)] for _ in range(2))
        # every third text has the same words around the phrase, spaced in another way
        texts.append(("  " if i % 2 else " ").join([*before, *(BASE[1].split()[:4] if i % 3 == 0 else []), *phrase, *(["end"] * 3 if i % 3 == 0 else []), *after]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    stretches = repeated_passages._dealt(documents, 20)[0].where("text is not null")
    assert stretches.groupBy("shard").count().agg({"count": "max"}).first()[0] < 300
    assert {r.doc_id: r.text for r in remove_repeated_passages(documents).collect()} == without_repeats(texts)


def test_benchmark_passages_with_short_empty_and_missing_items(spark, documents):
    items = [(1, " ".join(BASE[1].split()[5:30])), (2, "ONE"), (3, None), (4, "..."), (5, " ".join(BASE[2].split()[:4]))]
    found = {r.doc_id: r for r in find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found[1].n_hit == 25 and found[1].item_ids == [1]
    assert found[2].n_hit == 4 and found[2].item_ids == [5]
    assert found[TEXTS.index("one")].item_ids == [2]
    assert found[TEXTS.index(None)].n_words == 0
    clean = remove_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == documents.columns
    assert {r.doc_id: r.text for r in clean.collect()}[1] == " ".join(BASE[1].split()[:5] + BASE[1].split()[30:])
    none = find_benchmark_passages(documents, spark.createDataFrame([], "item_id long, text string"))
    assert {r.n_hit for r in none.collect()} == {0}


@pytest.mark.parametrize("shard_bytes", [10_000, 1_000_000])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    some = random.Random(11)
    vocabulary = [f"{c}{i}" for c in "abcé" for i in range(3)]
    items = [(i, " ".join(some.choice(vocabulary) for _ in range(some.choice([3, 9, 10, 11, 40, 200])))) for i in range(60)]
    items += [items[0], (99, items[1][1]), (100, None), (101, "?!")]
    texts = []
    for _ in range(80):
        parts = [" ".join(some.choice(vocabulary) for _ in range(some.randrange(30)))]
        for _ in range(some.randrange(3)):
            words = some.choice(items[:60])[1].split()
            at = some.randrange(len(words))
            parts += [", ".join(words[at : at + some.randrange(1, 30)]).upper().replace("É", "é"), some.choice(vocabulary)]
        texts.append("\n".join(parts))

    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for size in range(1, 11):
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= {*range(at, at + size)}
                    found |= windows[tuple(words[at : at + size])]
        expected[i] = (len(words), len(hit), sorted(found))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in found} == expected


def test_mix_comes_near_targets_and_agrees_on_reruns(documents):
    rows = mix_sources(documents).collect()
    assert sorted(rows) == sorted(mix_sources(documents.repartition(3)).collect())
    taken, targets, largest = {}, {}, max(r["size"] for r in rows)
    sources = {r.doc_id: r.source for r in documents.collect()}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[sources[r.doc_id]] = taken.get(sources[r.doc_id], 0) + r.copies * r["size"]
        targets[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - targets[s]) < largest for s in taken)
    assert mixed_documents(documents).count() == sum(r.copies for r in rows)


def test_preferred_documents_are_drawn_more_often(spark):
    # one source gives half of its words away, the other is repeated
    rows = [(i, " ".join(["word"] * (5 + i % 7)), "ab"[i % 2], 9.0 if i % 10 < 4 else 1.0) for i in range(4000)]
    rows += [(4000, None, "a", 1.0), (4001, "one", "a", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    copies = {r.doc_id: r for r in mix_sources(documents, weights, preference=F.col("liked")).collect()}
    for source in (0, 1):
        own = [r for i, r in copies.items() if i < 4000 and i % 2 == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) < 12
        liked, others = ([r.copies for r in own if (r.doc_id % 10 < 4) == like] for like in (True, False))
        assert {*liked} == {1 + source}  # certain of their copy
        chance = sum(others) / len(others) - source
        expected = (own[0].target / own[0].source_size - source - 0.4) / 0.6
        assert abs(chance - expected) < 0.03
    alike = {r.doc_id: r.copies for r in mix_sources(documents, weights, preference=F.lit(1)).collect()}
    assert {alike[i] for i in range(4000) if i % 10 < 4 and i % 2 == 0} == {0, 1}
    by_length = [r for r in mix_sources(documents, weights).collect() if r.doc_id % 2 == 0]
    short, long = ([r.copies for r in by_length if r["size"] == n] for n in (5, 11))
    assert sum(long) / len(long) > sum(short) / len(short) + 0.05


def test_shards_are_contiguous_and_balanced(documents):
    rows = sorted(plan_shards(documents, shards=5).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    assert {r.doc_id: r.shard for r in shard_documents(documents, 5).collect()} == {r.doc_id: r.shard for r in rows}


def test_a_host_of_failing_texts_loses_its_good_ones(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 or i < 100 else "short", "good" if i < 100 else "bad") for i in range(200)]
    judged = {r.doc_id: r for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert judged[0].kept and not judged[110].base_failed and not judged[110].kept


def test_identifiers_are_learned_from_where_known_ones_stand(spark):
    # made-up mail addresses and account names
    rows = [(i, f"please write to contact: user{i}@mail.example.com today") for i in range(9)]
    rows += [(9, "please write to contact: ACCT-99321 today"), (10, "room ABC-12345 is free"), (11, None)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.stop) for s in found[3].email] == [(25, 47)]
    assert [s.value for s in found[9].other] == ["acct-99321"] and not found[10].other and not found[11].email


def test_toxic_words_are_learned_and_held_out_texts_scored(spark):
    # made up: texts with the word "vile" and compounds of it count as toxic
    texts = [edited(rng.choice(BASE), 5) + (" vile" + rng.choice("abc") if i % 2 else "") for i in range(400)] + [None, ""]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(documents, train_toxicity_model(documents, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 95
    assert 0 <= scores[400] == scores[401] < 0.5
    # a column of another name for the score changes nothing, and whole rows come back
    carried = documents.withColumn("score", F.array("lang")).withColumn("rejected", F.col("doc_id") % 3)
    judged = {r.doc_id: r.rejected for r in toxicity_scores(carried, train_toxicity_model(documents, labels)).collect()}
    kept = drop_toxic(carried, labels)
    assert kept.columns == carried.columns
    assert sorted(kept.collect(), key=lambda r: r.doc_id) == [r for r in carried.orderBy("doc_id").collect() if not judged[r.doc_id]]
    assert sum(judged[i] == bool(i % 2) for i in range(300, 400)) >= 95


def test_long_texts_are_trained_on_within_the_bound_of_all_characters(spark, monkeypatch):
    # made up: only long texts show what the word "vile" means; one text is larger than a part for one task should be
    texts = [edited(rng.choice(BASE), 5) * 20 + (" vile" if i % 2 else "") for i in range(120)] + ["word " * 400_000]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(120, 1)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "PART_CHARS", 1_000_000)
    scores = {r.doc_id: r.score for r in toxicity_scores(documents, train_toxicity_model(documents, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(80, 120)) >= 36


def many_labelled(spark):
    # made up: 5,000 texts of each class; toxic ones have the word "vile" or, in the last third by the hash of their ids, "foul"
    ids = spark.range(10_000).withColumn("part", F.ntile(3).over(Window.partitionBy(F.col("id") % 2).orderBy(F.xxhash64("id"))))
    word = F.when(F.col("id") % 2 == 0, "calm").when(F.col("part") == 3, "foul").otherwise("vile")
    documents = ids.select(F.col("id").alias("doc_id"), F.concat(F.lit("this is "), word, F.lit(" talk")).alias("text"), F.lit("en").alias("lang"))
    return documents, documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))


def test_toxic_words_are_learned_from_every_labelled_text(spark):
    documents, labels = many_labelled(spark)
    others = spark.createDataFrame([(1, "some foul talk", "en"), (2, "some vile talk", "en"), (3, "some calm talk", "en")], documents.schema)
    found = toxicity_scores(others, train_toxicity_model(documents, labels)).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in found] == [True, True, False]


def test_toxic_texts_are_dropped_by_what_every_labelled_text_shows(spark):
    kept = drop_toxic(*many_labelled(spark)).groupBy("text").count().collect()
    assert [tuple(r) for r in kept] == [("this is calm talk", 5000)]


def test_every_labelled_text_counts_for_the_thresholds(spark):
    # made up: each language has one toxic text, with the word "vile", and one clean text
    rows = [(i, f"this is {'vile' if i % 2 else 'calm'} talk", f"l{i // 2}", i % 2) for i in range(120)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity_model(marked.drop("toxic"), marked.select("doc_id", "toxic"))
    assert set(model.thresholds) == {f"l{i}" for i in range(60)}


def test_few_texts_without_a_label_are_moved(spark):
    ids = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    labels = ids.where("doc_id % 10 = 3").select("doc_id")
    found = toxicity._mostly_labelled(ids, labels)
    assert found.columns == ids.columns
    assert found.join(labels, "doc_id").count() == 10_000
    assert found.count() < 10_500


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        near_duplicate_groups(none), remove_repeated_passages(none), find_benchmark_passages(none, items), mix_sources(none),
        plan_shards(none), shard_documents(none), judge_texts(none), find_personal_data(none), drop_toxic(none, labels),
    ):
        assert result.count() == 0
