"""Phrases whose words stand together more often than their parts suggest, per language.

1. Every prefix has a stripe: a counter of the words that follow it. Tasks
   build the stripes of the texts they read (those of prefixes with the same
   first word travel together), and the stripes of a prefix are merged element
   by element, so a prefix that stands everywhere is no burden to a single
   task. The stripe of the empty prefix counts single words.
2. A phrase can only be frequent if its prefix and its rest are. So stripes
   are taken for one more word at a time, over prefixes and next words that
   are frequent themselves. Tasks test that in a bit map of fixed size, which
   lets a few others through but stops none.
3. The merged stripes give a phrase's own count, those of its parts, and the
   largest count of a longer phrase that holds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import few_rows_at_once, store
from shelfwise.llm.words import Words, alphabet, in_slices, mix, spelled, split, summed
from shelfwise.session import ship_code

LONGEST = 3
LEAST = 10
PER_LANGUAGE = 2000
#: A phrase is dropped if one that holds it has this share of its occurrences.
SUBSUMED_PERCENT = 50
#: Language of texts that name none.
NO_LANGUAGE = "und"

_MARKS = b".,;:!?\n\v\f\r"
_ALPHABET = alphabet(set(range(256)) - {*_MARKS, *b" \t"}, lower=True)
_IS_MARK = np.isin(np.arange(256), list(_MARKS))
#: Bits that tell which phrases are frequent; 16 MB.
_BITS = 1 << 27
#: Each further word of a phrase is shifted by so many bits to find its bit.
_SHIFT = 13
#: Phrases that a task holds before it hands on their stripes.
_AT_ONCE = 3 << 19
#: Parts in which the phrases of a language are ranked before all are.
_PARTS = 32


def _language_seed(language: str | None) -> int:
    return int.from_bytes(hashlib.blake2b((language or NO_LANGUAGE).encode(), digest_size=8).digest(), "little")


def _identified(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """The words of a batch, their ids, which depend on the language too, and the row of each."""
    seeds = np.array([_language_seed(x) for x in batch["lang"].to_pylist()], dtype=np.uint64)
    for words in split(batch["text"], _ALPHABET):
        rows = words.rows() + words.first_row
        yield words, mix(words.hashes ^ seeds[rows]), rows


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the empty prefix. The empty word stands for all words of a language."""
    for batch in batches:
        languages = batch["lang"].fill_null(NO_LANGUAGE)
        held = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), pa.array([], pa.binary()))]
        totals = np.zeros(len(batch), dtype=np.int64)
        for words, ids, rows in _identified(batch):
            distinct, first, counts = np.unique(ids, return_index=True, return_counts=True)
            held.append((distinct, counts, rows[first], spelled(words, first, lower=True)))
            totals += np.bincount(rows, minlength=len(batch))
        filled = np.flatnonzero(totals)
        seeds = np.array([_language_seed(languages[i].as_py()) for i in filled.tolist()], dtype=np.uint64)
        held.append((seeds, totals[filled], filled, pa.array([b""] * len(filled), pa.binary())))
        ids, counts, rows = (np.concatenate(x) for x in list(zip(*held))[:3])
        places, counts = summed(ids, counts)
        words = pa.concat_arrays([x[3] for x in held]).take(pa.array(places)).cast(pa.string())
        columns = [pa.array(ids[places].view(np.int64)), languages.take(pa.array(rows[places])), words, pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["w1", "lang", "word", "count"])


def _bit_of(phrase: list[Column]) -> Column:
    parts = [F.shiftrightunsigned(w, _SHIFT * i) for i, w in enumerate(phrase)]
    return reduce(lambda x, y: x.bitwiseXOR(y), parts).bitwiseAND(F.lit(_BITS - 1))


def _bit_map(counts: DataFrame, length: int) -> np.ndarray:
    """A bit for each phrase of ``counts``; its size is fixed, so any number of phrases can be sent to all tasks."""
    bit = counts.select(_bit_of([F.col(f"w{i + 1}") for i in range(length)]).alias("bit"))
    flag = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    rows = bit.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(flag).alias("bits")).toArrow()
    bits = np.zeros(_BITS // 64, dtype=np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _flagged(bits: np.ndarray, phrase: list[np.ndarray]) -> np.ndarray:
    at = np.zeros(len(phrase[0]), dtype=np.uint64)
    for i, words in enumerate(phrase):
        at ^= words >> np.uint64(_SHIFT * i)
    at &= np.uint64(_BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(words: Words, ids: np.ndarray, length: int, bits: np.ndarray) -> list[np.ndarray]:
    """The phrases of ``length`` words that lie between marks and of which both ends may be frequent, one array per word."""
    marks = np.concatenate([[0], np.cumsum(_IS_MARK[words.data])])
    follows = np.ones(len(ids), dtype=bool)
    follows[1:] = marks[words.starts[1:]] == marks[words.ends[:-1]]
    follows[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    count = len(ids) - length + 1
    if count <= 0:
        return [np.empty(0, dtype=np.uint64)] * length
    shorter = [ids[i : i + count + 1] for i in range(length - 1)]
    whole = np.logical_and.reduce([follows[i : i + count] for i in range(1, length)])
    frequent = _flagged(bits, shorter)
    at = np.flatnonzero(whole & frequent[:-1] & frequent[1:])
    return [ids[at + i] for i in range(length)]


def _stripes(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """For each first word the phrases that begin with it, and how often each occurs."""
    phrases = [np.concatenate(x) for x in zip(*held)]
    held.clear()
    rest = reduce(lambda total, words: mix(total ^ words), phrases[1:], np.zeros(len(phrases[0]), dtype=np.uint64))
    order = np.argsort(mix(phrases[0].copy()) & ~np.uint64(0xFFFFFFFF) | rest >> np.uint64(32))
    phrases = [words[order] for words in phrases]
    changes = [np.concatenate([[True], words[1:] != words[:-1]]) for words in phrases]
    entries = np.flatnonzero(np.logical_or.reduce(changes))
    counts = np.diff(np.append(entries, len(order)))
    firsts = np.flatnonzero(changes[0][entries])
    offsets = pa.array(np.append(firsts, len(entries)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (*(w[entries].view(np.int64) for w in phrases[1:]), counts)]
    names = [f"w{i + 1}" for i in range(len(phrases))]
    return pa.RecordBatch.from_arrays([pa.array(phrases[0][entries[firsts]].view(np.int64)), *lists], names=[*names, "counts"])


def _phrase_counts(texts: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """The phrases of ``length`` words that occur ``least`` times or more; ``shorter`` has those of one word less."""
    bits = texts.sparkSession.sparkContext.broadcast(_bit_map(shorter, length - 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size = 0
        for batch in in_slices(batches):
            for words, ids, _ in _identified(batch):
                held.append(_phrases(words, ids, length, bits.value))
                size += len(held[-1][0])
                if size >= _AT_ONCE:
                    yield _stripes(held)
                    size = 0
        if size:
            yield _stripes(held)

    names = [f"w{i + 1}" for i in range(length)]
    stripes = texts.mapInArrow(read, "w1 bigint, " + ", ".join(f"{w} array<bigint>" for w in names[1:]) + ", counts array<bigint>")
    entries = stripes.select("w1", F.inline(F.arrays_zip(*names[1:], "counts")))
    merged = entries.groupBy(*names).agg(F.sum("counts").alias("count"))
    return store(merged.where(F.col("count") >= least), f"phrases_of_{length}")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; products may need over 64 bits."""
    a, left, right = (x.cast("decimal(19,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _scored(counts: dict[int, DataFrame], length: int) -> DataFrame:
    """The phrases of ``length`` words with the cut that gives the lowest score."""
    names = [f"w{i + 1}" for i in range(length)]
    phrases = counts[length]

    def parts(of: list[str], name: str) -> DataFrame:
        return counts[len(of)].select(*(F.col(f"w{i + 1}").alias(w) for i, w in enumerate(of)), F.col("count").alias(name))

    cuts = []
    for k in range(1, length):
        phrases = phrases.join(parts(names[:k], f"l{k}"), names[:k]).join(parts(names[k:], f"r{k}"), names[k:])
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        cuts.append(F.struct(_score(F.col("count"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    lowest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return phrases.select(*names, F.col("count").alias("a"), lowest.alias("cut"))


def _largest_holders(counts: dict[int, DataFrame], length: int, longest: int) -> DataFrame | None:
    """For phrases of ``length`` words, the most occurrences of a frequent longer phrase that holds them."""
    held = [
        counts[n].select(*(F.col(f"w{at + i + 1}").alias(f"w{i + 1}") for i in range(length)), "count")
        for n in range(length + 1, longest + 1)
        for at in range(n - length + 1)
    ]
    if not held:
        return None
    names = [f"w{i + 1}" for i in range(length)]
    return reduce(DataFrame.union, held).groupBy(*names).agg(F.max("count").alias("holder"))


def find_collocations(
    documents: DataFrame, longest: int = LONGEST, least: int = LEAST, per_language: int = PER_LANGUAGE, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words in the texts of each language.

    ``documents`` has text and lang. A-Z count as a-z; blanks and tabs part
    words, and no phrase crosses a mark of ``.,;:!?`` or a line end. Phrases need ``least``
    occurrences. A phrase is cut in two where that gives the lowest ``score``,
    1,000,000 * a * a / (l * r), with ``a`` its occurrences and ``l`` and ``r``
    those of its parts. Phrases that a longer one mostly stands for are left out.

    Returns lang (``und`` if null), ``rank`` from 1, phrase, a, l, r, ``n`` (all
    words of the language) and score. Ties go by a, then by the phrase. Null
    and empty texts have no words; without frequent phrases there are no rows.
    """
    ship_code(documents.sparkSession)
    texts = documents.select("text", "lang")
    words = texts.mapInArrow(_word_counts, "w1 bigint, lang string, word string, count bigint")
    words = words.groupBy("w1", "lang", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    with few_rows_at_once(documents.sparkSession):
        words = store(words, "phrases_of_1")
        counts = {1: words.where("word != ''")}
        for length in range(2, longest + 1):
            counts[length] = _phrase_counts(texts, counts[length - 1], length, least)

    found = []
    for length in range(2, longest + 1):
        names = [f"w{i + 1}" for i in range(length)]
        phrases = _scored(counts, length)
        holders = _largest_holders(counts, length, longest)
        if holders is not None:
            phrases = phrases.join(holders, names, "left")
            phrases = phrases.where(F.coalesce(100 * F.col("holder") < subsumed_percent * F.col("a"), F.lit(True)))
        for i, name in enumerate(names):
            spelling = words.select(F.col("w1").alias(name), F.col("word").alias(f"word{i}"), *["lang"] * (i == 0))
            phrases = phrases.join(spelling, name)
        phrase = F.concat_ws(" ", *(f"word{i}" for i in range(length)))
        found.append(phrases.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))

    ranked = reduce(DataFrame.union, found)
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)), F.lit(0)):  # first within parts, so that few rows of a language meet
        best = Window.partitionBy("lang", part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    totals = words.where("word = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
