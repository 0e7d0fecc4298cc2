"""Words that look like misspellings of more frequent words one edit away.

Candidates come from an index of grams of variable length:

1. Grams start at every letter of a word, its ends marked. A gram is as short
   as it can be without being common among all words, so common beginnings
   get longer grams. The common ones, a bounded number, form the dictionary.
2. One edit affects only the grams that contain its place. All other grams of
   a word must stand in the other word too, at the same distance from its
   start or end. So a word looks up one merged list per place of an edit: the
   words that have all the unaffected grams, found by joining on them at once.
   The list of a single gram would hold a good part of all words.
3. Candidates are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stored import few_rows_at_once, store
from shelfwise.llm.words import SPACED_LOWER, in_slices, mix, spelled, split, summed
from shelfwise.session import ship_code

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form must be this many times as frequent as its variant.
TIMES = 2

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: Grams that start at more than one in this many letters are common, so fewer than this many are.
_COMMON_SHARE = 500
_START, _END = "^", "$"
#: Distinct words that a task holds before it hands on their counts.
_AT_ONCE = 1 << 19

_LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts with a blank for every byte outside A-Z, a-z and U+00C0 to U+00FF; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    lead = data == 0xC3  # starts the characters from U+00C0 to U+00FF, and no others
    inside = _LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    blanked = np.where(inside, data, np.uint8(0x20))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, texts.buffers()[1], pa.py_buffer(blanked)], offset=texts.offset)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(held: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        ids, counts = (np.concatenate(x) for x in list(zip(*held))[:2])
        places, totals = summed(ids, counts)
        words = pa.concat_arrays([x[2] for x in held]).take(pa.array(places))
        return pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(totals)], names=["word", "n"])

    held, size = [], 0
    for batch in in_slices(batches):
        for words in split(letters_only(batch["text"]), SPACED_LOWER):
            long = np.flatnonzero(words.ends - words.starts >= LEAST_LETTERS)
            distinct, first, counts = np.unique(words.hashes[long], return_index=True, return_counts=True)
            held.append((distinct, counts, spelled(words, long[first], lower=True)))
            size += len(distinct)
            if size >= _AT_ONCE:
                yield merged(held)
                held, size = [], 0
    if held:
        yield merged(held)


def word_counts(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """The words of at least ``LEAST_LETTERS`` letters in ``documents`` (text) that occur ``least`` times or more.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are read as a-z.
    """
    counts = documents.select("text").mapInArrow(_word_counts, "word string, n bigint")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) & (F.length("word") >= LEAST_LETTERS))


def _common_grams(words: DataFrame) -> set[bytes]:
    """The grams that are too common to end there, for each length but the longest."""
    marked = words.select(F.concat(F.lit(_START), "word", F.lit(_END)).alias("word"))
    starts = marked.agg(F.sum(F.length("word"))).first()[0] or 0
    common: set[bytes] = set()
    for size in range(SHORTEST_GRAM, LONGEST_GRAM):
        at = F.sequence(F.lit(1), F.length("word") - size)  # a gram at the end can't grow
        grams = marked.where(F.length("word") > size).select(F.explode(F.transform(at, lambda i: F.substr("word", i, F.lit(size)))).alias("gram"))
        counts = grams.groupBy("gram").count().where(F.col("count") * _COMMON_SHARE > starts)
        common |= {r["gram"].encode("latin-1") for r in counts.collect()}
    return common


def _code(letters: np.ndarray, size: int) -> np.ndarray:
    """A number for each gram of ``size`` letters, with one row per word."""
    count = letters.shape[1] - size + 1
    return sum((letters[:, i : i + count].astype(np.uint64) << np.uint64(8 * i) for i in range(size)), np.zeros((1, 1), dtype=np.uint64))


def unaffected_grams(letters: np.ndarray, common: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For words of equal length, a hash of the grams that each edit leaves alone.

    ``letters`` has one marked word per row. Returns the hashes when a letter
    is taken out or replaced, one column per letter, and when one is put in,
    one column per gap.
    """
    count, length = letters.shape
    places = length - SHORTEST_GRAM + 1
    grams = _code(letters, SHORTEST_GRAM)
    sizes = np.full((count, places), SHORTEST_GRAM)
    for size in range(SHORTEST_GRAM, LONGEST_GRAM):
        longer = _code(letters, size + 1) if length > size else grams[:, :0]
        grows = (sizes[:, : longer.shape[1]] == size) & np.isin(grams[:, : longer.shape[1]], common[size])
        grams[:, : longer.shape[1]][grows] = longer[grows]
        sizes[:, : longer.shape[1]][grows] = size + 1
    at = np.arange(places)
    from_start = mix(grams ^ (at.astype(np.uint64) + np.uint64(1) << np.uint64(40)))
    from_end = mix(grams ^ ((length - at).astype(np.uint64) << np.uint64(52)))
    after = np.zeros((count, length + 1), dtype=np.uint64)
    after[:, :places] = np.cumsum(from_end[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    before = [np.where(at + sizes <= i, from_start, np.uint64(0)).sum(axis=1, dtype=np.uint64) for i in range(1, length)]
    taken = [before[i - 1] + after[:, i + 1] + np.uint64(length - 1) for i in range(1, length - 1)]
    put = [before[i - 1] + after[:, i] + np.uint64(length) for i in range(1, length)]
    return mix(np.stack(taken, axis=1)), mix(np.stack(put, axis=1))


def _merged_lists(words: DataFrame) -> DataFrame:
    """One row per word and place of an edit: the hash of the grams that it leaves alone."""
    grams = _common_grams(words)
    common = {
        size: np.array(sorted(int.from_bytes(g, "little") for g in grams if len(g) == size), dtype=np.uint64)
        for size in range(SHORTEST_GRAM, LONGEST_GRAM)
    }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f"{_START}{w}{_END}".encode("latin-1") for w in batch["word"].to_pylist()]
            lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                # long words are few; a slice of them at a time keeps the arrays small
                for some in np.array_split(rows, len(rows) * length**2 // 10**7 + 1):
                    letters = np.frombuffer(b"".join(texts[i] for i in some), dtype=np.uint8).reshape(len(some), length)
                    taken, put = unaffected_grams(letters, common)
                    row = np.concatenate([np.repeat(some, taken.shape[1]), np.repeat(some, put.shape[1])])
                    keys = np.concatenate([taken.ravel(), put.ravel()])
                    is_taken = np.arange(len(keys)) < taken.size
                    columns = [batch[c].take(pa.array(row)) for c in ("word", "n")]
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(is_taken), *columns], names=["grams", "taken", "word", "n"])

    lists = words.select("word", "n").mapInArrow(read, "grams bigint, taken boolean, word string, n bigint")
    return lists.distinct()


def _near_words(words: DataFrame) -> DataFrame:
    """The pairs of words one edit apart, each once, with their counts."""
    lists = _merged_lists(words).hint("merge")  # many times the size of the words, which Spark's estimate goes by
    x, y = lists.alias("x"), lists.alias("y")
    pairs = x.join(y, "grams").where("x.word < y.word and (x.taken or y.taken) and levenshtein(x.word, y.word, 1) = 1")
    return pairs.select(F.col("x.word").alias("a"), F.col("y.word").alias("b"), F.col("x.n").alias("a_n"), F.col("y.n").alias("b_n")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Steps double, and a form is always more frequent, so few are needed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "last_forms")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Group the words of ``documents`` (text) with the more frequent words that they are one edit from.

    Returns one row per word of :func:`word_counts`: word, ``n`` (occurrences),
    ``n_near`` (words one inserted, deleted or replaced letter away), ``form``
    (the most frequent of these, the first in code-point order if tied, if it
    is at least ``TIMES`` times as frequent; else null), ``form_n`` and
    ``root`` (where following forms ends; the word itself if it has none). Null
    and empty texts have no words, and an empty table gives no rows.
    """
    ship_code(documents.sparkSession)
    with few_rows_at_once(documents.sparkSession):
        words = store(word_counts(documents, least), "word_counts")
    pairs = store(_near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    both = both.union(pairs.select(F.col("b"), F.col("a"), F.col("a_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best.hint("merge"), "word", "left").withColumn("is_form", -F.col("best.less") >= TIMES * F.col("n"))
    found = store(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("is_form"), F.col("best.near")).alias("form"),
            F.when(F.col("is_form"), -F.col("best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
