"""Removing passages that an earlier document, or the same one, already has.

Every run of ``window_words`` words that has occurred before is repeated, and
all words in it are removed. The search goes in three passes:

1. Each window is represented by its *anchor*, the ten of its words that hash
   lowest, so equal windows have equal anchors. Anchors are counted over all
   texts, and those that recur are marked in a bitmap of fixed size.
2. The stretches of text around recurring anchors are dealt out by anchor.
   Each shard picks the windows whose hash recurs among its stretches, compiles
   them into an Aho-Corasick automaton over whole words and streams the
   stretches that have any through it, which finds every occurrence of every
   passage. All but the first are repeated.
   A common phrase has other neighbours in each text, so the stretches around
   a frequent anchor are dealt out as single windows instead, each by its own
   words: equal windows meet, and different ones spread over many shards.
3. The words that repeated passages cover are cut from their texts.

Only text that probably recurs is moved in the second pass, so no document is
streamed through the automata of passages that it can't contain. When marks
fill the bitmap, more text is moved, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import SPACED, Words, split, windows
from shelfwise.session import ship_code

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
#: Bits that mark recurring anchors; 16 MB.
MARKS = 1 << 27
#: Stretches that one automaton is compiled from, on average.
SHARD_STRETCHES = 10_000
#: An anchor that occurs more often is frequent.
FREQUENT = 1_000
#: Columns of a stretch.
NAMES = ["shard", "doc_id", "start", "stop", "text"]


def _stretches(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each run of windows that share an anchor."""
    anchor_words = min(ANCHOR_WORDS, window_words)
    anchors = windows(words.hashes, anchor_words)
    count = len(words.hashes) - window_words + 1
    if count <= 0:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    choices = np.lib.stride_tricks.sliding_window_view(anchors, window_words - anchor_words + 1)
    places = np.arange(count) + choices.argmin(axis=1)
    # windows end where their text does
    inside = np.arange(count) + window_words <= np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    at = np.flatnonzero(inside)
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (np.diff(at) > 1) | (np.diff(places[at]) != 0)
    first = np.flatnonzero(fresh)
    return at[first], np.diff(np.append(first, len(at))), anchors[places[at[first]]]


def _marks(documents: DataFrame, window_words: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Bitmaps of the anchors that occur twice or more and of the frequent ones, and how many occurrences each kind has."""

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split(batch["text"], SPACED):
                anchors = _stretches(words, window_words)[2].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(anchors)], names=["anchor"])

    anchors = documents.select("text").mapInArrow(anchors_of, "anchor bigint")
    recurring = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1")
    bit = F.shiftrightunsigned("anchor", 64 - MARKS.bit_length() + 1) + 1  # buckets start with bit 1
    frequent = F.col("times") > FREQUENT
    pages = recurring.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"),
        F.collect_set(F.when(frequent, F.bitmap_bit_position(bit))).alias("frequent"),
        F.sum("times").alias("times"),
        F.sum(F.when(frequent, F.col("times")).otherwise(0)).alias("frequent_times"),
    )
    marks, frequent_marks = np.zeros((2, MARKS // 8), dtype=np.uint8)
    times = frequent_times = 0
    for page, bits, places, occurrences, frequent_occurrences in pages.toLocalIterator():
        marks[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
        for place in places:
            frequent_marks[(page - 1) * len(bits) + (place >> 3)] |= 1 << (place & 7)
        times += occurrences
        frequent_times += frequent_occurrences
    return marks, frequent_marks, times, frequent_times


def _marked(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1


def _recurring(texts: list[bytes], window_words: int) -> tuple[list[int], list[int]]:
    """The windows that may stand at several places of ``texts``: the text of each, and its first word there.

    They are told by their hashes, so none that recurs is missed.
    """
    hashes, rows, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for words in split(pa.array(texts, pa.binary()), SPACED):
        found = windows(words.hashes, window_words)
        row, first = words.rows()[: len(found)], np.arange(len(found))
        inside = first + window_words <= words.bounds[1:][row]
        hashes.append(found[inside])
        rows.append(row[inside] + words.first_row)
        starts.append((first - words.bounds[row])[inside])
    _, place, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again = times[place] > 1
    return np.concatenate(rows)[again].tolist(), np.concatenate(starts)[again].tolist()


def _cover(spans: list[tuple], doc_id: int | str, start: int, stop: int) -> None:
    """Add a span, as part of the last one if they touch."""
    if spans and spans[-1][0] == doc_id and spans[-1][1] <= start <= spans[-1][2]:
        spans[-1] = (doc_id, spans[-1][1], max(spans[-1][2], stop), None)
    else:
        spans.append((doc_id, start, stop, None))


def _dealt(documents: DataFrame, window_words: int) -> tuple[DataFrame, int]:
    """The stretches around recurring anchors (shard, doc_id, start, stop, text), and the first shard of single windows.

    Stretches without a text are known to be repeated.
    """
    marks, frequent_marks, times, frequent_times = _marks(documents, window_words)
    sent = documents.sparkSession.sparkContext.broadcast((marks, frequent_marks))
    shards = max(1, (times - frequent_times) // SHARD_STRETCHES)
    window_shards = 1 + frequent_times * max(1, window_words - ANCHOR_WORDS + 1) // SHARD_STRETCHES
    types = _types(documents)

    def stretches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # of equal stretches in a batch only the first goes on; the others are repeated for certain
            firsts: dict[bytes, tuple] = {}
            done: list[tuple] = []
            ids = batch["doc_id"].to_pylist()
            for words in split(batch["text"], SPACED):
                start, count, anchor = _stretches(words, window_words)
                bit = (anchor >> np.uint64(64 - MARKS.bit_length() + 1)).astype(np.int64)
                known = np.flatnonzero(_marked(sent.value[0], bit))
                start, anchor, frequent = start[known], anchor[known], _marked(sent.value[1], bit[known])
                stop = start + count[known] + window_words - 1
                row = np.searchsorted(words.bounds, start, side="right") - 1
                first, raw = words.bounds[row], words.data.tobytes()
                places = zip(
                    (anchor % np.uint64(shards)).tolist(), row.tolist(), (start - first).tolist(), (stop - first).tolist(),
                    words.starts[start].tolist(), words.ends[stop - 1].tolist(), frequent.tolist(),
                )
                for shard, row_, start_, stop_, begin, end, frequent_ in places:
                    doc_id = ids[words.first_row + row_]
                    if doc_id is None:
                        continue
                    if frequent_:
                        parts = raw[begin:end].split()
                        texts = [b" ".join(parts[i : i + window_words]) for i in range(len(parts) - window_words + 1)]
                        found = [(t, (doc_id, start_ + i, start_ + i + window_words, shards + crc32(t) % window_shards)) for i, t in enumerate(texts)]
                    else:
                        found = [(raw[begin:end], (doc_id, start_, stop_, shard))]
                    for text, new in found:
                        old = firsts.setdefault(text, new)
                        if old[:2] != new[:2]:
                            firsts[text] = min(old, new)
                            _cover(done, *max(old, new)[:3])
            rows = [(s, d, a, b, t) for t, (d, a, b, s) in firsts.items()]
            rows += [((d if isinstance(d, int) else hash(d)) % (shards + window_shards), d, a, b, None) for d, a, b, _ in done]
            for at in range(0, len(rows), 20_000):
                columns = zip(*rows[at : at + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"shard bigint, doc_id {kind}, start int, stop int, text binary"
    return documents.select("doc_id", "text").mapInArrow(stretches_of, schema), shards


def _repeated(documents: DataFrame, window_words: int) -> DataFrame:
    """Spans of words (doc_id, start, stop) that repeated passages cover; they may overlap."""
    stretches, first_of_windows = _dealt(documents, window_words)
    types = _types(documents)

    def locate(table: pa.Table) -> pa.Table:
        """All occurrences but the first of each passage of the shard, as spans."""
        found, firsts = [], {}
        rows = list(zip(*(table[c].to_pylist() for c in NAMES[1:])))
        for row in sorted(r for r in rows if r[3] is not None):
            first = firsts.setdefault(row[3], row)
            if first[:2] != row[:2]:
                found.append(row)  # all of it has occurred before
        found += [r for r in rows if r[3] is None]

        if table["shard"][0].as_py() >= first_of_windows:
            firsts = {}  # equal windows have equal texts, so all are found

        texts, places = list(firsts), list(firsts.values())
        rows, starts = _recurring(texts, window_words)
        numbers: dict[bytes, int] = {}
        coded = {i: tuple([numbers.setdefault(w, len(numbers)) for w in texts[i].split()]) for i in dict.fromkeys(rows)}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for i, at in zip(reversed(rows), reversed(starts)):
            doc_id, start = places[i][:2]
            automaton.add_word(coded[i][at : at + window_words], (doc_id, start + at))  # the earliest comes last and stays
        if coded:
            automaton.make_automaton()
        for i, text in coded.items():
            doc_id, start = places[i][:2]
            for last, first in automaton.iter(text):
                at = start + last + 1 - window_words
                if first != (doc_id, at):
                    _cover(found, doc_id, at, at + window_words)
        columns = list(zip(*found))[:3] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types[1:4])], names=NAMES[1:4])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stretches.groupBy("shard").applyInArrow(locate, f"doc_id {kind}, start int, stop int")


def _types(documents: DataFrame) -> list[pa.DataType]:
    """The types of ``NAMES``."""
    return [pa.int64(), _arrow_type(documents.schema["doc_id"].dataType.simpleString()), pa.int32(), pa.int32(), pa.binary()]


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def remove_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut from each text the words of every passage that starts earlier elsewhere.

    Takes ``documents`` (doc_id, text). Earlier means a smaller doc_id, or the
    same and an earlier start. Passages are compared on the texts as given,
    word by word, case and punctuation included. Returns one row per row:
    doc_id, ``n_words``, ``n_removed``, and ``text``, the words kept, joined by
    one space. Null texts have no words. Rows without an id keep all words;
    repeated rows count as one document, so each keeps what one would.
    """
    ship_code(documents.sparkSession)
    spans = _repeated(documents, window_words).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    rows = documents.select("doc_id", "text").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, cuts in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), dtype=bool)
                for span in cuts.as_py() or ():
                    keep[span["start"] : span["stop"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words).decode())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
