"""Finding and removing passages of benchmark items in training texts.

The items become a generalised suffix automaton over their words. Training
texts stream through it: at each word its state tells the longest run of
words ending there that some item contains. Wherever such a run covers a
whole *window* (``window_words`` consecutive words of an item, or all words of
a shorter item), its words are hit and the item is found.

Words are runs of letters, digits and characters outside ASCII, with A-Z read
as a-z, so case and punctuation don't hide a passage. Null texts have no
words. Items are dealt into shards of bounded size, each compiled in a task of
its own; each needs one more pass over the texts, so any number of items can be
searched.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.stored import store
from shelfwise.llm.words import PLAIN_LOWER, Words, split
from shelfwise.session import ship_code

WINDOW_WORDS = 10
#: Bytes of item texts compiled into one automaton, on average; a word of them takes about 1 kB of memory.
SHARD_BYTES = 1_000_000

MATCHES = "array<struct<start:int,stop:int>>"


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the windows to report."""

    def __init__(self, window_words: int = WINDOW_WORDS):
        self.window_words = window_words
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        #: State -> window length -> items that have the window.
        self.windows: dict[int, dict[int, set]] = defaultdict(dict)
        self.shortest = window_words
        self.vocabulary = np.empty(0, dtype=np.uint64)
        self.pairs = np.empty(0, dtype=np.uint64)
        self.nearest: list[int] = []

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for ``parent`` followed by ``word`` alone, taken out of a longer one if need be."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        short = self._state(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = short
            parent = self.link[parent]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def compile(self, items: list[tuple[object, list[int]]]) -> ItemAutomaton:
        """Add all items, each an id and the hashes of its words; to be called once."""
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            size = min(self.window_words, len(words))
            self.shortest = min(self.shortest, size or self.window_words)
            for at, state, _ in self.stream(words):
                if at + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows[state].setdefault(size, set()).add(item)
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]] if state else -1
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], dtype=np.uint64))
        self.pairs = np.unique(np.array([_pair(a, b) for _, x in items for a, b in zip(x, x[1:])], dtype=np.uint64))
        return self

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """At each word: its index, the state, and how many words ending there some item contains."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield at, state, matched

    def search(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Every occurrence of a window: first word, word after the last, and its items."""
        for at, state, matched in self.stream(words):
            state = self.nearest[state]
            while state > 0:
                for size, items in self.windows[state].items():
                    if size <= matched:
                        yield at + 1 - size, at + 1, items
                state = self.nearest[self.link[state]]


def _pair(first, second):
    """One 64-bit value for two neighbouring words."""
    if isinstance(first, int):
        return (first * 0x9E3779B97F4A7C15 + second) & 0xFFFFFFFFFFFFFFFF
    return first * np.uint64(0x9E3779B97F4A7C15) + second


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _runs(words: Words, automaton: ItemAutomaton) -> Iterator[tuple[int, int]]:
    """The runs of words that can hold a window: all neighbours in them are neighbours in some item.

    Only these need to stream through the automaton; elsewhere it could match
    no more than one word.
    """
    hashes = words.hashes
    if automaton.shortest <= 1:
        known = _within(hashes, automaton.vocabulary)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
        yield from zip(edges[::2].tolist(), edges[1::2].tolist())
        return
    joined = _within(_pair(hashes[:-1], hashes[1:]), automaton.pairs)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
    first, last = edges[::2], edges[1::2] + 1
    enough = last - first >= automaton.shortest
    yield from zip(first[enough].tolist(), last[enough].tolist())


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": start, "stop": stop})
    return out


def _search_texts(texts: pa.Array, automaton: ItemAutomaton) -> tuple[list[int], dict[int, list], dict[int, set]]:
    """Words of each text; for texts with hits, the spans of hit words and the items."""
    counts: list[int] = []
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    items: dict[int, set] = defaultdict(set)
    for words in split(texts, PLAIN_LOWER):
        counts += np.diff(words.bounds).tolist()
        for start, stop in _runs(words, automaton):
            # a run may cross from one text into the next
            row = int(np.searchsorted(words.bounds, start, side="right")) - 1
            while start < stop:
                end = min(stop, int(words.bounds[row + 1]))
                if end - start >= automaton.shortest:
                    offset = start - int(words.bounds[row])
                    for first, after, found in automaton.search(words.hashes[start:end].tolist()):
                        spans[words.first_row + row].append((first + offset, after + offset))
                        items[words.first_row + row] |= found
                start, row = max(start, end), row + 1
    return counts, spans, items


def _compiled(items: DataFrame, window_words: int) -> Iterator[bytes]:
    """One pickled automaton after another, each of a shard of the items; one without items if there are none."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + size // SHARD_BYTES)))

    def compile_items(table: pa.Table) -> pa.Table:
        found = []
        for batch in table.to_batches():
            for words in split(batch["text"], PLAIN_LOWER):
                for row, (first, after) in enumerate(zip(words.bounds[:-1], words.bounds[1:]), words.first_row):
                    if after > first:
                        found.append((batch["item_id"][row].as_py(), words.hashes[first:after].tolist()))
        return pa.table({"automaton": pa.array([pickle.dumps(ItemAutomaton(window_words).compile(found))], pa.binary())})

    compiled = store(shards.groupBy("shard").applyInArrow(compile_items, "automaton binary"), "item_automata")
    empty = True
    for row in compiled.toLocalIterator():
        empty = False
        yield bytes(row.automaton)
    if empty:
        yield pickle.dumps(ItemAutomaton(window_words).compile([]))


@lru_cache(maxsize=1)
def _loaded(automaton: bytes) -> ItemAutomaton:
    """The automaton, unpickled once in each Python worker."""
    return pickle.loads(automaton)


def _search(documents: DataFrame, items: DataFrame, window_words: int, finish: Callable) -> DataFrame:
    """``documents`` (doc_id, text) with the words, hit spans and items of each text.

    ``finish`` turns the texts and their hit spans into the texts to return.
    """
    spark = documents.sparkSession
    ship_code(spark)
    found = documents.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {MATCHES})").alias("matches"),
        F.array().cast(T.ArrayType(items.schema["item_id"].dataType)).alias("item_ids"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    shards = _compiled(items, window_words)
    shard = next(shards)
    while shard:
        following = next(shards, None)
        sent = spark.sparkContext.broadcast(shard)

        def search(batches: Iterator[pa.RecordBatch], sent=sent, last=following is None) -> Iterator[pa.RecordBatch]:
            automaton = _loaded(sent.value)
            for batch in batches:
                texts, matches, item_ids = batch["text"], batch["matches"], batch["item_ids"]
                counts, spans, ids = _search_texts(texts, automaton)
                if spans:
                    was, had = matches.to_pylist(), item_ids.to_pylist()
                    for row, new in spans.items():
                        was[row] = _merged([*((m["start"], m["stop"]) for m in was[row]), *new])
                        had[row] = [*{*had[row], *ids[row]}]
                    matches, item_ids = pa.array(was, type=matches.type), pa.array(had, type=item_ids.type)
                columns = [batch["doc_id"], finish(texts, matches) if last else texts, pa.array(counts, type=pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, matches, item_ids], names=batch.schema.names)

        found = found.mapInArrow(search, schema)
        if following:
            found = store(found, "benchmark_passages")  # so that a task holds one automaton at a time
        shard = following
    return found


def find_benchmark_passages(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Search every text of ``documents`` (doc_id, text) for passages of ``items`` (item_id, text).

    Returns one row per row of ``documents``: doc_id, ``n_words``, ``matches``
    (the spans of hit words, in order, merged where they touch), ``n_hit``
    (words in them) and ``item_ids`` (the items found, each once). Repeated
    rows stay repeated; without items nothing is hit. Other columns are ignored.
    """

    def no_texts(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.nulls(len(texts), texts.type)

    found = _search(documents, items, window_words, no_texts)
    return found.select("doc_id", "n_words", "matches", _n_hit().alias("n_hit"), "item_ids")


def _n_hit() -> Column:
    return F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["stop"] - m["start"])


def remove_benchmark_passages(
    documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, most_coverage: float = 0.5
) -> DataFrame:
    """Cut the passages of benchmark items out of every text.

    A text of which more than the share ``most_coverage`` of the words is hit
    is dropped, for what is left of it makes no text. All other rows stay, with
    the columns of ``documents``; where a passage was cut, the text continues
    after one space, and ``n_chars``, if there is one, is counted again.
    """
    others = [c for c in documents.columns if c != "text"]
    carried = documents.select(F.struct(*[documents[f"`{c}`"] for c in others]).alias("doc_id"), documents["text"])
    found = _search(carried, items, window_words, _cut).where(_n_hit() <= most_coverage * F.col("n_words"))
    columns = {c: F.col("doc_id")[c] for c in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        counted = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("matches") == 0, columns["n_chars"]).otherwise(counted)
    return found.select(*[columns[name].alias(name) for name in documents.columns])


def _cut(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """The texts without their hit spans."""
    hit = pc.greater(pc.list_value_length(matches), 0)
    cut = [_without(texts[i : i + 1], matches[i].as_py()) for i in np.flatnonzero(hit.to_numpy(zero_copy_only=False))]
    return pc.replace_with_mask(texts, hit, pa.array(cut, type=texts.type)) if cut else texts


def _without(text: pa.Array, spans: list[dict[str, int]]) -> str:
    (words,) = split(text, PLAIN_LOWER)
    raw, parts, at = words.data.tobytes(), [], 0
    for span in spans:
        parts.append(raw[at : words.starts[span["start"]]].rstrip())
        at = int(words.ends[span["stop"] - 1])
    parts.append(raw[at:].lstrip())
    return b" ".join(p for p in parts if p).decode()
