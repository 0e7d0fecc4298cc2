"""Packing token sequences of fixed length with as few of them as possible.

1. Texts are tokenized once, and those longer than a sequence are cut.
2. Pieces of equal length are interchangeable, so the number of pieces of each
   length is all that packing needs. These counts are bounded by the length of
   a sequence, however many documents there are.
3. Martello-Toth dominance reduction fixes sets of at most three pieces which
   no other choice can beat, such as two that fill a sequence exactly.
4. Best fit, longest piece first, places what is left.
5. The plan says how often each combination of lengths occurs. The n-th piece
   of a length takes the n-th place that the plan has for that length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import store
from shelfwise.llm.words import alphabet, spelled, split
from shelfwise.session import ship_code

SEQUENCE_TOKENS = 2048
#: Token that ends each document.
END_ID = 0
#: Pieces of one length are numbered in so many parts.
_PARTS = 1024
#: Distinct chunks of text of which a Python worker keeps the tokens.
_REMEMBERED = 2_000_000

#: Tokenizers that drop white space read the text between it, and the words and
#: marks in it, one by one. Apostrophes and other bytes stay with their neighbours.
_CHUNKS = alphabet(
    set(range(256)) - {0x20, *range(0x09, 0x0E)}, False, b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b'.,;:!?()"-'
)

#: Chunks that are one word for the tokenizer: letters that keep their form when it normalises them.
_PLAIN = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")

Pattern = tuple[int, ...]


class _ChunkTokens:
    """Tokens of the chunks of text seen so far by this worker."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, dtype=np.uint64)
        self._firsts = np.empty(0, dtype=np.int64)
        self._sizes = np.empty(0, dtype=np.int64)
        self._ids = np.empty(0, dtype=np.uint32)

    def _encoded(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of some chunks in a row, and how many each has."""
        plain = np.fromiter((_PLAIN.fullmatch(c) is not None for c in chunks), dtype=bool, count=len(chunks))
        text = " ".join(compress(chunks, plain))  # much faster than one by one
        joined = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(self._ends_word[joined]) + 1
        others = [x.ids for x in self._tokenizer.encode_batch_fast(list(compress(chunks, ~plain)), add_special_tokens=False)]
        sizes = np.empty(len(chunks), dtype=np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        sizes[~plain] = [len(ids) for ids in others]
        ids, from_plain = np.empty(int(sizes.sum()), dtype=np.uint32), np.repeat(plain, sizes)
        ids[from_plain] = joined
        ids[~from_plain] = [i for x in others for i in x]
        return ids, sizes

    def learn(self, hashes: np.ndarray, chunks: pa.Array) -> None:
        """Tokenize chunks that are new to this worker."""
        flat, sizes = self._encoded(chunks.cast(pa.string()).to_pylist())
        firsts = len(self._ids) + np.cumsum(sizes) - sizes
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._firsts = np.concatenate([self._firsts, firsts])[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]
        self._ids = np.concatenate([self._ids, flat])

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of some distinct hashes are new."""
        if not len(self._hashes):
            return np.ones(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return self._hashes[at] != hashes

    def make_room(self) -> None:
        """Forget everything if that is much."""
        if len(self._hashes) > _REMEMBERED:
            self._forget()

    def tokens(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of known chunks in a row, and how many each chunk has."""
        at = np.searchsorted(self._hashes, hashes)
        sizes = self._sizes[at]
        before = np.cumsum(sizes) - sizes
        places = np.arange(int(sizes.sum())) + np.repeat(self._firsts[at] - before, sizes)
        return self._ids[places], sizes


@lru_cache(maxsize=1)
def _chunk_tokens(tokenizer_json: str) -> _ChunkTokens:
    return _ChunkTokens(tokenizer_json)


def token_ids(texts: pa.Array, tokenizer_json: str) -> Iterator[np.ndarray]:
    """The token ids of each text; null counts as empty."""
    known = _chunk_tokens(tokenizer_json)
    known.make_room()
    runs, hashes, chunks = [], [np.empty(0, dtype=np.uint64)], [pa.array([], pa.binary())]
    for run in split(texts, _CHUNKS):
        runs.append((run.hashes, run.bounds))
        distinct, first = np.unique(run.hashes, return_index=True)
        new = known.unknown(distinct)
        hashes.append(distinct[new])
        chunks.append(spelled(run, first[new]))
    new, first = np.unique(np.concatenate(hashes), return_index=True)
    if len(new):
        known.learn(new, pa.concat_arrays(chunks).take(pa.array(first)))
    for words, bounds in runs:
        ids, sizes = known.tokens(words)
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        yield from (ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), end each with ``END_ID`` and cut it into pieces of at most ``capacity`` tokens.

    Returns doc_id, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` and, if asked for, ``ids``. The tokenizer must
    drop white space, as those with word ends do. A null or empty text has one
    piece with the end token alone.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, lengths, sums, kept = [], [], [], [], []
            for row, ids in enumerate(token_ids(batch["text"], tokenizer_json)):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
                    if keep_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(np.array(pieces, dtype=np.int64) * capacity), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            columns += [pa.array(kept, pa.list_(pa.int32()))] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _largest(lengths: list[int], most: int) -> int:
    """The largest of some ascending lengths that is at most ``most``, or 0."""
    at = bisect_left(lengths, most + 1)
    return lengths[at - 1] if at else 0


def _dominant_set(length: int, counts: dict[int, int], lengths: list[int], capacity: int) -> Pattern | None:
    """Companions of a piece that are at least as good as any others it could have; None if that isn't certain.

    ``lengths`` are the ascending lengths of which pieces are left. One set of
    companions dominates another if the other's pieces can be dealt to its own
    so that none grows.
    """
    room = capacity - length
    left = [n for n in lengths[:4] if counts[n] > (n == length)]
    smallest = [n for n in left for _ in range(min(3, counts[n] - (n == length)))][:3]
    if not smallest or smallest[0] > room:
        return ()
    partner = _largest(lengths, room)
    if partner == length and counts[length] < 2:
        partner = _largest(lengths, length - 1)
    if partner == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return (partner,)
    if len(smallest) == 3 and sum(smallest) <= room:
        return None  # three others fit: too many choices to compare

    def available(n: int, taken: Pattern) -> bool:
        return counts[n] > (length, *taken).count(n)

    def second(first: int) -> int:
        """The largest piece that fits beside ``first``, no longer than it."""
        at = bisect_left(lengths, min(first, room - first) + 1) - 1
        while at >= 0 and not available(lengths[at], (first,)):
            at -= 1
        return lengths[at] if at >= 0 else 0

    fitting = [n for n in lengths[: bisect_left(lengths, room + 1)] if available(n, ())]
    pairs = [(n, other) for n in fitting if (other := second(n))]
    if max(map(sum, pairs), default=0) <= partner:
        return (partner,)
    best = second(partner)
    if best and all(other <= best or n + other <= partner for n, other in pairs):
        return (partner, best)
    return None


def _reduce(counts: dict[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """Fix the sets of pieces that dominate all others, and take them out of ``counts``."""
    fixed = []
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                others = _dominant_set(length, counts, sorted(counts), capacity)
                if others is None:
                    break
                pattern = (length, *others)
                times = min(counts[n] // pattern.count(n) for n in pattern)
                fixed.append((times, pattern))
                for n in pattern:
                    counts[n] -= times
                for n in {*pattern}:
                    if not counts[n]:
                        del counts[n]
                changed = True
    return fixed


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """Place the longest pieces first, each where the least room stays, many equal ones at once."""
    open_by_room: dict[int, list[tuple[int, Pattern]]] = {capacity: []}
    rooms: list[int] = []

    def put(room: int, times: int, pattern: Pattern) -> None:
        if times:
            if not open_by_room.setdefault(room, []):
                insort(rooms, room)
            open_by_room[room].append((times, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, pattern = open_by_room[room].pop()
                if not open_by_room[room]:
                    del rooms[at]
            else:
                room, times, pattern = capacity, -(-left // (capacity // length)), ()
            each = room // length
            full = min(times, left // each)
            put(room - each * length, full, pattern + (length,) * each)
            left -= full * each
            if full < times:
                put(room - left * length, 1, pattern + (length,) * left)
                put(room, times - full - 1, pattern)
                left = 0
    return [x for found in open_by_room.values() for x in found]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, Pattern]]:
    """Pack ``counts[n]`` pieces of each length n (1 to ``capacity``) into few sequences.

    Returns combinations of lengths and how many sequences have each. There are
    a few per length at most, whatever the counts are.
    """
    counts = {n: c for n, c in counts.items() if c}
    fixed = _reduce(counts, capacity)
    return fixed + _best_fit(counts, capacity)


def _places(plan: list[tuple[int, Pattern]]) -> dict[str, np.ndarray]:
    """The plan as places for pieces, by length and then by the number of places of that length before."""
    rows, sequence = [], 0
    for times, pattern in plan:
        offset = 0
        for length in sorted({*pattern}, reverse=True):
            each = pattern.count(length)
            rows.append((length, times * each, sequence, each, offset))
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    lengths, taken = table[:, 0], table[:, 1]
    before = np.cumsum(taken) - taken
    of_length = np.searchsorted(lengths, lengths)
    ranks = before - before[of_length] if len(table) else before
    return {"length": lengths, "rank": ranks, "sequence": table[:, 2], "each": table[:, 3], "offset": table[:, 4]}


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in its sequence) to stored ``pieces`` (doc_id, piece, length).

    Sequences hold at most ``capacity`` tokens and have no gaps. Rows may
    repeat; each gets a place of its own. An empty table stays empty.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_PARTS)))
    parts = store(pieces.groupBy("length", "part").agg(F.count("*").alias("rows")), "piece_counts")
    totals = parts.groupBy("length").agg(F.sum("rows").alias("rows")).collect()  # at most one row per length
    places = _places(plan_sequences({r["length"]: r["rows"] for r in totals}, capacity))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("within", within).join(parts, ["length", "part"])
    columns = [c for c in pieces.columns if c != "part"]
    ranked = ranked.select(*columns, (F.col("before") + F.col("within") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places["length"] << np.int64(48) | places["rank"]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << np.int64(48) | rank, side="right") - 1
            nth, each = rank - places["rank"][at], places["each"][at]
            found = places["sequence"][at] + nth // each, places["offset"][at] + nth % each * length
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *map(pa.array, found)], names=[*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and pack them into few sequences of at most ``capacity`` tokens.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and
    ``offset``. Other columns of ``documents`` play no part.
    """
    ship_code(documents.sparkSession)
    pieces = store(token_pieces(documents, tokenizer_file, capacity, keep_ids), "token_pieces")
    return pack_pieces(pieces, capacity)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence of ``packed`` (made with ``keep_ids``), and where its documents begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))  # at most one sequence long
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"), F.col("parts.doc_id").alias("doc_ids"))
