"""Splitting and hashing the words of many texts at once, inside Arrow batches.

A word is a maximal run of the bytes that an alphabet allows. Every byte of a
character outside ASCII counts as one kind of byte, so UTF-8 texts are split
without being decoded. Equal words get equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, so the work stays in the processor's cache.
RUN_BYTES = 1 << 19
#: Texts that are copied or changed as a whole are taken this many bytes at a time.
SLICE_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as."""

    inside: np.ndarray
    codes: np.ndarray
    #: If given, a word also ends where two bytes of different kinds meet; kind 0 never ends one.
    kinds: np.ndarray | None = None


def alphabet(inside: set[int], lower: bool, *kinds: bytes) -> Alphabet:
    """Words of the bytes ``inside``; ``lower`` reads A-Z as a-z; each of ``kinds`` parts from the others."""
    mask = np.zeros(256, dtype=bool)
    mask[list(inside)] = True
    folded = np.arange(256)
    if lower:
        folded[ord("A") : ord("Z") + 1] += 32
    kind = np.zeros(256, dtype=np.uint8)
    for i, members in enumerate(kinds, 1):
        kind[list(members)] = i
    return Alphabet(mask, _BYTE_CODES[folded], kind if kinds else None)


_SPACE = {0x20, *range(0x09, 0x0E)}
#: Words between ASCII white space, as written.
SPACED = alphabet(set(range(256)) - _SPACE, lower=False)
#: Words between ASCII white space, with A-Z read as a-z.
SPACED_LOWER = alphabet(set(range(256)) - _SPACE, lower=True)
#: Letters, digits and characters outside ASCII, with A-Z read as a-z; punctuation separates.
PLAIN_LOWER = alphabet({*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)}, lower=True)


@dataclass
class Words:
    """The words of some consecutive texts of a batch."""

    first_row: int
    #: For text i, its words are ``bounds[i]:bounds[i + 1]`` of the arrays below.
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    _sums: np.ndarray
    _inverse: np.ndarray

    def heads(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word (of all of it, if shorter)."""
        ends = np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts])

    def rows(self) -> np.ndarray:
        """The text of each word, counted from ``first_row``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each take few megabytes, unless one text takes more."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def spelled(words: Words, which: np.ndarray, lower: bool = False) -> pa.Array:
    """The bytes of some words, given by their places in the arrays of ``words``; ``lower`` turns A-Z into a-z."""
    starts, sizes = words.starts[which], words.ends[which] - words.starts[which]
    offsets = np.zeros(len(which) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    data = words.data[places]
    if lower:
        data += 32 * ((data >= ord("A")) & (data <= ord("Z"))).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def summed(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row of each distinct id, and the sum of its counts."""
    order = np.argsort(ids)
    ids = ids[order]
    firsts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)])
    return order[firsts], np.add.reduceat(counts[order], firsts) if len(ids) else counts


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def split(texts: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """The words of every text, for runs of whole texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1)
        yield _split_run(row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]], alphabet)
        row = stop


def _split_run(first_row: int, offsets: np.ndarray, data: np.ndarray, alphabet: Alphabet) -> Words:
    inside = alphabet.inside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = inside[filled]
    filled = offsets[1:][np.diff(offsets) > 0] - 1
    closes[filled] = inside[filled]
    if alphabet.kinds is not None:
        kinds = alphabet.kinds[data]
        turns = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
        opens[1:] |= turns
        closes[:-1] |= turns
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = max(RUN_BYTES, 1 << len(data).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(alphabet.codes[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first_row, np.searchsorted(starts, offsets), starts, ends, hashes, data, sums, down)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; empty if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    return mix(total)
