"""Near-duplicate texts by MinHash signatures, confirmed on the full sets of shingles.

A text's set holds its distinct runs of ``shingle_words`` words (A-Z read as
a-z); a text with fewer words has all of them as one shingle, and one without
words has an empty set, which links with nothing. Two texts are linked when
their sets have a Jaccard similarity of at least ``similarity``; the linked
texts form groups.

1. One pass over the texts takes 200 universal hash minima of each set, as 40
   bands of 5 and one bit of each minimum. Texts with equal sets become one.
2. Texts that share a band are candidates. Two of similarity 0.8 share none
   with probability 1e-7.
3. Candidates are confirmed on their full sets: first each text against the
   text of its bands that has most candidates itself. In bands that then still
   hold several groups, texts with too many shingles of their own to be linked
   with any other drop out; the rest meet texts drawn by hash, and last every
   text of another group. So a group of n copies costs about n comparisons,
   not n * n, and no pair that could join two groups is left out.
4. Connected components give each text the smallest id of its group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.stored import store
from shelfwise.llm.words import SPACED_LOWER, Words, mix, split, windows
from shelfwise.session import ship_code

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 40, 5
#: Minima of which the bits are compared before full sets are.
_HASHES = BANDS * BAND_ROWS
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, _HASHES, 1), dtype=np.uint64)
_TIMES, _PLUS = _SEEDS[0] | np.uint64(1), _SEEDS[1]
#: Numbers of 64 bits that tell how much two sets differ at least.
_PARITIES = 16
#: Shingles hashed at once.
_BLOCK = 2048


def shingle_sets(words: Words, shingle_words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, as sorted hashes."""
    shingles = windows(words.hashes, shingle_words)
    for first, after in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        count = after - first
        if 0 < count < shingle_words:
            yield windows(words.hashes[first:after], count)
            continue
        found = np.sort(shingles[first : max(first, after - shingle_words + 1)])
        fresh = np.ones(len(found), dtype=bool)
        np.not_equal(found[1:], found[:-1], out=fresh[1:])
        yield found[fresh]


def _minima(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        hashed = _TIMES * shingles[at : at + _BLOCK]
        hashed += _PLUS
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: size and digest of its set, the hash of each band, and a bit of each minimum in four numbers."""
    band_seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, bits = [], [], [], []
            for words in split(batch["text"], SPACED_LOWER):
                for shingles in shingle_sets(words, shingle_words):
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    lowest = _minima(shingles)
                    rows = lowest.reshape(BANDS, BAND_ROWS)
                    bands.append(mix(windows_of_rows(rows) ^ band_seeds).astype(np.int64))
                    odd = np.packbits((lowest >> np.uint64(17)).astype(np.uint8) & 1)
                    bits.append(np.pad(odd, (0, 32 - len(odd))).view(np.int64))
            lists = [pa.FixedSizeListArray.from_arrays(np.concatenate(x), n) for x, n in ((bands, BANDS), (bits, 4)) if x]
            lists = [x.cast(pa.list_(pa.int64())) for x in lists] or [pa.array([], pa.list_(pa.int64()))] * 2
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "bands", "bits"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, digest binary, bands array<bigint>, bits array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def windows_of_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix."""
    total = np.zeros(len(rows), dtype=np.uint64)
    for column in rows.T:
        total = mix(total ^ column) * np.uint64(0x9E3779B97F4A7C15)
    return total


def _unlike_bits(similarity: float) -> int:
    """Most bits that differ between signatures of sets this similar, but for one pair in ten million."""
    share = (1 - similarity) / 2
    return int(_HASHES * share + 5.3 * (_HASHES * share * (1 - share)) ** 0.5 + 1)


def _alike(left: str, right: str, similarity: float) -> Column:
    """Whether the sizes and signatures of two sets allow the similarity."""
    differ = sum((F.bit_count(F.col(f"{left}.bits")[i].bitwiseXOR(F.col(f"{right}.bits")[i])) for i in range(4)), F.lit(0))
    sizes = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return (differ <= _unlike_bits(similarity)) & (F.least(*sizes) >= similarity * F.greatest(*sizes))


def _confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    hundredths = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                [s for words in split(batch[c], SPACED_LOWER) for s in shingle_sets(words, shingle_words)]
                for c in ("left", "right")
            )
            linked = []
            for x, y in zip(left, right):
                both = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(both > 0 and 100 * both >= hundredths * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
    with_texts = with_texts.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
    return with_texts.select("a", "b", "left", "right").mapInArrow(compare, pairs.select("a", "b").schema)


def _open(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of bands that hold several groups, with their own group and the band's largest."""
    roots = connected_components(links)
    labelled = members.join(roots, members["doc_id"] == roots["node"], "left").drop("node")
    labelled = labelled.withColumn("root", F.coalesce("root", "doc_id"))
    sizes = labelled.groupBy("band", "root").agg(F.count("*").alias("size"))
    largest = F.max_by("root", F.struct("size", "root")).alias("largest")
    mixed = sizes.groupBy("band").agg(largest, F.count("*").alias("groups")).where("groups > 1")
    return labelled.join(mixed.drop("groups"), "band")


def _linkable(rest: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """``rest`` without the texts that can't link with any other.

    A text shares at least the share ``similarity`` of its shingles with each
    text it is linked with. So one that has more shingles of its own than that
    leaves, such as a heavily edited copy, needs no comparison. ``shared``
    counts the shingles that others have too. Each of them flips one bit of
    ``parities``, so two texts differ in at least as many shingles as bits.
    """

    def shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split(batch["text"], SPACED_LOWER):
                sets = [s.astype(np.int64) for s in shingle_sets(words, shingle_words)]
                ids = batch["doc_id"].slice(words.first_row, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    open_texts = texts.join(rest.select("doc_id").distinct(), "doc_id", "left_semi")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles array<bigint>"
    shingles = open_texts.mapInArrow(shingles_of, schema).select("doc_id", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    place = F.pmod(F.xxhash64("shingle"), F.lit(64 * _PARITIES))
    flag = F.expr("shiftleft(1L, cast(place % 64 as int))")
    parities = [F.bit_xor(F.when(F.floor(F.col("place") / 64) == i, flag).otherwise(F.lit(0))) for i in range(_PARITIES)]
    shared = shingles.join(common, "shingle").withColumn("place", place).groupBy("doc_id")
    shared = shared.agg(F.count("*").alias("shared"), F.array(*parities).alias("parities"))
    return rest.join(shared, "doc_id").where(F.col("shared") >= similarity * F.col("n_shingles"))


def _pairs(left: DataFrame, right: DataFrame, similarity: float) -> DataFrame:
    """The pairs of a band that are of two groups and may be similar enough."""
    pairs = left.alias("x").join(right.alias("y"), "band").where("x.root != y.root").where(_alike("x", "y", similarity))
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    flipped = sum((F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(_PARITIES)), F.lit(0))
    common = F.least(F.col("x.shared"), F.col("y.shared"), (F.col("x.shared") + F.col("y.shared") - flipped) / 2)
    pairs = pairs.where((1 + similarity) * common >= similarity * both - 1e-6)
    x, y = F.col("x.doc_id"), F.col("y.doc_id")
    return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _one_each(members: DataFrame, rank: Column) -> DataFrame:
    """The member of highest rank of each band."""
    row = F.struct(*[c for c in members.columns if c != "band"])
    chosen = members.groupBy("band").agg(F.max_by(row, rank).alias("one"))
    return chosen.select("band", "one.*")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Group the near-duplicate texts of ``documents`` (doc_id, text).

    Returns one row per row of ``documents``: doc_id, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest doc_id of its group, its own if
    it is alone. Rows with one doc_id count as one document, so their groups
    join. Null texts are empty. ``similarity`` counts in hundredths, from 0.8.
    """
    ship_code(documents.sparkSession)
    sketches = store(_sketches(documents, shingle_words), "text_sketches")
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sets = filled.join(firsts, "digest").where("doc_id = first_id").dropDuplicates(["digest"])
    sets = store(sets.select("doc_id", "n_shingles", "bits", "bands"), "text_sets")

    members = sets.select(F.explode("bands").alias("band"), "doc_id")
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = store(members.join(shared, "band"), "shared_bands")
    crowds = members.groupBy("doc_id").agg(F.sum("size").alias("crowd"))
    details = store(sets.drop("bands").join(crowds, "doc_id"), "candidate_sets")
    texts = store(documents.select("doc_id", "text").join(crowds.select("doc_id"), "doc_id", "left_semi"), "candidate_texts")
    members = store(members.drop("size").join(details, "doc_id"), "candidates")

    # equal ids with different texts are one document
    links = filled.join(firsts, "digest").where("doc_id != first_id")
    links = links.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    alone = members.withColumn("root", F.col("doc_id"))
    centres = _one_each(alone, F.struct("crowd", "doc_id")).alias("y")
    near = alone.alias("x").join(centres, "band").where("x.root != y.root").where(_alike("x", "y", similarity))
    near = near.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(F.count("*").alias("bands"))
    best = near.groupBy("a").agg(F.max_by("b", F.struct("bands", "b")).alias("b"))
    found = store(_confirm(best, texts, shingle_words, similarity), "similar_pairs").union(links)

    rest = store(_linkable(_open(members, found), texts, shingle_words, similarity), "open_candidates")
    drawn = _one_each(rest.where("root = largest"), F.struct(F.xxhash64("doc_id", "band"), "doc_id"))
    pairs = store(_pairs(rest.where("root != largest"), drawn, similarity), "candidate_pairs")
    found = found.union(store(_confirm(pairs, texts, shingle_words, similarity), "similar_pairs"))

    rest = store(_open(rest.drop("root", "largest"), found), "open_candidates")
    pairs = store(_pairs(rest.where("root != largest"), rest, similarity), "candidate_pairs")
    found = found.union(store(_confirm(pairs, texts, shingle_words, similarity), "similar_pairs"))

    roots = connected_components(found)
    grouped = sketches.join(roots, sketches["doc_id"] == roots["node"], "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """The documents without all but the one of smallest doc_id of each group; rows without an id stay.

    Of rows that share that id one stays. Columns and other rows are unchanged.
    """
    groups = near_duplicate_groups(documents, shingle_words, similarity)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
