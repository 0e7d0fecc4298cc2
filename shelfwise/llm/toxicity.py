"""Scoring texts for toxicity with a small convolutional network.

A word is the sum of four hashed embeddings: two for the word, two for its
first letters, so inflected and compounded forms resemble each other and a
collision in one doesn't mislead. Filters over one, two and three words slide
over the whole text, and the highest response of each filter decides, however
long the text is. The network learns from all labelled texts: copies of it are
trained on a part of the texts each, and what they changed is averaged after
every pass. Its scores use the text alone. How high a score must be for a text
to be rejected is calibrated for each language, again on all labelled texts:
two more networks learn from one half of them each and score the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.stored import few_rows_at_once, store
from shelfwise.llm.words import PLAIN_LOWER, Words, in_slices, split
from shelfwise.session import ship_code

#: Characters of the texts that one copy of the network is trained on in a pass, about.
PART_CHARS = 8_000_000
#: Bit maps of labelled ids, 4 KB each.
ID_MAPS = 1 << 11
BUCKETS = 1 << 18
HEAD_BYTES = 5
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Empty words after each text, so that filters don't reach into the next.
PADS = max(WIDTHS) - 1
EPOCHS, BATCH, RATE = 4, 32, 0.01
#: Words from which a batch takes no more texts.
BATCH_WORDS = 1 << 19
#: Changes of weights are summed as whole multiples of one in so many, so that their order doesn't matter.
_FINE = 1 << 40


def _codes(words: Words) -> np.ndarray:
    """The four buckets of each word; bucket 0 stays for padding."""
    hashes = words.hashes, words.heads(HEAD_BYTES) ^ np.uint64(0x5BF03635)
    halves = [h for x in hashes for h in (x & np.uint64(0xFFFFFFFF), x >> np.uint64(32))]
    return np.stack([1 + h % np.uint64(BUCKETS - 1) for h in halves], axis=1).astype(np.int32)


def _padded(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes with padding after each text, and the first row of each text."""
    texts = len(bounds) - 1
    out = np.zeros((len(codes) + PADS * texts, codes.shape[1]), dtype=np.int32)
    out[np.arange(len(codes)) + PADS * np.repeat(np.arange(texts), np.diff(bounds))] = codes
    return out, bounds[:-1] + PADS * np.arange(texts)


@dataclass
class ToxicityModel:
    """Weights of the network, and the score from which each language's texts are rejected."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def _responses(self, codes: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        vectors = self.embeddings[codes[:, 0]]
        for column in codes.T[1:]:
            vectors += self.embeddings[column]
        found = {}
        for width, weights in self.filters.items():
            found[width] = vectors @ weights[0]
            for offset in range(1, width):
                found[width][:-offset] += vectors[offset:] @ weights[offset]
        return vectors, found

    def scores(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The score of each text, from 0 to 1."""
        if len(bounds) < 2:
            return np.empty(0)
        padded, starts = _padded(codes, bounds)
        pooled = [np.maximum.reduceat(r, starts, axis=0) for r in self._responses(padded)[1].values()]
        logits = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output + self.bias[0]
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))

    def judge(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The scores of a batch's texts, and whether they reach the thresholds of the texts' languages."""
        found = [self.scores(_codes(w), w.bounds) for w in split(batch["text"], PLAIN_LOWER)]
        scores = np.concatenate([np.empty(0), *found])
        limits = np.array([self.thresholds.get(language, 0.5) for language in batch["lang"].to_pylist()])
        return scores, scores >= limits


def _weights(table: np.ndarray) -> dict[str | int, np.ndarray]:
    """The network's weights as views of one table: a row per bucket, then the filters, the output and the bias."""
    stops = BUCKETS + np.cumsum([0, *(w * DIMENSIONS for w in WIDTHS)])
    filters = {w: table[a:b].reshape(w, DIMENSIONS, FILTERS) for w, (a, b) in zip(WIDTHS, pairwise(stops))}
    return {"embeddings": table[:BUCKETS], "output": table[stops[-1] : -1].reshape(-1), "bias": table[-1, :1], **filters}


def _model(table: np.ndarray) -> ToxicityModel:
    weights = _weights(table)
    return ToxicityModel(weights["embeddings"], {w: weights[w] for w in WIDTHS}, weights["output"], weights["bias"])


def _untrained(lean: np.ndarray, seed: int = 0) -> np.ndarray:
    """The table of weights to start from; ``lean`` says how much more each bucket's words stand in toxic texts."""
    rng = np.random.default_rng(seed)
    table = np.zeros((BUCKETS + sum(WIDTHS) * DIMENSIONS + len(WIDTHS) + 1, FILTERS), dtype=np.float32)
    weights = _weights(table)
    weights["embeddings"][:] = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS))
    weights["embeddings"][:, 0] = lean / 4
    weights["embeddings"][0] = 0
    weights["output"][:] = 0.3
    weights["bias"][:] = -2
    for width in WIDTHS:
        weights[width][:] = rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS))
        weights[width][:, 0] += 0.5 / width
    return table


class _Text(NamedTuple):
    """A labelled text: the codes of its words, its label, and the half and the part of all texts that it belongs to."""

    codes: np.ndarray
    toxic: int
    half: int
    part: int


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[_Text]:
    for batch in in_slices(batches):
        marks = list(zip(*(batch[c].to_pylist() for c in _Text._fields[1:])))
        for words in split(batch["text"], PLAIN_LOWER):
            codes = _codes(words)
            for row, (start, stop) in enumerate(pairwise(words.bounds.tolist()), words.first_row):
                yield _Text(codes[start:stop], *marks[row])


def _in_parts(texts: Iterator[_Text]) -> Iterator[list[_Text]]:
    """The texts of each part; a part that has grown far too large is cut."""
    part, words = [], 0
    for text in texts:
        if part and (text.part != part[0].part or words >= PART_CHARS):
            yield part
            part, words = [], 0
        part.append(text)
        words += len(text.codes)
    if part:
        yield part


def _in_batches(texts: list[_Text]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    codes, toxic, size = [], [], 0
    for text in texts:
        codes.append(text.codes)
        toxic.append(text.toxic)
        size += len(text.codes)
        if len(codes) == BATCH or size >= BATCH_WORDS:
            yield codes, np.array(toxic)
            codes, toxic, size = [], [], 0
    if codes:
        yield codes, np.array(toxic)


def _train(table: np.ndarray, texts: list[_Text], balance: np.ndarray) -> None:
    """Fit the weights in ``table`` to ``texts`` in one pass, by Adam; ``balance`` weighs the classes."""
    weights, model = _weights(table), _model(table)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step, (chosen, toxic) in enumerate(_in_batches(texts), 1):
        bounds = np.cumsum([0, *map(len, chosen)])
        codes, starts = _padded(np.concatenate(chosen), bounds)
        vectors, found = model._responses(codes)
        stops = np.append(starts[1:], len(codes))
        peaks = {w: np.stack([s + r[s:e].argmax(axis=0) for s, e in zip(starts, stops)]) for w, r in found.items()}
        pooled = np.concatenate([np.take_along_axis(found[w], peaks[w], axis=0) for w in WIDTHS], axis=1)
        hidden = np.maximum(pooled, 0)
        error = 1 / (1 + np.exp(-np.clip(hidden @ weights["output"] + weights["bias"], -30, 30))) - toxic
        error = (error * balance[toxic] / len(chosen)).astype(np.float32)
        back = np.outer(error, weights["output"]) * (pooled > 0)
        slopes = {"output": hidden.T @ error, "bias": error.sum(keepdims=True)}
        rows, pulls = [], []
        for place, width in enumerate(WIDTHS):
            pull = back[:, place * FILTERS : (place + 1) * FILTERS]
            slopes[width] = np.zeros_like(weights[width])
            for offset in range(width):
                at = np.minimum(peaks[width] + offset, len(codes) - 1)
                slopes[width][offset] = np.einsum("tfd,tf->df", vectors[at], pull)
                rows.append(at.ravel())
                pulls.append((pull[:, :, None] * weights[width][offset].T[None]).reshape(-1, DIMENSIONS))
        buckets, place = np.unique(codes[np.concatenate(rows)].ravel(), return_inverse=True)
        slopes["embeddings"] = np.zeros((len(buckets), DIMENSIONS), dtype=np.float32)
        np.add.at(slopes["embeddings"], place, np.repeat(np.concatenate(pulls), codes.shape[1], axis=0))
        for name, slope in slopes.items():
            part = buckets if name == "embeddings" else slice(None)
            mean, square = moments[name]
            mean[part] = 0.9 * mean[part] + 0.1 * slope
            square[part] = 0.99 * square[part] + 0.01 * slope**2
            pace = RATE / 10 if name == "embeddings" else RATE
            correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            weights[name][part] -= pace * correction * mean[part] / (np.sqrt(square[part]) + 1e-6)
        weights["embeddings"][0] = 0


def _texts_with(texts: DataFrame) -> np.ndarray:
    """How many texts have each bucket, by half and label."""
    names = ["n00", "n01", "n10", "n11"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2, BUCKETS), dtype=np.int64)
        for text in _coded(batches):
            seen[text.half, text.toxic, np.unique(text.codes)] += 1
        buckets = np.flatnonzero(seen.any(axis=(0, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (buckets, *seen[:, :, buckets].reshape(4, -1))], names=["bucket", *names])

    counts = texts.mapInArrow(count, ", ".join(f"{c} bigint" for c in ["bucket", *names]))
    table = counts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    seen = np.zeros((4, BUCKETS))
    seen[:, table["bucket"].to_numpy()] = [table[c].to_numpy() for c in names]
    return seen.reshape(2, 2, BUCKETS)


def _lean(seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each bucket, the logarithm of how much larger a share of the toxic texts than of the others has it."""
    # buckets that few texts have lean to neither side
    clean, toxic = np.log(seen + 5 * sizes[:, None] / sizes.min()) - np.log(sizes)[:, None]
    return toxic - clean


def _pass(tables: np.ndarray, texts: DataFrame, halves: list[list[int]], balances: list[np.ndarray]) -> None:
    """Fit the weights of each network in one pass over the texts of its ``halves``, with a copy of it for each part."""
    sent = texts.sparkSession.sparkContext.broadcast(tables)
    names = [f"w{i}" for i in range(FILTERS)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_parts(_coded(batches)):
            for place, (old, own_halves, balance) in enumerate(zip(sent.value, halves, balances)):
                new = old.copy()
                _train(new, [text for text in part if text.half in own_halves], balance)
                rows = np.flatnonzero((new != old).any(axis=1))
                moved = np.rint((new[rows].astype(float) - old[rows]) * _FINE).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows + place * len(old), *moved.T)], names=["row", *names])

    moved = texts.mapInArrow(train, ", ".join(f"{c} bigint" for c in ["row", *names]))
    # a word that few parts have moves as far as they move it
    mean = moved.groupBy("row").agg(*((F.sum(c) / F.count("*") / _FINE).cast("float").alias(c) for c in names)).toArrow()
    # each machine keeps a file of it until then
    sent.destroy()
    rows, weights = mean["row"].to_numpy(), tables.reshape(-1, FILTERS)
    for place, name in enumerate(names):
        weights[rows, place] += mean[name].to_numpy()


def _fitted(texts: DataFrame) -> list[ToxicityModel]:
    """A network that has learned from all ``texts``, then one for each half of them.

    Both classes weigh alike. Without texts of both there is none, and if a half lacks a class only the first.
    """
    sizes = np.zeros((2, 2), dtype=int)
    for r in texts.groupBy("half", "toxic").count().collect():
        sizes[r["half"], r["toxic"]] = r["count"]
    if not sizes.any(axis=0).all():
        return []
    halves = [[0, 1], [0], [1]] if sizes.all() else [[0, 1]]
    # few tasks with several parts each, as Spark sums what their copies changed before it is sent
    texts = texts.select("text", *_Text._fields[1:]).coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    seen = _texts_with(texts)
    own = [sizes[h].sum(axis=0) for h in halves]
    tables = np.stack([_untrained(_lean(seen[h].sum(axis=0), n)) for h, n in zip(halves, own)])
    for _ in range(EPOCHS):
        _pass(tables, texts, halves, [n.sum() / (2 * n) for n in own])
    return [_model(table) for table in tables]


def _threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The score that separates the classes best, given their texts at each score; of equally good ones the nearest to 0.5."""
    order = np.argsort(scores)
    limits = np.unique(np.concatenate(([0.0, 1.0], scores)))
    cuts = np.append((limits[1:] + limits[:-1]) / 2, 0.5)
    below = np.searchsorted(scores[order], cuts)
    spared, missed = (np.append(0, np.cumsum(n[order]))[below] / n.sum() for n in (clean, toxic))
    return float(min(zip(-np.round(spared - missed, 9), np.abs(cuts - 0.5), cuts))[2])


def _thresholds(models: list[ToxicityModel], texts: DataFrame) -> dict[str, float]:
    """The threshold of each language that has ``texts`` of both classes, by their scores to four digits.

    ``models`` has the network that learned from each half; it scores the other one.
    """
    sent = texts.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, model in enumerate(sent.value):
                others = batch.filter(pc.not_equal(batch["half"], half))
                columns = [others["lang"], others["toxic"], pa.array(model.judge(others)[0].round(4))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "toxic", "score"])

    scored = texts.where("lang is not null").select("text", "lang", "toxic", "half").mapInArrow(score, "lang string, toxic int, score double")
    counts = scored.groupBy("lang", "score").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow()
    sent.destroy()
    languages = np.array(counts["lang"].to_pylist(), dtype=object)
    columns = [counts[c].to_numpy() for c in ("score", "clean", "toxic")]
    own = {language: [c[languages == language] for c in columns] for language in {*languages}}
    return {language: _threshold(*c) for language, c in own.items() if c[1].any() and c[2].any()}


def _mostly_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without most of those that ``labels`` lacks, so that a join moves few texts in vain.

    The ids are looked up in bit maps of a fixed size, so some others stay.
    """
    if documents.schema["doc_id"].dataType != labels.schema["doc_id"].dataType:
        return documents
    key = F.xxhash64("doc_id")
    number, bit = F.pmod(key, F.lit(ID_MAPS)), F.shiftrightunsigned(key, 32) % (1 << 15)
    maps = labels.groupBy(number.alias("__map")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = documents.join(F.broadcast(maps), number == F.col("__map"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*documents.columns)


def _labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts that have a label, stored once in parts of about ``PART_CHARS`` characters, each in random order."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = _mostly_labelled(documents.select("doc_id", "text", "lang").where("text != ''"), labels)
    chars = texts.select("doc_id", F.length("text").alias("chars")).join(labels, "doc_id").agg(F.sum("chars")).first()[0]
    dealt = texts.repartition(max(1, -(-(chars or 0) // PART_CHARS)), "doc_id").join(labels, "doc_id")
    dealt = dealt.sortWithinPartitions(F.xxhash64(F.lit("order"), "doc_id"), "text")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    return store(dealt.select("text", "lang", "toxic", half.alias("half"), F.spark_partition_id().alias("part")), "labelled_texts")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the texts of ``documents`` (doc_id, text, lang) that ``labels`` (doc_id, toxic 0 or 1) marks.

    All of them are used, for training as for the thresholds. Null labels and
    null or empty texts are left out, and an id with both labels counts as
    toxic. A language with labels of one class alone takes 0.5 as threshold, as
    do texts without a language, and all if one half of the texts lacks a class.
    Without labels of both classes the model knows nothing and scores all texts
    alike.
    """
    spark = documents.sparkSession
    ship_code(spark)
    texts = _labelled_texts(documents, labels)
    with few_rows_at_once(spark):
        models = _fitted(texts)
        if not models:
            return _model(_untrained(np.zeros(BUCKETS)))
        model, *by_half = models
        if by_half:
            model.thresholds = _thresholds(by_half, texts)
    return model


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text, lang).

    Returns one row per row: doc_id, ``score``, which depends on the text
    alone, and ``rejected``, whether it reaches the threshold of the text's
    language. Null texts score like empty ones. Repeated rows stay.
    """
    ship_code(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch["doc_id"], *map(pa.array, sent.value.judge(batch))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "rejected"])

    kind = documents.select("doc_id").schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "lang").mapInArrow(score, f"doc_id {kind}, score double, rejected boolean")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose texts the model doesn't reject, with their columns unchanged."""
    model = train_toxicity_model(documents, labels)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~sent.value.judge(batch)[1]))

    return documents.mapInArrow(accepted, T.StructType([T.StructField(f.name, f.dataType) for f in documents.schema]))
