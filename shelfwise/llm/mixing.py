"""Mixing sources to target sizes by Pareto order sampling.

Each source gets a share of all words by its weight, but at most
``MOST_COPIES`` times what it has. A source's target over its size is the
number of copies its documents should have: everyone gets the whole copies,
and the rest of the target is filled with single further copies. The chance of
such a copy is in proportion to how much the mix prefers the document; those
that would come out above 1 are certain of theirs. Documents are ranked by the
odds of a random number over the odds of their inclusion, and taken from the
smallest on while they fit the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import store

#: A source is repeated this often at most.
MOST_COPIES = 3
#: Words between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are summed in so many steps before single documents are.
STEPS = 4096
#: Preferences are told apart in steps of a sixteenth of their logarithm, from a millionth to a million.
LEVELS, PREFERENCES = 16, (1e-6, 1e6)


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources in order of code points, null last, repeating ``weights``."""
    sources = documents.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.array(*map(F.lit, weights))[place % len(weights)].cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``target`` words of each source: its share by weight, no more than ``most_copies`` times its size.

    What a capped source leaves is shared by the others, by weight, until none
    is above its cap. Each round is one sum over the sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    sources = store(sources, "source_sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, rate, capped = most_copies * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * rate >= cap
        count, taken, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if count == capped or not weight:
            break
        capped, rate = count, (total - (taken or 0)) / weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * rate))


def longer_texts_first() -> Column:
    """Preference that grows with the logarithm of a text's words, as long texts are rarer and teach longer contexts."""
    return F.log1p(word_count()) + 1


def _with_chances(rows: DataFrame) -> DataFrame:
    """Add the ``chance`` of one more copy, with which each source expects its ``missing`` words.

    Chances are in proportion to the preference, with 1 as the most. Which
    levels of preference are certain follows from the words of each level.
    """
    preference = F.exp(F.col("level") / LEVELS)
    levels = rows.groupBy("source", "level").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    higher = Window.partitionBy("source").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("source").orderBy(F.desc("level")).rowsBetween(0, Window.unboundedFollowing)
    left = F.col("missing") - F.coalesce(F.sum("words").over(higher), F.lit(0))
    rate = F.try_divide(left, F.sum(F.col("words") * preference).over(others))
    rates = levels.withColumn("rate", rate).where(F.col("rate") * preference <= 1)
    rates = rates.groupBy(F.col("source").alias("s")).agg(F.max_by("rate", "level").alias("rate"))
    rows = rows.join(rates, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    chance = F.least(F.coalesce("rate", F.lit(0.0)) * preference, F.lit(1.0))
    return rows.withColumn("chance", F.greatest(chance, F.lit(0.0))).drop("rate", "level")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    preference: Column | None = None,
) -> DataFrame:
    """Choose how many copies of each document the mix has.

    Takes ``documents`` (doc_id, text, source) and optionally ``weights``
    (source, weight) and ``preference``, a number above 0 computed from the
    columns of ``documents``; null and other numbers count as the least. It
    compares documents of one source, longer texts first unless given. Returns one row per row: doc_id, ``size`` in words,
    ``source_size``, ``target`` of its source and ``copies``, 0 to
    ``most_copies``. A source misses its target by less than one document. The
    choice depends on doc_id, text size and ``seed`` alone; rows equal in these
    are ranked together. Null sources are one source; empty texts add nothing
    to the sums and follow the rank like others.
    """
    preferred = (longer_texts_first() if preference is None else preference).cast("double")
    preferred = F.greatest(F.least(preferred, F.lit(PREFERENCES[1])), F.lit(PREFERENCES[0]))
    level = F.round(F.log(preferred) * LEVELS).cast("int")
    sizes = store(documents.select("doc_id", "source", word_count().alias("size"), level.alias("level")), "text_sizes")
    targets = source_targets(sizes, weights if weights is not None else cycled_weights(sizes), most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rows = sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rows = rows.withColumn("whole", F.floor(ratio + 1e-9))
    # rounded, so that a source with whole copies alone misses nothing
    rows = rows.withColumn("missing", F.round(F.col("target") - F.col("whole") * F.col("source_size"), 3))
    rows = _with_chances(rows)
    # a random number above 0 and below 1 that belongs to the document
    drawn = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    # q / (1 + q) for q, the odds of the number over those of the inclusion
    late, early = drawn * (1 - F.col("chance")), (1 - drawn) * F.col("chance")
    rows = rows.withColumn("rank", late / (late + early))
    certain = F.col("chance") == 1
    rows = rows.withColumn("step", F.when(certain, -1).otherwise(F.floor(F.col("rank") * STEPS)))

    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    upto = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    steps = steps.select(F.col("source").alias("s"), F.col("step").alias("t"), "before", "words")
    rows = rows.join(steps, F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("t")))
    rows = rows.drop("s", "t")

    # only the step in which a source reaches its target needs the order of its documents
    split = (F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") > F.col("missing"))
    columns = ("doc_id", "size", "source_size", "target")
    order = Window.partitionBy("source", "step").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto_row = F.col("before") + F.sum("size").over(order)
    whole_steps = rows.where(~split).withColumn("more", F.col("before") + F.col("words") <= F.col("missing"))
    chosen = whole_steps.union(rows.where(split).withColumn("more", upto_row <= F.col("missing")))
    chosen = store(chosen.withColumn("more", F.col("more") & (F.col("chance") > 0)), "ranked_texts")

    # the last place goes to the document that fits best into what is still missing
    gaps = chosen.groupBy("source").agg((F.first("missing") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("gap"))
    gaps = gaps.withColumnRenamed("source", "s")
    free = chosen.where("not more and chance > 0").join(gaps, F.col("source").eqNullSafe(F.col("s")))
    free = free.withColumn("off", F.abs(F.col("size") - F.col("gap"))).where("off < gap")
    last = free.groupBy("source").agg(F.min_by(F.struct("doc_id", "size"), F.struct("off", "rank", "doc_id")).alias("last"))
    last = last.withColumnRenamed("source", "s")
    chosen = chosen.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
    more = F.col("more") | F.coalesce(F.struct("doc_id", "size") == F.col("last"), F.lit(False))
    return chosen.select(*columns, (F.col("whole") + more.cast("long")).alias("copies"))


def mixed_documents(
    documents: DataFrame,
    weights: DataFrame | None = None,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    preference: Column | None = None,
) -> DataFrame:
    """The mix itself: each document as often as it has copies, with its columns unchanged."""
    copies = mix_sources(documents, weights, most_copies, seed, preference).groupBy("doc_id", "size").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.struct("doc_id", "size").alias("of"), "copies").where("copies > 0")
    of = F.struct(documents["doc_id"].alias("doc_id"), word_count().alias("size"))
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"), of.alias("of"))
    rows = rows.join(copies, "of").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("row.*")
