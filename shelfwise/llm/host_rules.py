"""Quality rules for texts, and verdicts on whole hosts from how often their texts fail.

Each text is measured natively in one pass. The failures of each host are
summed; its rate is shrunk towards the rate of all hosts by a beta prior
fitted to them, so a host with few texts is judged by what hosts are like and
one with many by its own. Hosts whose rate is still too high lose all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stored import store

#: Words between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: ASCII white space, between words.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
#: Words in runs that occur more than once, in percent of all words.
MOST_REPEATED = 20
RUN_WORDS = 5
#: A host is rejected if its shrunk rate of failing texts is above this.
MOST_FAILING = 0.5


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of five that the text has twice or more."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - RUN_WORDS), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(RUN_WORDS)])
    )
    return F.when(F.size(words) < RUN_WORDS, F.expr("cast(array() as array<bigint>)")).otherwise(runs)


def measure_texts(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, source): its measures and ``base_failed``.

    ``n_words``; ``word_chars`` in them; ``n_symbols`` among ``SYMBOLS``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in runs of five that occur twice or more. Null
    texts are empty. A text fails with too few words or too many repeated.
    """
    text = F.coalesce("text", F.lit(""))
    kept_lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    rows = documents.select(
        "doc_id",
        "source",
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(kept_lines) - F.size(F.array_distinct(kept_lines))).cast("long").alias("n_dup_lines"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    rows = rows.withColumn("runs", _repeated_words(F.col("hashes")))
    # sorted with their places, equal runs are neighbours
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    again = F.filter(
        "placed",
        lambda x, i: (x["run"] == F.get("placed", i - 1)["run"]) | (x["run"] == F.get("placed", i + 1)["run"]),
    )
    starts = F.array_sort(F.transform(again, lambda x: x["at"]))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("stop"))
    covered = F.aggregate(
        starts,
        nothing,
        lambda sum_, at: F.struct(
            (sum_["words"] + at + RUN_WORDS - F.greatest(at, sum_["stop"])).alias("words"), (at + RUN_WORDS).alias("stop")
        ),
    )["words"]
    rows = rows.withColumn("n_words", F.size("hashes").cast("long"))
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.drop("hashes", "runs", "placed").withColumn("base_failed", failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """Per source: texts, failures, and ``rate``, the failure rate shrunk by a beta prior.

    The prior's mean is the share of all texts that fail; its strength follows
    from how much more the hosts' rates vary than chance alone explains.
    """
    hosts = measured.groupBy("source").agg(F.count("*").alias("texts"), F.count_if("base_failed").alias("failures"))
    hosts = store(hosts, "host_failures")
    n, k, hosts_n, squares = hosts.agg(
        F.sum("texts"), F.sum("failures"), F.count("*"), F.sum(F.col("texts") * F.col("texts"))
    ).first()
    mean = (k or 0) / n if n else 0.0
    spread = hosts.agg(F.sum(F.col("texts") * F.pow(F.col("failures") / F.col("texts") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    size = n - squares / n if n else 0.0
    between = (spread - (hosts_n - 1) * chance) / size if size > 0 else 0.0
    # hosts that vary no more than by chance share one rate
    strength = chance / between - 1 if between > 0 else float(n or 1)
    strength = max(strength, 1e-3)
    rate = (F.col("failures") + mean * strength) / (F.col("texts") + strength)
    return hosts.withColumn("rate", rate)


def judge_texts(documents: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """The measures of every text, its host's ``host_rate``, and ``kept``.

    A text is kept if it doesn't fail itself and its host's rate is at most
    ``most_failing``. Null sources are one host. Repeated rows each count.
    """
    measured = store(measure_texts(documents), "text_measures")
    hosts = host_rates(measured).select(F.col("source").alias("host"), F.col("rate").alias("host_rate"))
    judged = measured.join(hosts, F.col("source").eqNullSafe(F.col("host"))).drop("host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= most_failing))
