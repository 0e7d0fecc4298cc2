"""Personal data in texts: known formats, and identifiers that stand where known ones do.

Emails, IP addresses, card and phone numbers are found by their form. What
stands just before them gives lexical patterns. Over all documents, patterns
and the values that follow them form a graph: a pattern is trusted if most of
the distinct values after it are known, values after trusted patterns become
known, and so on until no new pattern is trusted. So an unseen kind of
identifier is found where texts use it like the kinds seen.

A text is cut at its matches, each match becomes a row with the length of the
text since the one before, and its place is the sum of these. So the work
grows in proportion to the text, however long it is and however much it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import store

# Repetitions that never give anything back (++) need no stack, so a match may have any length.
#: Start of a run of email name characters, or where the last match ended: no other place can begin a match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: Only whole runs of 13 to 19 digits can be card numbers.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![0-9])(?![\x20-][0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words with digits in them, which may name a person or an account.
IDENTIFIER = r"(?<![\w@.+-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9]++(?:[_-]++[A-Za-z0-9]++)*+(?![\w@-])"
LEAST_LETTERS = 6
#: The two words before a value, or a name with a colon or equals sign, read backwards.
CUE_REVERSED = r"^(?:[\"']?\s?[=:]\s?[^\s=:]++|\s++\S++\s++\S++)"
KINDS = ("email", "ip", "card", "phone")

#: Distinct known values that a pattern must precede, and their least share of all values after it.
LEAST_KNOWN, LEAST_SHARE = 3, 0.6

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match in a text, the length of the text since the one before, and the pattern it stands after."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def match(piece: Column, place: Column) -> Column:
        before = F.concat(F.when(place > 0, "# ").otherwise(""), piece["gap"])  # "#" for the value before
        cue = F.lower(F.reverse(F.regexp_extract(F.reverse(before), CUE_REVERSED, 0)))
        return F.struct(
            F.lit(kind).alias("kind"),
            place.alias("place"),
            F.length(piece["gap"]).alias("gap"),
            piece["value"].alias("value"),
            F.when(piece["value"].isNotNull(), cue).alias("cue"),
        )

    found = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), match)
    return F.filter(found, lambda m: m["value"].isNotNull())


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    """Whether a match has what its form alone doesn't tell."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", _passes_luhn(value))
        .when(kind == "phone", digits.between(9, 15))
        .when(kind == "other", F.length(value) >= LEAST_LETTERS)
        .otherwise(True)
    )


def _mentions(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``, without a kind, and one per match, with its place."""
    text = F.col("text")
    matches = [
        F.when(text.contains("@"), _matches(text, "email", EMAIL)),
        *(_matches(text, *x) for x in (("ip", IP), ("card", CARD), ("phone", PHONE), ("other", IDENTIFIER))),
    ]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    each = F.concat(*(F.coalesce(m, F.array()) for m in matches), F.array(F.lit(None)))
    rows = rows.select("row", "doc_id", F.explode(each).alias("m"))
    # numbers of rows hold for this one run, so they are stored before anything else reads them
    rows = store(rows.select("row", "doc_id", "m.*"), "text_matches")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("stop", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int"))
    rows = rows.withColumn("start", F.col("stop") - F.length("value"))
    return rows.where(F.col("kind").isNull() | _is_valid(F.col("kind"), F.col("value"))).drop("gap", "place")


def _apart(mentions: DataFrame) -> DataFrame:
    """``mentions`` without the words that overlap a known format."""
    known = F.col("kind") != "other"
    forward = Window.partitionBy("row").orderBy("start", (~known).cast("int")).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("row").orderBy(F.desc("start"), known.cast("int").desc()).rowsBetween(Window.unboundedPreceding, 0)
    placed = mentions.withColumn("last_stop", F.max(F.when(known, F.col("stop"))).over(forward))
    placed = placed.withColumn("next_start", F.min(F.when(known, F.col("start"))).over(backward))
    overlaps = (F.col("last_stop") > F.col("start")) | (F.col("next_start") < F.col("stop"))
    return placed.where(F.col("kind").isNull() | known | ~F.coalesce(overlaps, F.lit(False))).drop("last_stop", "next_start")


def trusted_cues(mentions: DataFrame) -> DataFrame:
    """Patterns of ``mentions`` (cue, value, known) that mark personal data, once no more are found."""
    graph = mentions.where("cue != ''").groupBy("cue", "value").agg(F.max("known").alias("known"))
    useful = graph.groupBy("cue").agg(F.count("*").alias("values")).where(F.col("values") >= LEAST_KNOWN)
    graph = store(graph.join(useful, "cue"), "identifier_graph")
    cues, before, now = None, -1, graph
    while True:
        scores = now.groupBy("cue").agg(F.count_if("known").alias("found"), F.first("values").alias("values"))
        trusted = scores.where((F.col("found") >= LEAST_KNOWN) & (F.col("found") >= LEAST_SHARE * F.col("values")))
        cues = store(trusted.select("cue"), "trusted_cues")
        found = cues.count()
        if found == before:  # trust only ever grows
            return cues
        before = found
        reached = graph.join(cues, "cue").select("value").distinct().withColumn("reached", F.lit(True))
        now = graph.join(reached, "value", "left").withColumn("known", F.col("known") | F.coalesce("reached", F.lit(False)))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All personal data in every text of ``documents`` (doc_id, text).

    Returns one row per row: doc_id, the spans (start, stop, value) of each of
    ``KINDS``, and in ``other`` those that only their surroundings give away,
    with values in lower case, as they are compared.
    Spans count code points, the end exclusive. Null texts are empty, rows may
    repeat, and an empty table gives no rows.
    """
    mentions = store(_apart(_mentions(documents)), "personal_data")
    named = mentions.where("kind is not null").select("cue", F.lower("value").alias("value"), (F.col("kind") != "other").alias("known"))
    trusted = trusted_cues(named).withColumn("trusted", F.lit(True))
    judged = mentions.join(trusted, "cue", "left").where("kind is null or kind != 'other' or trusted")
    span = F.struct("start", "stop", F.when(F.col("kind") == "other", F.lower("value")).otherwise(F.col("value")).alias("value"))
    spans = [F.array_sort(F.collect_list(F.when(F.col("kind") == kind, span))).alias(kind) for kind in (*KINDS, "other")]
    return judged.groupBy("row", "doc_id").agg(*spans).drop("row")
