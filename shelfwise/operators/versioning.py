"""Slowly changing dimension (type 2) repair.

A versioned master holds rows ``(key, effective_from, effective_to,
is_current)``. Sources send duplicates, overlapping intervals and stale
``is_current`` flags. ``repair_versions`` grades each version and closes an
overlap one second before the next version starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.dedupe import keep_latest

MISSING_START_DATE = "MISSING_START_DATE"
END_BEFORE_START = "END_BEFORE_START"
OVERLAP = "OVERLAP"
OK = "OK"


def next_version_start(df: DataFrame, keys: Sequence[str], start: str = "effective_from") -> DataFrame:
    """Add ``next_effective_from``: the following start of the same key, starts ascending, NULL first."""
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first())
    return df.withColumn("next_effective_from", F.lead(start).over(w))


def repair_versions(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "effective_from",
    end: str = "effective_to",
    current: str = "is_current",
    updated: str = "record_updated_at",
    close_open: bool = False,
) -> DataFrame:
    """Deduplicate, grade and repair a version history.

    1. One row per key and start: newest ``updated`` (NULL last), ties by the other columns.
    2. ``next_effective_from`` per key.
    3. ``scd_status``, first match: ``MISSING_START_DATE``, ``END_BEFORE_START``,
       ``OVERLAP`` (end and next set, end at or after next), ``OK``. With
       ``close_open`` an open version that has a successor is an overlap too.
    4. Only an overlap moves the end, to one second before the next start.
    5. ``is_current`` is false when a next version exists, else the source flag.
    """
    latest = keep_latest(df, [*keys, start], newest=[F.col(updated).desc_nulls_last()])
    with_next = next_version_start(latest, keys, start)
    s, e, n = F.col(start), F.col(end), F.col("next_effective_from")
    overlap = e.isNotNull() & n.isNotNull() & (e >= n)
    replaced = F.lit(close_open) & e.isNull() & n.isNotNull()
    status = (
        F.when(replaced, F.lit(OVERLAP))
        .when(s.isNull(), F.lit(MISSING_START_DATE))
        .when(e < s, F.lit(END_BEFORE_START))
        .when(overlap, F.lit(OVERLAP))
        .otherwise(F.lit(OK))
    )
    return (
        with_next.withColumn("scd_status", status)
        .withColumn(
            end,
            F.when(F.col("scd_status") == F.lit(OVERLAP), n - F.expr("INTERVAL 1 SECOND")).otherwise(e),
        )
        .withColumn(current, F.when(n.isNotNull(), F.lit(False)).otherwise(F.col(current)))
    )
