"""Point-in-time (interval) joins and small temporal helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    take: Sequence[str] = ("product_sk",),
    start: str = "effective_from",
    end: str = "effective_to",
) -> DataFrame:
    """Left interval join: same key, ``start <= ts`` and ``ts < end`` or ``end`` NULL.

    Every matching version is returned, so a fact inside two overlapping
    versions appears twice; a fact with no match, or with a NULL key or time,
    stays once with NULLs in ``take``. The plan is an equi-join on ``key`` with
    the range as a residual condition: a broadcast hash join while the
    dimension is measured small, a sort-merge join beyond that, with adaptive
    skew splitting for a hot key.
    """
    k, f, t = "__pit_key", "__pit_from", "__pit_to"
    d = dim.select(F.col(key).alias(k), F.col(start).alias(f), F.col(end).alias(t), *take)
    cond = (
        (fact[key] == d[k])
        & (d[f] <= fact[ts])
        & ((fact[ts] < d[t]) | d[t].isNull())
    )
    return fact.join(d, cond, "left").drop(k, f, t)


def running_total(df: DataFrame, keys: Sequence[str], order: str, cols: dict[str, str]) -> DataFrame:
    """Cumulative sums per key with the default RANGE frame, so rows tied on ``order`` are included."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in cols.items():
        df = df.withColumn(out, F.sum(src).over(w))
    return df


def day_of(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)
