"""Keep the newest state of each key.

Source systems resend rows: a later state of an order line, a corrected
snapshot, a webhook clone. ``keep_latest`` keeps one row per key, the newest
by a timestamp (NULL last), and breaks ties by every other column ascending
so the result never depends on partitioning or arrival order. NULL keys form
one group, as SQL window partitions do.

Plan shape: one shuffle on the key. Spark inserts a partial top-1
(``WindowGroupLimit``) before that shuffle, so each map task sends at most one
row per key and repeated states never cross the network. Both sorts begin with
a hash of the key: keys share long prefixes, and numbers are compared faster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_newest_first(
    df: DataFrame,
    keys: Sequence[str | Column],
    newest: Sequence[Column],
    exclude: Sequence[str] = (),
) -> list[Column]:
    """Sort order: ``newest`` expressions, then every other column ascending, NULLs first."""
    key_names = {k for k in keys if isinstance(k, str)}
    skip = key_names | set(exclude)
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]
    return list(newest) + tiebreak


def keep_latest(
    df: DataFrame,
    keys: Sequence[str | Column],
    newest: Sequence[Column] | None = None,
    updated_col: str = "record_updated_at",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """One row per key: newest ``updated_col`` first (NULL last), then all other columns ascending."""
    if newest is None:
        newest = [F.col(updated_col).desc_nulls_last()]
    order = order_newest_first(df, keys, newest, exclude)
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    rank = "__keep_latest_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
