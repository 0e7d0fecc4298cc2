"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import _col


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]+00`` for a timestamp in a UTC session (fraction only when non-zero)."""
    return F.concat(_col(ts).cast("string"), F.lit("+00"))


def version_key(business_key: Column | str, start: Column | str) -> Column:
    """Lower-case hex MD5 of ``<key>|<start as UTC text>``; NULL when either part is NULL.

    One key per version of an item, stable across rebuilds, so facts can carry
    the version in force without storing the interval.
    """
    return F.md5(F.concat(_col(business_key), F.lit("|"), utc_text(start)))
