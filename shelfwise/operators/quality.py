"""Row-level quarantine: flag bad rows with a reason instead of deleting them.

A rule is a ``(reason, predicate)`` pair. Rules are evaluated in order and
the first predicate that is true names the row's ``exception_reason``; a NULL
predicate does not fire. ``is_valid_record`` is true when no rule fired,
unless a separate validity predicate is given. Everything is one projection,
so quarantine never changes the row count and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import missing

Rule = tuple[str, Column]


def first_failing(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule whose predicate is true, else NULL."""
    expr = None
    for reason, predicate in rules:
        expr = F.when(predicate, F.lit(reason)) if expr is None else expr.when(predicate, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def quarantine(
    df: DataFrame,
    rules: Sequence[Rule],
    valid: Column | None = None,
    reason_col: str = "exception_reason",
    flag_col: str = "is_valid_record",
) -> DataFrame:
    """Add ``exception_reason`` and ``is_valid_record`` columns; keeps every row."""
    out = df.withColumn(reason_col, first_failing(rules))
    flag = valid if valid is not None else F.col(reason_col).isNull()
    return out.select(*df.columns, flag.alias(flag_col), reason_col)


def required(col: str, reason: str) -> Rule:
    """Fails when the value is NULL."""
    return reason, F.col(col).isNull()


def required_text(col: str, reason: str) -> Rule:
    """Fails when the value is NULL or empty text."""
    return reason, missing(col)


def non_negative(col: str, reason: str) -> Rule:
    """Fails when a quantity is below zero."""
    return reason, F.col(col) < 0


def not_before(later: str, earlier: str, reason: str) -> Rule:
    """Fails when a later milestone is strictly before an earlier one; equal instants pass."""
    return reason, F.col(later) < F.col(earlier)


def sign_by_type(type_col: str, qty_col: str, types: Sequence[str], positive_is_bad: bool, reason: str) -> Rule:
    """Outbound types must not be positive, inbound types must not be negative."""
    bad = F.col(qty_col) > 0 if positive_is_bad else F.col(qty_col) < 0
    return reason, F.col(type_col).isin(*types) & bad


def valid_only(df: DataFrame, columns: Sequence[str], flag_col: str = "is_valid_record") -> DataFrame:
    """Keep valid rows and only the named columns (audit columns, flag and reason dropped)."""
    return df.where(F.col(flag_col)).select(*columns)
