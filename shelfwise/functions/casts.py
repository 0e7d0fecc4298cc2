"""Guarded casts from free text to typed values.

Spark's casts are lenient in ways the feeds cannot afford: ``'1.5'`` or
``' 3'`` have cast rules of their own and ``'yes'`` is a boolean. Each helper
first checks the text shape with a regular expression, then casts, so junk
becomes NULL (safe casts) or fails the job (strict casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import _col, strip_ends, trim_ws

DECIMAL_TYPE = "decimal(38,9)"

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FLOAT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def whole_number(c: Column | str) -> Column:
    """Whole-number text after trimming as a long; anything else is NULL."""
    c, t = _col(c), strip_ends(c)
    return F.coalesce(*[F.when(x.rlike(WHOLE_NUMBER), x.try_cast("long")) for x in (c, t)])  # few need trimming


def decimal_number(c: Column | str) -> Column:
    """Plain decimal text after trimming as ``decimal(38,9)``; anything else is NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(DECIMAL_TYPE))


def float_number(c: Column | str, scale: int | None = None) -> Column:
    """Decimal or scientific text as a double, optionally rounded half up to ``scale`` places."""
    t = trim_ws(c)
    v = F.when(t.rlike(FLOAT_NUMBER), t.try_cast("double"))
    return F.round(v, scale) if scale is not None else v


def boolean_text(c: Column | str) -> Column:
    """``true`` or ``false`` in any case as a boolean; other text is NULL (``yes`` and ``1`` too)."""
    t = F.lower(trim_ws(c))
    return F.when(t == F.lit("true"), F.lit(True)).when(t == F.lit("false"), F.lit(False))


def strict_whole_number(c: Column | str, name: str) -> Column:
    """Whole number or NULL; any other text, or a number beyond 64 bits, fails the query and names the column."""
    c = _col(c)
    t = trim_ws(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(t.rlike(WHOLE_NUMBER) & t.try_cast("long").isNotNull(), t.try_cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed whole number in {name}: "), c)).cast("long"))
    )


def strict_boolean(c: Column | str, name: str) -> Column:
    """``true``/``false`` in any case or NULL; any other text fails the query."""
    c = _col(c)
    t = F.lower(trim_ws(c))
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(t == F.lit("true"), F.lit(True))
        .when(t == F.lit("false"), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed boolean in {name}: "), c)).cast("boolean"))
    )
