"""Money text to ``decimal(38,9)``.

Two readings are offered. ``comma_decimal`` is what the cleaning jobs do:
strip everything but digits, ``.``, ``,`` and ``-`` and read every comma as a
decimal point, so ``1,499.00`` is NULL and ``1,499`` is 1.499.
``separator_aware`` takes the last separator as the decimal mark, so both
``1,499.00`` and ``1.499,00`` are 1499.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.casts import DECIMAL_TYPE
from shelfwise.functions.text import _col

_PLAIN_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _keep_number_chars(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9.,\-]", "")


def _to_decimal(s: Column) -> Column:
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(DECIMAL_TYPE))


def _last_index(s: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``s``, 0 when absent."""
    r = F.instr(F.reverse(s), ch)
    return F.when(r > 0, F.length(s) - r + 1).otherwise(F.lit(0))


def parse_money_comma_decimal(c: Column | str) -> Column:
    """Keep digits, ``.``, ``,`` and ``-``; every comma becomes a dot; NULL unless a plain number."""
    c = _col(c)
    s = F.translate(_keep_number_chars(c), ",", ".")
    return F.coalesce(_to_decimal(c), _to_decimal(s))  # a plain number has nothing to strip


def parse_money_separator_aware(c: Column | str) -> Column:
    """The last separator is the decimal mark when the text shows one.

    Both ``.`` and ``,`` present: the last one is the mark. Only one ``,``
    followed by one or two final digits: the mark. One ``.`` alone: the mark.
    Every other separator is grouping and dropped.
    """
    s = _keep_number_chars(_col(c))
    dots = F.length(s) - F.length(F.replace(s, F.lit("."), F.lit("")))
    commas = F.length(s) - F.length(F.replace(s, F.lit(","), F.lit("")))
    last_dot = _last_index(s, ".")
    last_comma = _last_index(s, ",")
    mark = (
        F.when((dots > 0) & (commas > 0), F.greatest(last_dot, last_comma))
        .when((commas == 1) & (dots == 0) & s.rlike(r",[0-9]{1,2}$"), last_comma)
        .when((dots == 1) & (commas == 0), last_dot)
        .otherwise(F.lit(0))
    )
    drop = r"[.,]"
    joined = F.when(
        mark > 0,
        F.concat(
            F.regexp_replace(F.substring(s, F.lit(1), mark - 1), drop, ""),
            F.lit("."),
            F.regexp_replace(F.substring(s, mark + 1, F.lit(1 << 30)), drop, ""),
        ),
    ).otherwise(F.regexp_replace(s, drop, ""))
    return _to_decimal(joined)


MONEY_MODES = {"comma_decimal": parse_money_comma_decimal, "separator_aware": parse_money_separator_aware}


def parse_money(c: Column | str, mode: str = "comma_decimal") -> Column:
    """Dispatch to a money reading: ``comma_decimal`` (default) or ``separator_aware``."""
    return MONEY_MODES[mode](c)
