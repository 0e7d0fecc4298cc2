"""Text normalisation as native column expressions.

Every feed lands as free text. These helpers turn one raw string column into a
cleaned one without leaving the JVM, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stripped from both ends of every value: all white space that Unicode knows.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Placeholder that several feeds use for "no value".
NULL_TOKEN = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ends(c: Column | str) -> Column:
    """:func:`trim_ws` as one short but slower call, for expressions that repeat it many times."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def trim_ws(c: Column | str) -> Column:
    """Strip all leading and trailing white space (Spark's trim only strips spaces).

    Stripping looks up both ends in the whole list, so text that begins and ends with
    a visible ASCII character, as nearly all does, is passed on as it is.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    trimmed = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(trimmed, c).otherwise(strip_ends(c))


def norm(c: Column | str) -> Column:
    """Trim white space and upper-case; empty text and ``N/A`` survive."""
    return F.upper(trim_ws(c))


def id_text(c: Column | str, tokens: tuple[str, ...] = (NULL_TOKEN,)) -> Column:
    """``norm``, then the null tokens (``N/A`` by default) become NULL; ``''`` survives."""
    n = norm(c)
    return F.when(~n.isin(*tokens), n)


def ref_text(c: Column | str) -> Column:
    """Trim, keep case; ``N/A`` in any case and ``''`` become NULL."""
    t = trim_ws(c)
    return F.when((F.upper(t) != F.lit(NULL_TOKEN)) & (t != F.lit("")), t)


def blank_text(c: Column | str) -> Column:
    """``norm``, then ``''`` becomes NULL; ``N/A`` survives."""
    return F.nullif(norm(c), F.lit(""))


def batch_prefix(c: Column | str) -> Column:
    """First two ``_``-separated parts of the untrimmed text, NULL if there are fewer.

    ``BATCH_202501_RAW_SALES_ORDERS`` becomes ``BATCH_202501``; ``BATCH`` becomes NULL.
    """
    parts = F.split(_col(c), "_", -1)
    return F.when(
        F.size(parts) >= 2,
        F.concat(F.get(parts, 0), F.lit("_"), F.get(parts, 1)),
    )


def missing(c: Column | str) -> Column:
    """True when a value is NULL or empty text."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))
