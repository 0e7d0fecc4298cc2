"""JSON payload helpers built on Spark's VARIANT type.

A carrier payload is ``{"status": ..., "events": [{"epoch_time", "event",
"location", "exception_code"}, ...]}``. Fields are read as scalars: an object
or an array where a scalar belongs is NULL, and a payload that does not parse
gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import _col

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def parse_variant(c: Column | str) -> Column:
    """JSON text to VARIANT; malformed or truncated text becomes NULL."""
    return F.try_parse_json(_col(c))


def scalar_text(v: Column, path: str) -> Column:
    """The scalar at ``path`` as text; NULL for JSON null, objects, arrays and missing paths."""
    node = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(node)
    return F.when(
        node.isNotNull() & ~kind.rlike(r"^(OBJECT|ARRAY|VOID)"),
        F.try_variant_get(node, "$", "string"),
    )


def variant_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def epoch_timestamp(v: Column, path: str) -> Column:
    """The Unix seconds at ``path``, a JSON number in any notation or a text of digits, as an instant.

    NULL when that is not a whole number or outside years 1 to 9999.
    """
    node = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(node)
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(node, "$", "decimal(38,9)"))
    text = F.when(kind == "STRING", F.try_variant_get(node, "$", "string"))
    whole = F.when(number == F.floor(number), number).otherwise(F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("decimal(38,9)")))
    return F.when(whole.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(whole.try_cast("long")))
