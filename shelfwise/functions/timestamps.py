"""Mixed-format instant text to UTC timestamps, as native column expressions.

Feeds write one instant many ways: ``Y-m-d H:M:S``, ISO with ``Z`` or an
offset, ``d/m/Y``, ``m-d-Y``, ``m/d/Y h:M:S AM``, ten-digit Unix seconds and
spreadsheet day serials. A *profile* is an ordered list of forms; the first
form whose shape matches and that denotes a real date and time wins.

Each form is guarded by an anchored regular expression and then rewritten to
ISO text and cast, so an invalid calendar date (``31/02/2025``) is NULL and a
bare number is never read as a year. Zoneless forms are UTC: callers run with
``spark.sql.session.timeZone=UTC`` (see :func:`shelfwise.session.configure`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import _col, strip_ends

# Excel's day 0 is 1899-12-30, which is day 25569 before the Unix epoch.
SERIAL_EPOCH_DAY = 25569
SERIAL_MIN, SERIAL_MAX = 30000, 60000
SECONDS_PER_DAY = 86400

_USUAL = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NOT_YEAR_ZERO = r"(?!0000)"
_CLOCK = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"

# Profile A, form 1: year-first text that Spark's cast reads directly.
_YEAR_FIRST = (
    rf"^{_NOT_YEAR_ZERO}[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
    rf"( {_CLOCK}|T{_CLOCK}(\.[0-9]+)?{_ZONE}?)?$"
)
# Profile B, form 1: any standard timestamp text, space or T, optional fraction and zone.
_STANDARD = (
    rf"^{_NOT_YEAR_ZERO}[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
    rf"([ T]{_CLOCK}(\.[0-9]+)?{_ZONE}?)?$"
)
_YMD = rf"^{_NOT_YEAR_ZERO}[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$"
_YMD_HMS = rf"^{_NOT_YEAR_ZERO}[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} {_CLOCK}$"
_ZONELESS = rf"^{_NOT_YEAR_ZERO}[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}( {_CLOCK})?$"

_A_SEP_B_SEP_YEAR = r"^([0-9]{1,2})%s([0-9]{1,2})%s([0-9]{4})$"
_TWO_DIGIT_FIELDS = r"^([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})$"
_US_CLOCK = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])$"
_TEN_DIGITS = r"^[0-9]{10}$"
_DIGITS = r"^[0-9]+$"
_UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _cast_ts(text: Column) -> Column:
    return text.try_cast("timestamp")


def _usual_form(raw: Column, kind: str = "timestamp") -> Column:
    """``YYYY-MM-DD HH:MM:SS`` without white space around it, which all profiles read alike.

    Most values have this form, so they skip the trimming and the longer patterns.
    """
    return F.when(raw.rlike(_USUAL), raw.try_cast(kind))


def _date_form(t: Column, sep: str, day_first: bool) -> Column:
    """``d<sep>m<sep>Y`` (day_first) or ``m<sep>d<sep>Y`` at midnight."""
    pattern = _A_SEP_B_SEP_YEAR % (sep, sep)
    iso = "$3-$2-$1" if day_first else "$3-$1-$2"
    return F.when(t.rlike(pattern), _cast_ts(F.regexp_replace(t, pattern, iso)))


def _month_first_when_day_above_12(t: Column) -> Column:
    """``MM-DD-YYYY`` or ``MM/DD/YYYY`` with two-digit fields, only when DD is above 12."""
    day = F.regexp_extract(t, _TWO_DIGIT_FIELDS, 3)
    return F.when(
        t.rlike(_TWO_DIGIT_FIELDS) & (day.try_cast("int") > 12),
        _cast_ts(F.regexp_replace(t, _TWO_DIGIT_FIELDS, "$4-$1-$3")),
    )


def _us_twelve_hour_clock(t: Column) -> Column:
    """``m/d/Y h:M:S AM`` with a 12-hour clock (hour 1 to 12)."""
    hour = F.regexp_extract(t, _US_CLOCK, 4).try_cast("int")
    pm = F.upper(F.regexp_extract(t, _US_CLOCK, 7)) == F.lit("PM")
    hour24 = F.pmod(hour, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    iso = F.concat_ws(
        "",
        F.regexp_extract(t, _US_CLOCK, 3), F.lit("-"),
        F.regexp_extract(t, _US_CLOCK, 1), F.lit("-"),
        F.regexp_extract(t, _US_CLOCK, 2), F.lit(" "),
        hour24.cast("string"), F.lit(":"),
        F.regexp_extract(t, _US_CLOCK, 5), F.lit(":"),
        F.regexp_extract(t, _US_CLOCK, 6),
    )
    return F.when(t.rlike(_US_CLOCK) & hour.between(1, 12), _cast_ts(iso))


def _unix_seconds(t: Column, pattern: str, low: int | None = None, high: int | None = None) -> Column:
    secs = t.try_cast("long")
    cond = t.rlike(pattern)
    if low is not None:
        cond = cond & secs.between(low, high)
    return F.when(cond, F.timestamp_seconds(secs))


def _spreadsheet_serial(t: Column) -> Column:
    """Day serial ``x`` in [30000, 60000]: ``(x - 25569) * 86400`` seconds, rounded half away from zero."""
    x = t.try_cast("decimal(38,9)")
    secs = F.round((x - F.lit(SERIAL_EPOCH_DAY)) * F.lit(SECONDS_PER_DAY), 0).cast("long")
    return F.when(
        t.rlike(_UNSIGNED_DECIMAL) & x.between(SERIAL_MIN, SERIAL_MAX),
        F.timestamp_seconds(secs),
    )


def parse_day_first(c: Column | str) -> Column:
    """Profile used by every feed but fulfillments; ambiguous dates read day-first.

    Forms, first match wins, on the text trimmed of white space:
    1. ``Y-m-d H:M:S``; ISO ``Y-m-dTH:M:S[.f]`` with ``Z``, ``+hh:mm`` or no zone; bare ``Y-m-d``.
    2. ``d-m-Y``, then ``d/m/Y``, at midnight.
    3. ``MM-DD-YYYY`` / ``MM/DD/YYYY`` when the second field is above 12.
    4. Exactly ten digits as Unix seconds.
    5. A spreadsheet day serial from 30000 to 60000.
    """
    t = strip_ends(c)
    return F.coalesce(
        _usual_form(_col(c)),
        F.when(t.rlike(_YEAR_FIRST), _cast_ts(t)),
        _date_form(t, "-", day_first=True),
        _date_form(t, "/", day_first=True),
        _month_first_when_day_above_12(t),
        _unix_seconds(t, _TEN_DIGITS),
        _spreadsheet_serial(t),
    )


def parse_month_first(c: Column | str) -> Column:
    """Profile of the fulfillment feed; ambiguous dates read month-first.

    Forms, first match wins: 1. the untrimmed text as a standard timestamp
    (``Y-m-d``, optional ``' '``/``T`` clock with fraction, optional zone); then on
    trimmed text 2. ``m/d/Y``; 3. ``d/m/Y``; 4. ``m-d-Y``; 5. ``d-m-Y``;
    6. ``Y-m-d``; 7. ``Y-m-d H:M:S``; 8. ``m/d/Y h:M:S AM/PM``; 9. an integer
    from 1e9 to 2e9 as Unix seconds; 10. a spreadsheet day serial.
    """
    raw = _col(c)
    t = strip_ends(raw)
    return F.coalesce(
        _usual_form(raw),
        F.when(raw.rlike(_STANDARD), _cast_ts(raw)),
        _date_form(t, "/", day_first=False),
        _date_form(t, "/", day_first=True),
        _date_form(t, "-", day_first=False),
        _date_form(t, "-", day_first=True),
        F.when(t.rlike(_YMD), _cast_ts(t)),
        F.when(t.rlike(_YMD_HMS), _cast_ts(t)),
        _us_twelve_hour_clock(t),
        _unix_seconds(t, _DIGITS, 1_000_000_000, 2_000_000_000),
        _spreadsheet_serial(t),
    )


def parse_zoneless(c: Column | str) -> Column:
    """``Y-m-d[ H:M:S]`` text as a zoneless ``timestamp_ntz``; any other shape is NULL."""
    t = strip_ends(c)
    return F.coalesce(_usual_form(_col(c), "timestamp_ntz"), F.when(t.rlike(_ZONELESS), t.try_cast("timestamp_ntz")))


PROFILES = {"day_first": parse_day_first, "month_first": parse_month_first}


def parse_timestamps(c: Column | str, profile: str = "day_first") -> Column:
    """Dispatch to a named profile: ``day_first`` or ``month_first``."""
    return PROFILES[profile](c)
