"""Column expressions for the raw text fields of the study inputs.

Every function returns a ``Column`` built from built-in Spark expressions, so
it stays inside whole-stage code generation and never raises under ANSI mode:
bad input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# point followed by digits), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: White space removed around text fields: space, tab, line feed, carriage
#: return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\v"

#: Largest finite double; larger magnitudes come from overflowing exponents.
_MAX_DOUBLE = 1.7976931348623157e308


def trim_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a double; NULL for empty, malformed, NaN or infinite text.

    The pattern admits only plain decimal numbers, so words such as ``NaN``
    or ``Infinity`` never reach the cast; an exponent that overflows gives
    infinity, which is turned into NULL.
    """
    t = trim_space(c)
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v)


def parse_int(c: Column | str) -> Column:
    """Trimmed text read as a 64-bit integer, NULL when it is not one."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def zip5(c: Column | str) -> Column:
    """An integer zip code printed as five digits with leading zeros."""
    v = _col(c).cast("bigint")
    return F.when(v.isNotNull(), F.format_string("%05d", v))


def coordinate_key(c: Column | str, digits: int = 2) -> Column:
    """A coordinate rounded half away from zero and printed without padding.

    The key keeps at least one digit after the point: 33.4012 -> '33.4',
    33.999 -> '34.0', -117.1593 -> '-117.16'. The input is a decimal column,
    so rounding is exact.
    """
    text = F.round(_col(c), digits).cast(f"decimal(38,{digits})").cast("string")
    # Drop trailing zeros after the point but keep one digit.
    return F.regexp_replace(text, r"(\.[0-9]*?[0-9])0+$", "$1")


def strip_quotes(c: Column | str) -> Column:
    """Trim white space, then surrounding double quotes."""
    return F.btrim(trim_space(c), F.lit('"'))


def split_field(c: Column | str, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of text split on ``sep``; NULL past the end."""
    return F.get(F.split(_col(c), sep), index)


def whitespace_fields(c: Column | str) -> Column:
    """Array of the white-space separated fields of a line (none for a blank line)."""
    t = trim_space(c)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, r"\s+")
    )


def count_char(c: Column | str, ch: str) -> Column:
    """Number of occurrences of one character in the text."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
