"""Typing of raw feed text.

Feed fields arrive as text.  A field is typed only when its whole text has the
expected shape; anything else becomes null instead of failing the load or
being half-read (``1e4`` or ``NaN`` are not decimal numbers here, even though a
plain cast would accept them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, blanks allowed around them.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*\z"
# Digits only: how populations are written.
DIGITS_TEXT = r"^\d+\z"
# Optional sign, digits with an optional '.' fraction; blanks allowed around.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer (null -> false)."""
    return F.coalesce(_col(c).rlike(INTEGER_TEXT), F.lit(False))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number with a '.' (null -> false)."""
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT), F.lit(False))


def is_digits_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(DIGITS_TEXT), F.lit(False))


def to_int(c: Column | str) -> Column:
    """Integer value of the text, null when it is not an integer or overflows."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Double value of a decimal text, null otherwise (never NaN or infinite)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def digits_to_long(c: Column | str) -> Column:
    """Value of a digits-only text as bigint, null otherwise."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("bigint"))


def split_lon_lat(c: Column | str) -> tuple[Column, Column]:
    """Split a ``lon,lat`` vertex at its first comma into two doubles.

    Each part is null when it is missing or is not a decimal number.
    """
    parts = F.split(_col(c), ",", 2)
    lon = to_double(F.get(parts, 0))
    lat = to_double(F.get(parts, 1))
    return lon, lat
