"""Strict, lenient-on-failure parsers: a value that does not parse becomes NULL, never an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
# 'YYYY-MM-DD', optionally followed by ' HH:MM:SS' and a fraction.
DATE_OR_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
# Optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Optional sign, digits and an optional fraction of zeros only.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(\.0*)?\z"
# Optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_timestamp(
    col: Column | str, pattern: str = TIMESTAMP_PATTERN, formats: Sequence[str] = ()
) -> Column:
    """Parse text as ``timestamp_ntz`` only when it has the exact shape of ``pattern``.

    Impossible dates (Feb 30, month 00, hour 24) become NULL through ``try_cast``; other
    shapes that Spark's cast would accept (a bare year, a date alone) are rejected first.
    Text of another shape is then tried with each of ``formats`` (see :func:`parse_format`).
    """
    c = _col(col)
    strict = F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))
    return F.coalesce(strict, *[parse_format(c, f) for f in formats])


def parse_format(col: Column | str, fmt: str) -> Column:
    """Read a wall-clock time written as ``fmt`` (such as ``dd/MM/yyyy HH:mm``), else NULL.

    The whole text must fit and the date and time must exist. The session's time zone plays
    no part: the text is read as UTC, so hours that a clock change skips are kept.
    """
    utc = F.try_to_timestamp(F.concat(_col(col), F.lit(" +00:00")), F.lit(f"{fmt} XXX"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(utc), F.lit("1970-01-01").cast("timestamp_ntz"))


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number (sign, digits, optional fraction)."""
    return _col(col).rlike(DECIMAL_PATTERN)


def is_number_text(col: Column | str) -> Column:
    """True when the text is a decimal number with an optional exponent."""
    return _col(col).rlike(NUMBER_PATTERN)


def parse_decimal_number(col: Column | str) -> Column:
    """Read text as a double when it is a number (exponent allowed), else NULL."""
    c = _col(col)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_whole_bigint(col: Column | str) -> Column:
    """Read text as a bigint when it is a whole number in range ('12.0' counts), else NULL.

    The text must be digits with an optional sign and an optional all-zero fraction; the
    integer part is then cast to bigint, which is NULL when out of range. All 64 bits are
    kept and no decimal arithmetic runs per row.
    """
    c = _col(col)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.substring_index(c, ".", 1).try_cast("bigint"))
