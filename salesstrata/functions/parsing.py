"""Lenient casts from raw text, built only from JVM-side functions.

Each cast first strips surrounding ASCII white space, then accepts only the
documented text shape and gives NULL, never an error, for anything else.
The shape checks matter because Spark's own casts are more permissive than
the record format: they accept a bare year as a date and exponents in
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that casts ignore around a value (space, tab, LF, CR, FF, VT).
BLANKS = " \t\n\r\f\u000b"

# Year-month-day with a four-digit year from 0001 (the calendar has no year
# 0) and one- or two-digit month and day, optionally followed by a space or
# 'T' and a time of day; group 1 is the date part.
YEAR_TEXT = r"(?:[1-9]\d{3}|0[1-9]\d{2}|00[1-9]\d|000[1-9])"
DATE_TEXT = rf"^({YEAR_TEXT}-\d{{1,2}}-\d{{1,2}})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{{1,9}})?)?)?$"
# Optional sign and digits.
INT_TEXT = r"^([+-]?\d+)$"
# Optional sign, digits with an optional fraction; no separators, symbols or exponent.
DECIMAL_TEXT = r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))$"

# Each parser runs one anchored regexp_extract: text of the wrong shape
# yields '', which try_cast turns into NULL like any other unparsable text.


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (no-break spaces stay)."""
    return F.trim(_col(c))


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.btrim(_col(c), F.lit(BLANKS))


def parse_date(c: Column | str) -> Column:
    """Text to DATE: a real calendar year-month-day, else NULL."""
    return F.regexp_extract(strip_blanks(c), DATE_TEXT, 1).try_cast("date")


def parse_int(c: Column | str) -> Column:
    """Text to INT: optional sign and digits within int range, else NULL."""
    return F.regexp_extract(strip_blanks(c), INT_TEXT, 1).try_cast("int")


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to DECIMAL(precision, scale), rounded half away from zero.

    NULL when the text is not a plain decimal number or overflows the type.
    """
    return F.regexp_extract(strip_blanks(c), DECIMAL_TEXT, 1).try_cast(f"decimal({precision},{scale})")


def or_fail(parsed: Column, raw: Column | str, wanted: str) -> Column:
    """`parsed`, but text that could not be read as `wanted` stops the job; NULL stays NULL."""
    text = _col(raw)
    message = F.concat(F.lit(f"not {wanted}: '"), text, F.lit("'"))
    return F.when(parsed.isNull() & text.isNotNull(), F.raise_error(message)).otherwise(parsed)
