"""Strict parsing of observation strings.

Values arrive as text. After trimming surrounding white space, ``.`` or null means missing, a
decimal number (optional sign, digits, optional fraction, optional exponent) is a level, and
anything else (``n/a``, ``4,3``, the empty string, ...) makes the row invalid. Dates must be real
calendar dates written ``yyyy-mm-dd``. Invalid rows are quarantined by the callers, never silently
dropped and never allowed to fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value sentinel of the statistics API.
MISSING = "."
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An ISO calendar date as text.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around values: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trimmed(value: Column | str) -> Column:
    """The value with surrounding white space removed (spaces, tabs and line breaks)."""
    return F.btrim(_col(value), F.lit(WHITE_SPACE))


def is_missing(value: Column | str) -> Column:
    """True when the value is null or the missing sentinel."""
    t = trimmed(value)
    return t.isNull() | (t == F.lit(MISSING))


def is_valid_value(value: Column | str) -> Column:
    """True for a missing value or a decimal number; false for junk. Never null."""
    t = trimmed(value)
    return F.coalesce(t.isNull() | (t == F.lit(MISSING)) | t.rlike(NUMBER_PATTERN), F.lit(False))


def level_of(value: Column | str) -> Column:
    """The value as the nearest double; null when missing or invalid."""
    t = trimmed(value)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def observation_date(day: Column | str) -> Column:
    """The date of a ``yyyy-mm-dd`` string; null when it is not a real calendar date."""
    d = _col(day)
    return F.when(d.rlike(DATE_PATTERN), d.try_cast("date"))


def is_valid_date(day: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-mm-dd``. Never null."""
    return observation_date(day).isNotNull()
