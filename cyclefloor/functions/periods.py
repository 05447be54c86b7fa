"""Quarter labels, quarter start dates and observation dates.

A quarter is carried as the ``DATE`` of its first day; the ``yyyyQn`` label is produced only at the
edges (reports and files). Labels are parsed with letter case ignored, so ``2003q2`` and ``2003Q2``
name the same quarter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quarter label: four-digit year, the letter Q in either case, quarter 1 to 4.
QUARTER_LABEL_PATTERN = r"^\s*([0-9]{4})[Qq]([1-4])\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_start_from_label(label: Column | str) -> Column:
    """First day of the quarter named by a ``yyyyQn`` label; null when the text is not a label."""
    label = _col(label)
    year = F.regexp_extract(label, QUARTER_LABEL_PATTERN, 1)
    quarter = F.regexp_extract(label, QUARTER_LABEL_PATTERN, 2)
    return F.when(
        label.rlike(QUARTER_LABEL_PATTERN),
        F.make_date(year.cast("int"), quarter.cast("int") * 3 - 2, F.lit(1)),
    )


def quarter_label(day: Column | str) -> Column:
    """``yyyyQn`` label of the quarter holding a date."""
    return F.date_format(_col(day), "yyyy'Q'Q")


def canonical_quarter(label: Column | str) -> Column:
    """The canonical spelling of a label (upper-case ``Q``, no surrounding blanks)."""
    return F.upper(F.trim(_col(label)))


def quarter_start(day: Column | str) -> Column:
    """First day of the calendar quarter holding a date."""
    return F.trunc(_col(day), "quarter")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month holding a date."""
    return F.trunc(_col(day), "month")
