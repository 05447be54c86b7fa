"""Series preparation: clean rows, number positions, differences, start bounds and thresholds.

A *series* is the rows of one key (an area, or an area and a measure) with a real level, ordered by
quarter and numbered ``pos = 0 .. N-1``. Position, not calendar time, is the axis of cycle dating:
a quarter that is missing makes its neighbours adjacent.

All windows here are partitioned by the series key. One series is bounded by the number of calendar
quarters it spans, so no window partition grows with the size of the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.functions.periods import canonical_quarter, quarter_start_from_label


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def by_position(keys: str | Sequence[str]) -> Window:
    """Running window of a series, ordered by position."""
    return Window.partitionBy(*_keys(keys)).orderBy("pos")


def running(keys: str | Sequence[str]) -> Window:
    """Rows from the start of the series up to and including the current one."""
    return by_position(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series(keys: str | Sequence[str]) -> Window:
    return Window.partitionBy(*_keys(keys))


def has_level(value: Column | str) -> Column:
    """True when the level is neither null nor NaN."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v)


def distinct_quarterly_rows(rows: DataFrame, label: str = "quarter") -> DataFrame:
    """Exact repeated rows once, with the quarter label canonical and its start date added.

    Deduplication is an aggregate, so copies collapse map-side before the shuffle even when one row
    is repeated very many times.
    """
    return (
        rows.dropDuplicates()
        .withColumn("quarter_start", quarter_start_from_label(label))
        .withColumn(label, canonical_quarter(label))
    )


def number_positions(
    rows: DataFrame, keys: str | Sequence[str], order: str = "quarter_start"
) -> DataFrame:
    """Add ``pos``: 0 .. N-1 per key in ``order``."""
    w = Window.partitionBy(*_keys(keys)).orderBy(order)
    return rows.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def measure_series(
    rows: DataFrame,
    measure: str,
    keys: str | Sequence[str] = "area",
    label: str = "quarter",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The series of one measure: ``keys, pos, quarter, quarter_start, <measure>, *keep``.

    Rows with a null or NaN level are left out before numbering, so positions skip them.
    """
    ks = _keys(keys)
    cleaned = distinct_quarterly_rows(rows, label).filter(has_level(measure))
    cols = [*ks, label, "quarter_start", measure, *[c for c in keep if c not in (measure, label)]]
    return number_positions(cleaned.select(*cols), ks)


def first_difference(
    series: DataFrame, value: str, keys: str | Sequence[str] = "area", out: str | None = None
) -> DataFrame:
    """``<value>_diff``: change from the previous position of the series; null at position 0."""
    out = out or f"{value}_diff"
    return series.withColumn(out, F.col(value) - F.lag(value).over(by_position(keys)))


def trim_start(
    series: DataFrame, start: str = "start_quarter", keys: str | Sequence[str] = "area"
) -> DataFrame:
    """Keep quarters on or after the key's start bound (null: no bound) and renumber from 0."""
    kept = series.filter(F.col(start).isNull() | (F.col("quarter_start") >= F.col(start)))
    return number_positions(kept.drop("pos"), keys)


def add_threshold(
    series: DataFrame,
    value: str,
    multiplier: str = "multiplier",
    keys: str | Sequence[str] = "area",
    out: str = "theta",
) -> DataFrame:
    """``theta``: multiplier times the sample standard deviation of the level over the whole series.

    Null when the series has fewer than two rows. Computed as a whole-partition window aggregate,
    which Spark evaluates once per series.
    """
    sd = F.stddev_samp(value).over(whole_series(keys))
    n = F.count(F.lit(1)).over(whole_series(keys))
    return series.withColumn(out, F.when(n >= 2, F.col(multiplier) * sd))
