"""Seasonal adjustment of monthly series by repeated filtering, for patterns that change over the years.

A first round takes the trend from a plain moving average and the seasonal pattern from each calendar
month's neighbouring years. A second round repeats this with a smoother trend, taken from the series
adjusted so far, and more years. Near the ends and around missing months a filter's other weights are
scaled up to sum to one.

Every filter is an average of rows at fixed distances in one window per series, so a series is shuffled once
however many filters follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cyclefloor.operators.seasonal import month_index
from cyclefloor.operators.series import _keys

YEAR = 12
# Weights of the same calendar month in neighbouring years, from the earliest on.
FIRST_YEARS = (1, 2, 3, 2, 1)
SECOND_YEARS = (1, 2, 3, 3, 3, 2, 1)
# The smooth trend's weight of a month j months away; it is negative from five months on.
TREND = {j: (16 - j * j) * (49 - j * j) * (64 - j * j) * (81 - j * j) for j in range(-6, 7)}


def yearly(weights: Sequence[int]) -> dict[int, int]:
    """Centred weights of years as weights by distance in months."""
    return {YEAR * (i - len(weights) // 2): w for i, w in enumerate(weights)}


def every_month(rows: DataFrame, value: str, keys: list[str], time: str) -> DataFrame:
    """``rows`` with the months missing between them, in which ``value`` is null and ``_given`` is false."""
    after = F.add_months(F.lead(time).over(Window.partitionBy(*keys).orderBy(time)), -1)
    months = F.explode(F.sequence(time, F.coalesce("_until", time), F.expr("interval 1 month")))
    filled = rows.withColumn("_until", after).withColumn("_month", months).withColumn("_given", F.col("_month") == F.col(time))
    filled = filled.withColumn(value, F.when(F.col("_given"), F.col(value))).withColumn(time, F.col("_month"))
    return filled.drop("_month", "_until")


def weighted(value: str, weights: Mapping[int, int], w: WindowSpec) -> Column:
    """The average of the values at the given distances that are there; null without any."""
    near = {j: F.lag(value, -j).over(w) for j in weights}
    total = sum((F.coalesce(near[j] * k, F.lit(0.0)) for j, k in weights.items()), F.lit(0.0))
    weight = sum((F.when(near[j].isNotNull(), k).otherwise(0) for j, k in weights.items()), F.lit(0))
    return F.when(weight != 0, total / weight)


def moving_average(value: str, w: WindowSpec) -> Column:
    """The centred average of twelve months, null unless all thirteen months it touches have a value."""
    outer, inner = w.rowsBetween(-6, 6), w.rowsBetween(-5, 5)
    return F.when(F.count(value).over(outer) == 13, (F.sum(value).over(outer) + F.sum(value).over(inner)) / 24)


def with_seasonal(
    rows: DataFrame, value: str, years: Sequence[int], out: str, w: WindowSpec, backwards: WindowSpec
) -> DataFrame:
    """Add the seasonal pattern in ``value``, which averages zero over a year.

    Where a year around a month is incomplete, the level of the nearest month with a complete one is taken
    away, of the earlier one if two are as near. The months ahead are searched by ``backwards``, the window
    in falling order, as running from the end visits each row once.
    """
    rows = rows.withColumn("_f", weighted(value, yearly(years), w)).withColumn("_m", moving_average("_f", w))
    known = F.when(F.col("_m").isNotNull(), F.struct("_t", "_m"))
    before, after = (
        F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)) for order in (w, backwards)
    )
    rows = rows.withColumn("_before", before).withColumn("_after", after)
    earlier = F.col("_after").isNull() | (F.col("_t") - F.col("_before._t") <= F.col("_after._t") - F.col("_t"))
    level = F.when(earlier, F.col("_before._m")).otherwise(F.col("_after._m"))
    return rows.withColumn(out, F.col("_f") - level).drop("_f", "_m", "_before", "_after")


def adjust(rows: DataFrame, value: str = "urate", keys: str | Sequence[str] = "area", time: str = "month_start") -> DataFrame:
    """Add ``trend`` and ``<value>_sa``, the value without its seasonal pattern, to every row.

    ``rows`` has one row for each series and month, at most. Both are null in a series without a complete
    year. Adding a constant to all values adds it to both.
    """
    ks = _keys(keys)
    adjusted = f"{value}_sa"
    months = every_month(rows, value, ks, time).withColumn("_t", month_index(time))
    w, backwards = (Window.partitionBy(*ks).orderBy(order) for order in ("_t", F.desc("_t")))

    def smooth(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), weighted(c, TREND, w))

    months = months.withColumn("_x", F.col(value) - moving_average(value, w))
    months = with_seasonal(months, "_x", FIRST_YEARS, "_s", w, backwards)
    months = months.withColumn("_x", F.col(value) - F.col("_s"))
    months = months.withColumn("_x", F.col(value) - smooth("_x"))
    months = with_seasonal(months, "_x", SECOND_YEARS, "_s", w, backwards).withColumn(adjusted, F.col(value) - F.col("_s"))
    return months.withColumn("trend", smooth(adjusted)).filter("_given").select(*rows.columns, "trend", adjusted)
