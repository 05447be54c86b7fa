"""Exact means and guarded ratios.

Turning points are decided by exact comparisons of doubles, so a level must not depend on the order
in which values were summed. Means are therefore taken over exact decimals and rounded to a double
once. Ratios over a zero floor follow IEEE conventions instead of raising under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Exact type for summing ordinary levels: 38 digits, 18 of them after the point.
EXACT_DECIMAL = "decimal(38,18)"
# An exact number: the sum of a decimal and a number written as text, for digits that a decimal can't hold.
# Either may be null.
EXACT_NUMBER = f"struct<plain:{EXACT_DECIMAL},wide:string>"

MOST_ZEROS = 5000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_number(text: Column | str) -> Column:
    """A decimal number's text, already trimmed, without any loss: as a decimal if that holds all of
    its digits and leaves room for sums, else as it is."""
    t = _col(text)
    plain = t.try_cast(EXACT_DECIMAL)
    fits = (F.length(t) < 20) & ~F.contains(F.lower(t), F.lit("e")) & (F.abs(plain) < 10**13)
    ordinary = F.coalesce(fits, F.lit(False))
    return F.struct(F.when(ordinary, plain).alias("plain"), F.when(~ordinary, t).alias("wide"))


def exact_mean(numbers: str) -> Column:
    """Aggregate: the exact mean of a column of exact numbers, rounded once to a double.

    Nulls are ignored. Decimals are summed by Spark. Groups that also hold wide numbers, which are
    rare, are finished with fractions of unlimited size.
    """
    plain, wide = F.col(f"{numbers}.plain"), _wide_numbers(F.col(f"{numbers}.wide"), F.lit(1))
    whole = _mean_with_wide(F.sum(plain), F.count(numbers), wide)
    return F.when(F.size(wide) == 0, F.avg(plain).cast("double")).otherwise(whole)


def exact_sums(rows: DataFrame, keys: Sequence[Column | str], numbers: str) -> DataFrame:
    """Partial means: ``keys, wide, plain, n``, to be finished by :func:`mean_of_sums` over any of the keys.

    Decimals are summed in one row per key (``wide`` null); each distinct wide number has a row of its
    own. Only sums and counts are kept, so Spark can reduce the rows in a hash table before it moves them.
    """
    return rows.groupBy(*keys, F.col(f"{numbers}.wide").alias("wide")).agg(
        F.sum(f"{numbers}.plain").alias("plain"), F.count(numbers).alias("n")
    )


def mean_of_sums() -> Column:
    """Aggregate: the exact mean behind the rows of :func:`exact_sums`, rounded once to a double."""
    plain, n, wide = F.sum("plain"), F.sum("n"), _wide_numbers(F.col("wide"), F.col("n"))
    # A narrower sum leaves the quotient more digits; sums too large for it need none of them.
    ordinary = F.coalesce(plain.try_cast("decimal(34,18)") / n, plain / n).cast("double")
    return F.when(F.size(wide) == 0, ordinary).otherwise(_mean_with_wide(plain, n, wide))


def exact_difference(number: str, less: Column) -> Column:
    """An exact number minus a decimal with up to six digits after the point."""
    plain = F.coalesce(F.col(f"{number}.plain"), F.lit(0)).cast("decimal(31,18)")
    difference = (plain - less.cast("decimal(20,6)")).cast(EXACT_DECIMAL)
    return F.when(F.col(number).isNotNull(), F.struct(difference.alias("plain"), F.col(f"{number}.wide").alias("wide")))


def _wide_numbers(text: Column, times: Column) -> Column:
    return F.collect_list(F.when(text.isNotNull(), F.struct(text.alias("text"), times.alias("times"))))


def _fraction(text: str) -> Fraction:
    """A number's text as a fraction. Powers of ten beyond 5,000 count as that, far outside all doubles."""
    digits, _, power = text.lower().partition("e")
    size = power.lstrip("+-").lstrip("0")
    size = int(size or 0) if len(size) < 5 else MOST_ZEROS
    return Fraction(Decimal(digits)) * Fraction(10) ** (min(size, MOST_ZEROS) * (-1 if power.startswith("-") else 1))


@F.arrow_udf(DoubleType())
def _mean_with_wide(total: pa.Array, count: pa.Array, wide: pa.Array) -> pa.Array:
    means: list[float | None] = [None] * len(wide)
    for i in np.flatnonzero(pc.greater(pc.list_value_length(wide), 0).fill_null(False).to_numpy(zero_copy_only=False)):
        numbers = (_fraction(w["text"]) * w["times"] for w in wide[i].as_py())
        mean = sum(numbers, Fraction(total[i].as_py() or 0)) / count[i].as_py()
        try:
            means[i] = float(mean)
        except OverflowError:  # beyond the largest double
            means[i] = float("inf") if mean > 0 else float("-inf")
    return pa.array(means, pa.float64())


def gap_ratio(level: Column | str, floor: Column | str) -> Column:
    """level / floor, with +/-Infinity over a zero floor, null for 0/0 and null without a floor."""
    y, f = _col(level), _col(floor)
    return (
        F.when(f.isNull() | y.isNull(), F.lit(None).cast("double"))
        .when(f != 0, y / f)
        .when(y > 0, F.lit(float("inf")))
        .when(y < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
