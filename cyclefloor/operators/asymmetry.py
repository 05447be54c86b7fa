"""Does a larger rise of a rate lead to a larger fall, and a larger fall to a larger rise?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_PAIRS = 3


def swing_pairs(amplitudes: DataFrame, key: str = "area") -> DataFrame:
    """Neighbouring swings: ``direction``, ``x`` (the first one's size) and ``y`` (the next one's).

    ``amplitudes`` has one row for each peak with the ``rise`` after it and the ``fall`` after that, which
    is null where the series ends. Peaks are ordered by ``peak_quarter``.
    """
    next_rise = F.lead("rise").over(Window.partitionBy(key).orderBy("peak_quarter"))
    pairs = F.array(
        F.struct(F.lit("rise_then_fall").alias("direction"), F.col("rise").alias("x"), F.col("fall").alias("y")),
        F.struct(F.lit("fall_then_rise").alias("direction"), F.col("fall").alias("x"), F.col("next_rise").alias("y")),
    )
    both = amplitudes.withColumn("next_rise", next_rise).select(key, F.explode(pairs).alias("pair")).select(key, "pair.*")
    return both.filter("x is not null and y is not null")


def least_squares(pairs: DataFrame, key: str = "area") -> DataFrame:
    """The line through each key's pairs of a direction, and through the pairs of all keys (key null).

    Returns n, slope, intercept and r2, the squared correlation. They are null for fewer than three pairs
    and where all x are equal, r2 also where all y are. The sums behind a line merge, so the pairs of a
    direction are added up in parallel.
    """

    def varies(c: str) -> Column:
        return F.min(c) < F.max(c)

    fits = (F.count("*") >= LEAST_PAIRS) & varies("x")
    lines = pairs.groupingSets([[key, "direction"], ["direction"]], key, "direction").agg(
        F.count("*").alias("n"),
        F.when(fits, F.regr_slope("y", "x")).alias("slope"),
        F.when(fits, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(fits & varies("y"), F.regr_r2("y", "x")).alias("r2"),
    )
    return lines.select(key, "direction", "n", "slope", "intercept", "r2")
