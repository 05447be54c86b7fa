"""Turning-point dating (peaks are lows of the level, troughs are highs).

``flag_turning_points`` gathers each series into one row, in order of position, and runs the scan of
:mod:`cyclefloor.operators.scan_kernel` on its levels with an Arrow-batched pandas UDF, which gives a
mark for each position. The rows and their marks are then spread out again, so memory grows in line
with the length of a series. Only levels and thresholds cross to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from cyclefloor.operators import scan_kernel
from cyclefloor.operators.series import _keys

# Ship the kernel by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(scan_kernel)


def flag_turning_points(
    series: DataFrame,
    value: str,
    keys: str | Sequence[str] = "area",
    theta: str = "theta",
    peak: str = "peak",
    trough: str = "trough",
) -> DataFrame:
    """Add 0/1 ``peak`` and ``trough`` flags to every row of every series.

    ``series`` needs ``keys``, ``pos`` (0 .. N-1), the level and ``theta``; other columns pass
    through unchanged.
    """
    ks = _keys(keys)
    base = series.drop(peak, trough)
    others = [c for c in base.columns if c not in [*ks, "pos"]]
    marks = pandas_udf(scan_kernel.marks_of_series, ArrayType(IntegerType()))
    levels = F.transform("_rows", lambda r: r.getField(value).cast("double"))
    gathered = base.groupBy(*ks).agg(F.array_sort(F.collect_list(F.struct("pos", *others))).alias("_rows"))
    marked = gathered.withColumn("_marks", marks(levels, F.col("_rows")[0].getField(theta)))
    spread = marked.select(*ks, F.explode(F.arrays_zip("_rows", "_marks")).alias("_r")).select(
        *ks, "_r._rows.*", F.col("_r._marks").alias("_mark")
    )
    return spread.select(
        *base.columns,
        (F.col("_mark") == scan_kernel.PEAK).cast("int").alias(peak),
        (F.col("_mark") == scan_kernel.TROUGH).cast("int").alias(trough),
    )


def turning_point_rows(
    flagged: DataFrame, peak: str = "peak", trough: str = "trough"
) -> DataFrame:
    """One row per flagged point with ``kind`` = ``peak`` or ``trough``."""
    return flagged.filter((F.col(peak) == 1) | (F.col(trough) == 1)).withColumn(
        "kind", F.when(F.col(peak) == 1, F.lit("peak")).otherwise(F.lit("trough"))
    )
