"""Real-time estimates: the floor at each quarter as it would have been estimated then.

For every position ``t`` of a series the whole dating is redone on the truncated series ``0..t``,
with the threshold from the truncated series' own spread. The running threshold is a window
aggregate; the truncated scans of one series run inside one grouped-map call, so the quadratic
number of truncated rows is never materialised as a table. A series is bounded by the quarters it
spans, so the per-series work is bounded as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cyclefloor.operators import scan_kernel
from cyclefloor.operators.series import _keys, running


def running_threshold(
    series: DataFrame, value: str, multiplier: str = "multiplier",
    keys: str | Sequence[str] = "area", out: str = "theta_rt",
) -> DataFrame:
    """``out``: multiplier times the sample standard deviation of positions ``0..t``."""
    w = running(keys)
    n = F.count(F.lit(1)).over(w)
    return series.withColumn(out, F.when(n >= 2, F.col(multiplier) * F.stddev_samp(value).over(w)))


def realtime_floor(
    series: DataFrame, value: str, keys: str | Sequence[str] = "area",
    theta: str = "theta_rt", out: str = "floor_rt",
) -> DataFrame:
    """Add ``out``, the hard-bounded floor at each row from the rows up to it; other columns pass."""
    ks = _keys(keys)
    schema = StructType(
        [f for f in series.schema.fields if f.name != out] + [StructField(out, DoubleType(), True)]
    )
    fn = scan_kernel.make_realtime(value, theta, out)
    return series.groupBy(*ks).applyInPandas(fn, schema)
