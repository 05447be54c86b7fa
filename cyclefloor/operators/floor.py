"""Floor estimation: turning points, phases, pace and the cyclical floor, per series.

The composition is the same for every measure and every key:

1. threshold (``theta``) from the level's spread and the key's multiplier;
2. turning points (the only Python step, a grouped map per series);
3. phase and cycle numbers and the mean pace per phase (windows);
4. anchors at the peaks, filled and extended (:mod:`cyclefloor.operators.interpolation`);
5. the hard bound (floor capped at the level, then raised to 0).

A second, *bound* estimate repeats steps 3-5 with every peak moved ``shift`` rows (default one row
earlier) as a timing sensitivity; it may lie above the main floor. A measure with no turning point
of its own can borrow a reference measure's peaks at the same quarters and fit its floor on its own
levels; its bound then uses the borrowed peaks unshifted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.functions.arith import gap_ratio
from cyclefloor.operators.cycles import cycle_ids, episode_ids, episode_pace, shift_peaks
from cyclefloor.operators.interpolation import clamp, fill_floor
from cyclefloor.operators.series import _keys, add_threshold
from cyclefloor.operators.turning_points import flag_turning_points


def floor_from_peaks(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    peak: str,
    out: str,
    hard_bound: bool | Column = True,
) -> DataFrame:
    """Add ``out`` (and ``<out>_raw``): the floor anchored on ``peak`` rows at their level.

    ``hard_bound`` says whether the floor is capped at the level, for all rows or as a condition.
    """
    filled = fill_floor(df, keys, peak, value, prefix="_fill")
    raw = F.col("_fill_extended")
    bounded = hard_bound if isinstance(hard_bound, Column) else F.lit(hard_bound)
    floor = F.when(bounded, clamp("_fill_extended", value)).otherwise(raw)
    return filled.select(*df.columns, raw.alias(f"{out}_raw"), floor.alias(out))


def phases(
    df: DataFrame,
    keys: str | Sequence[str],
    peak: str,
    trough: str,
    diff: str | None,
    suffix: str = "",
) -> DataFrame:
    """Add ``epi``, ``cepi`` and (with a difference column) ``pace``, each with ``suffix``."""
    out = episode_ids(df, keys, peak, trough, out=f"epi{suffix}")
    out = cycle_ids(out, keys, peak, out=f"cepi{suffix}")
    if diff is not None:
        out = episode_pace(out, diff, keys, epi=f"epi{suffix}", out=f"pace{suffix}")
    return out


def date_and_floor(
    series: DataFrame,
    value: str,
    keys: str | Sequence[str] = "area",
    diff: str | None = None,
    hard_bound: bool = True,
    bound: bool = False,
    shift: int = -1,
    theta: str = "theta",
) -> DataFrame:
    """Annotate a numbered series that already carries ``theta``.

    Adds ``peak, trough, epi, cepi, [pace], floor_raw, floor`` and with ``bound`` their ``_lb``
    twins (``peak_lb, trough_lb, epi_lb, cepi_lb, [pace_lb], floor_lb_raw, floor_lb``).
    """
    ks = _keys(keys)
    flagged = flag_turning_points(series, value, ks, theta=theta)
    out = phases(flagged, ks, "peak", "trough", diff)
    out = floor_from_peaks(out, ks, value, "peak", "floor", hard_bound)
    if bound:
        out = shift_peaks(out, shift, ks, "peak", "peak_lb").withColumn("trough_lb", F.col("trough"))
        out = phases(out, ks, "peak_lb", "trough_lb", diff, suffix="_lb")
        out = floor_from_peaks(out, ks, value, "peak_lb", "floor_lb", hard_bound)
    return out


def borrowed_floor(
    flagged: DataFrame,
    value: str,
    keys: Sequence[str],
    series_key: Sequence[str],
    time: str = "quarter_start",
    measure: str = "measure",
    reference: str = "urate",
    hard_bound: bool | Collection[str] = True,
    shift: int = -1,
) -> DataFrame:
    """Floors of a long table of several measures, each dated on its own.

    ``flagged`` has ``keys`` (e.g. area), ``measure``, ``pos``, ``time``, the level and its own
    ``peak``/``trough``. A measure without any turning point takes the ``reference`` measure's
    peaks at the same ``time`` (``borrowed``); its bound uses those peaks unshifted. Others keep
    their own peaks, and their bound shifts them by ``shift`` rows. ``hard_bound`` may name the
    measures whose floors are capped at their level.
    """
    if not isinstance(hard_bound, bool):
        hard_bound = F.col(measure).isin(list(hard_bound))
    ref_peak = F.max(F.when(F.col(measure) == reference, F.col("peak"))).over(Window.partitionBy(*keys, time))
    w = Window.partitionBy(*series_key)
    has_point = F.max(F.col("peak") + F.col("trough")).over(w) > 0
    own = flagged.withColumn("_ref_peak", ref_peak).withColumn("borrowed", ~has_point)
    own = shift_peaks(own, shift, series_key, "peak", "_own_lb")
    eff = own.withColumn(
        "eff_peak",
        F.when(F.col("borrowed"), F.coalesce("_ref_peak", F.lit(0))).otherwise(F.col("peak")).cast("int"),
    ).withColumn(
        "eff_peak_lb",
        F.when(F.col("borrowed"), F.col("eff_peak")).otherwise(F.col("_own_lb")).cast("int"),
    ).drop("_ref_peak", "_own_lb")
    out = floor_from_peaks(eff, series_key, value, "eff_peak", "floor", hard_bound)
    return floor_from_peaks(out, series_key, value, "eff_peak_lb", "floor_lb", hard_bound)


def gap_columns(df: DataFrame, level: str, floor: str, gap: str, ratio: str) -> DataFrame:
    """``gap = level - floor`` and ``ratio = level / floor`` (infinite over a zero floor)."""
    return df.withColumn(gap, F.col(level) - F.col(floor)).withColumn(
        ratio, gap_ratio(level, floor)
    )


__all__ = [
    "add_threshold",
    "borrowed_floor",
    "date_and_floor",
    "floor_from_peaks",
    "gap_columns",
    "phases",
]
