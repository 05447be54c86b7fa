"""Phases and cycles between turning points, and the tables that summarise them.

A *phase* (episode) runs between consecutive turning points and a turning point belongs to the
phase it ends. A *cycle* runs from peak to peak and a peak ends its cycle. All columns here are
window expressions over the series key, evaluated in the partitioning the scan left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.functions.periods import quarter_label
from cyclefloor.operators.series import _keys, by_position, running, whole_series


def shift_peaks(
    flagged: DataFrame,
    h: int = -1,
    keys: str | Sequence[str] = "area",
    peak: str = "peak",
    out: str = "peak_lb",
) -> DataFrame:
    """``out`` at pos is ``peak`` at ``pos - h`` (0 when that row does not exist).

    ``h = -1`` moves every peak one row earlier; flags pushed past either end are lost.
    """
    w = by_position(keys)
    if h < 0:
        shifted = F.lead(peak, -h, 0).over(w)
    elif h > 0:
        shifted = F.lag(peak, h, 0).over(w)
    else:
        shifted = F.col(peak)
    return flagged.withColumn(out, shifted.cast("int"))


def episode_ids(
    flagged: DataFrame,
    keys: str | Sequence[str] = "area",
    peak: str = "peak",
    trough: str = "trough",
    out: str = "epi",
) -> DataFrame:
    """Phase number: turning points up to and including the row, minus one on a flagged row.

    A row carrying both flags raises the count by two and is lowered by one.
    """
    total = F.sum(F.col(peak) + F.col(trough)).over(running(keys))
    return flagged.withColumn(out, (total - F.greatest(peak, trough)).cast("int"))


def cycle_ids(
    flagged: DataFrame, keys: str | Sequence[str] = "area", peak: str = "peak", out: str = "cepi"
) -> DataFrame:
    """Cycle number: peaks strictly before the row (0 up to and including the first peak)."""
    return flagged.withColumn(
        out, (F.sum(peak).over(running(keys)) - F.col(peak)).cast("int")
    )


def episode_pace(
    df: DataFrame,
    diff: str,
    keys: str | Sequence[str] = "area",
    epi: str = "epi",
    out: str = "pace",
) -> DataFrame:
    """Mean first difference over the rows of the same phase, put on every row of it."""
    w = Window.partitionBy(*_keys(keys), epi)
    return df.withColumn(out, F.avg(diff).over(w))


def episode_summary(
    annotated: DataFrame,
    keys: str | Sequence[str] = "area",
    epi: str = "epi",
    pace: str = "pace",
) -> DataFrame:
    """One row per phase: first and last positions, length, quarter labels there and pace."""
    ks = _keys(keys)
    return annotated.groupBy(*ks, epi).agg(
        F.min("pos").cast("int").alias("start_pos"),
        F.max("pos").cast("int").alias("end_pos"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        quarter_label(F.min_by("quarter_start", "pos")).alias("start_quarter"),
        quarter_label(F.max_by("quarter_start", "pos")).alias("end_quarter"),
        F.first(pace, ignorenulls=True).alias("pace"),
    )


def turning_point_calendar(
    flagged: DataFrame,
    keys: str | Sequence[str] = "area",
    peak: str = "peak",
    trough: str = "trough",
) -> DataFrame:
    """Per series, its peak and trough quarters in order, joined by ``", "``, with counts.

    The lists are per series and bounded by its number of turning points.
    """
    ks = _keys(keys)

    def labels(flag: str):
        points = F.collect_list(F.when(F.col(flag) == 1, F.struct("pos", quarter_label("quarter_start"))))
        return F.array_join(F.transform(F.array_sort(points), lambda p: p.getField("col2")), ", ")

    return flagged.groupBy(*ks).agg(
        F.coalesce(labels(peak), F.lit("")).alias("peaks"),
        F.coalesce(labels(trough), F.lit("")).alias("troughs"),
        F.sum(peak).cast("int").alias("n_peaks"),
        F.sum(trough).cast("int").alias("n_troughs"),
    )


def cycle_counts(
    annotated: DataFrame,
    keys: str | Sequence[str] = "area",
    epi: str = "epi",
    cepi: str = "cepi",
) -> DataFrame:
    """Highest phase and cycle numbers per series, whether it has a turning point and its last
    complete cycle."""
    return (
        annotated.groupBy(*_keys(keys))
        .agg(F.max(epi).cast("int").alias("max_epi"), F.max(cepi).cast("int").alias("max_cepi"))
        .withColumn("has_turning_point", F.col("max_epi") > 0)
        .withColumn("last_complete_cycle", (F.col("max_cepi") - 1).cast("int"))
    )


def pluck_amplitudes(
    flagged: DataFrame,
    value: str,
    keys: str | Sequence[str] = "area",
    peak: str = "peak",
    trough: str = "trough",
) -> DataFrame:
    """Per peak followed by a trough: the rise to that trough and the fall to the next peak.

    Kinds alternate, so the turning points of a series read peak, trough, peak, ...; the rise and
    fall come from the next two points in order.
    """
    ks = _keys(keys)
    points = flagged.filter((F.col(peak) == 1) | (F.col(trough) == 1))
    w = Window.partitionBy(*ks).orderBy("pos")

    def nxt1(c):
        return F.lead(c, 1).over(w)

    def nxt2(c):
        return F.lead(c, 2).over(w)

    staged = points.select(
        *ks,
        "pos",
        peak,
        value,
        quarter_label("quarter_start").alias("label"),
        nxt1("pos").alias("t_pos"),
        nxt1(trough).alias("t_flag"),
        nxt1(value).alias("t_value"),
        nxt1(quarter_label("quarter_start")).alias("t_label"),
        nxt2("pos").alias("p_pos"),
        nxt2(peak).alias("p_flag"),
        nxt2(value).alias("p_value"),
    )
    rows = staged.filter((F.col(peak) == 1) & (F.col("t_flag") == 1))
    has_next = F.col("p_flag") == 1
    return rows.select(
        *ks,
        F.col("label").alias("peak_quarter"),
        F.col("t_label").alias("trough_quarter"),
        (F.col("t_value") - F.col(value)).alias("rise"),
        (F.col("t_pos") - F.col("pos")).cast("int").alias("quarters_up"),
        F.when(has_next, F.col("t_value") - F.col("p_value")).alias("fall"),
        F.when(has_next, F.col("p_pos") - F.col("t_pos")).cast("int").alias("quarters_down"),
    )


def flags_from_dates(
    series: DataFrame,
    dates: DataFrame,
    keys: str | Sequence[str] = "area",
    label: str = "quarter",
) -> DataFrame:
    """Mark given dates on each series: ``dates`` has ``keys, label, kind`` (``peak``/``trough``).

    Dates not in the series flag nothing; a row may carry both flags. The date list is reduced to
    one row per key and label before the join, so the join cannot multiply series rows.
    """
    ks = _keys(keys)
    marks = dates.groupBy(*ks, label).agg(
        F.max(F.when(F.col("kind") == "peak", 1).otherwise(0)).alias("_p"),
        F.max(F.when(F.col("kind") == "trough", 1).otherwise(0)).alias("_t"),
    )
    return (
        series.join(marks, [*ks, label], "left")
        .withColumn("peak", F.coalesce("_p", F.lit(0)).cast("int"))
        .withColumn("trough", F.coalesce("_t", F.lit(0)).cast("int"))
        .drop("_p", "_t")
    )


__all__ = [
    "cycle_counts",
    "cycle_ids",
    "episode_ids",
    "episode_pace",
    "episode_summary",
    "flags_from_dates",
    "pluck_amplitudes",
    "shift_peaks",
    "turning_point_calendar",
    "whole_series",
]
