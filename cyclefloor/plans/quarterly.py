"""Queries over the quarterly source, one function per operator of the cycle-dating chain.

Each function takes the session and the folder holding the tables and returns a DataFrame. The
series of a measure is the area's rows with a real level (neither null nor NaN), exact repeated rows
once, ordered by quarter with letter case ignored, numbered ``pos = 0 .. N-1``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclefloor.functions.periods import canonical_quarter, quarter_label
from cyclefloor.operators import asymmetry, cycles
from cyclefloor.operators.floor import borrowed_floor, date_and_floor, floor_from_peaks, gap_columns
from cyclefloor.operators.interpolation import clamp, edge_slopes as chord_slopes, fill_floor
from cyclefloor.operators.series import (
    add_threshold,
    distinct_quarterly_rows,
    first_difference as difference,
    has_level,
    measure_series,
    number_positions,
    trim_start as cut_at_start,
)
from cyclefloor.operators.turning_points import flag_turning_points as scan_flags
from cyclefloor.operators.turning_points import turning_point_rows
from cyclefloor.session import job_dir, materialize
from cyclefloor.sources.parameters import attach_parameters
from cyclefloor.sources.sinks import commit, new_version, one_file_per_key
from cyclefloor.sources.tables import read_table

MEASURES = ("urate", "ln_lforce", "ln_nks")
# Threshold multipliers tried by the sensitivity table unless others are given.
SENSITIVITY_GRID = (0.25, 0.5, 1.0, 1.5, 2.0)


def urate_series(spark: SparkSession, root: str, diff: bool = False, params: bool = True) -> DataFrame:
    """The urate series of every area, with ``theta`` (and ``urate_diff`` when asked)."""
    s = measure_series(read_table(spark, root, "quarterly_measures"), "urate")
    if diff:
        s = difference(s, "urate")
    if params:
        s = attach_parameters(s, read_table(spark, root, "area_parameters"))
        s = add_threshold(s, "urate")
    return s


def _flagged(spark: SparkSession, root: str, diff: bool = False) -> DataFrame:
    s = urate_series(spark, root, diff=diff)
    cols = ["area", "pos", "quarter", "quarter_start", "urate", "theta"] + (["urate_diff"] if diff else [])
    return scan_flags(s.select(*cols), "urate", "area")


def series_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per area: series length, multiplier, threshold and the threshold rounded for display."""
    s = urate_series(spark, root)
    return s.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("multiplier").alias("multiplier"),
        F.first("theta").alias("theta"),
    ).withColumn("theta_2dp", F.bround("theta", 2))


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    s = difference(measure_series(read_table(spark, root, "quarterly_measures"), "urate"), "urate")
    return s.select("area", "quarter", "pos", "urate", "urate_diff")


def trim_start(spark: SparkSession, root: str) -> DataFrame:
    """Quarters on or after each area's start bound, renumbered; differences taken before the cut."""
    s = difference(measure_series(read_table(spark, root, "quarterly_measures"), "urate"), "urate")
    s = attach_parameters(s, read_table(spark, root, "area_parameters"))
    return cut_at_start(s).select("area", "quarter", "pos", "urate", "urate_diff")


def turning_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per peak (low of the rate) and trough (high), confirmed by the area's threshold."""
    return turning_point_rows(_flagged(spark, root)).select("area", "pos", "quarter", "kind", "urate")


def shift_peaks(spark: SparkSession, root: str, h: int = -1) -> DataFrame:
    f = cycles.shift_peaks(_flagged(spark, root), h, "area")
    return f.select("area", "pos", "peak", "trough", "peak_lb", F.col("trough").alias("trough_lb"))


def episode_ids(spark: SparkSession, root: str) -> DataFrame:
    f = cycles.episode_ids(_flagged(spark, root), "area")
    f = cycles.shift_peaks(f, -1, "area")
    f = cycles.episode_ids(f, "area", "peak_lb", "trough", out="epi_lb")
    return f.select("area", "pos", "peak", "trough", "epi", "epi_lb")


def cycle_ids(spark: SparkSession, root: str) -> DataFrame:
    f = cycles.cycle_ids(_flagged(spark, root), "area")
    f = cycles.shift_peaks(f, -1, "area")
    f = cycles.cycle_ids(f, "area", "peak_lb", out="cepi_lb")
    return f.select("area", "pos", "peak", "cepi", "cepi_lb")


def episode_pace(spark: SparkSession, root: str) -> DataFrame:
    f = cycles.episode_ids(_flagged(spark, root, diff=True), "area")
    f = cycles.episode_pace(f, "urate_diff", "area")
    return f.select("area", "pos", "epi", "urate_diff", "pace")


def episode_summary(spark: SparkSession, root: str) -> DataFrame:
    f = cycles.episode_ids(_flagged(spark, root, diff=True), "area")
    f = cycles.episode_pace(f, "urate_diff", "area")
    return cycles.episode_summary(f, "area")


def turning_point_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cycles.turning_point_calendar(_flagged(spark, root), "area")


def cycle_counts(spark: SparkSession, root: str) -> DataFrame:
    f = cycles.cycle_ids(cycles.episode_ids(_flagged(spark, root), "area"), "area")
    return cycles.cycle_counts(f, "area")


def pluck_amplitudes(spark: SparkSession, root: str) -> DataFrame:
    return cycles.pluck_amplitudes(_flagged(spark, root), "urate", "area")


def pluck_asymmetry_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether a rise's size predicts the fall after it, and a fall's the next rise, per area and over all."""
    return asymmetry.least_squares(asymmetry.swing_pairs(pluck_amplitudes(spark, root)))


def edge_slopes(spark: SparkSession, root: str) -> DataFrame:
    return chord_slopes(_flagged(spark, root), "area", "peak", "urate")


def _fills(spark: SparkSession, root: str) -> DataFrame:
    return fill_floor(_flagged(spark, root), "area", "peak", "urate", prefix="f")


def interpolate_quadratic(spark: SparkSession, root: str) -> DataFrame:
    return _fills(spark, root).select("area", "pos", "urate", F.col("f_quadratic").alias("value"))


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    return _fills(spark, root).select("area", "pos", "urate", F.col("f_linear").alias("value"))


def interpolate_carry(spark: SparkSession, root: str) -> DataFrame:
    return _fills(spark, root).select("area", "pos", "urate", F.col("f_carry").alias("value"))


def interpolate_auto(spark: SparkSession, root: str) -> DataFrame:
    return _fills(spark, root).select(
        "area", "pos", F.col("f_method").alias("method"), F.col("f_auto").alias("value")
    )


def extrapolate_edges(spark: SparkSession, root: str) -> DataFrame:
    return _fills(spark, root).select("area", "pos", "urate", F.col("f_extended").alias("floor"))


def clamp_floor(spark: SparkSession, root: str) -> DataFrame:
    f = _fills(spark, root)
    return f.select(
        "area", "pos", "urate", F.col("f_extended").alias("floor_raw"),
        clamp("f_extended", "urate").alias("floor"),
    )


def _annotated(spark: SparkSession, root: str, bound: bool, hard_bound: bool = True) -> DataFrame:
    s = urate_series(spark, root, diff=True).select(
        "area", "pos", "quarter", "quarter_start", "urate", "urate_diff", "theta"
    )
    return date_and_floor(s, "urate", "area", diff="urate_diff", hard_bound=hard_bound, bound=bound)


def estimate_floor(spark: SparkSession, root: str, hard_bound: bool = True) -> DataFrame:
    """Every series row with its turning points, phases, pace and floor."""
    a = _annotated(spark, root, bound=False, hard_bound=hard_bound)
    return a.select(
        "area", "pos", "quarter", "urate",
        F.col("peak").alias("urate_peak"), F.col("trough").alias("urate_trough"),
        F.col("epi").alias("urate_epi"), F.col("cepi").alias("urate_cepi"),
        F.col("pace").alias("urate_pace"), F.col("floor").alias("urate_ceiling"),
    )


def floor_bound(spark: SparkSession, root: str) -> DataFrame:
    """The timing-shifted bound: every peak one row earlier, troughs unshifted."""
    a = _annotated(spark, root, bound=True)
    return a.select(
        "area", "pos",
        F.col("peak_lb").alias("urate_peak_lb"), F.col("trough_lb").alias("urate_trough_lb"),
        F.col("epi_lb").alias("urate_epi_lb"), F.col("cepi_lb").alias("urate_cepi_lb"),
        F.col("pace_lb").alias("urate_pace_lb"), F.col("floor_lb").alias("urate_ceiling_lb"),
    )


def coalescing_merge(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer alignment on ``keys``; a column on both sides takes the left value unless null."""
    ks = list(keys)
    l_, r_ = left.alias("l"), right.alias("r")
    joined = l_.join(r_, ks, "full")
    cols = []
    for c in dict.fromkeys([*left.columns, *right.columns]):
        if c in ks:
            continue
        if c in left.columns and c in right.columns:
            cols.append(F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c))
        elif c in left.columns:
            cols.append(F.col(f"l.{c}").alias(c))
        else:
            cols.append(F.col(f"r.{c}").alias(c))
    return joined.select(*ks, *cols)


def merge_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Point and bound estimates aligned on area and quarter, the point estimate winning.

    Both estimates come from one annotation, saved once, so the merge reads it twice instead of
    dating every series twice.
    """
    a = materialize(_annotated(spark, root, bound=True))
    point = a.select("area", "quarter", "urate", F.col("peak").alias("urate_peak"),
                     F.col("floor").alias("urate_ceiling"))
    bound = a.select("area", "quarter", "urate", F.col("peak_lb").alias("urate_peak_lb"),
                     F.col("floor_lb").alias("urate_ceiling_lb"))
    return coalescing_merge(point, bound, ["area", "quarter"]).select(
        "area", "quarter", "urate", "urate_peak", "urate_ceiling", "urate_peak_lb", "urate_ceiling_lb"
    )


def flag_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Mark stand-in dates: each area's peak dates are the quarters at its series minimum, trough
    dates those at its maximum."""
    s = measure_series(read_table(spark, root, "quarterly_measures"), "urate")
    w = Window.partitionBy("area")
    marked = s.withColumn("_min", F.min("urate").over(w)).withColumn("_max", F.max("urate").over(w))
    dates = marked.filter(F.col("urate") == F.col("_min")).select(
        "area", "quarter", F.lit("peak").alias("kind")
    ).unionByName(
        marked.filter(F.col("urate") == F.col("_max")).select("area", "quarter", F.lit("trough").alias("kind"))
    )
    return cycles.flags_from_dates(s, dates, "area").select("area", "pos", "quarter", "peak", "trough")


def threshold_sensitivity(
    spark: SparkSession, root: str, grid: Sequence[float] = SENSITIVITY_GRID
) -> DataFrame:
    """Turning-point counts per area under a grid of multipliers.

    Each series is repeated once per multiplier by exploding a literal array (no join), and the
    scan runs per (area, multiplier).
    """
    s = measure_series(read_table(spark, root, "quarterly_measures"), "urate")
    s = s.withColumn("multiplier", F.explode(F.array(*[F.lit(float(g)) for g in grid])))
    s = add_threshold(s, "urate", keys=["area", "multiplier"])
    f = scan_flags(
        s.select("area", "multiplier", "pos", "quarter_start", "urate", "theta"), "urate", ["area", "multiplier"]
    )
    first_peak = F.min(F.when(F.col("peak") == 1, F.struct("pos", quarter_label("quarter_start").alias("l"))))
    return f.groupBy("area", "multiplier").agg(
        F.sum("peak").cast("int").alias("n_peaks"),
        F.sum("trough").cast("int").alias("n_troughs"),
        first_peak.getField("l").alias("first_peak"),
    )


def long_measures(qm: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``area, quarter, quarter_start, measure, level``: one row per area, quarter and measure
    with a real level, exact repeated source rows once."""
    rows = distinct_quarterly_rows(qm)
    long = rows.unpivot(["area", "quarter", "quarter_start"], list(measures), "measure", "level")
    return long.filter(has_level("level"))


def measures_series(spark: SparkSession, root: str, trim: bool = False,
                    measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every measure's series per area, numbered and with its own threshold."""
    long = long_measures(read_table(spark, root, "quarterly_measures"), measures)
    long = attach_parameters(long, read_table(spark, root, "area_parameters"))
    if trim:
        long = long.filter(F.col("start_quarter").isNull() | (F.col("quarter_start") >= F.col("start_quarter")))
    long = number_positions(long, ["area", "measure"])
    long = add_threshold(long, "level", keys=["area", "measure"])
    return long.select("area", "measure", "pos", "quarter", "quarter_start", "level", "theta")


def _measure_floors(spark: SparkSession, root: str, trim: bool, borrow: bool,
                    measures: Sequence[str] = MEASURES, hard_bound: bool | Collection[str] = True) -> DataFrame:
    s = measures_series(spark, root, trim=trim, measures=measures)
    keys = ["area", "measure"]
    flagged = scan_flags(s, "level", keys)
    if borrow:
        return borrowed_floor(flagged, "level", ["area"], keys, hard_bound=hard_bound)
    return floor_from_peaks(flagged, keys, "level", "peak", "floor")


def multi_measure_floor(spark: SparkSession, root: str) -> DataFrame:
    """Floors of urate, ln_lforce and ln_nks per area and quarter, each measure dated on its own.

    Quarters in which every measure is missing stay, with null floors. A measure's columns are taken as one
    struct: Spark then sorts the rows, which needs far less memory than a hash table of all quarters."""
    f = _measure_floors(spark, root, trim=False, borrow=False)
    wide = f.groupBy("area", "quarter").pivot("measure", list(MEASURES)).agg(
        F.first(F.struct("floor", "peak"))
    )
    rows = read_table(spark, root, "quarterly_measures")
    quarters = rows.select("area", canonical_quarter("quarter").alias("quarter")).distinct()
    return quarters.join(wide, ["area", "quarter"], "left").select(
        "area", "quarter",
        *[F.col(f"{m}.floor").alias(f"{m}_ceiling") for m in MEASURES],
        *[F.col(f"{m}.peak").cast("int").alias(f"{m}_peak") for m in MEASURES],
    )


def borrow_peaks(spark: SparkSession, root: str) -> DataFrame:
    """ln_lforce floors; a series without turning points takes urate's peaks at the same quarters."""
    f = _measure_floors(spark, root, trim=False, borrow=True, measures=("urate", "ln_lforce"))
    return f.filter(F.col("measure") == "ln_lforce").select(
        "area", "quarter", F.col("level").alias("ln_lforce"), "borrowed",
        F.col("eff_peak").alias("peak"), "floor", "floor_lb",
    )


def multi_measure_gap_frame(
    spark: SparkSession, root: str, hard_bound: bool | Collection[str] = True
) -> DataFrame:
    """Levels, floors and gaps of every measure; ``hard_bound`` may name the measures to cap."""
    f = _measure_floors(spark, root, trim=True, borrow=True, hard_bound=hard_bound)
    f = gap_columns(f, "level", "floor", "gap", "_ratio")
    return f.select(
        "area", "quarter", "measure", "level", F.col("eff_peak").alias("peak"), "trough",
        "floor", "floor_lb", "gap",
    )


def multi_measure_gap_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gap report for every measure; written as Parquet partitioned by area and read back."""
    out = out or job_dir(spark, "multi_measure_gap_report")
    run, folder = new_version(out)
    one_file_per_key(multi_measure_gap_frame(spark, root), "area", "measure", "quarter").parquet(folder)
    commit(spark, out, run)
    back = spark.read.schema(
        "quarter STRING, measure STRING, level DOUBLE, peak INT, trough INT, floor DOUBLE, "
        "floor_lb DOUBLE, gap DOUBLE, area STRING"
    ).parquet(folder)
    return back.select("area", "quarter", "measure", "level", "peak", "trough", "floor", "floor_lb", "gap")


def excess_unemployed(spark: SparkSession, root: str) -> DataFrame:
    """People unemployed beyond the cyclical floor in each quarter, over all areas.

    ``slack_rate`` is their share of the labour force, in percent. Areas without a gap or without a
    known labour force in a quarter are left out of it.
    """

    def of(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    areas = (
        multi_measure_gap_frame(spark, root)
        .groupBy("area", canonical_quarter("quarter").alias("quarter"))
        .agg(of("urate", "gap").alias("gap"), of("ln_lforce", "level").alias("ln_lforce"))
        .filter(F.col("gap").isNotNull() & F.col("ln_lforce").isNotNull() & ~F.isnan("ln_lforce"))
        .withColumn("persons", F.exp("ln_lforce"))
    )
    return (
        areas.groupBy("quarter")
        .agg(
            F.count("area").alias("n_areas"),
            F.sum("persons").alias("labour_force"),
            F.sum(F.col("persons") * F.col("gap") / 100).alias("excess_unemployed"),
        )
        .withColumn("slack_rate", 100 * F.col("excess_unemployed") / F.col("labour_force"))
    )


def exclude_keys(spark: SparkSession, root: str, excluded: Sequence[str] = ()) -> DataFrame:
    """quarterly_measures rows whose area is not in ``excluded`` (exact match), columns unchanged."""
    qm = read_table(spark, root, "quarterly_measures")
    return qm.filter(~F.col("area").isin(list(excluded))) if excluded else qm


def quarter_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct label with its quarter's first day and canonical spelling."""
    from cyclefloor.functions.periods import quarter_start_from_label

    labels = read_table(spark, root, "quarterly_measures").select("quarter").distinct()
    return labels.select(
        "quarter",
        quarter_start_from_label("quarter").alias("quarter_start"),
        canonical_quarter("quarter").alias("label"),
    )


def attach_parameters_query(spark: SparkSession, root: str) -> DataFrame:
    """Every quarterly row with its area's multiplier and start bound; fails on a bad key."""
    qm = read_table(spark, root, "quarterly_measures").select("area", "quarter", "urate")
    return attach_parameters(qm, read_table(spark, root, "area_parameters")).select(
        "area", "quarter", "urate", "multiplier", "start_quarter"
    )


def read_parameters(spark: SparkSession, root: str) -> DataFrame:
    from cyclefloor.sources.parameters import read_parameters as typed

    return typed(read_table(spark, root, "area_parameters"))
