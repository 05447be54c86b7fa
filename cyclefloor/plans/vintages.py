"""Real-time views: estimates as they could have been made at an earlier time.

``realtime_gap_history`` redoes the estimate on every truncation of each quarterly series;
``turning_point_revisions`` dates the turning points on the panel as published at two dates and
lines the two sets up; ``gap_report_vintage`` does the same with the gap report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.functions.periods import quarter_label
from cyclefloor.operators.floor import date_and_floor
from cyclefloor.operators.observations import clean_observations
from cyclefloor.operators.realtime import realtime_floor, running_threshold
from cyclefloor.operators.series import add_threshold, number_positions
from cyclefloor.operators.spells import vintage_spells
from cyclefloor.operators.turning_points import flag_turning_points, turning_point_rows
from cyclefloor.plans.gap import gap_report_frame
from cyclefloor.plans.panel import vintage_panels
from cyclefloor.plans.quarterly import urate_series
from cyclefloor.session import job_dir, materialize
from cyclefloor.sources.parameters import attach_parameters
from cyclefloor.sources.sinks import commit, new_version, write_parquet
from cyclefloor.sources.tables import read_table

# Default vintage dates compared by the revision query.
DEFAULT_OLD = "2012-01-01"
DEFAULT_NEW = "2020-01-01"
REPORT_AS_OF = "2019-12-31"
ALL_PUBLISHED = "9999-12-31"


def realtime_gap_history(spark: SparkSession, root: str) -> DataFrame:
    """Per area and position: the real-time floor and gap next to the final floor."""
    s = urate_series(spark, root)
    s = running_threshold(s, "urate").select(
        "area", "pos", "quarter", "quarter_start", "urate", "theta", "theta_rt"
    )
    final = date_and_floor(s, "urate", "area").select(
        "area", "pos", "quarter", "urate", "theta_rt", F.col("floor").alias("floor_final")
    )
    rt = realtime_floor(final, "urate", "area")
    return rt.select(
        "area", "pos", "quarter", "urate", "floor_rt",
        (F.col("urate") - F.col("floor_rt")).alias("gap_rt"), "floor_final",
    )


def vintage_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every observation's published values with the time for which each was current, written as Parquet.

    ``operators.spells.published_on`` reads the values of any date from it.
    """
    spells = vintage_spells(clean_observations(read_table(spark, root, "observations")))
    out = out or job_dir(spark, "vintage_history")
    run, folder = new_version(out)
    write_parquet(spells, folder)
    commit(spark, out, run)
    return spark.read.schema(spells.schema).parquet(folder)


def dated_points(panels: DataFrame, params: DataFrame) -> DataFrame:
    """``vintage, area, quarter, kind`` of the turning points of panels ``vintage, area, quarter_start, urate``."""
    keys = ["vintage", "area"]
    rows = attach_parameters(panels.select(*keys, "quarter_start", "urate"), params)
    rows = add_threshold(number_positions(rows, keys), "urate", keys=keys).select(
        *keys, "pos", "quarter_start", "urate", "theta"
    )
    flagged = flag_turning_points(rows, "urate", keys)
    return turning_point_rows(flagged).select(*keys, quarter_label("quarter_start").alias("quarter"), "kind")


def turning_point_revisions(
    spark: SparkSession, root: str, old: str = DEFAULT_OLD, new: str = DEFAULT_NEW
) -> DataFrame:
    """Turning points present at either vintage date, flagged by where they appear."""
    obs = read_table(spark, root, "observations")
    catalog = read_table(spark, root, "series_catalog")
    params = read_table(spark, root, "area_parameters")
    points = dated_points(vintage_panels(obs, catalog, {"old": old, "new": new}), params)
    return points.groupBy("area", "quarter", "kind").agg(
        F.bool_or(F.col("vintage") == "old").alias("in_old"), F.bool_or(F.col("vintage") == "new").alias("in_new")
    )


def gap_report_vintage(
    spark: SparkSession,
    root: str,
    as_of: str = REPORT_AS_OF,
    excluded: Sequence[str] = (),
    out: str | None = None,
) -> DataFrame:
    """The gap report as it would have looked on ``as_of``, next to the gap estimated from all data.

    Each report has its own thresholds, turning points and floors. One row per area and quarter of
    the earlier report; the revised gap is null where the later report has none. Written as Parquet.
    """
    obs = read_table(spark, root, "observations")
    catalog = read_table(spark, root, "series_catalog")
    params = read_table(spark, root, "area_parameters")
    panels = materialize(vintage_panels(obs, catalog, {"then": as_of, "now": ALL_PUBLISHED}))

    def report(vintage: str) -> DataFrame:
        return gap_report_frame(panels.filter(F.col("vintage") == vintage).drop("vintage"), params, excluded)

    revised = report("now").select("area", "quarter", F.col("urate_gap").alias("urate_gap_revised"))
    compared = report("then").join(revised, ["area", "quarter"], "left").select(
        "area", "quarter", "urate", "urate_ceiling", "urate_gap", "urate_gap_ratio", "urate_peak", "urate_trough",
        "urate_gap_revised", (F.col("urate_gap_revised") - F.col("urate_gap")).alias("gap_revision"),
    )
    out = out or job_dir(spark, "gap_report_vintage")
    run, folder = new_version(out)
    write_parquet(compared, folder)
    commit(spark, out, run)
    return spark.read.schema(compared.schema).parquet(folder)
