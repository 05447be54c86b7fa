"""Gap report: how far each area's unemployment rate sits above its cyclical floor.

Per area the panel is cut at the area's start bound, renumbered, dated with the area's multiplier,
floored with the hard bound on, and compared with its floor. The combined report is written once as
Parquet; the CSV and the per-area outputs are then written from that table, so the estimation runs
once however many sinks follow. Everything a run writes lives in one version folder that is
committed only after the last write succeeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.functions.periods import quarter_start_from_label
from cyclefloor.operators.floor import date_and_floor, gap_columns
from cyclefloor.operators.series import add_threshold, number_positions
from cyclefloor.plans.panel import panel_frame, read_panel
from cyclefloor.session import job_dir, materialize
from cyclefloor.sources.parameters import attach_parameters
from cyclefloor.sources.sinks import (
    REPORT_COLUMNS,
    commit,
    new_version,
    read_report_csv,
    write_by_key,
    write_parquet,
    write_report_csv,
)
from cyclefloor.sources.tables import read_table

REPORT_SCHEMA = (
    "area STRING, quarter STRING, urate_gap DOUBLE, urate_gap_ratio DOUBLE, urate DOUBLE, "
    "urate_ceiling DOUBLE, urate_peak INT, urate_trough INT"
)


def gap_report_frame(
    panel: DataFrame, params: DataFrame, excluded: Sequence[str] = (), hard_bound: bool = True
) -> DataFrame:
    """The report, lazily, from a panel ``area, quarter, urate`` and the parameter table.

    Excluded areas are removed before estimation (estimates are per area, so the others do not
    change). An area with no or several parameter rows fails the job.
    """
    rows = panel.select("area", "quarter", "urate")
    if excluded:
        rows = rows.filter(~F.col("area").isin(list(excluded)))
    rows = rows.withColumn("quarter_start", quarter_start_from_label("quarter"))
    rows = attach_parameters(rows, params)
    rows = rows.filter(
        F.col("start_quarter").isNull() | (F.col("quarter_start") >= F.col("start_quarter"))
    )
    rows = number_positions(rows, "area")
    rows = add_threshold(rows, "urate").select(
        "area", "pos", "quarter", "quarter_start", "urate", "theta"
    )
    annotated = date_and_floor(rows, "urate", "area", hard_bound=hard_bound)
    report = gap_columns(annotated, "urate", "floor", "urate_gap", "urate_gap_ratio")
    return report.select(
        "area",
        "quarter",
        "urate_gap",
        "urate_gap_ratio",
        "urate",
        F.col("floor").alias("urate_ceiling"),
        F.col("peak").alias("urate_peak"),
        F.col("trough").alias("urate_trough"),
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def write_report_outputs(spark: SparkSession, report: DataFrame, folder: str) -> DataFrame:
    """Write the combined Parquet, then the CSV and per-area outputs from it; return the combined."""
    write_parquet(report.select(*REPORT_COLUMNS), f"{folder}/report")
    combined = read_report(spark, f"{folder}/report")
    write_report_csv(combined, f"{folder}/report_csv", single_file=False)
    write_by_key(combined, f"{folder}/by_area_parquet", f"{folder}/by_area_csv")
    return combined


def report_from_tables(spark: SparkSession, root: str, excluded: Sequence[str] = ()) -> DataFrame:
    """The gap report, lazily, from the raw tables in ``root``."""
    panel = panel_frame(
        read_table(spark, root, "observations"),
        read_table(spark, root, "series_payloads"),
        read_table(spark, root, "series_catalog"),
    )
    return gap_report_frame(panel, read_table(spark, root, "area_parameters"), excluded)


def gap_report(
    spark: SparkSession, root: str, out: str | None = None, excluded: Sequence[str] = ()
) -> DataFrame:
    """Gap report from the raw tables in ``root``; writes all report outputs; returns the report."""
    out = out or job_dir(spark, "gap_report")
    run, folder = new_version(out)
    combined = write_report_outputs(spark, report_from_tables(spark, root, excluded), folder)
    commit(spark, out, run)
    return combined


def full_refresh(
    spark: SparkSession, root: str, out: str | None = None, excluded: Sequence[str] = ()
) -> DataFrame:
    """Panel build then gap report, end to end, in one committed version.

    The version folder holds ``quarantine/``, ``panel``, ``report``, ``report_csv``,
    ``by_area_parquet`` and ``by_area_csv``. Readers see the new outputs only once all are written.
    """
    from cyclefloor.operators.observations import quarantine_observations
    from cyclefloor.sources.payloads import payload_quarantine, validate_payloads

    out = out or job_dir(spark, "full_refresh")
    obs = read_table(spark, root, "observations")
    payloads = read_table(spark, root, "series_payloads")
    catalog = read_table(spark, root, "series_catalog")
    run, folder = new_version(out)
    write_parquet(quarantine_observations(obs), f"{folder}/quarantine/observations")
    checked = materialize(validate_payloads(payloads))
    write_parquet(payload_quarantine(checked), f"{folder}/quarantine/payloads")
    write_parquet(panel_frame(obs, payloads, catalog, checked).select("area", "quarter", "urate"), f"{folder}/panel")
    panel = read_panel(spark, f"{folder}/panel")
    report = gap_report_frame(panel, read_table(spark, root, "area_parameters"), excluded)
    combined = write_report_outputs(spark, report, folder)
    commit(spark, out, run)
    return combined


def export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The combined report as one CSV with a header, read back with its schema."""
    out = out or job_dir(spark, "export_csv")
    run, folder = new_version(out)
    write_report_csv(report_from_tables(spark, root), f"{folder}/report.csv")
    commit(spark, out, run)
    return read_report_csv(spark, f"{folder}/report.csv")


def read_gap_report_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read back the CSV that ``export_csv`` writes from these tables."""
    return export_csv(spark, root, out)


def export_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-area Parquet and CSV outputs (incomplete rows dropped), read back and stacked."""
    out = out or job_dir(spark, "export_by_key")
    run, folder = new_version(out)
    write_by_key(materialize(report_from_tables(spark, root)), f"{folder}/parquet", f"{folder}/csv")
    commit(spark, out, run)
    back = spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/parquet")
    return back.select(*REPORT_COLUMNS)
