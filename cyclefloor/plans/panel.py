"""Panel build: raw observation strings from the flat feed and the API payloads to one quarterly
unemployment-rate panel per area.

Plan: the feed is typed and cleaned (invalid rows go to a quarantine), reduced to the current
vintage per ``(series_id, date)`` by one aggregate, and joined with the payload observations of each
series' latest usable fetch. Each series is summed per quarter where its values were chosen. The sums
then map to areas through the series' latest catalog entry (a small per-series table; AQE broadcasts
it when its measured size allows) and give the exact mean per area and quarter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.functions.periods import quarter_label
from cyclefloor.operators.observations import (
    clean_observations,
    current_values,
    means_of_areas,
    quarantine_observations,
    quarterly_sums,
    values_on_dates,
)
from cyclefloor.session import job_dir, materialize
from cyclefloor.sources.catalog import latest_catalog
from cyclefloor.sources.payloads import latest_payload_observations, payload_quarantine, validate_payloads
from cyclefloor.sources.sinks import commit, new_version, write_parquet
from cyclefloor.sources.tables import read_table

PANEL_SCHEMA = "area STRING, quarter STRING, urate DOUBLE"


def feed_values(observations: DataFrame, as_of=None) -> DataFrame:
    """Current value per series and date from the flat feed (optionally as of a past date)."""
    return current_values(clean_observations(observations), as_of=as_of)


def payload_values(payloads: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Cleaned observations of each series' latest usable fetch (``checked``: the fetches' stored checks)."""
    parsed = latest_payload_observations(payloads, checked).withColumn("loaded_at", F.col("fetched_at"))
    return clean_observations(parsed.select("series_id", "date", "value", "realtime_start", "realtime_end", "loaded_at"))


def panel_from_values(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """``area, quarter, urate`` (with ``quarter_start``) from typed values of several series."""
    return panel_from_sums(quarterly_sums(values), catalog)


def panel_from_sums(sums: DataFrame, catalog: DataFrame, *keys: str) -> DataFrame:
    """The same from sums per series and quarter, for each of ``keys``."""
    return means_of_areas(sums, latest_catalog(catalog), *keys).select(
        *keys, "area", quarter_label("quarter_start").alias("quarter"), "urate", "quarter_start"
    )


def panel_frame(
    observations: DataFrame, payloads: DataFrame | None, catalog: DataFrame, checked: DataFrame | None = None
) -> DataFrame:
    """The quarterly panel, lazily: feed values plus latest-payload values, pooled per area.

    ``checked``: the stored checks of the payloads, if there are any.
    """
    sums = quarterly_sums(feed_values(observations))
    if payloads is not None:
        sums = sums.unionByName(quarterly_sums(payload_values(payloads, checked)))
    return panel_from_sums(sums, catalog)


def vintage_panel(observations: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """The panel as it could have been built on ``as_of`` from the feed values then published."""
    return panel_from_values(feed_values(observations, as_of=as_of), catalog)


def vintage_panels(observations: DataFrame, catalog: DataFrame, dates: Mapping[str, str]) -> DataFrame:
    """:func:`vintage_panel` of several named dates, told apart by ``vintage``; the feed is read once."""
    values = values_on_dates(clean_observations(observations), dates)
    return panel_from_sums(quarterly_sums(values, "vintage"), catalog, "vintage")


def write_panel(spark: SparkSession, panel: DataFrame, base: str) -> str:
    """Publish the panel as a new version under ``base`` and return its folder."""
    run, path = new_version(base)
    write_parquet(panel.select("area", "quarter", "urate"), path)
    commit(spark, base, run)
    return path


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def build_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the panel from the tables in ``root``; write quarantines and the panel; return it.

    Outputs under ``out`` (default: the session's work folder): ``quarantine/observations``,
    ``quarantine/payloads`` and ``panel``, each published as a new committed version, so the
    previous panel stays readable until this one is complete.
    """
    out = out or job_dir(spark, "panel_build")
    obs = read_table(spark, root, "observations")
    payloads = read_table(spark, root, "series_payloads")
    catalog = read_table(spark, root, "series_catalog")
    run, qdir = new_version(f"{out}/quarantine")
    write_parquet(quarantine_observations(obs), f"{qdir}/observations")
    checked = materialize(validate_payloads(payloads))
    write_parquet(payload_quarantine(checked), f"{qdir}/payloads")
    commit(spark, f"{out}/quarantine", run)
    path = write_panel(spark, panel_frame(obs, payloads, catalog, checked), f"{out}/panel")
    return read_panel(spark, path)
