"""Queries over the raw feed, the payloads and the catalog: typing, quarantine, vintages,
resampling and data-quality summaries. Each takes the session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.operators import observations as ops
from cyclefloor.operators import quality
from cyclefloor.plans.panel import panel_frame, vintage_panel
from cyclefloor.session import job_dir
from cyclefloor.sources import payloads as pl
from cyclefloor.sources.catalog import attach_catalog as catalog_lookup
from cyclefloor.sources.catalog import latest_catalog
from cyclefloor.sources.sinks import commit, new_version, write_parquet
from cyclefloor.sources.tables import read_table

# As-of date used by the vintage query when none is given.
DEFAULT_AS_OF = "2020-01-01"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    c = ops.clean_observations(_t(spark, root, "observations"))
    return c.select("series_id", "obs_date", "quarter_start", "level", "realtime_start", "loaded_at")


def quarantine_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unparseable rows with the reason, written as a table and read back."""
    out = out or job_dir(spark, "quarantine_observations")
    run, folder = new_version(out)
    write_parquet(ops.quarantine_observations(_t(spark, root, "observations")), folder)
    commit(spark, out, run)
    return spark.read.schema(
        "series_id STRING, date STRING, value STRING, loaded_at TIMESTAMP_NTZ, reason STRING"
    ).parquet(folder)


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedupe_observations(_t(spark, root, "observations")).select(
        "series_id", "date", "value", "realtime_start", "realtime_end", "loaded_at", "copies"
    )


def attach_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_lookup(
        _t(spark, root, "observations"), _t(spark, root, "series_catalog"), _t(spark, root, "countries")
    )


def resample_mean(spark: SparkSession, root: str) -> DataFrame:
    """Exact quarterly means of every clean row (all vintages and repeats) per area."""
    clean = ops.clean_observations(_t(spark, root, "observations"))
    return ops.quarterly_area_means(clean, latest_catalog(_t(spark, root, "series_catalog"))).select("area", "quarter_start", "urate", "n_values")


def resample_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Exact monthly means of the current values per area."""
    current = ops.current_values(ops.clean_observations(_t(spark, root, "observations")))
    mapped = ops.map_to_areas(current, latest_catalog(_t(spark, root, "series_catalog")))
    return ops.resample_mean(mapped, "month").select("area", "month_start", "urate", "n_values")


def stack_series(spark: SparkSession, root: str) -> DataFrame:
    """Flat-feed rows and parsed payload rows in one long table, every repeat kept."""
    feed = _t(spark, root, "observations").select(
        F.lit("feed").alias("source"), "series_id", "date", "value", "realtime_start", "realtime_end",
        F.lit(None).cast("bigint").alias("fetch_id"), "loaded_at",
    )
    parsed = pl.parse_observations(_t(spark, root, "series_payloads")).select(
        F.lit("payload").alias("source"), "series_id", "date", "value", "realtime_start", "realtime_end",
        "fetch_id",
    )
    return feed.unionByName(parsed, allowMissingColumns=True)


def parse_observations(spark: SparkSession, root: str) -> DataFrame:
    return pl.parse_observations(_t(spark, root, "series_payloads"))


def validate_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every fetch classified; unusable ones also written to a quarantine table for refetching."""
    out = out or job_dir(spark, "validate_payloads")
    checked = pl.validate_payloads(_t(spark, root, "series_payloads")).drop("fetched_at")
    run, folder = new_version(out)
    write_parquet(checked, f"{folder}/fetches")
    back = spark.read.parquet(f"{folder}/fetches")
    write_parquet(back.filter(~F.col("valid")), f"{folder}/quarantine")
    commit(spark, out, run)
    return back


def latest_payload_per_series(spark: SparkSession, root: str) -> DataFrame:
    return pl.latest_payload_per_series(_t(spark, root, "series_payloads"))


def vintage_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The quarterly panel from the feed values published on or before ``as_of``."""
    p = vintage_panel(_t(spark, root, "observations"), _t(spark, root, "series_catalog"), as_of)
    return p.select("area", "quarter", "urate")


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.revision_summary(ops.clean_observations(_t(spark, root, "observations")))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(_t(spark, root, "observations"))


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.panel_quality_report(_t(spark, root, "observations"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_coverage(
        ops.clean_observations(_t(spark, root, "observations")),
        latest_catalog(_t(spark, root, "series_catalog")),
    )


def orphan_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_series(
        _t(spark, root, "observations"), _t(spark, root, "series_payloads"), _t(spark, root, "series_catalog")
    )


def quarter_holes(spark: SparkSession, root: str) -> DataFrame:
    panel = panel_frame(
        _t(spark, root, "observations"), _t(spark, root, "series_payloads"), _t(spark, root, "series_catalog")
    )
    return quality.quarter_holes(panel)


def approx_active_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_active_series(ops.clean_observations(_t(spark, root, "observations")))


def panel_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the built panel to Parquet (a new version) and read it back with its schema."""
    from cyclefloor.plans.panel import build_panel

    return build_panel(spark, root, out=out)
