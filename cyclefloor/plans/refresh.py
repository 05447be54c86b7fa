"""Incremental refresh: recompute only the areas whose inputs changed since the last run.

The refreshed store keeps the panel and the gap report partitioned by hash buckets of the area, so the number
of files does not grow with that of areas. It also keeps the parameter table the last run used and the
cut-off time up to which raw rows were taken. A
refresh takes the rows that landed after the cut-off (``loaded_at``, ``fetched_at``,
``updated_at``), finds the series they belong to, the areas those series feed under the old and
the new catalog, and the areas whose parameter rows changed. Those areas are recomputed from all
of their rows, because one new row can revise an area's whole history (its threshold, turning
points and floor), and only their partitions are replaced. Other areas' rows stay as they are, and
partitions without a changed area are not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.operators.merge import path_exists, read_live, replace_keys
from cyclefloor.plans.gap import REPORT_SCHEMA, gap_report_frame
from cyclefloor.plans.panel import PANEL_SCHEMA, panel_frame
from cyclefloor.session import job_dir, new_run_id
from cyclefloor.sources.catalog import latest_catalog
from cyclefloor.sources.sinks import REPORT_COLUMNS, commit, current_dir, new_version
from cyclefloor.sources.tables import AREA_PARAMETERS, read_table


class Inputs:
    """The raw tables of one refresh."""

    def __init__(self, observations: DataFrame, payloads: DataFrame, catalog: DataFrame, params: DataFrame):
        self.observations = observations
        self.payloads = payloads
        self.catalog = catalog
        self.params = params

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Inputs:
        return cls(*(read_table(spark, root, t) for t in
                     ("observations", "series_payloads", "series_catalog", "area_parameters")))

    def up_to(self, cutoff) -> Inputs:
        """The rows that had landed by ``cutoff``."""
        t = F.lit(cutoff).cast("timestamp_ntz")
        return Inputs(
            self.observations.filter(F.col("loaded_at") <= t),
            self.payloads.filter(F.col("fetched_at") <= t),
            self.catalog.filter(F.col("updated_at") <= t),
            self.params,
        )

    def latest_time(self):
        """The latest landing time over the three timed tables."""
        row = self.observations.agg(F.max("loaded_at")).first()[0]
        pay = self.payloads.agg(F.max("fetched_at")).first()[0]
        cat = self.catalog.agg(F.max("updated_at")).first()[0]
        return max(t for t in (row, pay, cat) if t is not None)


def _write_state(spark: SparkSession, store: str, params: DataFrame, cutoff) -> None:
    run, folder = new_version(f"{store}/state")
    params.write.parquet(f"{folder}/params")
    spark.createDataFrame([(cutoff,)], "cutoff TIMESTAMP_NTZ").write.parquet(f"{folder}/cutoff")
    commit(spark, f"{store}/state", run)


def _state(spark: SparkSession, store: str):
    folder = current_dir(spark, f"{store}/state")
    params = spark.read.schema(AREA_PARAMETERS).parquet(f"{folder}/params")
    cutoff = spark.read.schema("cutoff TIMESTAMP_NTZ").parquet(f"{folder}/cutoff").first()[0]
    return params, cutoff


def _replace_areas(
    spark: SparkSession, store: str, panel: DataFrame, params: DataFrame, areas: DataFrame | None = None
) -> None:
    """Make ``panel`` and its gap report the stored rows of ``areas`` (default: those in the panel)."""
    staged = f"{store}/staging/{new_run_id()}"
    panel.select("area", "quarter", "urate").write.parquet(f"{staged}/panel")
    panel = spark.read.schema(PANEL_SCHEMA).parquet(f"{staged}/panel")
    gap_report_frame(panel, params).write.parquet(f"{staged}/report")
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{staged}/report")
    for name, rows in (("panel", panel), ("report", report)):
        replace_keys(spark, rows, panel if areas is None else areas, f"{store}/{name}", ["area"], ["area"])


def initial_refresh(spark: SparkSession, inputs: Inputs, store: str, cutoff) -> None:
    """Build every area from the given rows into an empty store, and record ``cutoff``."""
    _replace_areas(spark, store, panel_frame(inputs.observations, inputs.payloads, inputs.catalog), inputs.params)
    _write_state(spark, store, inputs.params, cutoff)


def changed_areas(inputs: Inputs, cutoff, old_params: DataFrame) -> DataFrame:
    """Areas fed by any row landed after ``cutoff``, under the old or the new catalog, or whose
    parameter rows differ from ``old_params``."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    series = (
        inputs.observations.filter(F.col("loaded_at") > t).select("series_id")
        .unionByName(inputs.payloads.filter(F.col("fetched_at") > t).select("series_id"))
        .unionByName(inputs.catalog.filter(F.col("updated_at") > t).select("series_id"))
        .distinct()
    )
    new_map = latest_catalog(inputs.catalog).select("series_id", "area")
    old_map = latest_catalog(inputs.catalog.filter(F.col("updated_at") <= t)).select("series_id", "area")
    fed = series.join(new_map, "series_id").select("area").unionByName(
        series.join(old_map, "series_id").select("area")
    )

    def summary(p: DataFrame) -> DataFrame:
        return p.groupBy("area").agg(
            F.sort_array(F.collect_list(F.struct("x_multiplier_choice", "tlb"))).alias("rows")
        )

    a, b = summary(inputs.params).alias("a"), summary(old_params).alias("b")
    moved = a.join(b, "area", "full").filter(~F.col("a.rows").eqNullSafe(F.col("b.rows"))).select("area")
    return fed.unionByName(moved).distinct()


def refresh_changed(spark: SparkSession, inputs: Inputs, store: str, cutoff) -> DataFrame:
    """Recompute the changed areas from all rows, replace their partitions, record ``cutoff``.

    Returns the areas that were recomputed.
    """
    old_params, old_cutoff = _state(spark, store)
    changed = changed_areas(inputs, old_cutoff, old_params).cache()
    entries = latest_catalog(inputs.catalog).select("series_id", "area")
    feeding = entries.join(changed, "area", "left_semi").select("series_id")
    obs = inputs.observations.join(feeding, "series_id", "left_semi")
    pay = inputs.payloads.join(feeding, "series_id", "left_semi")
    panel = panel_frame(obs, pay, inputs.catalog).join(changed, "area", "left_semi")
    _replace_areas(spark, store, panel, inputs.params, changed)
    _write_state(spark, store, inputs.params, cutoff)
    return changed


def read_refreshed(spark: SparkSession, store: str) -> DataFrame:
    """The stored report."""
    return read_live(spark, f"{store}/report", REPORT_SCHEMA).select(*REPORT_COLUMNS)


def default_cutoff(inputs: Inputs):
    """A cut-off that leaves about the last tenth of feed rows as new."""
    micros = inputs.observations.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("t"))
    q = micros.approxQuantile("t", [0.9], 0.001)[0]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(q))


def refresh_changed_areas(spark: SparkSession, root: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Build the store from the rows landed by ``cutoff``, then refresh it with all rows."""
    store = out or f"{job_dir(spark, 'refresh_changed_areas')}/{new_run_id()}"
    inputs = Inputs.read(spark, root)
    cutoff = cutoff or default_cutoff(inputs)
    if not path_exists(spark, f"{store}/state"):
        initial_refresh(spark, inputs.up_to(cutoff), store, cutoff)
    refresh_changed(spark, inputs, store, inputs.latest_time())
    return read_refreshed(spark, store)
