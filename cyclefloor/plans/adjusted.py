"""Gap report in which series that were published without seasonal adjustment are adjusted first.

Seasonal swings of an unadjusted series can be large enough to be dated as cycles. Each such series gets
twelve monthly factors of its own, which are taken from its values before series are pooled per area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclefloor.functions.arith import exact_difference
from cyclefloor.functions.periods import quarter_label
from cyclefloor.operators.observations import quarantine_observations, resample_mean
from cyclefloor.operators.seasonal import centred_trend, seasonal_factors
from cyclefloor.plans.gap import gap_report_frame
from cyclefloor.plans.panel import feed_values, payload_values
from cyclefloor.session import job_dir, materialize
from cyclefloor.sources.catalog import latest_catalog
from cyclefloor.sources.payloads import payload_quarantine, validate_payloads
from cyclefloor.sources.sinks import commit, new_version, write_parquet
from cyclefloor.sources.tables import read_table

UNADJUSTED = "NSA"


def series_factors(values: DataFrame) -> DataFrame:
    """One row per series that has seasonal factors: ``factors``, twelve of them, with six decimals."""
    monthly = resample_mean(values, "month", ("series_id",))
    factors = seasonal_factors(centred_trend(monthly, "urate", "series_id"), "urate", "series_id")
    each = F.struct("month", F.round("factor", 6).cast("decimal(20,6)").alias("factor"))
    in_order = F.transform(F.array_sort(F.collect_list(each)), lambda x: x["factor"])
    return factors.filter(F.col("factor").isNotNull()).groupBy("series_id").agg(in_order.alias("factors"))


def adjusted_panel(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """``area, quarter, urate, adjusted`` from typed values of several series.

    ``values`` is read twice and should be stored. The factors of a series travel with its catalog entry,
    so its values are joined once.
    """
    entries = latest_catalog(catalog).select("series_id", "area", "seasonal_adjustment")
    unadjusted = entries.filter(F.col("seasonal_adjustment") == UNADJUSTED).select("series_id")
    factors = series_factors(values.join(unadjusted, "series_id", "left_semi"))
    rows = values.join(entries.join(factors, "series_id", "left").select("series_id", "area", "factors"), "series_id")
    factor = F.get("factors", F.month("obs_date") - 1)
    rows = rows.withColumn("adjusted", F.col("factors").isNotNull()).withColumn(
        "exact", F.when(F.col("adjusted"), exact_difference("exact", factor)).otherwise(F.col("exact"))
    )
    pooled = resample_mean(rows, "quarter", others=(F.bool_or("adjusted").alias("adjusted"),))
    return pooled.select("area", quarter_label("quarter_start").alias("quarter"), "urate", "adjusted")


def adjusted_gap_report(
    spark: SparkSession, root: str, out: str | None = None, excluded: Sequence[str] = ()
) -> DataFrame:
    """The gap report over adjusted levels; ``adjusted`` tells whether any value of the quarter was.

    One committed version holds ``quarantine/`` and ``report``. Areas without unadjusted series have the
    rows of the plain gap report.
    """
    out = out or job_dir(spark, "adjusted_gap_report")
    observations = read_table(spark, root, "observations")
    payloads = read_table(spark, root, "series_payloads")
    run, folder = new_version(out)
    write_parquet(quarantine_observations(observations), f"{folder}/quarantine/observations")
    checked = materialize(validate_payloads(payloads))
    write_parquet(payload_quarantine(checked), f"{folder}/quarantine/payloads")
    columns = ["series_id", "obs_date", "level", "exact"]
    values = feed_values(observations).select(columns).union(payload_values(payloads, checked).select(columns))
    values = materialize(values.filter(F.col("level").isNotNull()))
    panel = materialize(adjusted_panel(values, read_table(spark, root, "series_catalog")))
    report = gap_report_frame(panel, read_table(spark, root, "area_parameters"), excluded)
    report = report.join(panel.select("area", "quarter", "adjusted"), ["area", "quarter"])
    write_parquet(report, f"{folder}/report")
    commit(spark, out, run)
    return spark.read.schema(report.schema).parquet(f"{folder}/report")
