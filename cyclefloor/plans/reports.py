"""Reports built on the gap report: current slack, rankings, quantiles, rollups and diffusion.

Each computes the gap report from the raw tables in the same plan (no intermediate write) and
aggregates it. Per-quarter rankings are taken in two stages (within hash buckets of areas, then
across the bucket winners), so a quarter holding very many areas is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclefloor.functions.periods import quarter_start_from_label
from cyclefloor.plans.gap import gap_report_frame
from cyclefloor.plans.panel import panel_frame
from cyclefloor.sources.catalog import latest_catalog
from cyclefloor.sources.tables import read_table

# Hash buckets per quarter for the first stage of the top-k ranking.
RANK_BUCKETS = 64


def report(spark: SparkSession, root: str) -> DataFrame:
    panel = panel_frame(
        read_table(spark, root, "observations"),
        read_table(spark, root, "series_payloads"),
        read_table(spark, root, "series_catalog"),
    )
    return gap_report_frame(panel, read_table(spark, root, "area_parameters"))


def area_countries(catalog: DataFrame) -> DataFrame:
    """Each area's country code: the smallest non-null iso3 among its series' latest entries."""
    return (
        latest_catalog(catalog)
        .groupBy("area")
        .agg(F.min("iso3").alias("iso3"))
        .filter(F.col("iso3").isNotNull())
    )


def latest_gap_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Each area's most recent quarter with its gap and the positions since its last peak."""
    r = report(spark, root).withColumn("_q", quarter_start_from_label("quarter"))
    w = Window.partitionBy("area").orderBy("_q")
    r = r.withColumn("_pos", F.row_number().over(w) - 1)
    last = r.groupBy("area").agg(
        F.max(F.struct("_q", "_pos", "quarter", "urate", "urate_ceiling", "urate_gap", "urate_gap_ratio")).alias("_r"),
        F.max(F.when(F.col("urate_peak") == 1, F.col("_pos"))).alias("_peak"),
    )
    return last.select(
        "area",
        F.col("_r.quarter").alias("quarter"),
        F.col("_r.urate").alias("urate"),
        F.col("_r.urate_ceiling").alias("urate_ceiling"),
        F.col("_r.urate_gap").alias("urate_gap"),
        F.col("_r.urate_gap_ratio").alias("urate_gap_ratio"),
        (F.col("_r._pos") - F.col("_peak")).cast("int").alias("quarters_since_peak"),
    )


def top_slack_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the largest gap per quarter (ties by area), ranked 1..k."""
    r = report(spark, root).filter(F.col("urate_gap").isNotNull())
    order = [F.col("urate_gap").desc(), F.col("area").asc()]
    bucket = F.pmod(F.xxhash64("area"), F.lit(RANK_BUCKETS))
    stage1 = r.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("quarter", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = stage1.withColumn("rank", F.row_number().over(Window.partitionBy("quarter").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "quarter", F.col("rank").cast("int").alias("rank"), "area", "urate_gap", "urate"
    )


def approx_gap_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the gap per quarter, with exact counts."""
    g = F.col("urate_gap")
    r = report(spark, root).filter(g.isNotNull() & ~F.isnan(g) & (F.abs(g) < float("inf")))
    q = F.percentile_approx("urate_gap", [0.1, 0.5, 0.9], accuracy)
    return r.groupBy("quarter").agg(F.count(F.lit(1)).alias("n_areas"), q.alias("_q")).select(
        "quarter", "n_areas", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def recession_diffusion(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country's areas in a downturn (after a peak, up to the next trough) per quarter."""
    r = report(spark, root).withColumn("_q", quarter_start_from_label("quarter"))
    before = Window.partitionBy("area").orderBy("_q").rowsBetween(Window.unboundedPreceding, -1)
    kind = F.when(F.col("urate_peak") == 1, F.lit("peak")).when(F.col("urate_trough") == 1, F.lit("trough"))
    r = r.withColumn("_down", F.coalesce(F.last(kind, ignorenulls=True).over(before) == "peak", F.lit(False)))
    codes = area_countries(read_table(spark, root, "series_catalog"))
    return (
        r.join(codes, "area", "inner")
        .groupBy("iso3", "quarter")
        .agg(F.count(F.lit(1)).alias("n_areas"), F.count(F.when(F.col("_down"), True)).alias("n_down"))
        .withColumn("share", F.col("n_down") / F.col("n_areas"))
    )


def country_gap_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest gap by region group, country and quarter, with group subtotals and a total
    per quarter (one grouping-sets aggregate)."""
    r = report(spark, root).filter(F.col("urate_gap").isNotNull())
    codes = area_countries(read_table(spark, root, "series_catalog"))
    groups = read_table(spark, root, "countries").select("iso3", "region_group").dropDuplicates(["iso3"])
    rows = r.join(codes, "area", "inner").join(groups, "iso3", "inner")
    rolled = rows.rollup("quarter", "region_group", "iso3").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.avg("urate_gap").alias("mean_gap"),
        F.max("urate_gap").alias("max_gap"),
        F.grouping("quarter").alias("_gq"),
    )
    return rolled.filter(F.col("_gq") == 0).select(
        "region_group", "iso3", "quarter", "n_areas", "mean_gap", "max_gap"
    )
