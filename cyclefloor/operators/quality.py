"""Data-quality summaries of the raw feed: what is broken, repeated, revised, late or orphaned.

Every summary is a chain of aggregates. Repeated rows are first collapsed to distinct rows with a
multiplicity (map-side partial aggregation), so one series that holds a large share of the feed is
reduced in parallel before its rows meet in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclefloor.functions.parsing import is_missing, is_valid_value, observation_date
from cyclefloor.functions.periods import quarter_label
from cyclefloor.operators.observations import BAD_DATE, BAD_VALUE

OBS_COLUMNS = ["series_id", "date", "value", "realtime_start", "realtime_end", "loaded_at"]


def panel_quality_report(obs: DataFrame) -> DataFrame:
    """Per series: rows, missing, invalid, exactly repeated and revised counts, and its date span."""
    distinct = obs.groupBy(*OBS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    d = observation_date("date")
    typed = distinct.select(
        "series_id",
        "date",
        "realtime_start",
        "_n",
        d.alias("_d"),
        F.when(d.isNull(), F.lit(BAD_DATE)).when(~is_valid_value("value"), F.lit(BAD_VALUE)).alias("_reason"),
        (d.isNotNull() & is_missing("value")).alias("_missing"),
    )
    per_date = typed.groupBy("series_id", "date").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_missing"), F.col("_n")).otherwise(0)).alias("_missing"),
        F.sum(F.when(F.col("_reason") == BAD_VALUE, F.col("_n")).otherwise(0)).alias("_bad_value"),
        F.sum(F.when(F.col("_reason") == BAD_DATE, F.col("_n")).otherwise(0)).alias("_bad_date"),
        F.count_distinct(F.when(F.col("_d").isNotNull(), F.col("realtime_start"))).alias("_vintages"),
        F.min("_d").alias("_d"),
    )
    return per_date.groupBy("series_id").agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_missing").alias("n_missing"),
        F.sum("_bad_value").alias("n_bad_value"),
        F.sum("_bad_date").alias("n_bad_date"),
        (F.sum("_n") - F.sum("_distinct")).alias("n_exact_copies"),
        F.sum(F.when(F.col("_vintages") > 1, 1).otherwise(0)).cast("bigint").alias("n_revised_dates"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
    )


def late_arrivals(obs: DataFrame, days: int = 30) -> DataFrame:
    """Per series with late rows: how many landed more than ``days`` after their publication day,
    the largest delay in whole days and the last late landing."""
    rs = observation_date("realtime_start")
    rows = obs.select("series_id", "loaded_at", rs.alias("_rs")).filter(F.col("_rs").isNotNull())
    start = F.col("_rs").cast("timestamp_ntz")
    late = rows.filter(F.col("loaded_at") > start + F.make_dt_interval(F.lit(days)))
    return late.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("_rs"))).cast("int").alias("max_delay_days"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def revision_summary(clean: DataFrame) -> DataFrame:
    """Per series: how much values moved between the first and the latest vintage of each date."""
    rows = clean.filter(F.col("level").isNotNull()).withColumn(
        "_neg_loaded", -F.unix_micros(F.col("loaded_at").cast("timestamp"))
    )
    per_date = rows.groupBy("series_id", "obs_date").agg(
        F.min(F.struct("realtime_start", F.col("_neg_loaded"), "level")).alias("_first"),
        F.max(F.struct("realtime_start", "loaded_at", "level")).alias("_last"),
    )
    moved = F.abs(F.col("_last.level") - F.col("_first.level"))
    per_series = per_date.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.sum(F.when(F.col("_last.level") != F.col("_first.level"), 1).otherwise(0)).cast("bigint").alias("n_revised"),
        F.avg(moved).alias("mean_abs_revision"),
        F.max(moved).alias("max_abs_revision"),
    )
    vintages = rows.groupBy("series_id").agg(F.count_distinct("realtime_start").alias("n_vintages"))
    return per_series.join(vintages, "series_id").select(
        "series_id", "n_dates", "n_revised", "n_vintages", "mean_abs_revision", "max_abs_revision"
    )


def catalog_coverage(clean: DataFrame, catalog_latest: DataFrame) -> DataFrame:
    """Per area: catalogued series, series with data, span of real levels, rows and missing share."""
    per_series = clean.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("level").alias("_levels"),
        F.min(F.when(F.col("level").isNotNull(), F.col("obs_date"))).alias("_first"),
        F.max(F.when(F.col("level").isNotNull(), F.col("obs_date"))).alias("_last"),
    )
    series = catalog_latest.select("area", "series_id")
    joined = series.join(per_series, "series_id", "left")
    n_rows = F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")
    return joined.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count(F.when(F.col("_levels") > 0, True)).alias("n_series_with_data"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        n_rows.alias("n_rows"),
        F.when(n_rows > 0, (n_rows - F.coalesce(F.sum("_levels"), F.lit(0))) / n_rows).alias("missing_share"),
    )


def orphan_series(obs: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series observed but not catalogued (with their row count) and catalogued but never observed."""
    observed = (
        obs.select("series_id")
        .unionByName(payloads.select("series_id"))
        .groupBy("series_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    listed = catalog.select("series_id").distinct().withColumn("_listed", F.lit(True))
    both = observed.join(listed, "series_id", "full")
    return both.filter(F.col("_rows").isNull() | F.col("_listed").isNull()).select(
        "series_id",
        F.when(F.col("_listed").isNull(), F.lit("uncatalogued")).otherwise(F.lit("no_data")).alias("kind"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def quarter_holes(panel: DataFrame) -> DataFrame:
    """Quarters missing strictly inside each area's span, with the length of their run.

    Only the gaps are expanded (``sequence`` between the quarters around a gap), so the output
    grows with the number of holes, not with the panel.
    """
    w = Window.partitionBy("area").orderBy("quarter_start")
    prev = F.lag("quarter_start").over(w)
    gaps = panel.select("area", "quarter_start", prev.alias("_prev")).filter(
        F.col("_prev").isNotNull() & (F.months_between("quarter_start", "_prev") > 3)
    )
    run = (F.months_between("quarter_start", "_prev") / 3 - 1).cast("int")
    missing = F.sequence(
        F.add_months("_prev", 3), F.add_months("quarter_start", -3), F.make_ym_interval(F.lit(0), F.lit(3))
    )
    return gaps.select("area", F.explode(missing).alias("_q"), run.alias("run_length")).select(
        "area", quarter_label("_q").alias("quarter"), "run_length"
    )


def approx_active_series(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year: approximate distinct series with a real level (HyperLogLog++) and exact rows."""
    rows = clean.filter(F.col("level").isNotNull())
    return rows.groupBy(F.year("obs_date").alias("year")).agg(
        F.approx_count_distinct("series_id", rsd).alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"),
    )
