"""Observation cleaning, quarantine, de-duplication and vintage selection.

The flat feed delivers every value as text, many times: exact copies, re-deliveries that differ
only in ``loaded_at``, revisions with a later ``realtime_start``, and junk. These operators type the
rows, set the invalid ones aside with a reason, and reduce the rest to the value that was current
(or current as of a past date) per series and date.

The rows of a series and quarter are brought together once. The choice per ``(series_id, date)`` and
the sums of the quarter then need no further shuffle, and even a series holding a large share of all
rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclefloor.functions.arith import exact_mean, exact_number, exact_sums, mean_of_sums
from cyclefloor.functions.parsing import (
    MISSING,
    NUMBER_PATTERN,
    is_missing,
    is_valid_value,
    observation_date,
    trimmed,
)
from cyclefloor.functions.periods import month_start, quarter_start

# Why a row cannot be used, in the order the checks apply.
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"
# What one observation is of; the quarter follows from the date.
OBSERVATION = ["series_id", "quarter_start", "obs_date"]


def with_reason(obs: DataFrame, date: str = "date", value: str = "value") -> DataFrame:
    """Add ``reason``: ``bad_date``, else ``bad_value``, else null for a usable row."""
    return obs.withColumn(
        "reason",
        F.when(observation_date(date).isNull(), F.lit(BAD_DATE))
        .when(~is_valid_value(value), F.lit(BAD_VALUE)),
    )


def clean_observations(obs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed rows with a valid date and value, repeats kept.

    Columns: ``series_id, obs_date, quarter_start, level, realtime_start, loaded_at`` plus
    ``exact`` (the level as an exact number, for means) and with ``keep_text`` the raw
    ``date, value, realtime_end``. A missing value (``.`` or null) is a null level.

    The value is trimmed and matched against the number pattern once per row, in one projection;
    the level, its exact number and the validity test all read that result.
    """
    extra = ["date", "value", "realtime_end"] if keep_text else []
    typed = obs.select(
        "series_id",
        "loaded_at",
        *extra,
        observation_date("date").alias("obs_date"),
        trimmed("value").alias("_v"),
        "realtime_start",
    ).withColumn("_num", F.coalesce(F.col("_v").rlike(NUMBER_PATTERN), F.lit(False)))
    valid = F.col("obs_date").isNotNull() & (F.col("_v").isNull() | (F.col("_v") == F.lit(MISSING)) | F.col("_num"))
    return typed.withColumn("_ok", valid).filter(F.col("_ok")).select(
        "series_id",
        "obs_date",
        quarter_start("obs_date").alias("quarter_start"),
        F.when(F.col("_num"), F.col("_v").cast("double")).alias("level"),
        observation_date("realtime_start").alias("realtime_start"),
        "loaded_at",
        F.when(F.col("_num"), exact_number("_v")).alias("exact"),
        *extra,
    )


def quarantine_observations(obs: DataFrame) -> DataFrame:
    """Rows that cannot be parsed, with their original strings and the reason."""
    return (
        with_reason(obs)
        .filter(F.col("reason").isNotNull())
        .select("series_id", "date", "value", "loaded_at", "reason")
    )


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One row per distinct delivery (loaded_at aside): earliest ``loaded_at`` and ``copies``.

    Grouping treats null as equal to null and compares strings exactly. Most deliveries are distinct, so
    rows are brought together before they are grouped: grouping them where they are read would keep nearly
    all rows of a file in one task's memory.
    """
    delivery = ["series_id", "date", "value", "realtime_start", "realtime_end"]
    return obs.repartition(*delivery).groupBy(*delivery).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )


def by_quarter(rows: DataFrame) -> DataFrame:
    """The rows with those of each series and quarter in one partition."""
    return rows.repartition("series_id", "quarter_start")


def current_values(clean: DataFrame, as_of=None) -> DataFrame:
    """The value current per ``(series_id, obs_date)``: latest ``realtime_start``, ties broken by
    the latest ``loaded_at``, then the larger level.

    With ``as_of`` (a date or ISO string), rows published after it are invisible, giving the value
    current on that day. The winner is chosen by one aggregate over a struct whose leading fields
    are the ordering keys. Most dates have one row, so rows are moved before they are grouped, which
    sorts them once instead of twice.
    """
    rows = clean
    if as_of is not None:
        rows = rows.filter(F.col("realtime_start") <= F.to_date(F.lit(str(as_of))))
    columns = ["realtime_start", "loaded_at", "level", "exact"]
    current = by_quarter(rows).groupBy(*OBSERVATION).agg(F.max(F.struct(*columns)).alias("_best"))
    return current.select("series_id", "obs_date", "quarter_start", *[f"_best.{c}" for c in columns])


def values_on_dates(clean: DataFrame, dates: Mapping[str, str]) -> DataFrame:
    """The values current on each of several dates, told apart by ``vintage``, from one pass over the rows.

    ``dates`` gives each vintage's name and its ISO date. For one date the rows equal those of
    :func:`current_values` with that ``as_of``. A value has one row for each vintage that knew it.
    """
    published, payload = F.col("realtime_start"), ["level", "exact"]
    newest = F.struct("realtime_start", "loaded_at", "level", F.struct(*payload).alias("value"))
    best = [F.max(F.when(published <= F.to_date(F.lit(day)), newest)).alias(name) for name, day in dates.items()]
    each = F.array(*[F.struct(F.lit(name).alias("vintage"), F.col(f"`{name}`.value").alias("value")) for name in dates])
    return (
        by_quarter(clean.filter(published <= F.to_date(F.lit(max(dates.values())))))
        .groupBy(*OBSERVATION)
        .agg(*best)
        .select(*OBSERVATION, F.explode(each).alias("v"))
        .filter(F.col("v.value").isNotNull())
        .select("v.vintage", *OBSERVATION, *[F.col(f"v.value.{c}").alias(c) for c in payload])
    )


def map_to_areas(rows: DataFrame, catalog_latest: DataFrame) -> DataFrame:
    """Attach each series' area through its latest catalog entry; uncatalogued series drop out."""
    return rows.join(catalog_latest.select("series_id", "area"), "series_id", "inner")


def quarterly_area_means(rows: DataFrame, catalog_latest: DataFrame) -> DataFrame:
    """:func:`resample_mean` per area and quarter, of rows that only know their series.

    Each series is reduced to sums per quarter before it meets the catalog, so the join does not grow
    with the number of rows, and a series holding a large share of them is summed in many tasks.
    """
    return means_of_areas(quarterly_sums(rows), catalog_latest)


def quarterly_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Exact sums of the levels per ``keys``, series and quarter, for :func:`means_of_areas`."""
    return exact_sums(rows.filter(F.col("level").isNotNull()), [*keys, "series_id", "quarter_start"], "exact")


def means_of_areas(sums: DataFrame, catalog_latest: DataFrame, *keys: str) -> DataFrame:
    """``keys, area, quarter_start, urate, n_values`` from the :func:`quarterly_sums` of series."""
    return (
        map_to_areas(sums, catalog_latest)
        .groupBy(*keys, "area", "quarter_start")
        .agg(mean_of_sums().alias("urate"), F.sum("n").alias("n_values"))
    )


def resample_mean(
    rows: DataFrame, grain: str = "quarter", keys: tuple[str, ...] = ("area",), others: tuple[Column, ...] = ()
) -> DataFrame:
    """Per key and calendar period: the exact mean of the non-null levels, how many there are, and ``others``.

    ``rows`` needs ``obs_date``, ``level`` and ``exact``. Partial periods count. The mean is of
    exact numbers, rounded once to a double, so it does not depend on the order of summation.
    """
    period = quarter_start("obs_date") if grain == "quarter" else month_start("obs_date")
    name = "quarter_start" if grain == "quarter" else "month_start"
    return (
        rows.filter(F.col("level").isNotNull())
        .groupBy(*keys, period.alias(name))
        .agg(
            exact_mean("exact").alias("urate"),
            F.count("level").alias("n_values"),
            *others,
        )
    )


__all__ = [
    "BAD_DATE",
    "BAD_VALUE",
    "clean_observations",
    "current_values",
    "dedupe_observations",
    "is_missing",
    "map_to_areas",
    "means_of_areas",
    "quarantine_observations",
    "quarterly_area_means",
    "quarterly_sums",
    "resample_mean",
    "values_on_dates",
    "with_reason",
]
