"""Series catalog: the current entry per series, and lookups through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = [
    "series_id",
    "area",
    "iso3",
    "frequency",
    "seasonal_adjustment",
    "units",
    "title",
    "updated_at",
]


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """One row per series: its entry with the latest ``updated_at``, all columns unchanged.

    Rows sharing a series and ``updated_at`` are copies, so the winner is well defined; it is picked
    by one aggregate per series, which gives the same table whatever order versions arrive in.
    """
    others = [c for c in CATALOG_COLUMNS if c not in ("series_id", "updated_at")]
    best = F.max(F.struct("updated_at", *others)).alias("_e")
    return catalog.groupBy("series_id").agg(best).select(
        "series_id", *[F.col(f"_e.{c}").alias(c) for c in others], F.col("_e.updated_at").alias("updated_at")
    )


def attach_catalog(obs: DataFrame, catalog: DataFrame, countries: DataFrame) -> DataFrame:
    """Observation rows of catalogued series with their area, iso3 and country name.

    Inner match on the exact series id, repeats kept; the country is null when iso3 is null or not
    in the country list.
    """
    entry = latest_catalog(catalog).select("series_id", "area", "iso3")
    names = countries.select("iso3", "country").dropDuplicates(["iso3"])
    return (
        obs.select("series_id", "date", "value")
        .join(entry, "series_id", "inner")
        .join(names, "iso3", "left")
        .select("series_id", "date", "value", "area", "iso3", "country")
    )
