"""Declared schemas of the raw tables and a reader for a folder of ``<name>.parquet`` tables.

Every scan uses a declared schema, so nothing is inferred at run time and column pruning and filter
pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reference list of countries: code, slug and region group.
COUNTRIES = "iso3 STRING, country STRING, region_group STRING"
# Versions of catalog entries; one series may appear several times with later updated_at.
SERIES_CATALOG = (
    "series_id STRING, area STRING, iso3 STRING, frequency STRING, seasonal_adjustment STRING, "
    "units STRING, title STRING, updated_at TIMESTAMP_NTZ"
)
# Flat feed of observations, one row per delivered vintage of a (series, date) value.
OBSERVATIONS = (
    "series_id STRING, date STRING, value STRING, realtime_start STRING, realtime_end STRING, "
    "loaded_at TIMESTAMP_NTZ"
)
# Landed API fetches with their raw JSON bodies.
SERIES_PAYLOADS = (
    "fetch_id BIGINT, series_id STRING, fetched_at TIMESTAMP_NTZ, status INT, payload STRING"
)
# Hand-maintained per-area parameters.
AREA_PARAMETERS = "area STRING, x_multiplier_choice DOUBLE, tlb STRING"
# Second, already quarterly source with several measures.
QUARTERLY_MEASURES = (
    "area STRING, quarter STRING, urate DOUBLE, ln_lforce DOUBLE, ln_nks DOUBLE"
)

SCHEMAS = {
    "countries": COUNTRIES,
    "series_catalog": SERIES_CATALOG,
    "observations": OBSERVATIONS,
    "series_payloads": SERIES_PAYLOADS,
    "area_parameters": AREA_PARAMETERS,
    "quarterly_measures": QUARTERLY_MEASURES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
