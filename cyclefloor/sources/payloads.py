"""API response bodies: validation, flattening and the choice of fetch per series.

Bodies are JSON text, tens of kilobytes each. They are parsed with a declared schema (only the
``observations`` array is read) and never inferred. A body is usable when the fetch returned 200
and the text is a JSON object whose ``observations`` field is a non-empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclefloor.functions.parsing import trimmed

# The part of a body that is read: the observations array with its four string fields.
OBSERVATION_FIELDS = "realtime_start STRING, realtime_end STRING, date STRING, value STRING"
PAYLOAD_SCHEMA = f"observations ARRAY<STRUCT<{OBSERVATION_FIELDS}>>"

# Why a fetch cannot be used, in the order the checks apply.
HTTP_STATUS = "http_status"
NO_BODY = "no_body"
BAD_JSON = "bad_json"
NO_OBSERVATIONS = "no_observations"
EMPTY = "empty"


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``_object`` (whether the whole body is one strict JSON object) and ``_obs``.

    The body is read as the only element of an array and as the first of two, so text behind the object
    is noticed even if it closes the array. These readers allow single quotes, so a last one, which reads
    no field, looks for errors without them.
    """

    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit(end)))

    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_error"}
    error = F.from_json("payload", "_none STRING, _error STRING", strict).getField("_error")
    is_object = F.startswith(trimmed("payload"), F.lit("{")) & (elements("]") == 1) & (elements(",0]") == 2) & error.isNull()
    return payloads.withColumn("_object", F.coalesce(is_object, F.lit(False))).withColumn(
        "_obs", F.from_json("payload", PAYLOAD_SCHEMA).getField("observations")
    )


def _length() -> Column:
    """Length of the observations array, also where its elements are no objects; null without one."""
    other = F.json_array_length(F.get_json_object("payload", "$.observations"))
    return F.coalesce(F.when(F.col("_obs").isNotNull(), F.size("_obs")), other)


def _reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "reason",
        F.when(F.col("status") != 200, F.lit(HTTP_STATUS))
        .when(F.col("payload").isNull(), F.lit(NO_BODY))
        .when(~F.col("_object"), F.lit(BAD_JSON))
        .when(_length().isNull(), F.lit(NO_OBSERVATIONS))
        .when(_length() == 0, F.lit(EMPTY)),
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per fetch: ``valid``, ``reason``, ``n_obs`` (array length), ``n_missing`` and ``fetched_at``."""
    checked = _reason(parse_bodies(payloads))
    return checked.select(
        "fetch_id",
        "series_id",
        "status",
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.when(F.col("_object"), _length()).cast("int").alias("n_obs"),
        F.when(
            F.col("_object") & _length().isNotNull(),
            F.coalesce(
                F.when(
                    F.col("_obs").isNotNull(), F.size(F.filter("_obs", lambda o: o.getField("value") == F.lit(".")))
                ),
                F.lit(0),
            ),
        ).cast("int").alias("n_missing"),
        "fetched_at",
    )


def valid_fetches(payloads: DataFrame) -> DataFrame:
    """Usable fetches with their parsed observations array ``_obs``."""
    return _reason(parse_bodies(payloads)).filter(F.col("reason").isNull()).drop("reason", "_object")


def parse_observations(payloads: DataFrame) -> DataFrame:
    """One row per observation of every usable fetch, with the fetch identity and ``seq``."""
    return valid_fetches(payloads).select(
        "fetch_id", "series_id", "fetched_at", F.posexplode("_obs").alias("seq", "o")
    ).select(
        "fetch_id",
        "series_id",
        "fetched_at",
        F.col("seq").cast("int").alias("seq"),
        F.col("o.date").alias("date"),
        F.col("o.value").alias("value"),
        F.col("o.realtime_start").alias("realtime_start"),
        F.col("o.realtime_end").alias("realtime_end"),
    )


def latest_payload_per_series(payloads: DataFrame) -> DataFrame:
    """Per series with a usable fetch: the latest one (ties: larger fetch id) and its fetch count."""
    return latest_valid_fetch(validate_payloads(payloads))


def latest_valid_fetch(checked: DataFrame) -> DataFrame:
    """The same from the rows of :func:`validate_payloads`."""
    best = F.max(F.when(F.col("valid"), F.struct("fetched_at", "fetch_id"))).alias("_b")
    return (
        checked.groupBy("series_id")
        .agg(best, F.count(F.lit(1)).alias("n_fetches"))
        .filter(F.col("_b").isNotNull())
        .select("series_id", F.col("_b.fetch_id").alias("fetch_id"), F.col("_b.fetched_at").alias("fetched_at"), "n_fetches")
    )


def latest_payload_observations(payloads: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Observations of each series' latest usable fetch (one fetch per series).

    Only the chosen bodies are flattened. ``checked``: the stored rows of :func:`validate_payloads`,
    which saves parsing all bodies again to choose.
    """
    chosen = latest_valid_fetch(validate_payloads(payloads) if checked is None else checked).select("fetch_id")
    return parse_observations(payloads.join(chosen, "fetch_id", "left_semi"))


def payload_quarantine(checked: DataFrame) -> DataFrame:
    """Unusable fetches with the reason, for refetching, from the rows of :func:`validate_payloads`."""
    return checked.filter(~F.col("valid")).select("fetch_id", "series_id", "status", "reason")


__all__ = [
    "PAYLOAD_SCHEMA",
    "latest_payload_observations",
    "latest_payload_per_series",
    "latest_valid_fetch",
    "parse_observations",
    "payload_quarantine",
    "valid_fetches",
    "validate_payloads",
]
