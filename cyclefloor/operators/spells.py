"""Vintages compacted into spells: the time for which a value stayed the published one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION = ("series_id", "obs_date")


def vintage_spells(clean: DataFrame) -> DataFrame:
    """One row for each spell in which an observation's published value did not change.

    ``clean`` has the rows of ``clean_observations``, missing values included. Rows without a publication
    date are left out. Of several rows of one publication date, the latest loaded counts (ties: the larger
    level, null lowest). A missing value is a value of its own, and a value that returns starts a new spell.

    Returns series_id, obs_date, valid_from, valid_to (null for the last spell), level and n_vintages, the
    number of publication dates in the spell. Repeated vintages are combined before the shuffle, and one
    window over the vintages of an observation finds the spells.
    """
    vintages = (
        clean.filter(F.col("realtime_start").isNotNull())
        .groupBy(*OBSERVATION, "realtime_start")
        .agg(F.max(F.struct("loaded_at", "level")).alias("latest"))
        .select(*OBSERVATION, "realtime_start", F.col("latest.level").alias("level"))
    )
    w = Window.partitionBy(*OBSERVATION).orderBy("realtime_start")
    numbered = vintages.select(
        "*",
        F.row_number().over(w).alias("n"),
        F.count("*").over(Window.partitionBy(*OBSERVATION)).alias("vintages"),
        F.lag("level").over(w).alias("before"),
    )
    starts = numbered.filter((F.col("n") == 1) | ~F.col("level").eqNullSafe(F.col("before")))
    return starts.select(
        *OBSERVATION,
        F.col("realtime_start").alias("valid_from"),
        F.date_sub(F.lead("realtime_start").over(w), 1).alias("valid_to"),
        "level",
        (F.coalesce(F.lead("n").over(w), F.col("vintages") + 1) - F.col("n")).cast("long").alias("n_vintages"),
    )


def published_on(spells: DataFrame, day: str) -> DataFrame:
    """The value of each observation on a date (ISO text): series_id, obs_date and level."""
    date = F.to_date(F.lit(day))
    valid = (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") >= date))
    return spells.filter(valid).select(*OBSERVATION, "level")
