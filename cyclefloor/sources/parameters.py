"""Per-area parameters: the threshold multiplier and the optional start bound.

The table is maintained by hand, so keys may be missing or repeated. A lookup that must be exact
fails the job with ``raise_error`` on the first offending row instead of multiplying or dropping
rows; the check is an expression, so it runs on the executors and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclefloor.functions.parsing import NUMBER_PATTERN, trimmed
from cyclefloor.functions.periods import quarter_start_from_label


def start_quarter(tlb: Column | str) -> Column:
    """First day of the bound quarter; null for a null or blank bound; fails on other text."""
    t = F.trim(F.col(tlb) if isinstance(tlb, str) else tlb)
    parsed = quarter_start_from_label(t)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("start bound is not a quarter label: "), t)).cast("date"))
    )


def read_parameter_csv(spark: SparkSession, path: str, key: str = "area") -> DataFrame:
    """The parameter table from a CSV with a header, as kept by hand.

    Columns are found by name, in any order and among others; ``key`` names the one with the area. Quoted
    fields may hold commas, line breaks and doubled quotes. The area is taken exactly as written, and an
    empty one is empty text. A multiplier that is blank or no decimal number fails the job.
    """
    rows = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")  # so that a quoted empty field stays empty text
        .csv(path)
    )
    number = trimmed("x_multiplier_choice")
    problem = F.concat(F.lit("multiplier is not a number: "), F.coalesce("x_multiplier_choice", F.lit("blank")))
    multiplier = F.when(number.rlike(NUMBER_PATTERN), number.cast("double")).otherwise(F.raise_error(problem).cast("double"))
    return rows.select(F.coalesce(F.col(key), F.lit("")).alias("area"), multiplier.alias("x_multiplier_choice"), "tlb")


def read_parameters(params: DataFrame) -> DataFrame:
    """Typed parameters: ``area, multiplier, start_quarter, n_rows`` (rows sharing the area)."""
    return params.select(
        "area",
        F.col("x_multiplier_choice").alias("multiplier"),
        start_quarter("tlb").alias("start_quarter"),
        F.count(F.lit(1)).over(Window.partitionBy("area")).cast("int").alias("n_rows"),
    )


def parameter_lookup(params: DataFrame) -> DataFrame:
    """One row per area: multiplier, start bound and how many rows the area has."""
    return params.groupBy("area").agg(
        F.first("x_multiplier_choice").alias("multiplier"),
        F.first(start_quarter("tlb")).alias("start_quarter"),
        F.count(F.lit(1)).alias("n_param_rows"),
    )


def attach_parameters(df: DataFrame, params: DataFrame, key: str = "area") -> DataFrame:
    """Attach ``multiplier`` and ``start_quarter`` to every row; fail on a missing or repeated key.

    The lookup is pre-aggregated to one row per area, so the join cannot multiply rows; a row whose
    area has no parameter row, or several, raises when the plan runs.
    """
    lookup = parameter_lookup(params).withColumnRenamed("area", key)
    n = F.col("n_param_rows")
    key_is_exact = (
        F.when(n.isNull(), F.raise_error(F.concat(F.lit("no parameter row for area "), F.col(key))))
        .when(n > 1, F.raise_error(F.concat(F.lit("several parameter rows for area "), F.col(key))))
        .otherwise(F.lit(True))
        .cast("boolean")
    )
    return df.join(lookup, on=key, how="left").filter(key_is_exact).drop("n_param_rows")
