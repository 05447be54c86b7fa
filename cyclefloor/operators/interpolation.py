"""Fill a sparse floor column between anchors and extend it past the edge anchors.

Anchors are the rows flagged as peaks, with their own level: ``(x_i, v_i), i = 1..m``, ``x = pos``.

- Quadratic spline (``m >= 3``): the piecewise quadratic with a continuous first derivative through
  every anchor. Each inner anchor has a parabola of its own, which reaches halfway to the next inner
  anchors and all the way to the first or last one.
- Linear (``m >= 2``): straight lines between consecutive anchors, null outside ``[x_1, x_m]``.
- Carry (``m >= 1``): linear inside, the last anchor's level after ``x_m``, null before ``x_1``.
- Auto: quadratic, else linear, else carry, by anchor count.
- Extended: auto inside; before ``x_1`` and after ``x_m`` straight lines along the chord slopes of
  the first and last anchor pairs; one anchor gives a constant.

With ``b_i`` the slope of the parabola at its anchor, ``h_i`` the distance from anchor i to the next and
``s_i`` the slope of the chord between them, parabolas that meet halfway in value and slope satisfy
``b_(i-1)/h_(i-1) + 3 b_i (1/h_(i-1) + 1/h_i) + b_(i+1)/h_i = 4 (s_(i-1)/h_(i-1) + s_i/h_i)``.
Next to an end anchor, the parabola passes through it instead: that side has 2 for 3, 2 for 4 and no
neighbour. This tridiagonal system is solved once per series, by elimination.

Plan shape: a series is solved on its first row, and a window spreads the solved anchors over its rows.
Each row then evaluates one line or parabola of the anchor it is nearest to. Everything runs in the JVM,
in the partitioning the series already has. Filters on a floor stop at that window, so they copy only
the short expression of a row and never the solution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclefloor.operators.series import _keys, running, whole_series


def _anchors(flag: str, value: str) -> Column:
    """Aggregate: positions and levels of the flagged rows."""
    return F.collect_list(F.when(F.col(flag) == 1, F.struct(F.col("pos").cast("double").alias("x"), F.col(value).alias("v"))))


def _gaps(anchors: str) -> Column:
    """Each anchor with the distance and slope to the next one (null for the last), and whether that
    gap touches an end anchor (1 or 0)."""

    def gap(a: Column, k: Column) -> Column:
        after = F.get(F.col(anchors), k + 1)
        return F.struct(
            a["x"].alias("x"),
            a["v"].alias("v"),
            (after["x"] - a["x"]).alias("h"),
            ((after["v"] - a["v"]) / (after["x"] - a["x"])).alias("s"),
            F.when((k == 0) | (k == F.size(anchors) - 2), 1.0).otherwise(0.0).alias("outer"),
        )

    return F.transform(anchors, gap)


def _elimination(gaps: str) -> Column:
    """For each anchor but the last, its slope as ``shift - ratio * (slope at the next anchor)``."""

    def row(done: Column, k: Column) -> Column:
        left, right, last = F.get(F.col(gaps), k - 1), F.get(F.col(gaps), k), F.element_at(done, -1)
        coupling = (1 - left["outer"]) / left["h"]
        pivot = (3 - left["outer"]) / left["h"] + (3 - right["outer"]) / right["h"] - coupling * last["ratio"]
        pull = sum((4 - 2 * g["outer"]) * g["s"] / g["h"] for g in (left, right))
        return F.concat(
            done,
            F.array(
                F.struct(
                    ((1 - right["outer"]) / right["h"] / pivot).alias("ratio"),
                    ((pull - coupling * last["shift"]) / pivot).alias("shift"),
                )
            ),
        )

    start = F.array(F.struct(F.lit(0.0).alias("ratio"), F.lit(0.0).alias("shift")))
    inner = F.sequence(F.lit(1), F.size(gaps) - 2)
    return F.when(F.size(gaps) >= 3, F.aggregate(inner, start, row))


def _slopes(elimination: str) -> Column:
    """The slope of the parabola at each anchor; end anchors have none and hold 0."""
    return F.aggregate(
        F.reverse(elimination),
        F.array(F.lit(0.0)),
        lambda b, r: F.concat(F.array(r["shift"] - r["ratio"] * b[0]), b),
    )


def _solved(gaps: str, slopes: str) -> Column:
    """Each anchor with the slope of the line that leaves it, and the slope and bend of its parabola.

    The last anchor's line continues the one before; a single anchor's line is level.
    """

    def solve(g: Column, k: Column) -> Column:
        inner = (k > 0) & (k < F.size(gaps) - 1)
        b = F.get(F.col(slopes), k)
        to_end = (g["s"] - b) / g["h"]
        halfway = (4 * g["s"] - 3 * b - F.get(F.col(slopes), k + 1)) / (2 * g["h"])
        return F.struct(
            g["x"].alias("x"),
            g["v"].alias("v"),
            F.coalesce(g["s"], F.get(F.col(gaps), k - 1)["s"], F.lit(0.0)).alias("line"),
            F.when(inner, b).alias("slope"),
            F.when(inner, F.when(g["outer"] == 1, to_end).otherwise(halfway)).alias("bend"),
        )

    return F.transform(gaps, solve)


def fill_floor(
    df: DataFrame,
    keys: str | Sequence[str],
    flag: str,
    value: str,
    prefix: str = "fill",
) -> DataFrame:
    """Add the fills of a sparse floor anchored on ``flag`` rows at their ``value``.

    Adds ``<prefix>_n_anchors``, ``_method``, ``_quadratic``, ``_linear``, ``_carry``, ``_auto``,
    ``_extended`` (the unclamped floor), ``_head_slope`` and ``_tail_slope``. Unused columns are
    pruned by the optimizer.
    """
    ks = _keys(keys)
    whole = whole_series(ks)
    rows = (
        df.withColumns(
            {
                "_passed": F.sum(flag).over(running(ks)).cast("int"),
                "_first": F.col("pos") == F.min("pos").over(whole),
                "_anchors": _anchors(flag, value).over(whole),
            }
        )
        .withColumn("_anchors", F.when(F.col("_first"), F.array_sort("_anchors")))
        .withColumn("_gaps", _gaps("_anchors"))
        .withColumn("_elimination", _elimination("_gaps"))
        .withColumn("_slopes", _slopes("_elimination"))
        .withColumn("_fit", F.first(_solved("_gaps", "_slopes"), ignorenulls=True).over(whole))
    )
    m, passed, x, at_anchor = F.size("_fit"), F.col("_passed"), F.col("pos"), F.col(flag) == 1
    here, after = F.get("_fit", F.greatest(passed, F.lit(1)) - 1), F.get("_fit", passed)
    line = here["v"] + (x - here["x"]) * here["line"]
    nearer = here["slope"].isNull() | (x - here["x"] >= after["x"] - x)
    near = F.when(after["slope"].isNotNull() & nearer, after).otherwise(here)
    d = x - near["x"]
    parabola = near["v"] + d * (near["slope"] + d * near["bend"])

    between = (passed >= 1) & (passed < m)
    inside = between | at_anchor
    curve = F.when(at_anchor, line).otherwise(parabola)
    carry = F.when(passed >= 1, F.when(between, line).otherwise(here["v"]))
    return rows.select(
        *df.columns,
        m.alias(f"{prefix}_n_anchors"),
        F.when(m >= 3, "quadratic").when(m == 2, "linear").when(m == 1, "carry").alias(f"{prefix}_method"),
        F.when((m >= 3) & inside, curve).alias(f"{prefix}_quadratic"),
        F.when((m >= 2) & inside, line).alias(f"{prefix}_linear"),
        carry.alias(f"{prefix}_carry"),
        F.when(m == 1, carry).when(inside, F.when(m >= 3, curve).otherwise(line)).alias(f"{prefix}_auto"),
        F.when((m >= 3) & between, curve).otherwise(line).alias(f"{prefix}_extended"),
        F.when(m >= 2, F.get("_fit", F.lit(0))["line"]).alias(f"{prefix}_head_slope"),
        F.when(m >= 2, F.get("_fit", m - 1)["line"]).alias(f"{prefix}_tail_slope"),
    )


def clamp(floor: str, level: str) -> Column:
    """Hard bound: cap the floor at the level, then raise negatives to 0; a null floor stays null."""
    f = F.col(floor)
    return F.when(f.isNotNull(), F.greatest(F.least(f, F.col(level)), F.lit(0.0)))


def edge_slopes(df: DataFrame, keys: str | Sequence[str], flag: str, value: str) -> DataFrame:
    """Per series: number of anchors and the head and tail chord slopes (null below two anchors)."""
    gaps = F.col("_gaps")
    return (
        df.groupBy(*_keys(keys))
        .agg(F.array_sort(_anchors(flag, value)).alias("_anchors"))
        .withColumn("_gaps", _gaps("_anchors"))
        .select(
            *_keys(keys),
            F.size("_anchors").alias("n_peaks"),
            F.get(gaps, F.lit(0))["s"].alias("head_slope"),
            F.get(gaps, F.size(gaps) - 2)["s"].alias("tail_slope"),
        )
    )
