"""Floors through hand-made anchors, against a dense solve of the spline system."""

import math

import numpy as np
import pytest

from cyclefloor.operators.floor import floor_from_peaks
from cyclefloor.operators.interpolation import fill_floor


def dense_spline(xs, vs, grid):
    """Piecewise quadratic with a continuous slope through every anchor, breakpoints at the
    midpoints of anchors 2..m-1 (1-based), in the truncated power basis, solved densely."""
    m = len(xs)
    breaks = [(xs[j] + xs[j + 1]) / 2 for j in range(1, m - 2)]

    def basis(x):
        return [1.0, x, x * x] + [max(x - b, 0.0) ** 2 for b in breaks]

    coef = np.linalg.solve(np.array([basis(x) for x in xs]), np.array(vs))
    return [float(np.dot(basis(x), coef)) for x in grid]


def expected_floor(xs, vs, n):
    m = len(xs)
    out = []
    for x in range(n):
        if m == 0:
            out.append(None)
        elif m == 1:
            out.append(vs[0])
        elif x < xs[0]:
            out.append(vs[0] - (xs[0] - x) * (vs[1] - vs[0]) / (xs[1] - xs[0]))
        elif x > xs[-1]:
            out.append(vs[-1] + (x - xs[-1]) * (vs[-1] - vs[-2]) / (xs[-1] - xs[-2]))
        elif m == 2:
            out.append(vs[0] + (x - xs[0]) * (vs[1] - vs[0]) / (xs[1] - xs[0]))
        else:
            out.append(dense_spline(xs, vs, [x])[0])
    return out


SERIES = {
    "none": ([4.0, 5.0, 6.0, 5.0, 4.0], []),
    "one": ([6.0, 4.0, 7.0, 8.0, 9.0, 9.0], [1]),
    "two": ([6.0, 4.0, 7.0, 8.0, 5.0, 9.0, 9.0, 9.0], [1, 4]),
    "three": ([7.0, 3.0, 8.0, 9.0, 4.0, 8.0, 6.0, 2.0, 5.0, 6.0, 7.0], [1, 4, 7]),
    "many": (
        [8.0, 5.0, 9.0, 10.0, 6.0, 9.0, 11.0, 12.0, 4.0, 7.0, 10.0, 5.5, 8.0, 9.0, 3.0, 9.0, 9.5],
        [1, 4, 8, 11, 14],
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for key, (levels, peaks) in SERIES.items():
        for pos, y in enumerate(levels):
            data.append((key, pos, y, 1 if pos in peaks else 0))
    return spark.createDataFrame(data, "area STRING, pos INT, urate DOUBLE, peak INT")


def test_extended_fill_matches_dense_solve(rows):
    got = {
        (r.area, r.pos): r.f_extended
        for r in fill_floor(rows, "area", "peak", "urate", prefix="f").collect()
    }
    for key, (levels, peaks) in SERIES.items():
        want = expected_floor([float(p) for p in peaks], [levels[p] for p in peaks], len(levels))
        for pos, w in enumerate(want):
            g = got[(key, pos)]
            if w is None:
                assert g is None
            else:
                assert g == pytest.approx(w, abs=1e-9), (key, pos)


def test_fills_by_method(rows):
    out = {(r.area, r.pos): r for r in fill_floor(rows, "area", "peak", "urate", prefix="f").collect()}
    two = [out[("two", p)] for p in range(8)]
    assert [r.f_linear for r in two[:1]] == [None]
    assert two[2].f_linear == pytest.approx(4.0 + (5.0 - 4.0) / 3)
    assert two[6].f_linear is None
    assert two[6].f_carry == 5.0 and two[0].f_carry is None
    assert out[("one", 5)].f_carry == 4.0 and out[("one", 5)].f_linear is None
    assert out[("three", 0)].f_method == "quadratic" and out[("two", 0)].f_method == "linear"
    assert out[("none", 0)].f_method is None
    three = out[("three", 5)]
    assert three.f_quadratic == three.f_auto
    many = out[("many", 0)]
    assert many.f_head_slope == pytest.approx((6.0 - 5.0) / 3)
    assert many.f_tail_slope == pytest.approx((3.0 - 5.5) / 3)


def test_hard_bound_caps_then_raises_to_zero(spark):
    levels = [5.0, 1.0, 6.0, 7.0, 0.4, 0.2, 6.0, 7.0]
    data = [("a", p, y, 1 if p in (1, 4) else 0) for p, y in enumerate(levels)]
    df = spark.createDataFrame(data, "area STRING, pos INT, urate DOUBLE, peak INT")
    out = {r.pos: r for r in floor_from_peaks(df, "area", "urate", "peak", "floor").collect()}
    slope = (0.4 - 1.0) / 3
    for p, y in enumerate(levels):
        raw = 1.0 + (p - 1) * slope
        assert out[p].floor_raw == pytest.approx(raw)
        assert out[p].floor == pytest.approx(max(min(raw, y), 0.0))
    assert out[7].floor == 0.0 and out[7].floor_raw < 0


def test_no_anchor_leaves_floor_null(spark):
    df = spark.createDataFrame([("a", p, 3.0, 0) for p in range(4)], "area STRING, pos INT, urate DOUBLE, peak INT")
    assert all(r.floor is None for r in floor_from_peaks(df, "area", "urate", "peak", "floor").collect())


def test_dense_solution_passes_through_anchors():
    xs, vs = [1.0, 4.0, 8.0, 11.0, 14.0], [5.0, 6.0, 4.0, 5.5, 3.0]
    assert dense_spline(xs, vs, xs) == pytest.approx(vs)
    assert not math.isnan(dense_spline(xs, vs, [9.5])[0])


def test_filter_on_a_floor_does_not_copy_the_solution(rows):
    filled = fill_floor(rows, "area", "peak", "urate", prefix="f")

    def solutions(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("aggregate(")

    assert 0 < solutions(filled.filter("f_extended > 1")) <= solutions(filled)
