"""Regressions of neighbouring swings against a plain least-squares fit."""

from compare import same_numbers
from cyclefloor.operators import asymmetry
from cyclefloor.plans import quarterly

SCHEMA = "area string, peak_quarter string, rise double, fall double"


def plain(pairs):
    n = len(pairs)
    xs, ys = zip(*pairs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx, syy = sum((x - mx) ** 2 for x in xs), sum((y - my) ** 2 for y in ys)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    if n < 3 or len(set(xs)) == 1:
        return n, None, None, None
    slope = sxy / sxx
    return n, slope, my - slope * mx, None if len(set(ys)) == 1 else sxy**2 / (sxx * syy)


def expected(amplitudes):
    pairs = {}
    for area in {r[0] for r in amplitudes}:
        rows = sorted(r[1:] for r in amplitudes if r[0] == area)
        found = [("rise_then_fall", rise, fall) for _, rise, fall in rows]
        found += [("fall_then_rise", a[2], b[1]) for a, b in zip(rows, rows[1:])]
        for direction, x, y in found:
            if x is not None and y is not None:
                pairs.setdefault((area, direction), []).append((x, y))
                pairs.setdefault((None, direction), []).append((x, y))
    return {k: plain(v) for k, v in pairs.items()}


def check(found, amplitudes):
    got = {(r.area, r.direction): (r.n, r.slope, r.intercept, r.r2) for r in found.collect()}
    want = expected(amplitudes)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert same_numbers(got[k], v), k


def test_made_up_swings(spark):
    rows = [("a", f"{1960 + i}Q1", 1.0 + i * i % 7, 2.0 - i % 5 if i < 9 else None) for i in range(10)]
    rows += [("same x", f"{1990 + i}Q1", 1.5, float(i)) for i in range(4)]
    rows += [("same y", f"{1990 + i}Q1", float(i), 2.5) for i in range(4)]
    rows += [("two", "1990Q1", 1.0, 2.0), ("two", "1995Q1", -1.0, None), ("none", "1990Q1", 1.0, None)]
    check(asymmetry.least_squares(asymmetry.swing_pairs(spark.createDataFrame(rows, SCHEMA))), rows)


def test_over_the_quarterly_source(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    amplitudes = quarterly.pluck_amplitudes(spark, folder).select("area", "peak_quarter", "rise", "fall").collect()
    assert amplitudes
    check(quarterly.pluck_asymmetry_test(spark, folder), [tuple(r) for r in amplitudes])


def test_no_swings(spark):
    assert asymmetry.least_squares(asymmetry.swing_pairs(spark.createDataFrame([], SCHEMA))).count() == 0
