"""Repeated filtering against a plain version that walks over lists."""

import datetime as dt
import math
import random

import pytest

from compare import same_numbers
from cyclefloor.operators import x11


def plain(y):
    """(trend, adjusted) for a list of monthly values with None for missing months."""
    n = len(y)

    def minus(a, b):
        return [None if p is None or q is None else p - q for p, q in zip(a, b)]

    def average(x):
        out = []
        for t in range(n):
            near = x[t - 6 : t + 7] if t >= 6 else []
            whole = len(near) == 13 and None not in near
            out.append((sum(near[1:-1]) + (near[0] + near[-1]) / 2) / 12 if whole else None)
        return out

    def filtered(x, weights):
        out = []
        for t in range(n):
            near = [(w, x[t + d]) for d, w in weights if 0 <= t + d < n and x[t + d] is not None]
            out.append(sum(w * v for w, v in near) / sum(w for w, _ in near) if near else None)
        return out

    def seasonal(x, years):
        f = filtered(x, [(12 * (i - len(years) // 2), w) for i, w in enumerate(years)])
        level = average(f)
        known = [t for t in range(n) if level[t] is not None]
        return minus(f, [level[min(known, key=lambda k: (abs(k - t), k))] if known else None for t in range(n)])

    def smooth(x):
        weights = [(j, (16 - j * j) * (49 - j * j) * (64 - j * j) * (81 - j * j)) for j in range(-6, 7)]
        return [None if v is None else h for v, h in zip(x, filtered(x, weights))]

    first = seasonal(minus(y, average(y)), [1, 2, 3, 2, 1])
    second = seasonal(minus(y, smooth(minus(y, first))), [1, 2, 3, 3, 3, 2, 1])
    adjusted = minus(y, second)
    return list(zip(smooth(adjusted), adjusted))


def month(i):
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def series():
    """Made-up monthly rates: whole, with single and many missing months, short, and a single month."""
    rng = random.Random(2)
    rates = [6 + 2 * math.sin(i / 30) + (1 + i / 200) * math.cos(i * math.pi / 6) + rng.gauss(0, 0.1) for i in range(150)]
    return {
        "whole": rates,
        "holes": [None if i in (3, 40, 41, 90) else v for i, v in enumerate(rates)],
        "long gap": [None if 50 <= i < 85 else v for i, v in enumerate(rates)],
        "quarters": [v if i % 3 == 0 else None for i, v in enumerate(rates[:148])],
        "short": rates[:14],
        "too short": rates[:9],
        "one": rates[:1],
    }


def adjusted(spark, series, plus=0.0):
    rows = [(k, month(i), v + plus, "x") for k, y in series.items() for i, v in enumerate(y) if v is not None]
    table = spark.createDataFrame(rows, "area string, month_start date, urate double, note string")
    found = x11.adjust(table)
    assert found.columns == ["area", "month_start", "urate", "note", "trend", "urate_sa"]
    got = {(r.area, r.month_start): (r.trend, r.urate_sa) for r in found.collect()}
    assert len(got) == len(rows)
    return got


def test_equals_plain_filters(spark, series):
    got = adjusted(spark, series)
    for k, y in series.items():
        for i, (v, want) in enumerate(zip(y, plain(y))):
            if v is not None:
                assert same_numbers(got[k, month(i)], want), (k, i)
    assert got["whole", month(0)][1] is not None and got["one", month(0)] == (None, None)


def test_a_constant_passes_through(spark, series):
    before, after = adjusted(spark, series), adjusted(spark, series, 5.0)
    for k, values in before.items():
        assert same_numbers(after[k], [None if v is None else v + 5 for v in values]), k


def test_no_window_starts_again_for_each_row(spark):
    rows = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1.0)], "area STRING, month_start DATE, urate DOUBLE")
    plan = x11.adjust(rows)._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
