"""Means of numbers far outside and far inside the usual range, alone and with ordinary ones."""

from fractions import Fraction

import pytest

from cyclefloor.operators import observations

GROUPS = {
    "large": ["1e17"],
    "larger": ["1e25", "4.5", "-1e25"],
    "small": ["1e-20"],
    "mixed": ["1e17", "1e25", "1e-20", "5.25", "0.1"],
    "ordinary": ["4.1", "4.2", "4.3"],
    "digits": ["123456789012345678.123456789012345678901", "0.3"],
    "huge": ["1e400"],
    "endless": ["1e999999999999999999999", "1"],
    "tiny": ["1e-999999999999999999999", "1"],
    "many_digits": ["0." + "1" * 6000, "1"],
}

# Means that can't be had from fractions: beyond a double, or of numbers too long to write out.
OUTSIDE = {"huge": float("inf"), "endless": float("inf"), "tiny": 0.5, "many_digits": (1 + 1 / 9) / 2}


@pytest.mark.parametrize("reverse", [False, True])
def test_means_are_exact_and_keep_every_value(spark, reverse):
    rows = [(k, f"2020-01-{i + 1:02d}", v, "2020-02-01") for k, vs in GROUPS.items() for i, v in enumerate(vs)]
    table = spark.createDataFrame(rows[::-1] if reverse else rows, "series_id string, date string, value string, realtime_start string")
    clean = observations.clean_observations(table.selectExpr("*", "timestamp'2020-03-01' as loaded_at"))
    means = observations.resample_mean(clean, keys=("series_id",)).collect()
    assert {r.series_id: r.n_values for r in means} == {k: len(v) for k, v in GROUPS.items()}
    catalog = spark.createDataFrame([(k, k) for k in GROUPS], "series_id string, area string")
    twice = observations.quarterly_area_means(clean.union(clean), catalog).collect()
    assert {r.area: (r.urate, r.n_values) for r in twice} == {r.series_id: (r.urate, 2 * r.n_values) for r in means}
    for r in means:
        values = GROUPS[r.series_id]
        if r.series_id in OUTSIDE:
            assert r.urate == OUTSIDE[r.series_id]
        else:
            assert r.urate == float(sum(map(Fraction, values)) / len(values)), r.series_id
