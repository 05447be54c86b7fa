"""Excess unemployment against sums taken in plain Python, and the exclusion of areas."""

import math
from collections import defaultdict

import pytest

from cyclefloor.plans.quarterly import excess_unemployed, exclude_keys, multi_measure_gap_frame


def test_sums_over_areas(spark, small):
    gap, force = {}, {}
    for r in multi_measure_gap_frame(spark, small).collect():
        if r.measure == "urate" and r.gap is not None:
            gap[r.area, r.quarter] = r.gap
        if r.measure == "ln_lforce" and r.level is not None and not math.isnan(r.level):
            force[r.area, r.quarter] = math.exp(r.level)
    want = defaultdict(list)
    for key in gap.keys() & force.keys():
        want[key[1]].append((force[key], force[key] * gap[key] / 100))
    got = {r.quarter: r for r in excess_unemployed(spark, small).collect()}
    assert got and got.keys() == want.keys()
    for quarter, pairs in want.items():
        persons, excess = map(sum, zip(*pairs))
        r = got[quarter]
        assert r.n_areas == len(pairs)
        assert (r.labour_force, r.excess_unemployed) == pytest.approx((persons, excess))
        assert r.slack_rate == pytest.approx(100 * excess / persons)


def test_excluded_areas_are_left_out(spark, small):
    everything = exclude_keys(spark, small)
    area = everything.select("area").first()[0]
    rest = exclude_keys(spark, small, [area])
    assert rest.count() == everything.filter(everything.area != area).count() < everything.count()
