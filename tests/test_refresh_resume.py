"""Incremental refresh and resumed runs give the same report as one full run."""

import math
import os

import pytest

from cyclefloor.plans import gap, refresh


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and math.isnan(u):
                assert isinstance(v, float) and math.isnan(v)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module")
def full(spark, small):
    return gap.full_refresh(spark, small).cache()


def test_refresh_of_changed_areas_equals_full_refresh(spark, small, full, scratch):
    got = refresh.refresh_changed_areas(spark, small, out=f"{scratch}/store")
    _same(_rows(got, full.columns), _rows(full, full.columns))
    for table in ("panel", "report"):  # folders of buckets, not one for each area
        assert {f.split("=")[0] for f in os.listdir(f"{scratch}/store/{table}") if "=" in f} == {"bucket"}


def test_refresh_leaves_unchanged_areas_alone(spark, small, scratch):
    store = f"{scratch}/store"
    inputs = refresh.Inputs.read(spark, small)
    cutoff = refresh.default_cutoff(inputs)
    refresh.initial_refresh(spark, inputs.up_to(cutoff), store, cutoff)
    changed = {r.area for r in refresh.refresh_changed(spark, inputs, store, inputs.latest_time()).collect()}
    after = refresh.changed_areas(inputs, inputs.latest_time(), inputs.params).collect()
    assert after == []
    assert changed
