"""Report queries against plain-Python versions computed from the gap report's rows."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cyclefloor.plans import reports


def _qkey(label):
    return int(label[:4]), int(label[-1])


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in reports.report(spark, folder).collect()]


@pytest.fixture(scope="module")
def countries_of_areas(folder):
    cat = pq.read_table(os.path.join(folder, "series_catalog.parquet")).to_pylist()
    latest = {}
    for r in cat:
        cur = latest.get(r["series_id"])
        if cur is None or r["updated_at"] > cur["updated_at"]:
            latest[r["series_id"]] = r
    codes = defaultdict(set)
    for r in latest.values():
        if r["iso3"] is not None:
            codes[r["area"]].add(r["iso3"])
    return {a: min(c) for a, c in codes.items()}


def test_top_slack_areas(spark, folder, rows):
    by_q = defaultdict(list)
    for r in rows:
        if r["urate_gap"] is not None:
            by_q[r["quarter"]].append(r)
    want = {}
    for q, rs in by_q.items():
        rs.sort(key=lambda r: (-r["urate_gap"], r["area"].encode()))
        for i, r in enumerate(rs[:10], start=1):
            want[(q, i)] = (r["area"], r["urate_gap"])
    got = {(r.quarter, r.rank): (r.area, r.urate_gap) for r in reports.top_slack_areas(spark, folder).collect()}
    assert got == want


def test_latest_gap_by_area(spark, folder, rows):
    by_area = defaultdict(list)
    for r in rows:
        by_area[r["area"]].append(r)
    got = {r.area: r for r in reports.latest_gap_by_area(spark, folder).collect()}
    assert set(got) == set(by_area)
    for area, rs in by_area.items():
        rs.sort(key=lambda r: _qkey(r["quarter"]))
        last = rs[-1]
        peaks = [i for i, r in enumerate(rs) if r["urate_peak"] == 1]
        g = got[area]
        assert g.quarter == last["quarter"]
        assert g.quarters_since_peak == (len(rs) - 1 - peaks[-1] if peaks else None)


def test_approx_gap_quantiles(spark, folder, rows):
    by_q = defaultdict(list)
    for r in rows:
        v = r["urate_gap"]
        if v is not None and math.isfinite(v):
            by_q[r["quarter"]].append(v)
    got = reports.approx_gap_quantiles(spark, folder).collect()
    assert {r.quarter for r in got} == set(by_q)
    for r in got:
        vals = sorted(by_q[r.quarter])
        n = len(vals)
        assert r.n_areas == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.quarter, q)
        assert r.p10 <= r.p50 <= r.p90


def test_recession_diffusion(spark, folder, rows, countries_of_areas):
    by_area = defaultdict(list)
    for r in rows:
        by_area[r["area"]].append(r)
    counts = defaultdict(lambda: [0, 0])
    for area, rs in by_area.items():
        iso = countries_of_areas.get(area)
        if iso is None:
            continue
        rs.sort(key=lambda r: _qkey(r["quarter"]))
        down = False
        for r in rs:
            c = counts[(iso, r["quarter"])]
            c[0] += 1
            c[1] += 1 if down else 0
            if r["urate_peak"] == 1:
                down = True
            elif r["urate_trough"] == 1:
                down = False
    got = {(r.iso3, r.quarter): (r.n_areas, r.n_down) for r in reports.recession_diffusion(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in counts.items()}


def test_country_gap_rollup(spark, folder, rows, countries_of_areas):
    groups = {r["iso3"]: r["region_group"] for r in pq.read_table(os.path.join(folder, "countries.parquet")).to_pylist()}
    cells = defaultdict(list)
    for r in rows:
        iso = countries_of_areas.get(r["area"])
        if r["urate_gap"] is None or iso is None or iso not in groups:
            continue
        g = groups[iso]
        for key in ((g, iso, r["quarter"]), (g, None, r["quarter"]), (None, None, r["quarter"])):
            cells[key].append(r["urate_gap"])
    got = {(r.region_group, r.iso3, r.quarter): r for r in reports.country_gap_rollup(spark, folder).collect()}
    assert set(got) == set(cells)
    for k, vals in cells.items():
        assert got[k].n_areas == len(vals)
        assert got[k].mean_gap == pytest.approx(sum(vals) / len(vals))
        assert got[k].max_gap == max(vals)
