"""Bounds, borrowed peaks and stacked feeds against plain-Python versions."""

import re
from collections import Counter, defaultdict

import pytest
from test_floor import expected_floor

from cyclefloor.functions.periods import quarter_start_from_label
from cyclefloor.operators.floor import borrowed_floor
from cyclefloor.operators.observations import clean_observations
from cyclefloor.plans import feed, quarterly
from cyclefloor.sources.tables import read_table


def capped_floor(levels, peaks):
    raw = expected_floor([float(p) for p in peaks], [levels[p] for p in peaks], len(levels))
    return [None if f is None else max(min(f, y), 0.0) for f, y in zip(raw, levels)]


def assert_close(got, want):
    assert [g is None for g in got] == [w is None for w in want]
    assert [g for g in got if g is not None] == pytest.approx([w for w in want if w is not None], rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def estimates(spark, small):
    areas = defaultdict(list)
    for r in quarterly.estimate_floor(spark, small).orderBy("area", "pos").collect():
        areas[r.area].append(r)
    return areas


def test_bound_moves_every_peak_one_row_earlier(spark, small, estimates):
    bound = defaultdict(list)
    for r in quarterly.floor_bound(spark, small).orderBy("area", "pos").collect():
        bound[r.area].append(r)
    assert set(bound) == set(estimates)
    assert any(r.urate_peak for rows in estimates.values() for r in rows)
    for area, rows in estimates.items():
        earlier = [r.pos - 1 for r in rows if r.urate_peak]
        assert [r.pos for r in bound[area] if r.urate_peak_lb] == earlier
        assert [r.urate_trough_lb for r in bound[area]] == [r.urate_trough for r in rows]
        assert_close([r.urate_ceiling_lb for r in bound[area]], capped_floor([r.urate for r in rows], earlier))


def test_merged_estimates_hold_both_floors(spark, small, estimates):
    merged = {(r.area, r.quarter): r for r in quarterly.merge_estimates(spark, small).collect()}
    assert len(merged) == sum(map(len, estimates.values()))
    for area, rows in estimates.items():
        found = [merged[area, r.quarter] for r in rows]
        assert [(m.urate, m.urate_peak, m.urate_ceiling) for m in found] == [
            (r.urate, r.urate_peak, r.urate_ceiling) for r in rows
        ]
        earlier = [r.pos - 1 for r in rows if r.urate_peak]
        assert_close([m.urate_ceiling_lb for m in found], capped_floor([r.urate for r in rows], earlier))


def test_marked_dates_are_the_extremes_of_each_series(spark, small, estimates):
    marked = {(r.area, r.pos): (r.peak, r.trough) for r in quarterly.flag_turning_points(spark, small).collect()}
    want = {}
    for area, rows in estimates.items():
        levels = [r.urate for r in rows]
        want |= {(area, r.pos): (int(r.urate == min(levels)), int(r.urate == max(levels))) for r in rows}
    assert marked == want


def test_floors_side_by_side_agree_with_the_rate_alone(spark, small, estimates):
    wide = {(r.area, r.quarter): r for r in quarterly.multi_measure_floor(spark, small).collect()}
    source = read_table(spark, small, "quarterly_measures").select("area", "quarter").distinct().collect()
    assert set(wide) == {(r.area, r.quarter.upper()) for r in source}
    for area, rows in estimates.items():
        found = [wide[area, r.quarter] for r in rows]
        assert [f.urate_peak for f in found] == [r.urate_peak for r in rows]
        assert_close([f.urate_ceiling for f in found], [r.urate_ceiling for r in rows])


def test_measure_without_turning_points_borrows_peaks_by_date(spark):
    rate = [6.0, 4.0, 7.0, 8.0, 5.0, 9.0, 9.0]
    force = [3.0, 3.1, 3.3, 3.2, 3.6, 3.5]  # begins one quarter later
    rows = [("a", "urate", p, p, y, int(p in (1, 4)), int(p == 3)) for p, y in enumerate(rate)]
    rows += [("a", "force", p, p + 1, y, 0, 0) for p, y in enumerate(force)]
    flagged = spark.createDataFrame(
        rows, "area STRING, measure STRING, pos INT, quarter_start INT, level DOUBLE, peak INT, trough INT"
    )
    out = borrowed_floor(flagged, "level", ["area"], ["area", "measure"]).orderBy("pos").collect()
    own = [r for r in out if r.measure == "urate"]
    other = [r for r in out if r.measure == "force"]
    assert not any(r.borrowed for r in own) and all(r.borrowed for r in other)
    assert_close([r.floor for r in own], capped_floor(rate, [1, 4]))
    assert_close([r.floor_lb for r in own], capped_floor(rate, [0, 3]))
    assert [r.pos for r in other if r.eff_peak] == [0, 3]
    assert_close([r.floor for r in other], capped_floor(force, [0, 3]))
    assert_close([r.floor_lb for r in other], capped_floor(force, [0, 3]))

    free = borrowed_floor(flagged, "level", ["area"], ["area", "measure"], hard_bound={"urate"}).orderBy("pos").collect()
    assert_close([r.floor for r in free if r.measure == "urate"], capped_floor(rate, [1, 4]))
    assert_close([r.floor for r in free if r.measure == "force"], [3.0 + p * (3.2 - 3.0) / 3 for p in range(6)])


def test_report_of_several_measures(spark, small):
    series = defaultdict(list)
    report = quarterly.multi_measure_gap_report(spark, small)
    for r in report.orderBy("area", "measure", quarter_start_from_label("quarter")).collect():
        series[r.area, r.measure].append(r)
    assert {m for _, m in series} == set(quarterly.MEASURES)
    for rows in series.values():
        floor = capped_floor([r.level for r in rows], [i for i, r in enumerate(rows) if r.peak])
        assert_close([r.floor for r in rows], floor)
        assert_close([r.gap for r in rows], [None if f is None else r.level - f for r, f in zip(rows, floor)])


def test_report_of_several_measures_has_one_file_per_area(spark, small, tmp_path):
    report = quarterly.multi_measure_gap_report(spark, small, out=str(tmp_path))
    assert len(report.inputFiles()) == report.select("area").distinct().count()


def test_borrowed_labour_force_floors_follow_their_peaks(spark, small):
    areas = defaultdict(list)
    for r in quarterly.borrow_peaks(spark, small).orderBy("area", quarter_start_from_label("quarter")).collect():
        areas[r.area].append(r)
    assert areas
    for rows in areas.values():
        levels, peaks = [r.ln_lforce for r in rows], [i for i, r in enumerate(rows) if r.peak]
        assert_close([r.floor for r in rows], capped_floor(levels, peaks))
        bound = peaks if rows[0].borrowed else [p - 1 for p in peaks]
        assert_close([r.floor_lb for r in rows], capped_floor(levels, bound))


def test_stacked_series_keep_every_row_of_both_sources(spark, small):
    columns = ["series_id", "date", "value"]
    got = Counter(map(tuple, feed.stack_series(spark, small).select("source", *columns).collect()))
    want = Counter(("feed", *r) for r in read_table(spark, small, "observations").select(*columns).collect())
    want += Counter(("payload", *r) for r in feed.parse_observations(spark, small).select(*columns).collect())
    assert got == want


def test_active_series_are_within_a_few_percent(spark, small):
    active, rows = defaultdict(set), Counter()
    for r in clean_observations(read_table(spark, small, "observations")).select("series_id", "obs_date", "level").collect():
        if r.level is not None:
            active[r.obs_date.year].add(r.series_id)
            rows[r.obs_date.year] += 1
    got = {r.year: r for r in feed.approx_active_series(spark, small).collect()}
    assert {y: r.n_rows for y, r in got.items()} == rows
    for year, r in got.items():
        assert abs(r.n_series - len(active[year])) <= max(1, 0.05 * len(active[year]))


def test_floors_of_several_measures_are_not_held_in_a_hash_table(spark, small):
    plan = quarterly.multi_measure_floor(spark, small)._jdf.queryExecution().executedPlan().toString()
    by_quarter = re.findall(r"(\w+)\(keys?=\[area#\d+, quarter#\d+[^\]]*\], functions=\[[^\n]*first\(", plan)
    assert by_quarter and set(by_quarter) == {"SortAggregate"}
