"""Values and turning points of several past dates, read from the feed in one pass."""

from cyclefloor.operators.observations import clean_observations, current_values, values_on_dates
from cyclefloor.operators.scan_kernel import scan
from cyclefloor.plans.panel import vintage_panel
from cyclefloor.plans.vintages import turning_point_revisions
from cyclefloor.sources.tables import read_table

DATES = {"old": "2012-01-01", "new": "2020-01-01"}


def test_each_date_has_its_current_values(spark, odd):
    clean = clean_observations(read_table(spark, odd, "observations"))
    found = values_on_dates(clean, DATES).select("vintage", "series_id", "obs_date", "level").collect()
    for name, day in DATES.items():
        want = current_values(clean, as_of=day).select("series_id", "obs_date", "level").collect()
        assert want
        assert sorted(repr(tuple(r[1:])) for r in found if r.vintage == name) == sorted(repr(tuple(r)) for r in want)


def test_revisions_equal_a_separate_dating_of_each_panel(spark, small):
    obs, catalog = (read_table(spark, small, t) for t in ("observations", "series_catalog"))
    multiplier = {r.area: r.x_multiplier_choice for r in read_table(spark, small, "area_parameters").collect()}
    points = {}
    for name, day in DATES.items():
        panel = vintage_panel(obs, catalog, day).toPandas().sort_values("quarter_start")
        points[name] = set()
        for area, rows in panel.groupby("area"):
            found = scan(rows.urate.tolist(), multiplier[area] * rows.urate.std() if len(rows) > 1 else None)
            for kind, places in zip(("peak", "trough"), found):
                points[name] |= {(area, rows.quarter.iloc[i], kind) for i in places}
    got = turning_point_revisions(spark, small, DATES["old"], DATES["new"]).collect()
    assert {tuple(r[:3]) for r in got if r.in_old} == points["old"]
    assert {tuple(r[:3]) for r in got if r.in_new} == points["new"]
    assert len(got) == len(points["old"] | points["new"]) > 0
