"""Adjusting unadjusted series first: exact pooled levels, and the plain report for all other areas."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cyclefloor.operators.observations import clean_observations
from cyclefloor.plans.adjusted import adjusted_gap_report, adjusted_panel
from cyclefloor.plans.gap import report_from_tables
from cyclefloor.sources.catalog import latest_catalog
from cyclefloor.sources.tables import OBSERVATIONS, SERIES_CATALOG, read_table

SEASON = ["1.5", "-0.25", "0", "0.125", "-0.5", "0", "0.25", "-1", "0.5", "-0.75", "0.375", "-0.25"]


def months(n):
    return [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_levels_are_exact(spark):
    """A level of 5 with a fixed pattern; one value has more digits than a decimal holds."""
    loaded = dt.datetime(2010, 1, 1)
    values = {s: [(d, str(5 + Decimal(SEASON[d.month - 1]))) for d in months(48)] for s in ("raw", "done")}
    values["raw"][30] = (values["raw"][30][0], "5.2500000000000000000000000001")
    values["short"] = values["raw"][:10]
    feed = [(s, str(d), v, "2009-01-01", "9999-12-31", loaded) for s, rows in values.items() for d, v in rows]
    entries = [("raw", "a", "NSA"), ("done", "a", "SA"), ("short", "b", "NSA")]
    catalog = spark.createDataFrame([(s, a, None, "M", k, "", "", loaded) for s, a, k in entries], SERIES_CATALOG)
    panel = adjusted_panel(clean_observations(spark.createDataFrame(feed, OBSERVATIONS)), catalog)
    got = {(r.area, r.quarter): (r.urate, r.adjusted) for r in panel.collect()}
    pooled = defaultdict(list)
    for s, rows in values.items():
        for d, v in rows:
            factor = Fraction(SEASON[d.month - 1]) if s == "raw" else 0
            pooled["b" if s == "short" else "a", f"{d.year}Q{(d.month + 2) // 3}"].append(Fraction(v) - factor)
    assert got == {k: (float(sum(v) / len(v)), k[0] == "a") for k, v in pooled.items()}


def test_other_areas_keep_their_report(spark, small, scratch):
    got = adjusted_gap_report(spark, small, out=scratch)
    catalog = latest_catalog(read_table(spark, small, "series_catalog"))
    raw = {r.area for r in catalog.filter("seasonal_adjustment = 'NSA'").select("area").distinct().collect()}
    plain = report_from_tables(spark, small)
    others = ~F.col("area").isin(list(raw))
    assert not got.filter(others).isEmpty()
    assert sorted(map(repr, got.filter(others).drop("adjusted").collect())) == sorted(map(repr, plain.filter(others).collect()))
    assert got.filter(others & F.col("adjusted")).isEmpty()
    assert got.count() == plain.count()
