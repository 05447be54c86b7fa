"""The gap report of a past date: later data leave it alone, and full knowledge leaves no revision."""

from pyspark.sql import functions as F

from cyclefloor.plans.gap import gap_report_frame
from cyclefloor.plans.panel import vintage_panel
from cyclefloor.plans.vintages import gap_report_vintage
from cyclefloor.sources.tables import read_table

REPORT = ["area", "quarter", "urate", "urate_ceiling", "urate_gap", "urate_gap_ratio", "urate_peak", "urate_trough"]


def test_earlier_report_uses_only_what_was_published(spark, small, scratch):
    as_of = "2015-06-30"
    got = gap_report_vintage(spark, small, as_of, out=scratch)
    seen = read_table(spark, small, "observations").filter(F.col("realtime_start") <= as_of)
    panel = vintage_panel(seen, read_table(spark, small, "series_catalog"), None)
    want = gap_report_frame(panel, read_table(spark, small, "area_parameters"))
    rows = sorted(map(repr, got.select(REPORT).collect()))
    assert rows
    assert rows == sorted(map(repr, want.select(REPORT).collect()))


def test_no_revision_once_everything_is_published(spark, small, scratch):
    got = gap_report_vintage(spark, small, "9999-12-31", out=scratch)
    gaps = got.filter("urate_gap is not null")
    assert gaps.count() > 0
    assert gaps.filter("gap_revision is null or gap_revision <> 0").count() == 0


def test_excluded_area_is_left_out(spark, small, scratch):
    area = read_table(spark, small, "series_catalog").select("area").first()[0]
    got = gap_report_vintage(spark, small, excluded=[area], out=scratch)
    assert got.count() > 0
    assert got.filter(F.col("area") == area).count() == 0
