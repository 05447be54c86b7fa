"""The report CSV reads back to the same values, infinities and nulls included."""

import glob
import math
import os
import random

from cyclefloor.plans.gap import export_by_key, report_from_tables
from cyclefloor.session import materialize
from cyclefloor.sources import sinks
from cyclefloor.sources.sinks import read_report_csv, write_by_key, write_report_csv

SCHEMA = (
    "area STRING, quarter STRING, urate_gap DOUBLE, urate_gap_ratio DOUBLE, urate DOUBLE, "
    "urate_ceiling DOUBLE, urate_peak INT, urate_trough INT"
)
ROWS = [
    ("b", "2000Q1", 0.0, float("inf"), 0.0, 0.0, 0, 0),
    ("a", "2000Q2", None, None, 5.0, None, 0, 0),
    ("a", "2000Q1", 0.1, 5.0 / 4.9, 5.0, 4.9, 1, 0),
    ("b", "2000Q2", 1.0 / 3.0, 1.0000000000000002, 2.0, 1.6666666666666667, 0, 1),
]


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_report_csv(df, f"{scratch}/report.csv")
    back = read_report_csv(spark, f"{scratch}/report.csv")
    assert sorted(map(_key, back.collect())) == sorted(map(_key, ROWS))
    with open(next(__import__("glob").iglob(f"{scratch}/report.csv/part-*"))) as f:
        lines = f.read().splitlines()
    assert lines[0].startswith("country,quarter,")
    assert [ln.split(",")[:2] for ln in lines[1:]] == [["a", "2000Q1"], ["a", "2000Q2"], ["b", "2000Q1"], ["b", "2000Q2"]]


def test_per_key_outputs_drop_incomplete_rows(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_by_key(df, f"{scratch}/pq", f"{scratch}/csv")
    back = spark.read.parquet(f"{scratch}/pq")
    assert back.count() == 3
    assert back.filter("area = 'b' AND quarter = '2000Q1'").first().urate_gap_ratio == float("inf")


def test_per_area_csv_holds_the_same_rows_as_parquet(spark, scratch):
    write_by_key(spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/pq", f"{scratch}/csv")
    back = read_report_csv(spark, f"{scratch}/csv/area=*")
    assert sorted(map(tuple, back.collect())) == sorted(r for r in ROWS if None not in r)


def test_export_by_area_is_the_report_without_incomplete_rows(spark, small, scratch):
    got = export_by_key(spark, small, out=scratch).collect()
    assert got
    assert sorted(map(repr, got)) == sorted(map(repr, report_from_tables(spark, small).dropna().collect()))


def test_area_without_a_complete_row_has_empty_outputs(spark, scratch):
    rows = [*ROWS, ("no peak: 1", "2000Q1", None, None, 5.0, None, 0, 0)]
    write_by_key(spark.createDataFrame(rows, SCHEMA), f"{scratch}/pq", f"{scratch}/csv")
    assert sorted(f for f in os.listdir(f"{scratch}/pq") if f.startswith("area=")) == sorted(
        f for f in os.listdir(f"{scratch}/csv") if f.startswith("area=")
    )
    assert spark.read.schema(SCHEMA).parquet(f"{scratch}/pq").count() == 3
    assert read_report_csv(spark, f"{scratch}/csv/area=no*").count() == 0
    assert read_report_csv(spark, f"{scratch}/csv/area=*").count() == 3
    assert spark.read.schema(SCHEMA).parquet(f"{scratch}/pq/area=no*").count() == 0


def test_files_by_area_are_the_same_on_a_disk_and_in_a_store(spark, scratch):
    odd = ["no peak: 1", "50% é/ü", "a,b \"c\"", "x={y}^[z]\n"]
    rows = [*ROWS, (odd[0], "2000Q1", None, None, 5.0, None, 0, 0), *[(a, *ROWS[3][1:]) for a in odd[1:]]]
    rows.append(("a", "2000Q3", 1e-5, float("nan"), 1e20, 1.0, 0, 0))
    report = spark.createDataFrame(rows, SCHEMA)
    sinks.write_by_key_to_disk(report, f"{scratch}/disk/pq", f"{scratch}/disk/csv", "area")
    sinks.write_by_key_to_store(report, f"{scratch}/store/pq", f"{scratch}/store/csv", "area")

    def texts(place):
        files = glob.glob(f"{scratch}/{place}/csv/area=*/part-*")
        return {os.path.basename(os.path.dirname(f)): open(f, newline="").read() for f in files}

    assert texts("disk") == texts("store")
    assert len(texts("disk")) == 6
    stored = [sorted(map(repr, spark.read.schema(SCHEMA).parquet(f"{scratch}/{p}/pq").collect())) for p in ("disk", "store")]
    assert stored[0] == stored[1]
    assert len(stored[0]) == 6


def test_files_on_a_disk_are_written_in_one_pass_over_the_report(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "one_file_per_key", None)  # Spark's writer, which starts a process for each file
    write_by_key(spark.createDataFrame(ROWS, SCHEMA), f"file://{scratch}/pq", f"file://{scratch}/csv")
    for folder, end in (("pq", "parquet"), ("csv", "csv")):
        assert len(glob.glob(f"{scratch}/{folder}/area=*/part-*.{end}")) == 2


def test_outputs_of_few_rows_are_still_shared_by_tasks(spark, scratch):
    rows = [(f"area {i}", *ROWS[0][1:]) for i in range(40)]
    write_by_key(spark.createDataFrame(rows, SCHEMA), f"{scratch}/pq", f"{scratch}/csv")
    for folder in ("pq", "csv"):
        files = glob.glob(f"{scratch}/{folder}/area=*/part-*")
        assert len(files) == 40
        assert len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_single_csv_is_sorted_before_the_task_that_writes_it(spark, scratch, monkeypatch):
    saved = []
    monkeypatch.setattr(sinks, "materialize", lambda df: saved.append(materialize(df)) or saved[-1])
    rows = [(f"{i:03}", *ROWS[0][1:]) for i in random.Random(5).sample(range(500), 500)]
    write_report_csv(spark.createDataFrame(rows, SCHEMA), f"{scratch}/report.csv")
    (file,) = glob.glob(f"{scratch}/report.csv/part-*")
    with open(file) as f:
        assert [line.split(",")[0] for line in f][1:] == [f"{i:03}" for i in range(500)]
    assert len(saved) == 1
