"""Parameters kept by hand as CSV."""

import csv

import pytest

from cyclefloor.sources.parameters import read_parameter_csv, read_parameters


def write(folder, *lines):
    path = f"{folder}/parameters.csv"
    with open(path, "w") as f:
        f.write("\n".join(["note,tlb,country,x_multiplier_choice", *lines]) + "\n")
    return path


def test_columns_are_found_by_name(spark, scratch):
    path = write(scratch, "checked,1990Q1,north,0.75", ",,south,1")
    rows = read_parameters(read_parameter_csv(spark, path, key="country")).orderBy("area").collect()
    assert [(r.area, r.multiplier, str(r.start_quarter)) for r in rows] == [
        ("north", 0.75, "1990-01-01"), ("south", 1.0, "None")
    ]


@pytest.mark.parametrize("multiplier", ["high", "", " ", "1,5", "NaN", "1d"])
def test_text_in_place_of_a_multiplier_fails(spark, scratch, multiplier):
    path = write(scratch, f',,north,"{multiplier}"')
    with pytest.raises(Exception, match="multiplier is not a number"):
        read_parameter_csv(spark, path, key="country").collect()


def test_names_are_kept_as_written(spark, scratch):
    names = ["a,b", 'the "north"', "two\nlines", "two\r\nlines", " padded ", "", "Case", "back\\slash", "'", "#", "NULL"]
    path = f"{scratch}/parameters.csv"
    with open(path, "w", newline="") as f:
        writer = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerow(["country", "x_multiplier_choice", "tlb"])
        writer.writerows([n, " 0.5", ""] for n in names)
        f.write(",1.5,2001q2\n")
    rows = read_parameters(read_parameter_csv(spark, path, key="country")).collect()
    assert sorted(r.area for r in rows) == sorted([*names, ""])
    assert {(r.multiplier, str(r.start_quarter), r.n_rows) for r in rows if r.area == ""} == {
        (0.5, "None", 2), (1.5, "2001-04-01", 2)
    }
