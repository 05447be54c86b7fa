"""Spells of unchanged values: no gaps, no overlaps, and the same values as a lookup by date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclefloor.operators.observations import clean_observations, current_values
from cyclefloor.operators.spells import published_on, vintage_spells
from cyclefloor.plans.vintages import vintage_history
from cyclefloor.sources.tables import read_table

DAY = dt.date
LOADED = dt.datetime(2020, 1, 1)


def test_spells_of_made_up_vintages(spark):
    def row(published, value, hours=0, date="2019-01-01"):
        return ("s", date, value, published, "9999-12-31", LOADED + dt.timedelta(hours=hours))

    rows = [
        row("2020-01-01", "1"), row("2020-01-01", "1"), row("2020-02-01", "1.0"), row("2020-03-01", "."),
        row("2020-04-01", None), row("2020-05-01", "1"), row("2020-06-01", "2"), row("2020-06-01", "3", hours=1),
        row("2020-07-01", "4"), row("2020-07-01", "5"), row("no date", "9"), row("2020-08-01", "junk"),
        row("2020-02-30", "9"), row("2020-01-01", "7", date="2019-02-01"),
    ]
    feed = spark.createDataFrame(
        rows, "series_id string, date string, value string, realtime_start string, realtime_end string, loaded_at timestamp_ntz"
    )
    found = [tuple(r)[1:] for r in vintage_spells(clean_observations(feed)).orderBy("obs_date", "valid_from").collect()]
    january, february = DAY(2019, 1, 1), DAY(2019, 2, 1)
    assert found == [
        (january, DAY(2020, 1, 1), DAY(2020, 2, 29), 1.0, 2),
        (january, DAY(2020, 3, 1), DAY(2020, 4, 30), None, 2),
        (january, DAY(2020, 5, 1), DAY(2020, 5, 31), 1.0, 1),
        (january, DAY(2020, 6, 1), DAY(2020, 6, 30), 3.0, 1),
        (january, DAY(2020, 7, 1), None, 5.0, 1),
        (february, DAY(2020, 1, 1), None, 7.0, 1),
    ]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_has_the_values_of_any_date(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    history = vintage_history(spark, folder, out=scratch)
    clean = clean_observations(read_table(spark, folder, "observations")).filter("realtime_start is not null")
    for day in ("1990-06-15", "2012-01-01", "2020-01-01", "9999-12-31"):
        want = current_values(clean, as_of=day).select("series_id", "obs_date", "level")
        got = published_on(history, day)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert history.agg(F.sum("n_vintages")).first()[0] == clean.select("series_id", "obs_date", "realtime_start").distinct().count()
