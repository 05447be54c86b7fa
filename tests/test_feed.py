"""Strict parsing, quarantine and vintage choice on hand-made feed rows."""

import datetime as dt

from cyclefloor.sources import payloads
from cyclefloor.operators.observations import clean_observations, current_values, dedupe_observations, quarantine_observations
from cyclefloor.operators.observations import quarterly_sums, values_on_dates

T0 = dt.datetime(2020, 1, 1)
SCHEMA = "series_id STRING, date STRING, value STRING, realtime_start STRING, realtime_end STRING, loaded_at TIMESTAMP_NTZ"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parsing_and_quarantine(spark):
    rows = [
        ("S", "2020-01-01", " 4.5 ", "2020-02-01", "9999-12-31", T0),
        ("S", "2020-02-01", ".", "2020-03-01", "9999-12-31", T0),
        ("S", "2020-03-01", None, "2020-04-01", "9999-12-31", T0),
        ("S", "2020-04-01", "4,3", "2020-05-01", "9999-12-31", T0),
        ("S", "2020-05-01", "n/a", "2020-06-01", "9999-12-31", T0),
        ("S", "2019-13-01", "4.0", "2020-06-01", "9999-12-31", T0),
        ("S", "1999-02-30", "4.0", "2020-06-01", "9999-12-31", T0),
        ("S", "01/03/2004", "4.0", "2020-06-01", "9999-12-31", T0),
        ("S", None, "4.0", "2020-06-01", "9999-12-31", T0),
        ("S", "2020-06-01", "", "2020-07-01", "9999-12-31", T0),
        ("S", "2020-07-01", "1e1", "2020-08-01", "9999-12-31", T0),
        ("S", "2020-08-01", "4.1234567890123456", "2020-08-01", "9999-12-31", T0),
    ]
    df = _rows(spark, rows)
    clean = {str(r.obs_date): r.level for r in clean_observations(df).collect()}
    assert clean == {
        "2020-01-01": 4.5, "2020-02-01": None, "2020-03-01": None, "2020-07-01": 10.0,
        "2020-08-01": 4.1234567890123456,
    }
    bad = sorted((r.date or "", r.reason) for r in quarantine_observations(df).collect())
    assert bad == sorted([
        ("2020-04-01", "bad_value"), ("2020-05-01", "bad_value"), ("2020-06-01", "bad_value"),
        ("2019-13-01", "bad_date"), ("1999-02-30", "bad_date"), ("01/03/2004", "bad_date"), ("", "bad_date"),
    ])


def test_latest_vintage_wins_and_as_of_hides_later_ones(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        ("S", "2020-01-01", "4.0", "2020-02-01", "2020-03-01", T0),
        ("S", "2020-01-01", "4.2", "2020-03-01", "9999-12-31", T0),
        ("S", "2020-01-01", "4.3", "2020-03-01", "9999-12-31", later),
        ("S", "2020-01-01", "4.3", "2020-03-01", "9999-12-31", later),
    ]
    df = clean_observations(_rows(spark, rows))
    assert [r.level for r in current_values(df).collect()] == [4.3]
    assert [r.level for r in current_values(df, as_of="2020-02-15").collect()] == [4.0]
    assert current_values(df, as_of="2020-01-15").count() == 0


def test_odd_payload_bodies(spark):
    """Made-up bodies: text after the object, elements that are no objects, an array, nothing."""
    bodies = {
        1: '{"observations":[{"date":"2020-01-01","value":"."}]}',
        2: '{"observations":[{"date":"2020-01-01","value":"1"}]} trailing',
        3: '{"observations":[1,2]}',
        4: '[{"observations":[]}]',
        5: ' {"observations":[]} ',
        6: '{"observations":7}',
        7: '{"observations":[]}, {}',
        8: "",
        9: '{"observations":[{"date":"2020-01-01","value":"1"}]}] trailing',
        10: '{"observations":[]}, 1] trailing',
        11: "{'observations':[{'date':'2020-01-01','value':'1'}]}",
        12: '{"observations":[{"date":"2020-01-01","value":"1"}',
        13: '{"note":{"a":[1,{"b":null}]},"observations":[{"date":"2020-01-01","value":"1","more":[]}],"count":1}\n',
    }
    rows = [(i, "s", T0, 200, b) for i, b in bodies.items()]
    table = spark.createDataFrame(
        rows, "fetch_id long, series_id string, fetched_at timestamp_ntz, status int, payload string"
    )
    found = {r.fetch_id: (r.reason, r.n_obs, r.n_missing) for r in payloads.validate_payloads(table).collect()}
    assert found == {
        1: (None, 1, 1),
        2: ("bad_json", None, None),
        3: (None, 2, 0),
        4: ("bad_json", None, None),
        5: ("empty", 0, 0),
        6: ("no_observations", None, None),
        7: ("bad_json", None, None),
        8: ("bad_json", None, None),
        9: ("bad_json", None, None),
        10: ("bad_json", None, None),
        11: ("bad_json", None, None),
        12: ("bad_json", None, None),
        13: (None, 1, 0),
    }


def test_deliveries_are_brought_together_before_they_are_grouped(spark):
    later = dt.datetime(2020, 1, 2)
    one = ("S", "2020-01-01", None, "2020-02-01", "9999-12-31")
    found = dedupe_observations(_rows(spark, [(*one, later), (*one, T0), ("S", "2020-01-01", "", *one[3:], T0)]))
    assert sorted((r.value, r.loaded_at, r.copies) for r in found.fillna("null", "value").collect()) == [("", T0, 1), ("null", T0, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan.rsplit("Aggregate", 1)[1]


def test_values_are_chosen_and_summed_after_one_shuffle(spark):
    rows = [
        ("S", "2020-01-01", "4.0", "2020-02-01", "2020-03-01", T0),
        ("S", "2020-01-01", "4.5", "2020-03-01", "9999-12-31", T0),
        ("S", "2020-02-01", "5.0", "2020-03-01", "9999-12-31", T0),
    ]
    clean = clean_observations(_rows(spark, rows))
    current = quarterly_sums(current_values(clean))
    dated = quarterly_sums(values_on_dates(clean, {"old": "2020-02-15", "new": "2020-03-15"}), "vintage")
    assert [(float(r.plain), r.n) for r in current.collect()] == [(9.5, 2)]
    assert sorted((r.vintage, float(r.plain), r.n) for r in dated.collect()) == [("new", 9.5, 2), ("old", 4.0, 1)]
    for sums in (current, dated):
        assert sums._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1
