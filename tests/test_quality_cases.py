"""Hand-made cases for the data-quality reports."""

from __future__ import annotations

import datetime as dt

from tundra.plans import quality


def test_gaps_and_single_day(make_temps):
    df = make_temps([("1", "2000-01-01", "00:00:00", 1.0), ("1", "2000-01-02", "00:00:00", None),
                     ("1", "2000-01-06", "00:00:00", 1.0), ("1", "2000-01-06", "06:00:00", 1.0),
                     ("2", "2000-03-01", "00:00:00", 1.0)])
    got = {r.station: r for r in quality.record_gaps(df).collect()}
    assert (got["1"].n_days, got["1"].max_gap_days) == (3, 3)
    assert got["2"].max_gap_days is None and got["2"].n_days == 1


def test_late_arrivals(spark):
    rows = [("1", dt.date(2000, 1, 1), "12:00:00", 1.0, "G", dt.datetime(2000, 1, 3, 12, 0, 1)),
            ("1", dt.date(2000, 1, 1), "12:00:00", 1.0, "G", dt.datetime(2000, 1, 3, 12, 0, 0)),
            ("1", dt.date(2000, 1, 1), "13:30:00", 1.0, "G", dt.datetime(2000, 1, 1, 13, 0, 0))]
    df = spark.createDataFrame(rows, "station string, obs_date date, obs_time string, "
                                     "temperature double, quality string, loaded_at timestamp_ntz")
    r = quality.arrival_delays(df).first()
    assert (r.n_rows, r.n_late) == (3, 1)
    assert abs(r.max_delay_hours - (48 + 1 / 3600)) < 1e-9


def test_yearly_quality_counts(spark):
    t = dt.datetime(2000, 1, 2)
    rows = [("1", dt.date(2000, 1, 1), "06:00:00", 1.0, "G", t),
            ("1", dt.date(2000, 1, 1), "06:00:00", 1.0, "G", t),
            ("1", dt.date(2000, 1, 1), "06:00:00", 2.0, "Y", t),
            ("1", dt.date(2000, 1, 1), "07:00:00", None, None, t),
            ("1", dt.date(2000, 1, 1), "07:00:00", None, None, t)]
    df = spark.createDataFrame(rows, "station string, obs_date date, obs_time string, "
                                     "temperature double, quality string, loaded_at timestamp_ntz")
    r = quality.yearly_quality(df).first()
    assert (r.n_rows, r.n_missing, r.n_suspect, r.n_copies, r.n_corrected) == (5, 2, 1, 2, 1)
    keys = {r.obs_time: (r.n, r.n_distinct) for r in quality.repeated_keys(df).collect()}
    assert keys == {"06:00:00": (3, 2), "07:00:00": (2, 1)}


def test_operating_period(spark, make_temps):
    stations = spark.createDataFrame(
        [("1", dt.datetime(2000, 1, 1, 12), dt.datetime(2000, 12, 31, 23, 59, 59)),
         ("2", dt.datetime(1990, 1, 1), None)],
        "station string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    temps = make_temps([("1", "2000-01-01", "06:00:00", 1.0), ("1", "2000-01-01", "12:00:00", 1.0),
                        ("1", "2001-01-01", "00:00:00", 1.0), ("2", "2030-01-01", "00:00:00", 1.0),
                        ("3", "1900-01-01", "00:00:00", 1.0)])
    rows = quality.outside_operating_period(temps, stations).collect()
    assert [(r.station, r.n_outside, str(r.first_outside), str(r.last_outside)) for r in rows] == [
        ("1", 2, "2000-01-01", "2001-01-01")]


def test_unlisted_stations_per_feed(spark, make_temps, make_precip, make_stations):
    feeds = {"temperature": make_temps([("1", "2000-01-01", "00:00:00", 1.0),
                                        ("9", "2000-01-01", "00:00:00", 1.0),
                                        ("9", "2000-02-01", "00:00:00", 1.0)]),
             "precipitation": make_precip([("9", "2001-01-01", "00:00:00", 0.0)])}
    rows = quality.unlisted_station_readings(feeds, make_stations([("1", 58.0, 15.0)])).collect()
    got = sorted((r.feed, r.station, r.n_rows, str(r.first_date), str(r.last_date)) for r in rows)
    assert got == [("precipitation", "9", 1, "2001-01-01", "2001-01-01"),
                   ("temperature", "9", 2, "2000-01-01", "2000-02-01")]
