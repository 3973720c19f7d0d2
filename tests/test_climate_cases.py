"""Small hand-made cases for the climate reports: year bounds, ties, thresholds, the three
monthly means, precipitation bands and repeated station listings."""

from __future__ import annotations

import pytest

from tundra.plans import climate


def test_year_bounds_keep_inner_dates(make_temps):
    df = make_temps([("1", "1949-12-31", "12:00:00", 1.0), ("1", "1950-01-01", "12:00:00", 2.0),
                     ("1", "2014-12-31", "12:00:00", 3.0), ("1", "2015-01-01", "12:00:00", 4.0)])
    rows = climate.yearly_extreme(df, "max").collect()
    assert sorted((r.year, r.temperature) for r in rows) == [(1950, 2.0), (2014, 3.0)]


def test_ties_one_row_by_text_order_or_every_reading(make_temps):
    df = make_temps([("99999", "2000-06-01", "12:00:00", 30.0),
                     ("102170", "2000-06-02", "12:00:00", 30.0),
                     ("102170", "2000-06-02", "12:00:00", 30.0),
                     ("5", "2000-06-03", "12:00:00", 10.0)])
    one = climate.yearly_extreme(df, "max", ties="one").collect()
    assert [(r.station, r.temperature) for r in one] == [("99999", 30.0)]
    low = climate.yearly_extreme(df, "min", ties="one").collect()
    assert [(r.station, r.temperature) for r in low] == [("5", 10.0)]
    every = climate.yearly_extreme(df, "max", ties="all").collect()
    assert sorted(r.station for r in every) == ["102170", "102170", "99999"]


def test_min_tie_goes_to_smallest_text_code(make_temps):
    df = make_temps([("9999", "2001-01-01", "00:00:00", -20.0),
                     ("10000", "2001-01-02", "00:00:00", -20.0)])
    rows = climate.yearly_extreme(df, "min").collect()
    assert rows[0].station == "10000"


def test_null_temperatures_never_count(make_temps):
    df = make_temps([("1", "2000-01-01", "00:00:00", None), ("1", "2000-01-02", "00:00:00", -3.0)])
    assert climate.yearly_extreme(df, "max").collect()[0].temperature == -3.0
    assert climate.monthly_exceedance(df, threshold=-10.0).collect()[0].n == 1


def test_threshold_inclusive_and_strict(make_temps):
    df = make_temps([("1", "2000-07-01", "00:00:00", 9.9), ("1", "2000-07-02", "00:00:00", 10.0),
                     ("2", "2000-07-03", "00:00:00", 10.1)])
    assert climate.monthly_exceedance(df, inclusive=True).collect()[0].n == 2
    assert climate.monthly_exceedance(df, inclusive=False).collect()[0].n == 1
    assert climate.monthly_exceedance(df, inclusive=True, count="stations").collect()[0].n == 2
    assert climate.monthly_exceedance(df, inclusive=False, count="stations").collect()[0].n == 1


def test_repeated_rows_do_not_change_station_counts(make_temps):
    row = ("7", "2000-07-01", "00:00:00", 15.0)
    df = make_temps([row, row, row])
    assert climate.monthly_exceedance(df, count="stations").collect()[0].n == 1
    assert climate.monthly_exceedance(df, count="readings").collect()[0].n == 3


@pytest.mark.parametrize("method,expected", [("readings", 4.75), ("daily_mean", 6.5),
                                             ("daily_midrange", 7.25)])
def test_three_monthly_means(make_temps, method, expected):
    df = make_temps([("1", "2000-03-01", "01:00:00", 0.0), ("1", "2000-03-01", "02:00:00", 0.0),
                     ("1", "2000-03-01", "03:00:00", 9.0), ("1", "2000-03-02", "01:00:00", 10.0)])
    rows = climate.monthly_mean(df, method).collect()
    assert rows[0].mean_temperature == pytest.approx(expected)


def test_constant_readings_give_that_constant(make_temps):
    df = make_temps([("1", f"2000-04-{d:02d}", "12:00:00", 3.3) for d in range(1, 20)])
    for method in ("readings", "daily_mean", "daily_midrange"):
        assert climate.monthly_mean(df, method).collect()[0].mean_temperature == pytest.approx(3.3)


def test_precipitation_bands_closed_and_open(make_temps, make_precip):
    temps = make_temps([("1", "2000-07-01", "12:00:00", 25.0)])
    rain = make_precip([("1", "2000-07-01", "10:00:00", 60.0), ("1", "2000-07-01", "11:00:00", 40.0)])
    closed = climate.screen_stations(temps, rain, precip_inclusive=True).collect()
    assert [(r.station, r.max_daily_precipitation) for r in closed] == [("1", 100.0)]
    assert climate.screen_stations(temps, rain, precip_inclusive=False).collect() == []


def test_daily_totals_are_exact_in_tenths(make_precip):
    rain = make_precip([("1", "2000-07-01", f"{h:02d}:00:00", 0.1) for h in range(10)]
                       + [("1", "2000-07-01", "23:00:00", None)])
    row = climate.daily_precipitation(rain).collect()[0]
    assert row.total_precipitation == 1.0 and row.n_readings == 11


def test_repeated_station_listing_semi_and_inner(spark, make_precip, make_stations):
    rain = make_precip([("A", "2000-05-01", "12:00:00", 10.0), ("B", "2000-05-01", "12:00:00", 30.0),
                        ("Z", "2000-05-01", "12:00:00", 99.0)])
    region = make_stations([("A", 58.0, 15.0), ("A", 58.0, 15.0), ("B", 59.0, 16.0),
                            ("C", 57.0, 14.0)])
    semi = climate.regional_monthly_precipitation_of(rain, region, membership="semi").collect()
    inner = climate.regional_monthly_precipitation_of(rain, region, (1992, 2016), "inner").collect()
    assert semi[0].mean_precipitation == pytest.approx(20.0)
    assert inner[0].mean_precipitation == pytest.approx(25.0)


def test_top_months_rank_and_tie_order(spark):
    counts = spark.createDataFrame([(2000, m, 5) for m in range(1, 13)] + [(1999, 1, 9)],
                                   "year int, month int, n bigint")
    rows = climate.top_months(counts, 3).collect()
    assert [(r.year, r.month, r.rank) for r in rows] == [(1999, 1, 1), (2000, 1, 2), (2000, 2, 3)]


def test_dry_spells_break_on_missing_days_and_null_totals(make_precip):
    rain = make_precip([
        ("1", "2000-01-01", "12:00:00", 0.0), ("1", "2000-01-02", "12:00:00", 0.0),
        ("1", "2000-01-03", "12:00:00", 0.0), ("1", "2000-01-04", "12:00:00", None),
        ("1", "2000-01-05", "12:00:00", 0.0), ("1", "2000-01-06", "12:00:00", 0.0),
        ("1", "2000-01-08", "12:00:00", 0.0), ("1", "2000-01-09", "12:00:00", 2.5),
        ("2", "2000-01-01", "12:00:00", 1.0)])
    got = {r.station: r for r in climate.dry_spells(rain).collect()}
    assert (got["1"].n_days, got["1"].n_dry_days, got["1"].longest_dry_spell) == (7, 6, 3)
    assert got["1"].max_daily_precipitation == 2.5
    assert (got["2"].n_dry_days, got["2"].longest_dry_spell) == (0, 0)


def test_anomalies_sum_to_zero_per_station_month(make_temps):
    df = make_temps([("1", f"{y}-02-10", "12:00:00", float(y % 7)) for y in range(1990, 2000)])
    rows = climate.monthly_anomalies(df).collect()
    assert len(rows) == 10
    assert abs(sum(r.anomaly for r in rows)) < 1e-9
