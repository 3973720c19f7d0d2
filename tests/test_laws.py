"""Laws that tie related jobs together, checked on the regular tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tundra.plans import climate, kernel, quality, retail
from tundra.sources.tables import load


def test_one_holder_extremes_are_among_the_ties(spark, sf001):
    for one, ties in (("yearly_max_temperature", "yearly_max_temperature_ties"),
                      ("yearly_min_temperature", "yearly_min_temperature_ties")):
        tied = Counter(tuple(r) for r in climate.report(spark, sf001, ties).collect())
        for r in climate.build_report(spark, sf001, one).collect():
            assert tied[(r.year, r.station, r.temperature)] >= 1


def test_strict_counts_never_exceed_inclusive_ones(spark, sf001):
    for strict, inclusive in (("monthly_warm_readings_strict", "monthly_warm_readings"),
                              ("monthly_warm_stations_strict", "monthly_warm_stations")):
        inc = {(r.year, r.month): r.n for r in climate.build_report(spark, sf001, inclusive).collect()}
        for r in climate.build_report(spark, sf001, strict).collect():
            assert r.n <= inc[(r.year, r.month)]


def test_strict_screen_is_a_subset(spark, sf001):
    closed = {r.station for r in climate.build_report(spark, sf001, "station_screen").collect()}
    strict = {r.station for r in climate.build_report(spark, sf001, "station_screen_strict").collect()}
    assert strict <= closed


def test_station_totals_average_to_the_regional_mean(spark, sf001):
    totals = climate.monthly_station_precipitation(spark, sf001)
    members = load(spark, sf001, "regional_stations").select("station").distinct()
    averaged = (totals.where(F.col("year").between(1993, 2016))
                .join(members, "station", "left_semi")
                .groupBy("year", "month").agg(F.avg("total_precipitation").alias("m")))
    got = {(r.year, r.month): r.m for r in averaged.collect()}
    want = {(r.year, r.month): r.mean_precipitation for r in
            climate.build_report(spark, sf001, "regional_monthly_precipitation").collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_stream_and_batch_daily_views_agree(spark, sf001):
    from tundra.streaming import extremes

    summary = {(r.station, r.obs_date): (r.n_readings, r.min_temperature, r.max_temperature)
               for r in quality.daily_summary(load(spark, sf001, "temp_readings")).collect()}
    streamed = {(r.station, r.obs_date): (r.n_readings, r.min_temperature, r.max_temperature)
                for r in extremes.streaming_daily_extremes(spark, sf001).collect()}
    assert streamed == summary


def test_item_names_by_join_equal_those_by_subquery(spark, sf001):
    a = sorted(r.name for r in retail.items_from_supplier(spark, sf001).collect())
    b = sorted(r.item_name for r in retail.items_with_supplier(spark, sf001).collect())
    assert a == b


def test_daily_series_day_equals_the_noon_forecast(spark, sf001):
    series = {r.target_date.isoformat(): r.prediction
              for r in kernel.kernel_forecast_daily_series(spark, sf001).collect()}
    noon = [r.prediction for r in kernel.kernel_forecast_product(spark, sf001).collect()
            if r.target_time == "12:00:00"][0]
    assert series["2013-11-04"] == pytest.approx(noon, rel=1e-9)


def test_batch_folders_hold_the_reports(spark, sf001, scratch):
    from oracle import compare
    from tundra.plans import batch
    from tundra.sources.text import nullable, read_delimited

    out = scratch + "/batch"
    batch.climate_jobs_batch(spark, sf001, out).collect()
    for name in climate.CLIMATE_REPORTS:
        direct = climate.build_report(spark, sf001, name)
        written = read_delimited(spark, f"{out}/{name}", nullable(direct.schema)).collect()
        assert compare(written, direct.collect()) is None, name
