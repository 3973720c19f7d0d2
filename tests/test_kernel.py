"""Kernel forecast: golden distances, weight helpers and laws of the forecast."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tundra.functions.geo import gaussian, gaussian_support_km, point_distance_km
from tundra.functions.timeofday import folded_hours_legacy, forward_hours, seasonal_days
from tundra.plans import kernel

# (station, latitude, longitude, distance with exchanged axes, true distance) from
# 58.4274, 14.826 with radius 6367 km.
GOLDEN = [
    ("85460", 58.7165, 15.03, 38.438428958, 34.231841132),
    ("86370", 58.6082, 16.1212, 145.225827871, 77.802182211),
    ("87150", 58.2502, 17.0095, 243.379370710, 128.868785670),
    ("85240", 58.4004, 15.5327, 78.585484947, 41.242584768),
]


def test_golden_distances(spark):
    df = spark.createDataFrame([(s, la, lo) for s, la, lo, _, _ in GOLDEN],
                               "station string, latitude double, longitude double")
    rows = df.select(
        "station",
        point_distance_km("latitude", "longitude", 58.4274, 14.826, swap_axes=True).alias("swapped"),
        point_distance_km("latitude", "longitude", 58.4274, 14.826).alias("true"),
    ).collect()
    got = {r.station: (r.swapped, r.true) for r in rows}
    for s, _, _, swapped, true in GOLDEN:
        assert got[s][0] == pytest.approx(swapped, abs=1e-6)
        assert got[s][1] == pytest.approx(true, abs=1e-6)


def test_hour_and_day_helpers(spark):
    row = spark.range(1).select(
        forward_hours(4 * 3600, F.lit(5 * 3600)).alias("fwd"),
        folded_hours_legacy(forward_hours(4 * 3600, F.lit(5 * 3600))).alias("legacy"),
        gaussian(gaussian(F.lit(0.0), 3.0), 3.0).alias("double"),
        F.array(*[seasonal_days(F.lit(d)) for d in (182, 183, 365, 366)]).alias("seasonal"),
    ).first()
    assert row.fwd == 23.0
    assert row.legacy == pytest.approx(24 - 23 / 3600)
    assert row.double == pytest.approx(math.exp(-1 / 9))
    assert row.seasonal == [182, 182, 0, 1]


def test_gaussian_support_is_exactly_zero(spark):
    x = gaussian_support_km(100.0)
    row = spark.range(1).select(gaussian(F.lit(x), 100.0).alias("w")).first()
    assert row.w == 0.0


def _spec(**kw):
    return replace(kernel.FINAL, target_date="2000-01-10", **kw)


def test_no_history_gives_null_for_every_time(make_temps, make_stations):
    temps = make_temps([("1", "2000-01-10", "12:00:00", 5.0)])
    stations = make_stations([("1", 58.0, 15.0)])
    rows = kernel.kernel_forecast(temps, stations, _spec()).collect()
    assert len(rows) == 11 and all(r.prediction is None for r in rows)
    assert [r.target_time for r in rows] == list(kernel.TARGET_TIMES)


@pytest.mark.parametrize("combine", ["sum", "product"])
def test_constant_input_and_later_readings(make_temps, make_stations, combine):
    base = [("1", f"2000-01-0{d}", f"{h:02d}:00:00", 4.5) for d in range(1, 9) for h in (0, 7, 13)]
    later = [("1", "2000-01-10", "12:00:00", 40.0), ("1", "2000-02-01", "06:00:00", -40.0)]
    stations = make_stations([("1", 58.0, 15.0), ("2", 60.0, 17.0)])
    a = kernel.kernel_forecast(make_temps(base), stations, _spec(combine=combine)).collect()
    b = kernel.kernel_forecast(make_temps(base + later), stations, _spec(combine=combine)).collect()
    assert all(r.prediction == pytest.approx(4.5) for r in a)
    assert [r.prediction for r in a] == pytest.approx([r.prediction for r in b])


def test_forecast_within_history_range_and_unlisted_dropped(make_temps, make_stations):
    rows = [("1", "2000-01-01", "06:00:00", -2.0), ("2", "2000-01-05", "18:00:00", 8.0),
            ("3", "2000-01-06", "12:00:00", 1000.0)]
    stations = make_stations([("1", 58.0, 15.0), ("2", 58.5, 15.5)])
    out = kernel.kernel_forecast(make_temps(rows), stations, _spec()).collect()
    assert all(-2.0 <= r.prediction <= 8.0 for r in out)


def test_many_places_equal_single_place_forecasts(make_temps, make_stations):
    rows = [(s, f"2000-01-0{d}", f"{h:02d}:00:00", float(d * h % 7 - 3))
            for s in ("1", "2", "3") for d in range(1, 9) for h in (1, 9, 17)]
    stations = make_stations([("1", 58.0, 15.0), ("2", 58.5, 15.5), ("3", 61.0, 13.0)])
    temps = make_temps(rows)
    spec = _spec(combine="product")
    many = {(r.station, r.target_time): r.prediction
            for r in kernel.kernel_forecast_at_stations(temps, stations, stations, spec).collect()}
    for s, lat, lon in (("1", 58.0, 15.0), ("3", 61.0, 13.0)):
        single = kernel.kernel_forecast(temps, stations, replace(spec, latitude=lat, longitude=lon))
        for r in single.collect():
            assert many[(s, r.target_time)] == pytest.approx(r.prediction, rel=1e-9)


def test_daily_series_matches_single_day(make_temps, make_stations):
    rows = [("1", f"2000-01-{d:02d}", "11:00:00", float(d)) for d in range(1, 20)]
    temps, stations = make_temps(rows), make_stations([("1", 58.0, 15.0)])
    spec = _spec(combine="product")
    series = {r.target_date.isoformat(): r.prediction for r in
              kernel.kernel_forecast_series(temps, stations, spec, "2000-01-01", "2000-01-12").collect()}
    assert series["2000-01-01"] is None
    single = kernel.kernel_forecast(temps, stations, spec).collect()
    noon = [r.prediction for r in single if r.target_time == "12:00:00"][0]
    assert series["2000-01-10"] == pytest.approx(noon, rel=1e-9)


def test_close_pairs_match_brute_force(spark, make_stations):
    import itertools
    pts = [(str(i), 55.0 + (i * 37 % 100) / 20.0, 11.0 + (i * 53 % 100) / 10.0) for i in range(60)]
    pts.append(("999", 89.9, 0.0))
    pts.append(("998", 89.9, 179.0))
    stations = make_stations(pts)
    got = {(r.station_a, r.station_b) for r in kernel.close_station_pairs(stations, 50.0).collect()}

    def km(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 6367.0 * 2 * math.asin(min(1.0, math.sqrt(h)))

    want = {(min(a[0], b[0]), max(a[0], b[0])) for a, b in itertools.combinations(pts, 2)
            if km(a, b) < 50.0}
    assert got == want and ("998", "999") in got


def test_bandwidth_profile_ranges(spark):
    feats = spark.createDataFrame([(1.5, 3, 0.0), (4.2, 7, 1.0)],
                                  "distance_km double, days_before int, temperature double")
    rows = kernel.bandwidth_profile(feats, {"distance_km": (150.0,), "days_before": (50.0,)}).collect()
    xs = sorted((r.feature, r.x) for r in rows)
    assert xs == [("days_before", x) for x in range(3, 8)] + [("distance_km", x) for x in (1, 2, 3, 4)]
    empty = kernel.bandwidth_profile(feats.where("false"), {"distance_km": (150.0,)})
    assert empty.count() == 0


def test_unlisted_station_dropped_or_failing(make_temps, make_stations):
    temps = make_temps([("1", "2000-01-01", "06:00:00", 1.0), ("7", "2000-01-02", "06:00:00", 50.0)])
    stations = make_stations([("1", 58.0, 15.0)])
    rows = kernel.kernel_forecast(temps, stations, _spec()).collect()
    assert all(r.prediction == pytest.approx(1.0) for r in rows)
    with pytest.raises(Exception, match="unlisted station 7"):
        kernel.kernel_forecast(temps, stations, _spec(on_missing="error")).collect()


def test_second_of_day_forms(spark):
    from tundra.functions.timeofday import second_of_day

    values = ["06:00:00", "23:59:59", "6:00:00", " 06:30:00", "06:00", "xx:00:00", "00:00:00"]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(
        second_of_day("t").alias("s")).collect()
    assert [r.s for r in rows] == [21600, 86399, 21600, 23400, None, None, 0]


def test_out_of_range_times_are_null_not_errors(spark):
    from tundra.functions.timeofday import second_of_day

    values = ["999999999", "24:00:00", "12:60:00", "-1:00:00", "99999:00:00"]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(
        second_of_day("t").alias("s")).collect()
    assert [r.s for r in rows] == [None] * 5
