"""Percentiles from daily sketches stay within their allowed error of rank."""

import random
from collections import defaultdict

import pytest

from tundra.plans import quantiles


def check(found, readings):
    values = defaultdict(list)
    for r in readings:
        if r.temperature is not None:
            for period in (f"{r.obs_date:%Y-%m}", f"{r.obs_date:%Y}", "all"):
                values[r.station, period].append(r.temperature)
    assert {(r.station, r.period) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        own = values[r.station, r.period]
        assert r.n == len(own) and r.p05 <= r.p50 <= r.p95
        for p, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in own
            assert sum(x < v for x in own) <= (p + 0.01) * len(own) and sum(x <= v for x in own) >= (p - 0.01) * len(own)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_error_of_rank(spark, data_root, folder):
    found = quantiles.station_temperature_quantiles(spark, f"{data_root}/{folder}").collect()
    check(found, spark.read.parquet(f"{data_root}/{folder}/temp_readings.parquet").select("station", "obs_date", "temperature").collect())


def test_a_long_record_of_one_station(spark, make_temps):
    pick = random.Random(3)
    rows = make_temps([("1", f"20{pick.randint(10, 14)}-01-{pick.randint(1, 28):02d}", "12:00:00", pick.gauss(0, 9)) for _ in range(50_000)])
    check(quantiles.period_percentiles(quantiles.daily_sketches(rows)).collect(), rows.collect())
