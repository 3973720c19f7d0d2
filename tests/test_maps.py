"""Grid points near stations against all points of the globe, poles and the date line included."""

import math

import pytest

from tundra.plans import maps

PLACES = {"pole": (89.5, 10.0), "south": (-90.0, 0.0), "date line": (10.2, 179.9), "west": (-45.0, -180.0), "point": (58.0, 15.0),
          "near pole": (87.9, -179.5), "equator": (0.4, 0.6)}


def km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in place] for place in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6367 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("reach", [60.0, 200.0, 900.0])
def test_grid_points_are_those_of_the_whole_globe(spark, reach):
    stations = spark.createDataFrame([(n, *p) for n, p in PLACES.items()], "station string, latitude double, longitude double")
    found = maps.grid_around(stations, reach).collect()
    expected = {(n, la, lo) for n, p in PLACES.items() for la in range(-90, 91) if abs(la - p[0]) < 10 for lo in range(-180, 180) if km(p, (la, lo)) < reach}
    assert len(found) == len(expected) and {tuple(r)[:3] for r in found} == expected


def test_temperatures_lie_between_those_around(spark):
    stations = spark.createDataFrame([("a", 58.0, 15.0), ("b", 58.5, 15.0), ("far", 10.0, 10.0)], "station string, latitude double, longitude double")
    means = spark.createDataFrame([(2000, 1, "a", 0.1), (2000, 1, "b", 0.1), (2000, 2, "a", 1.0), (2000, 2, "b", 3.0), (2000, 2, "unlisted", 9.0)],
                                  "year int, month int, station string, mean_temperature double")
    found = {tuple(r)[:4]: r for r in maps.temperature_map(means, stations).collect()}
    assert all(r.temperature == 0.1 for k, r in found.items() if k[1] == 1)
    at = found[2000, 2, 58, 15]
    weight = math.exp(-(km((58.5, 15), (58, 15)) / 100) ** 2)
    assert at.n_stations == 2 and at.temperature == pytest.approx((1 + 3 * weight) / (1 + weight))
    assert maps.temperature_map(means.limit(0), stations).count() == 0
