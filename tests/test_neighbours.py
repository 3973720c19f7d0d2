"""Stations against their neighbours, block by block, on readings made up for the test."""

import math
import random

import pandas as pd
import pytest

from tundra.plans import neighbours


def test_a_month_of_many_close_stations(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    pick = random.Random(5)
    places = {f"s{k}": (pick.uniform(57, 61), pick.uniform(14, 18)) for k in range(60)} | {"far": (-40.0, 170.0)}
    means = {(s, d): pick.gauss(0, 5) for s in places for d in range(1, 32) if pick.random() < 0.5}
    means["far", 3] = math.nan  # must not reach the others
    rows = pd.DataFrame([(s, *places[s], d, m) for (s, d), m in means.items()], columns=["station", "latitude", "longitude", "day", "mean"])
    found = neighbours.month_against_neighbours(rows, 100.0).set_index("station")

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, places[x]) for x in (a, b))
        return 2 * 6367.0 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    expected = {}
    for a in places:
        near = [b for b in places if b != a and km(a, b) < 100]
        for d in range(1, 32):
            around = [means[b, d] for b in near if (b, d) in means]
            if (a, d) in means and around:
                expected.setdefault(a, []).append(means[a, d] - sum(around) / len(around))
    assert found.index.is_unique and set(found.index) == set(expected) and len(expected) > 50
    for station, differences in expected.items():
        n, total, largest = found.loc[station, ["n", "total", "largest"]]
        assert n == len(differences)
        assert total == pytest.approx(sum(differences)) and largest == pytest.approx(max(map(abs, differences)))
