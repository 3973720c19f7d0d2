"""Breaks in series: all ways to cut short ones, and planted jumps in long ones."""

import datetime as dt
import random
from itertools import combinations

import numpy as np

from tundra.plans import series


def test_best_cuts_of_all():
    pick = random.Random(5)
    for _ in range(150):
        values = np.array([float(pick.choice([0, 0, 1, 5])) for _ in range(pick.randint(0, 10))])
        penalty, n = pick.choice([0.0, 0.5, 3.0]), len(values)
        ways = []
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                edges = [0, *cuts, n]
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                if not cuts or min(map(len, parts)) >= 2:
                    ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty, 6), k))
        cuts = series.best_cuts(values, 2, penalty)
        parts = np.split(values, cuts)
        if n:
            assert (round(sum(((p - p.mean()) ** 2).sum() for p in parts) + len(cuts) * penalty, 6), len(cuts)) == min(ways)


def test_planted_jumps_are_found(spark):
    pick = random.Random(2)
    level = {"jumps": lambda k: 0.0 if k < 100 else 2.0 if k < 170 else -1.0, "steady": lambda k: 0.0, "flat": lambda k: 0.0, "short": lambda k: 5.0 * (k > 20)}
    rows = [(s, 1950 + k // 12, k % 12 + 1, f(k) + (0 if s == "flat" else pick.gauss(0, 0.6))) for s, f in level.items() for k in range(40 if s == "short" else 240)]
    found = series.level_periods(spark.createDataFrame(rows, "station string, year int, month int, anomaly double")).collect()
    periods = {s: sorted(r for r in found if r.station == s) for s in level}
    assert [len(periods[s]) for s in ("steady", "flat", "short")] == [1, 1, 1]
    jumps = periods["jumps"]
    assert [r.period for r in jumps] == [1, 2, 3] and sum(r.n_months for r in jumps) == 240
    assert jumps[0].shift is None and abs(jumps[1].shift - 2) < 0.3 and abs(jumps[2].shift + 3) < 0.3
    assert abs((jumps[1].first_month - dt.date(1958, 5, 1)).days) < 70 and jumps[2].last_month == dt.date(1969, 12, 1)
