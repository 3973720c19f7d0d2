"""Similar stations against all pairs, on series made up for the test."""

import datetime as dt
import math
import random

import numpy as np

from tundra.plans import similarity


def test_similar_stations_are_those_of_all_pairs(spark):
    pick = random.Random(3)
    months = [(1950 + k // 12, k % 12 + 1) for k in range(300)]
    series = {}
    for s in range(25):
        own = {m: pick.gauss(0, 2) for m in months}
        series[f"s{s}"] = own
        series[f"s{s}-near"] = {m: v + 7 + pick.gauss(0, 0.5) for m, v in own.items() if pick.random() < 0.95}
        series[f"s{s}-late"] = {m: v for m, v in own.items() if m[0] >= 1968}
        series[f"s{s}-far"] = {m: v + pick.gauss(0, 2) for m, v in own.items()}
    series["short"] = {m: series["s0"][m] for m in months[:20]}
    series["flat"] = series["flat too"] = dict.fromkeys(months, 0.1)
    rows = [(s, dt.date(*m, 5), v) for s, own in series.items() for m, v in own.items()] + [("s1", dt.date(1950, 1, 6), None), (None, dt.date(1950, 1, 6), 1.0)]
    found = similarity.similar_stations(spark.createDataFrame(rows, "station string, obs_date date, temperature double")).collect()

    def anomalies(own):
        normal = {k: np.mean([v for m, v in own.items() if m[1] == k]) for k in range(1, 13) if any(m[1] == k for m in own)}
        return {m: v - normal[m[1]] for m, v in own.items()}

    moved, alike = {s: anomalies(own) for s, own in series.items() if not s.startswith("flat")}, {}
    for a in moved:
        for b in moved:
            common = sorted(moved[a].keys() & moved[b].keys())
            if a < b and len(common) >= 24:
                r = np.corrcoef([moved[a][m] for m in common], [moved[b][m] for m in common])[0, 1]
                if r >= 0.9:
                    alike[a, b] = (len(common), r)
    got = {(r.station_a, r.station_b): (r.n_months, r.correlation) for r in found}
    assert len(got) == len(found) and got.keys() <= alike.keys()
    assert len(got) >= 0.9 * len(alike) and len(alike) >= 50
    assert all(got[p][0] == alike[p][0] and math.isclose(got[p][1], alike[p][1], abs_tol=1e-9) for p in got)


def test_packed_sides_tell_unrelated_series_from_similar_ones():
    pick, months = np.random.default_rng(11), np.arange(1950 * 12, 1975 * 12)
    own = pick.standard_normal(len(months))
    packed = lambda values: similarity.packed_sides(similarity.codes_of(months, values, 40, 16, 24)[similarity.WHOLE_RECORD], 16)
    apart = lambda other: sum(int(x).bit_count() for x in (packed(own) ^ packed(other)).view(np.uint64)) / 640
    assert apart(own) == 0
    assert apart(own + 0.48 * pick.standard_normal(len(months))) < 0.25 < similarity.MOST_SIDES_APART
    assert apart(pick.standard_normal(len(months))) > similarity.MOST_SIDES_APART
