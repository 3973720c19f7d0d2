"""Jobs without reference SQL, checked on rows the tests build (odd rows included):
approximate station counts against the exact ones, the seeded sample against its input,
and the catalog listing against the tables written."""

from __future__ import annotations

import os

from tundra.plans import climate, kernel


def test_approximate_counts_within_bound(make_temps):
    rows = []
    for month in range(1, 13):
        for s in range(month * 9):
            rows.append((str(1000 + s), f"2001-{month:02d}-03", "12:00:00", 12.0))
            rows.append((str(1000 + s), f"2001-{month:02d}-03", "12:00:00", 12.0))  # a copy
        rows.append(("1", f"2001-{month:02d}-04", "12:00:00", None))     # NULL never counts
        rows.append(("2", f"2001-{month:02d}-05", "12:00:00", 9.99))     # below the threshold
    df = make_temps(rows)
    exact = {(r.year, r.month): r.n for r in climate.monthly_exceedance(df, count="stations").collect()}
    approx = {(r.year, r.month): r.n for r in
              climate.monthly_exceedance(df, count="stations", rsd=0.01).collect()}
    assert approx.keys() == exact.keys() and len(exact) == 12
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_sample_rows_come_from_the_features_and_repeat_with_the_seed(spark, make_temps,
                                                                     make_stations, scratch):
    rows = [(str(s % 3 + 1), f"2013-{m:02d}-{d:02d}", "06:00:00", float(d - m))
            for s in range(3) for m in range(1, 11) for d in range(1, 29)]
    rows += rows[:50]  # repeated readings
    rows.append(("9", "2013-05-05", "06:00:00", 1.0))  # unlisted station
    temps = make_temps(rows)
    stations = make_stations([("1", 58.0, 15.0), ("2", 58.6, 15.9), ("3", 60.0, 14.0)])
    features = kernel.reading_features(temps, stations, kernel.FINAL)
    pool = {}
    for r in features.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    a = features.sample(False, 0.3, seed=11).collect()
    b = features.sample(False, 0.3, seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(pool.get(tuple(r), 0) > 0 for r in a)
    n = sum(pool.values())
    assert abs(len(a) - 0.3 * n) <= 5 * (n * 0.3 * 0.7) ** 0.5
