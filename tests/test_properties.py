"""Property tests against brute-force versions written in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import compare
from tundra.operators.proximity import proximity_pairs
from tundra.sources.lines import parse_reading_lines

SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")), deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _km(a, b, radius=6367.0):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = (math.sin((la2 - la1) / 2) ** 2
         + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2)
    return radius * 2 * math.asin(min(1.0, math.sqrt(h)))


points = st.lists(
    st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False)),
    min_size=1, max_size=25)


@SETTINGS
@given(left=points, right=points, reach=st.sampled_from([10.0, 300.0, 2500.0, 30000.0]))
def test_proximity_pairs_equal_brute_force(spark, left, right, reach):
    a = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(left)],
                              "a long, a_lat double, a_lon double")
    b = spark.createDataFrame([(j, la, lo) for j, (la, lo) in enumerate(right)],
                              "b long, b_lat double, b_lon double")
    got = {(r.a, r.b) for r in
           proximity_pairs(a, b, "a_lat", "a_lon", "b_lat", "b_lon", reach).collect()}
    want = {(i, j) for (i, p), (j, q) in itertools.product(enumerate(left), enumerate(right))
            if _km(p, q) < reach}
    # Pairs within rounding of the radius may fall either way.
    edge = {(i, j) for (i, p), (j, q) in itertools.product(enumerate(left), enumerate(right))
            if abs(_km(p, q) - reach) < 1e-6}
    assert got - edge == want - edge


versions = st.lists(
    st.tuples(st.sampled_from(["1", "2"]), st.integers(0, 3),
              st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.0])),
              st.one_of(st.none(), st.sampled_from(["G", "Y"]))),
    min_size=1, max_size=20)


def _valid(line: str) -> bool:
    text = line.strip(" \t\r\n\x0b\x0c")
    f = text.split(";")
    if len(f) != 5 or not re.fullmatch(r"[0-9]+", f[0]) or not f[4]:
        return False
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[1]):
        return False
    try:
        dt.date.fromisoformat(f[1])
    except ValueError:
        return False
    return bool(re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", f[2])
                and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[3]))


good_lines = st.builds(
    lambda s, d, h, m, sec, v, q: f"{s};{d.isoformat()};{h:02d}:{m:02d}:{sec:02d};{v};{q}",
    st.integers(1, 9999999), st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)),
    st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
    st.decimals(-60, 60, places=1, allow_nan=False, allow_infinity=False),
    st.sampled_from(["G", "Y", "GY"]))


@st.composite
def noisy_lines(draw):
    line = draw(good_lines)
    if draw(st.booleans()):
        i = draw(st.integers(0, len(line) - 1))
        line = line[:i] + draw(st.sampled_from([";", "x", ",", " ", "", "9", ":", "-"])) + line[i + 1:]
    if draw(st.booleans()):
        line = draw(st.sampled_from([" ", "\t", ""])) + line + draw(st.sampled_from(["\r", " ", ""]))
    return line


@SETTINGS
@given(lines=st.lists(noisy_lines(), min_size=1, max_size=30))
def test_line_rules_equal_a_plain_validator(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: not r.malformed for r in parse_reading_lines(df).collect()}
    assert got == {i: _valid(s) for i, s in enumerate(lines)}


def _seconds(text: str):
    parts = text.split(":")
    parts += [""] * (3 - len(parts))
    try:
        h, m, s = (int(p.strip()) if p.strip().lstrip("+-").isdigit() else None for p in parts[:3])
    except ValueError:
        return None
    if None in (h, m, s) or not (0 <= h <= 23 and 0 <= m <= 59 and 0 <= s <= 59):
        return None
    return h * 3600 + m * 60 + s


times = st.one_of(
    st.builds(lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}", st.integers(0, 23), st.integers(0, 59),
              st.integers(0, 59)),
    st.builds(lambda h, m, s: f"{h}:{m:02d}:{s:02d}", st.integers(0, 23), st.integers(0, 59),
              st.integers(0, 59)),
    st.text(alphabet="0123456789: x", min_size=0, max_size=9),
)


@SETTINGS
@given(values=st.lists(times, min_size=1, max_size=40))
def test_second_of_day_matches_a_plain_reading(spark, values):
    from tundra.functions.timeofday import second_of_day

    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, t string").select(
        "i", second_of_day("t").alias("s")).collect()
    got = {r.i: r.s for r in rows}
    assert got == {i: _seconds(v) for i, v in enumerate(values)}


day_rows = st.lists(
    st.tuples(st.sampled_from(["1", "22"]), st.integers(0, 40),
              st.one_of(st.none(), st.sampled_from([0.0, 0.0, 0.1, 2.5]))),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=day_rows)
def test_gaps_and_dry_spells_equal_brute_force(spark, rows):
    from tundra.plans.climate import dry_spells
    from tundra.plans.quality import record_gaps

    base = dt.date(2000, 1, 1)
    typed = [(s, base + dt.timedelta(days=d), "06:00:00", v, "G", dt.datetime(2000, 3, 1))
             for s, d, v in rows]
    precip = spark.createDataFrame(typed, "station string, obs_date date, obs_time string, "
                                          "precipitation double, quality string, loaded_at timestamp_ntz")
    temps = precip.withColumnRenamed("precipitation", "temperature")

    for station in {s for s, _, _ in rows}:
        days = sorted({d for s, d, _ in rows if s == station})
        gaps = [b - a - 1 for a, b in zip(days, days[1:])]
        got = {r.station: r for r in record_gaps(temps).collect()}[station]
        assert (got.n_days, got.max_gap_days) == (len(days), max(gaps) if gaps else None)

        totals = {}
        for s, d, v in rows:
            if s == station and v is not None:
                totals[d] = round(totals.get(d, 0.0) + v, 6)
        reported = {d for s, d, v in rows if s == station and v is not None}
        dry = sorted(d for d in reported if totals[d] == 0)
        longest, run, prev = 0, 0, None
        for d in dry:
            run = run + 1 if prev is not None and d == prev + 1 else 1
            longest, prev = max(longest, run), d
        spells = {r.station: r for r in dry_spells(precip).collect()}.get(station)
        if spells is None:
            assert not reported
        else:
            assert (spells.n_days, spells.n_dry_days, spells.longest_dry_spell) == (
                len(reported), len(dry), longest)


extreme_rows = st.lists(
    st.tuples(st.integers(1999, 2001), st.sampled_from(["9", "10", "99999", "102170", "1"]),
              st.one_of(st.none(), st.sampled_from([-3.5, 0.0, 7.25, 7.25, 30.0]))),
    min_size=1, max_size=30)


@SETTINGS
@given(rows=extreme_rows, kind=st.sampled_from(["min", "max"]))
def test_extremes_and_ties_equal_brute_force(spark, rows, kind):
    from tundra.operators.extremes import extreme_with_holder, rows_at_extreme

    df = spark.createDataFrame(rows, "year int, station string, temperature double")
    pick = min if kind == "min" else max
    want_one, want_all = {}, []
    for year in {y for y, _, t in rows if t is not None}:
        values = [(t, s) for y, s, t in rows if y == year and t is not None]
        best = pick(t for t, _ in values)
        want_one[year] = (pick(s for t, s in values if t == best), best)
        want_all += [(year, s, t) for y, s, t in rows if y == year and t == best]
    got_one = {r.year: (r.station, r.temperature) for r in
               extreme_with_holder(df, ["year"], "temperature", "station", kind).collect()}
    got_all = sorted(tuple(r) for r in rows_at_extreme(df, ["year"], "temperature", kind).collect())
    assert got_one == want_one and got_all == sorted(want_all)


@SETTINGS
@given(rows=versions)
def test_current_versions_follow_the_rule(spark, rows):
    from tundra.plans.quality import current_versions

    day = dt.date(2000, 1, 1)
    typed = [(s, day, "06:00:00", t, q, dt.datetime(2000, 1, 2) + dt.timedelta(hours=h))
             for s, h, t, q in rows]
    df = spark.createDataFrame(typed, "station string, obs_date date, obs_time string, "
                                      "temperature double, quality string, loaded_at timestamp_ntz")

    def rank(row):  # NULL sorts lowest
        _, _, _, t, q, loaded = row
        return (loaded, t is not None, t if t is not None else 0.0, q is not None, q or "")

    want = {}
    for row in typed:
        key = row[0]
        if key not in want or rank(row) > rank(want[key][0]):
            want[key] = (row, want.get(key, (None, 0))[1])
        want[key] = (want[key][0], sum(1 for r in typed if r[0] == key))
    got = {r.station: r for r in current_versions(df, "temperature").collect()}
    assert set(got) == set(want)
    for key, (row, n) in want.items():
        g = got[key]
        assert (g.temperature, g.quality, g.loaded_at, g.n_versions) == (row[3], row[4], row[5], n)


forecast_rows = st.lists(
    st.tuples(st.sampled_from(["1", "2", "3"]), st.integers(1, 400), st.integers(0, 86399),
              st.floats(-30, 30, allow_nan=False).map(lambda x: round(x, 1))),
    min_size=1, max_size=25)


@SETTINGS
@given(rows=forecast_rows, combine=st.sampled_from(["sum", "product"]),
       date_metric=st.sampled_from(["elapsed", "seasonal"]),
       hour_metric=st.sampled_from(["forward", "legacy", "circular"]),
       double=st.booleans(), swap=st.booleans())
def test_forecast_equals_the_direct_formula(spark, rows, combine, date_metric, hour_metric,
                                            double, swap):
    from tundra.plans.kernel import KernelSpec, kernel_forecast

    coords = {"1": (58.0, 15.0), "2": (59.2, 16.4), "3": (57.1, 13.9)}
    target = dt.date(2001, 6, 1)
    typed = [(s, target - dt.timedelta(days=d), f"{sec // 3600:02d}:{sec % 3600 // 60:02d}:{sec % 60:02d}",
              t, "G", dt.datetime(2001, 6, 2)) for s, d, sec, t in rows]
    temps = spark.createDataFrame(typed, "station string, obs_date date, obs_time string, "
                                         "temperature double, quality string, loaded_at timestamp_ntz")
    stations = spark.createDataFrame(
        [(s, f"S{s}", 2.0, la, lo, dt.datetime(1900, 1, 1), None, 1.0) for s, (la, lo) in coords.items()],
        "station string, name string, sensor_height double, latitude double, longitude double, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, elevation double")
    spec = KernelSpec(58.4, 14.8, target.isoformat(), 120.0, 40.0, 2.5, combine=combine,
                      date_metric=date_metric, hour_metric=hour_metric, double_kernel=double,
                      swap_axes=swap)

    def k(x, h):
        return math.exp(-(x / h) ** 2)

    def weight(s, d, sec, tsec):
        la, lo = coords[s]
        km = _km((spec.longitude, spec.latitude), (lo, la)) if swap else _km(
            (spec.latitude, spec.longitude), (la, lo))
        days = d if date_metric == "elapsed" else min(d % 365, 365 - d % 365)
        f = ((tsec - sec) % 86400) / 3600.0
        if hour_metric == "legacy":
            f = 24 - f / 3600.0 if f > 12 else f / 3600.0
        elif hour_metric == "circular":
            f = min(f, 24 - f)
        ka, kt = k(days, spec.h_days), k(f, spec.h_hours)
        if double:
            ka, kt = k(ka, spec.h_days), k(kt, spec.h_hours)
        kd = k(km, spec.h_distance)
        return kd * ka * kt if combine == "product" else kd + ka + kt

    got = {r.target_time: r.prediction for r in kernel_forecast(temps, stations, spec).collect()}
    for time_text in spec.times:
        h, m, s_ = (int(p) for p in time_text.split(":"))
        tsec = h * 3600 + m * 60 + s_
        ws = [(weight(s, d, sec, tsec), t) for s, d, sec, t in rows]
        den = sum(w for w, _ in ws)
        want = None if den == 0 else sum(w * t for w, t in ws) / den
        if want is None:
            assert got[time_text] is None
        else:
            assert got[time_text] == pytest.approx(want, rel=1e-9, abs=1e-9)


text_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-10**9, 10**9)),
              st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 3))),
              st.one_of(st.none(), st.text(alphabet="abcÅäöé -_0123456789", min_size=1, max_size=12))),
    min_size=0, max_size=30)


@SETTINGS
@given(rows=text_rows)
def test_delimited_text_round_trip(spark, tmp_path_factory, rows):
    from tundra.sources.text import write_and_read_back

    df = spark.createDataFrame(rows, "a bigint, b double, c string")
    path = os.path.join(str(tmp_path_factory.mktemp("text")), "out")
    back = write_and_read_back(spark, df, path).collect()
    # Empty text reads back as NULL, as it is written for NULL.
    want = [(a, b, c) for a, b, c in rows]
    assert compare(back, want) is None
