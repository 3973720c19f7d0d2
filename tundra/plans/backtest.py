"""Choosing kernel widths by held-out accuracy.

A backtest forecasts readings that were actually observed -- the whole-hour readings of
a set of places (stations with a position) during a window of days -- each from the
history dated before its own day, for every combination of distance, day and hour
widths in a grid, and reports the mean absolute and root-mean-square error of each
combination.  Forecasts use the product kernel of :mod:`tundra.plans.kernel`.

The plan never pairs targets with readings.  With ``S`` the sum of temperatures and
``N`` the count of readings per (station, date, second of day), a forecast for place
``p``, day ``d`` and time ``t`` is

    sum_st kd(p, st) * sum_date ka(d - date) * sum_sec kt(t, sec) * S  /  (same with N)

The sums over seconds and dates are taken together, station by station: they leave one array per
station and target day.  The sum over stations is then, for each target day, the product of
the matrix of distance weights (places x stations) with those arrays.  What is shuffled grows with
the stations and the places, not with their pairs, which exist for one block of places at a
time.  History older than the day kernel's exact-zero support (27.3 widths) is skipped, which
changes no sum.
"""

from __future__ import annotations

import itertools
import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.functions.geo import GAUSSIAN_ZERO_SQUARED, chord_km, squared_chords, unit_vectors
from tundra.functions.timeofday import SECONDS_PER_DAY, second_of_day
from tundra.sources.tables import load

# Width grid of the standard backtest: km, days, hours.
DISTANCE_WIDTHS = (50.0, 100.0, 200.0)
DAY_WIDTHS = (10.0, 50.0)
HOUR_WIDTHS = (1.0, 3.0)

STATION_SHARES = 8  # groups into which the stations are dealt for each target day
PLACE_BLOCK = 256  # places whose distances to the stations of a group are held at a time


def _tag(x: float) -> str:
    return str(x).replace(".", "_")


def backtest_targets(readings: DataFrame, places: DataFrame, first_date: str,
                     last_date: str) -> DataFrame:
    """Whole-hour readings of the places within the window: ``place, target_date,
    target_second, temperature`` (repeats kept)."""
    codes = places.select(F.col("station").alias("place")).distinct()
    rows = readings.where(
        F.col("obs_date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
        & F.col("temperature").isNotNull()
    ).select(F.col("station").alias("place"), F.col("obs_date").alias("target_date"),
             second_of_day("obs_time").alias("target_second"), "temperature")
    return rows.where(F.col("target_second") % 3600 == 0).join(codes, "place", "left_semi")


def sums_over_time(rows: pd.DataFrame, n_days: int, seconds: list[int], day_widths, hour_widths) -> pd.DataFrame:
    """For one station's history (day, sec, s, n), per target day from 0 with earlier readings: the weighted
    sums of ``s`` and ``n``, an array over (s or n, day width, hour width, target second)."""
    rows = rows.sort_values("day")
    day, measured = rows["day"].to_numpy(), rows[["s", "n"]].to_numpy(float)
    hours = np.mod(np.array(seconds) - rows["sec"].to_numpy()[:, None], SECONDS_PER_DAY) / 3600.0
    at_time = np.stack([np.exp(-np.square(hours / ht)) for ht in hour_widths], axis=1)
    values = (measured[:, :, None, None] * at_time[:, None]).reshape(len(rows), -1)
    found = []
    for target, before in enumerate(np.searchsorted(day, np.arange(n_days))):
        if before:
            ages = np.exp(-np.square((target - day[:before]) / np.array(day_widths)[:, None]))
            sums = (ages @ values[:before]).reshape(len(day_widths), 2, -1)
            found.append((rows["station"].iloc[0], target, sums.swapaxes(0, 1).ravel()))
    return pd.DataFrame(found, columns=["station", "day", "sums"])


def sums_over_stations(wanted: pd.DataFrame, model: pd.DataFrame, seconds: list[int], distance_widths,
                       names: list[str]) -> pd.DataFrame:
    """For the targets ``wanted`` on one day, the sums of the stations' arrays in ``model``, weighted by
    distance: one column per distance width and array row."""
    columns = ["place", "target_date", "target_second"]
    if wanted.empty or model.empty:
        return pd.DataFrame(columns=[*columns, *names])
    arrays = np.stack(model["sums"].to_numpy())
    at, found = unit_vectors(model["latitude"], model["longitude"]), []
    number, places = pd.factorize(wanted["place"])
    first, time = wanted.drop_duplicates("place"), np.searchsorted(seconds, wanted["target_second"])
    for start in range(0, len(places), PLACE_BLOCK):
        block = first.iloc[start:start + PLACE_BLOCK]
        km = chord_km(squared_chords(unit_vectors(block["latitude"], block["longitude"]), at))
        sums = np.stack([np.exp(-np.square(km / hd)) @ arrays for hd in distance_widths], axis=1)
        own = np.flatnonzero((number >= start) & (number < start + PLACE_BLOCK))
        picked = sums.reshape(len(block), len(names), len(seconds))[number[own] - start, :, time[own]]
        found.append(pd.concat([wanted.iloc[own][columns].reset_index(drop=True), pd.DataFrame(picked, columns=names)], axis=1))
    return pd.concat(found)


def forecast_backtest(readings: DataFrame, stations: DataFrame, places: DataFrame,
                      first_date: str, last_date: str, distance_widths=DISTANCE_WIDTHS,
                      day_widths=DAY_WIDTHS, hour_widths=HOUR_WIDTHS) -> DataFrame:
    """Errors of the product-kernel forecast for every width combination.

    ``places`` has ``station, latitude, longitude``; ``stations`` lists every station
    whose readings form the history.  One row per (h_distance, h_days, h_hours):
    ``n_targets`` (target readings with a forecast), ``mae``, ``rmse``.
    """
    targets = backtest_targets(readings, places, first_date, last_date)
    # Target times are whole hours of the day: at most 24 values.
    hours = sorted(r[0] for r in targets.select("target_second").distinct().collect())
    grid = list(itertools.product(distance_widths, day_widths, hour_widths))
    if not hours:
        return _scores(readings.sparkSession.range(1), grid, scored=False)
    oldest = F.date_sub(F.lit(first_date).cast("date"),
                        int(math.ceil(max(day_widths) * math.sqrt(GAUSSIAN_ZERO_SQUARED))))
    history = readings.where(
        (F.col("obs_date") < F.lit(last_date).cast("date")) & (F.col("obs_date") >= oldest)
        & F.col("temperature").isNotNull()
    ).join(stations.select("station"), "station", "left_semi")
    per_second = history.groupBy("station", F.datediff("obs_date", F.lit(first_date).cast("date")).alias("day"),
                                 second_of_day("obs_time").alias("sec")).agg(
        F.sum("temperature").alias("s"), F.count(F.lit(1)).alias("n")).where("sec is not null")
    n_days = (date.fromisoformat(last_date) - date.fromisoformat(first_date)).days + 1

    # 1. Sums over seconds and days: an array per station and target day.
    per_station = per_second.groupBy("station").applyInPandas(
        lambda rows: sums_over_time(rows, n_days, hours, day_widths, hour_widths), "station string, day int, sums array<double>")

    # 2. Sums over stations for each observed target.  Shares of the stations are summed apart.
    located = lambda rows: rows.where("latitude is not null and longitude is not null")
    model = (per_station.join(located(stations).select("station", "latitude", "longitude"), "station")
             .withColumn("share", F.pmod(F.hash("station"), F.lit(STATION_SHARES))))
    place_pos = located(places.select(F.col("station").alias("place"), "latitude", "longitude").dropDuplicates(["place"]))
    wanted = (targets.select("place", "target_date", "target_second").distinct().join(place_pos, "place")
              .withColumn("day", F.datediff("target_date", F.lit(first_date).cast("date")))
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(STATION_SHARES - 1)))))
    names = [f"{kind}_{_tag(hd)}_{_tag(ha)}_{_tag(ht)}" for hd in distance_widths for kind in "sn"
             for ha in day_widths for ht in hour_widths]
    sums = wanted.groupBy("day", "share").cogroup(model.groupBy("day", "share")).applyInPandas(
        lambda left, right: sums_over_stations(left, right, hours, distance_widths, names),
        "place string, target_date date, target_second int, " + ", ".join(f"{name} double" for name in names))
    forecasts = sums.groupBy("place", "target_date", "target_second").agg(*[F.sum(name).alias(name) for name in names])

    # 3. Errors against the observed readings, per width combination.
    observed = targets.groupBy("place", "target_date", "target_second", "temperature").agg(
        F.count(F.lit(1)).alias("c"))
    scored = observed.join(forecasts, ["place", "target_date", "target_second"], "left")
    error_sums = []
    for hd, ha, ht in grid:
        key = f"{_tag(hd)}_{_tag(ha)}_{_tag(ht)}"
        err = F.try_divide(F.col(f"s_{key}"), F.col(f"n_{key}")) - F.col("temperature")
        error_sums += [
            F.sum(F.when(err.isNotNull(), F.col("c"))).alias(f"k_{key}"),
            F.sum(F.abs(err) * F.col("c")).alias(f"a_{key}"),
            F.sum(err * err * F.col("c")).alias(f"q_{key}"),
        ]
    return _scores(scored.agg(*error_sums), grid, scored=True)


def _scores(totals: DataFrame, grid, scored: bool) -> DataFrame:
    """One row per width combination from the error sums (or empty scores)."""
    def value(name, kind):
        return F.col(name) if scored else F.lit(None).cast(kind)

    rows = F.array(*[
        F.struct(F.lit(hd).alias("h_distance"), F.lit(ha).alias("h_days"),
                 F.lit(ht).alias("h_hours"),
                 F.coalesce(value(f"k_{k}", "long"), F.lit(0)).cast("long").alias("n_targets"),
                 F.try_divide(value(f"a_{k}", "double"), value(f"k_{k}", "long")).alias("mae"),
                 F.sqrt(F.try_divide(value(f"q_{k}", "double"), value(f"k_{k}", "long"))).alias("rmse"))
        for hd, ha, ht in grid
        for k in [f"{_tag(hd)}_{_tag(ha)}_{_tag(ht)}"]
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def kernel_bandwidth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors of the product forecast at the regional stations in November 2013
    for a grid of widths (50, 100, 200 km; 10, 50 days; 1, 3 hours), best first."""
    result = forecast_backtest(
        load(spark, data_dir, "temp_readings"), load(spark, data_dir, "weather_stations"),
        load(spark, data_dir, "regional_stations"), "2013-11-01", "2013-11-30")
    return result.orderBy(F.asc_nulls_last("rmse"), "h_distance", "h_days", "h_hours")


def _brute_force_sql(first: str, last: str) -> str:
    grid = ", ".join(f"({hd!r}, {ha!r}, {ht!r})" for hd, ha, ht in
                     itertools.product(DISTANCE_WIDTHS, DAY_WIDTHS, HOUR_WIDTHS))
    sec = ("(CAST(split_part({t}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({t}, ':', 2) AS INTEGER) * 60"
           " + CAST(split_part({t}, ':', 3) AS INTEGER))")
    km = ("6367.0 * 2 * asin(least(1.0, sqrt(pow(sin(radians(h.latitude - p.latitude) / 2), 2)"
          " + cos(radians(p.latitude)) * cos(radians(h.latitude))"
          " * pow(sin(radians(h.longitude - p.longitude) / 2), 2))))")
    return f"""
WITH p AS (SELECT DISTINCT ON (station) station, latitude, longitude FROM regional_stations),
t AS (SELECT r.station AS place, r.obs_date AS d, {sec.format(t='r.obs_time')} AS ts, r.temperature AS obs
      FROM temp_readings r
      WHERE r.station IN (SELECT station FROM p) AND r.temperature IS NOT NULL
        AND r.obs_date BETWEEN DATE '{first}' AND DATE '{last}'),
tk AS (SELECT DISTINCT place, d, ts FROM t WHERE ts % 3600 = 0),
h AS (SELECT r.obs_date, {sec.format(t='r.obs_time')} AS sec, r.temperature, s.latitude, s.longitude
      FROM temp_readings r JOIN weather_stations s ON r.station = s.station
      WHERE r.temperature IS NOT NULL AND r.obs_date < DATE '{last}'),
g AS (SELECT * FROM (VALUES {grid}) g(hd, ha, ht)),
w AS (SELECT tk.place, tk.d, tk.ts, g.hd, g.ha, g.ht,
             exp(-pow(({km}) / g.hd, 2)) * exp(-pow(date_diff('day', h.obs_date, tk.d) / g.ha, 2))
             * exp(-pow((((tk.ts - h.sec) % 86400 + 86400) % 86400) / 3600.0 / g.ht, 2)) AS wt,
             h.temperature
      FROM tk JOIN p ON p.station = tk.place JOIN h ON h.obs_date < tk.d, g),
f AS (SELECT place, d, ts, hd, ha, ht, sum(wt * temperature) / nullif(sum(wt), 0) AS pred
      FROM w GROUP BY ALL),
e AS (SELECT f.hd, f.ha, f.ht, count(*) FILTER (WHERE f.pred IS NOT NULL) AS n,
             avg(abs(f.pred - t.obs)) AS mae, sqrt(avg((f.pred - t.obs) * (f.pred - t.obs))) AS rmse
      FROM t JOIN f ON t.place = f.place AND t.d = f.d AND t.ts = f.ts GROUP BY ALL)
SELECT g.hd AS h_distance, g.ha AS h_days, g.ht AS h_hours, coalesce(e.n, 0) AS n_targets,
       e.mae, e.rmse
FROM g LEFT JOIN e ON g.hd = e.hd AND g.ha = e.ha AND g.ht = e.ht"""


# Reference SQL (DuckDB dialect): every (target, reading, widths) weight, summed directly.
KERNEL_BANDWIDTH_SELECTION_SQL = _brute_force_sql("2013-11-01", "2013-11-30")
