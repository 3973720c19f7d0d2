"""Stations compared with the stations around them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.functions.geo import EARTH_RADIUS_KM, squared_chord_of, squared_chords, unit_vectors
from tundra.plans.kernel import _haversine_sql
from tundra.plans.quality import READINGS_DEDUPE_LATEST_SQL, current_versions
from tundra.sources.tables import load

BLOCK = 512  # stations compared with their surroundings at a time


def month_against_neighbours(rows: pd.DataFrame, max_km: float) -> pd.DataFrame:
    """Per station of one month's daily means (station, latitude, longitude, day, mean): the days on which
    it and a neighbour have one, and the sum and the largest absolute value of its differences.

    The sums over neighbours are products of the matrix of who is near whom with the daily means, for
    a few hundred stations at a time and those in their band of latitudes."""
    rows = rows.sort_values(["latitude", "station"])
    number, stations = pd.factorize(rows["station"])
    first = rows.drop_duplicates("station")
    latitude, at = first["latitude"].to_numpy(), unit_vectors(first["latitude"], first["longitude"])
    day = rows["day"].to_numpy() - 1
    means, seen = np.zeros((len(stations), 31)), np.zeros((len(stations), 31))
    means[number, day], seen[number, day] = rows["mean"], 1.0
    odd = np.flatnonzero(~np.isfinite(means).all(axis=0))
    band, limit, found = np.degrees(max_km / EARTH_RADIUS_KM) * (1 + 1e-9), squared_chord_of(max_km), []
    for start in range(0, len(stations), BLOCK):
        own = np.arange(start, min(start + BLOCK, len(stations)))
        low, high = np.searchsorted(latitude, [latitude[own[0]] - band, latitude[own[-1]] + band])
        near = squared_chords(at[own], at[low:high]) < limit
        near[own - start, own - low] = False
        weights = near.astype(float)
        count, total = weights @ seen[low:high], weights @ means[low:high]
        for d in odd:  # zero times a value that isn't finite would reach stations far away
            total[:, d] = np.where(near, means[low:high, d], 0.0).sum(axis=1)
        both = (seen[own] > 0) & (count > 0)
        difference = np.where(both, means[own] - total / np.maximum(count, 1), 0.0)
        found.append(pd.DataFrame({"station": stations[own], "n": both.sum(axis=1), "total": difference.sum(axis=1),
                                   "largest": np.abs(difference).max(axis=1)}))
    found = pd.concat(found)
    return found[found["n"] > 0]


def neighbour_bias(readings: DataFrame, stations: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Per station: n_days on which it and a neighbour have a temperature, and the mean and the
    largest absolute difference between its daily mean and that of its neighbours.

    Each daily mean is shuffled once, to its month, however many neighbours a station has."""
    daily = (readings.where("temperature is not null").groupBy("station", "obs_date")
             .agg(F.avg("temperature").alias("mean")))
    placed = stations.where("latitude is not null and longitude is not null").select("station", "latitude", "longitude")
    months = (daily.join(placed, "station")
              .select("station", "latitude", "longitude", "mean", F.trunc("obs_date", "month").alias("month"), F.day("obs_date").alias("day"))
              .groupBy("month").applyInPandas(lambda rows: month_against_neighbours(rows, max_km),
                                              "station string, n long, total double, largest double"))
    return months.groupBy("station").agg(
        F.sum("n").alias("n_days"), (F.sum("total") / F.sum("n")).alias("mean_difference"), F.max("largest").alias("max_abs_difference"))


def station_neighbour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each station measures than those less than 100 km away."""
    stations = load(spark, data_dir, "weather_stations")
    listed = load(spark, data_dir, "temp_readings").join(stations.select("station"), "station", "left_semi")
    return neighbour_bias(current_versions(listed, "temperature"), stations)


# Reference SQL (DuckDB dialect)
STATION_NEIGHBOUR_BIAS_SQL = f"""
WITH d AS (SELECT station, obs_date, avg(temperature) AS mean FROM ({READINGS_DEDUPE_LATEST_SQL}) r
           WHERE temperature IS NOT NULL GROUP BY ALL),
n AS (SELECT a.station, b.station AS other FROM weather_stations a JOIN weather_stations b ON a.station <> b.station
      WHERE {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} < 100),
c AS (SELECT d.station, d.obs_date, any_value(d.mean) - avg(o.mean) AS difference
      FROM d JOIN n ON n.station = d.station JOIN d o ON o.station = n.other AND o.obs_date = d.obs_date GROUP BY ALL)
SELECT station, count(*) AS n_days, avg(difference) AS mean_difference, max(abs(difference)) AS max_abs_difference
FROM c GROUP BY station"""
