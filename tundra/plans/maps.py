"""Monthly temperature maps over a grid of whole degrees."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.functions.geo import EARTH_RADIUS_KM, gaussian, great_circle_km
from tundra.plans.climate import MONTHLY_MEAN_OF_READINGS_SQL, monthly_mean
from tundra.plans.kernel import _haversine_sql
from tundra.sources.tables import load


def grid_around(stations: DataFrame, max_km: float) -> DataFrame:
    """(station, grid_latitude, grid_longitude, km) of the whole-degree points less than ``max_km``
    from each station; longitudes run from -180 to 179.

    Only the points of a box around each station are measured.  The box takes in every longitude
    where a pole is within reach."""
    reach = max_km / EARTH_RADIUS_KM
    degrees = math.degrees(reach)
    lat, lon = F.col("latitude"), F.col("longitude")
    pole_in_reach = F.abs(lat) + degrees >= 90 if degrees < 90 else F.lit(True)
    aside = F.degrees(F.asin(F.lit(math.sin(min(reach, math.pi / 2))) / F.cos(F.radians(lat)))) + 1e-9
    # Rounding outwards keeps both sequences ascending however narrow the box is.
    rows = F.sequence(F.greatest(F.floor(lat - degrees), F.lit(-90)), F.least(F.ceil(lat + degrees), F.lit(90)))
    columns = F.when(pole_in_reach, F.sequence(F.lit(-180).cast("long"), F.lit(179).cast("long"))).otherwise(
        F.sequence(F.floor(lon - aside), F.ceil(lon + aside)))
    wrapped = F.array_distinct(F.transform(columns, lambda x: F.pmod(x + 180, F.lit(360)) - 180))
    km = great_circle_km("latitude", "longitude", "grid_latitude", "grid_longitude")
    return (stations.where(lat.between(-90, 90))
            .select("station", "latitude", "longitude", F.explode(rows.cast("array<int>")).alias("grid_latitude"),
                    wrapped.cast("array<int>").alias("columns"))
            .select("station", "latitude", "longitude", "grid_latitude", F.explode("columns").alias("grid_longitude"))
            .select("station", "grid_latitude", "grid_longitude", km.alias("km")).where(F.col("km") < max_km))


def temperature_map(means: DataFrame, stations: DataFrame, max_km: float = 200.0, width_km: float = 100.0) -> DataFrame:
    """From (year, month, station, mean_temperature): the temperature at each whole-degree point with
    a station less than ``max_km`` away, as the mean of these stations weighted by distance.

    The weights are found once per station, not per month, and the grouping adds up points within
    each task before anything is shuffled."""
    near = grid_around(stations, max_km).withColumn("weight", gaussian("km", width_km))
    mean, weight = F.col("mean_temperature"), F.col("weight")
    estimate = F.sum(mean * weight) / F.sum(weight)
    # Rounding may carry an average of equal values past them.
    inside = F.greatest(F.min(mean), F.least(F.max(mean), estimate))
    return (means.join(near, "station")
            .groupBy("year", "month", F.col("grid_latitude").alias("latitude"), F.col("grid_longitude").alias("longitude"))
            .agg(F.count(F.lit(1)).alias("n_stations"), inside.alias("temperature")))


def monthly_temperature_map(spark: SparkSession, data_dir: str, max_km: float = 200.0, width_km: float = 100.0) -> DataFrame:
    """Temperature of each month, 1960-2014, at every whole-degree point near stations."""
    return temperature_map(monthly_mean(load(spark, data_dir, "temp_readings")), load(spark, data_dir, "weather_stations"),
                           max_km, width_km)


# Reference SQL (DuckDB dialect)
MONTHLY_TEMPERATURE_MAP_SQL = f"""
WITH m AS ({MONTHLY_MEAN_OF_READINGS_SQL}),
g AS (SELECT station, CAST(la AS INTEGER) AS lat, CAST(lo AS INTEGER) AS lon,
             {_haversine_sql('latitude', 'longitude', 'la', 'lo')} AS km
      FROM weather_stations, range(-90, 91) a(la), range(-180, 180) o(lo) WHERE abs(la - latitude) < 2)
SELECT year, month, lat AS latitude, lon AS longitude, count(*) AS n_stations,
       sum(mean_temperature * exp(-pow(km / 100, 2))) / sum(exp(-pow(km / 100, 2))) AS temperature
FROM m JOIN g USING (station) WHERE km < 200 GROUP BY ALL"""
