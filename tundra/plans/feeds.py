"""Reports that combine the temperature and the precipitation readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.functions.timeofday import SECONDS_PER_DAY, second_of_day
from tundra.operators.asof import asof_join
from tundra.plans.climate import from_tenths, precipitation_tenths, year_month
from tundra.plans.quality import PRECIP_DEDUPE_LATEST_SQL, READINGS_DEDUPE_LATEST_SQL, current_versions
from tundra.sources.tables import load


def instant_seconds() -> Column:
    """A reading's instant as seconds since the start of 1970, local time."""
    return F.unix_date("obs_date").cast("long") * SECONDS_PER_DAY + second_of_day("obs_time")


def frozen_precipitation(temps: DataFrame, precip: DataFrame, hours: int = 6, freezing: float = 0.0) -> DataFrame:
    """Monthly precipitation per station, split by the temperature last measured there up to
    ``hours`` before each amount: frozen at or below ``freezing``, liquid above it, unknown without
    one.  Amounts are added in tenths of a mm, so the three parts add up exactly."""
    amounts = precip.select("station", "obs_date", instant_seconds().alias("at"), precipitation_tenths().alias("tenths"))
    measured = temps.select("station", instant_seconds().alias("at"), "temperature")
    known = asof_join(amounts.where("tenths is not null"), measured, ["station"], "at", "temperature", hours * 3600)
    t = F.col("temperature")
    part = lambda condition, name: from_tenths(F.sum(F.when(condition, F.col("tenths")).otherwise(0))).alias(f"{name}_precipitation")
    return known.groupBy(*year_month(), "station").agg(
        part(F.lit(True), "total"), part(t <= freezing, "frozen"), part(t > freezing, "liquid"), part(t.isNull(), "unknown"))


def monthly_frozen_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precipitation per station, split into frozen, liquid and unknown."""
    return frozen_precipitation(current_versions(load(spark, data_dir, "temp_readings"), "temperature"),
                                current_versions(load(spark, data_dir, "precip_readings"), "precipitation"))


# Reference SQL (DuckDB dialect)
MONTHLY_FROZEN_PRECIPITATION_SQL = f"""
WITH t AS (SELECT station, CAST(obs_date AS TIMESTAMP) + CAST(obs_time AS INTERVAL) AS at, max(temperature) AS temperature
           FROM ({READINGS_DEDUPE_LATEST_SQL}) r WHERE temperature IS NOT NULL GROUP BY ALL),
p AS (SELECT station, obs_date, CAST(obs_date AS TIMESTAMP) + CAST(obs_time AS INTERVAL) AS at,
             CAST(precipitation AS DECIMAL(18, 1)) AS amount
      FROM ({PRECIP_DEDUPE_LATEST_SQL}) r WHERE precipitation IS NOT NULL),
j AS (SELECT p.*, CASE WHEN p.at - t.at <= INTERVAL 6 HOUR THEN t.temperature END AS temperature
      FROM p ASOF LEFT JOIN t ON p.station = t.station AND p.at >= t.at)
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station,
       CAST(sum(amount) AS DOUBLE) AS total_precipitation,
       CAST(coalesce(sum(amount) FILTER (WHERE temperature <= 0), 0) AS DOUBLE) AS frozen_precipitation,
       CAST(coalesce(sum(amount) FILTER (WHERE temperature > 0), 0) AS DOUBLE) AS liquid_precipitation,
       CAST(coalesce(sum(amount) FILTER (WHERE temperature IS NULL), 0) AS DOUBLE) AS unknown_precipitation
FROM j GROUP BY ALL"""
