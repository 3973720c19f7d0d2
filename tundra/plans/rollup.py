"""The climate reports derived from daily rollups, so that a batch of reports scans the
readings once.

``daily_temperature_rollup`` reduces the readings to one row per (station, day) with the
count, sum, minimum and maximum of the temperatures and the counts at or above and above
the warm threshold; ``daily_precipitation_rollup`` keeps each day's exact total in tenths
of a mm.  Every report except the two lists of tied readings follows from these two
tables, which hold one row per station and calendar day however many readings there are.
The tie lists take the per-year extremes from the rollup (a bounded broadcast, one row per
year of a fixed range) and read the readings once more to list the readings at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra.operators.extremes import extreme_with_holder
from tundra.plans.climate import (
    EXTREME_YEARS,
    MEAN_YEARS,
    PRECIPITATION_BAND,
    REGIONAL_JOINED_YEARS,
    REGIONAL_YEARS,
    TEMPERATURE_BAND,
    WARM_THRESHOLD,
    in_years,
    precipitation_tenths,
    regional_from_totals,
    screen_from,
    top_months,
    year_month,
)


def daily_temperature_rollup(readings: DataFrame, threshold: float = WARM_THRESHOLD) -> DataFrame:
    """Per (station, obs_date): ``n_temp`` non-NULL readings, ``sum_t``, ``min_t``,
    ``max_t``, ``n_warm`` (>= threshold) and ``n_warm_strict`` (> threshold)."""
    t = F.col("temperature")
    return readings.groupBy("station", "obs_date").agg(
        F.count(t).alias("n_temp"), F.sum(t).alias("sum_t"),
        F.min(t).alias("min_t"), F.max(t).alias("max_t"),
        F.count_if(t >= threshold).alias("n_warm"), F.count_if(t > threshold).alias("n_warm_strict"))


def daily_precipitation_rollup(precip: DataFrame) -> DataFrame:
    """Per (station, obs_date): the exact total in tenths of a mm (NULL if all NULL)."""
    return precip.groupBy("station", "obs_date").agg(
        F.sum(precipitation_tenths()).alias("day_tenths"))


def _extremes(temp_daily: DataFrame, kind: str) -> DataFrame:
    col = "min_t" if kind == "min" else "max_t"
    rows = in_years(temp_daily, EXTREME_YEARS).where(F.col(col).isNotNull()).select(
        F.year("obs_date").alias("year"), "station", F.col(col).alias("temperature"))
    return rows


def _ties(temp_daily: DataFrame, readings: DataFrame, kind: str) -> DataFrame:
    agg = F.min if kind == "min" else F.max
    bounds = _extremes(temp_daily, kind).groupBy(F.col("year").alias("_y")).agg(
        agg("temperature").alias("_t"))
    rows = in_years(readings, EXTREME_YEARS).select(
        F.year("obs_date").alias("year"), "station", "temperature")
    # One row per year of a fixed range: a bounded broadcast.
    joined = rows.join(F.broadcast(bounds),
                       (F.col("year") == F.col("_y")) & (F.col("temperature") == F.col("_t")))
    return joined.select("year", "station", "temperature")


def _warm(temp_daily: DataFrame, strict: bool, count: str) -> DataFrame:
    n = F.col("n_warm_strict" if strict else "n_warm")
    days = in_years(temp_daily, EXTREME_YEARS).where(n > 0)
    if count == "readings":
        value = F.sum(n)
    else:
        value = F.count_distinct("station")
    return days.groupBy(*year_month()).agg(value.cast("long").alias("n"))


def _means(temp_daily: DataFrame, method: str) -> DataFrame:
    days = in_years(temp_daily, MEAN_YEARS).where(F.col("n_temp") > 0)
    if method == "readings":
        value = F.sum("sum_t") / F.sum("n_temp")
    elif method == "daily_mean":
        value = F.avg(F.col("sum_t") / F.col("n_temp"))
    else:
        value = F.avg((F.col("min_t") + F.col("max_t")) / 2)
    return days.groupBy(*year_month(), "station").agg(value.alias("mean_temperature"))


def _screen(temp_daily: DataFrame, precip_daily: DataFrame, inclusive: bool) -> DataFrame:
    hottest = temp_daily.groupBy("station").agg(F.max("max_t").alias("max_temperature"))
    return screen_from(hottest, precip_daily, TEMPERATURE_BAND, PRECIPITATION_BAND, inclusive)


def _regional(precip_daily: DataFrame, region: DataFrame, years, membership: str) -> DataFrame:
    totals = in_years(precip_daily, years).groupBy(*year_month(), "station").agg(
        F.sum("day_tenths").alias("total_tenths"))
    return regional_from_totals(totals, region, membership)


def report_from_rollups(name: str, temp_daily: DataFrame, precip_daily: DataFrame,
                        readings: DataFrame, region: DataFrame) -> DataFrame:
    """One climate report (same rows and columns as the direct plan) from the rollups."""
    builders = {
        "yearly_min_temperature": lambda: extreme_with_holder(
            _extremes(temp_daily, "min"), ["year"], "temperature", "station", "min"),
        "yearly_max_temperature": lambda: extreme_with_holder(
            _extremes(temp_daily, "max"), ["year"], "temperature", "station", "max"),
        "yearly_max_temperature_ties": lambda: _ties(temp_daily, readings, "max"),
        "yearly_min_temperature_ties": lambda: _ties(temp_daily, readings, "min"),
        "monthly_warm_readings": lambda: _warm(temp_daily, False, "readings"),
        "monthly_warm_readings_strict": lambda: _warm(temp_daily, True, "readings"),
        "monthly_warm_stations": lambda: _warm(temp_daily, False, "stations"),
        "monthly_warm_stations_strict": lambda: _warm(temp_daily, True, "stations"),
        "warm_months_top20": lambda: top_months(_warm(temp_daily, True, "readings"), 20),
        "monthly_mean_of_readings": lambda: _means(temp_daily, "readings"),
        "monthly_mean_of_daily_means": lambda: _means(temp_daily, "daily_mean"),
        "monthly_mean_of_daily_midranges": lambda: _means(temp_daily, "daily_midrange"),
        "station_screen": lambda: _screen(temp_daily, precip_daily, True),
        "station_screen_strict": lambda: _screen(temp_daily, precip_daily, False),
        "regional_monthly_precipitation": lambda: _regional(
            precip_daily, region, REGIONAL_YEARS, "semi"),
        "regional_monthly_precipitation_joined": lambda: _regional(
            precip_daily, region, REGIONAL_JOINED_YEARS, "inner"),
    }
    return builders[name]()
