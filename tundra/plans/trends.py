"""Long-term statistics per station: the warming trend and rare daily rainfall."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.plans.climate import daily_precipitation, year_month
from tundra.plans.quality import PRECIP_DEDUPE_LATEST_SQL, current_versions
from tundra.sources.tables import load

RETURN_PERIODS = (10, 50, 100)
EULER_GAMMA = 0.5772156649


def warming_trend(readings: DataFrame) -> DataFrame:
    """Degrees per decade of each station, by least squares over its monthly means with a
    level of its own for every calendar month.

    Taking each calendar month's deviations from its own mean removes the levels, so the
    slope follows from one sum of squares and one of products per (station, month).  It is
    NULL if no calendar month has means in two years.
    """
    means = (readings.where(F.col("temperature").isNotNull())
             .groupBy("station", *year_month()).agg(F.avg("temperature").alias("mean")))
    n = F.count(F.lit(1))
    per_month = means.groupBy("station", "month").agg(
        n.alias("n"), F.min("year").alias("first"), F.max("year").alias("last"),
        (F.covar_pop("mean", "year") * n).alias("products"), (F.var_pop("year") * n).alias("squares"))
    return per_month.groupBy("station").agg(
        F.sum("n").alias("n_months"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        (F.try_divide(F.sum("products"), F.sum("squares")) * 10).alias("trend_per_decade"))


def return_levels(precip: DataFrame, periods: tuple[int, ...] = RETURN_PERIODS) -> DataFrame:
    """Daily rainfall to expect once in each of ``periods`` years, from the Gumbel
    distribution with the mean and deviation of a station's yearly maxima."""
    daily = daily_precipitation(precip.where(F.col("precipitation").isNotNull()))
    maxima = daily.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.max("total_precipitation").alias("most"))
    mean, deviation = F.col("mean_maximum"), F.col("deviation")
    levels = [(mean - deviation * (math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(math.log(t / (t - 1))))))
              .alias(f"level_{t}") for t in periods]
    return (maxima.where(F.col("most").isNotNull()).groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_years"), F.avg("most").alias("mean_maximum"),
                 F.stddev_samp("most").alias("deviation"))
            .select("station", "n_years", "mean_maximum", *levels))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature trend of each station in degrees per decade, free of the seasons."""
    return warming_trend(load(spark, data_dir, "temp_readings"))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall that each station must expect once in 10, 50 and 100 years."""
    return return_levels(current_versions(load(spark, data_dir, "precip_readings"), "precipitation"))


# Reference SQL (DuckDB dialect)

STATION_WARMING_TREND_SQL = """
WITH m AS (SELECT station, year(obs_date) AS y, month(obs_date) AS mo, avg(temperature) AS t
           FROM temp_readings WHERE temperature IS NOT NULL GROUP BY ALL),
d AS (SELECT station, y, t - avg(t) OVER w AS dt, y - avg(y) OVER w AS dy
      FROM m WINDOW w AS (PARTITION BY station, mo))
SELECT station, count(*) AS n_months, CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year,
       10 * sum(dt * dy) / nullif(sum(dy * dy), 0) AS trend_per_decade
FROM d GROUP BY station"""

RAINFALL_RETURN_LEVELS_SQL = f"""
WITH d AS (SELECT station, obs_date, CAST(sum(CAST(precipitation AS DECIMAL(18, 1))) AS DOUBLE) AS total
           FROM ({PRECIP_DEDUPE_LATEST_SQL}) c WHERE precipitation IS NOT NULL GROUP BY ALL),
y AS (SELECT station, year(obs_date) AS y, max(total) AS most FROM d GROUP BY ALL),
s AS (SELECT station, count(*) AS n_years, avg(most) AS m,
             CASE WHEN count(*) > 1 THEN stddev_samp(most) END * sqrt(6) / pi() AS s FROM y GROUP BY station)
SELECT station, n_years, m AS mean_maximum, m - s * (0.5772156649 + ln(ln(10 / 9.0))) AS level_10,
       m - s * (0.5772156649 + ln(ln(50 / 49.0))) AS level_50, m - s * (0.5772156649 + ln(ln(100 / 99.0))) AS level_100
FROM s"""
