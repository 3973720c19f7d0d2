"""Temperature percentiles per station for months, years and the whole record, from one stored
summary per station and day.

A day's temperatures become a KLL sketch.  Sketches of any days can be merged, so no period needs the
readings again.  With ``SIZE`` kept values the error of a percentile's rank is about 0.3%."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.session import result_table
from tundra.sources.tables import load, save_table

SIZE = 1000
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_sketches(readings: DataFrame, size: int = SIZE) -> DataFrame:
    """Per station and obs_date: n, the number of temperatures, and their sketch."""
    return (readings.where("temperature is not null and not isnan(temperature)").groupBy("station", "obs_date")
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("temperature", size).alias("sketch")))


def period_percentiles(days: DataFrame, percentiles: dict[str, float] = PERCENTILES, size: int = SIZE) -> DataFrame:
    """Per station and period -- each month ('2013-11'), each year ('2013') and 'all' -- the number of
    temperatures and their approximate percentiles, from daily sketches.  Sketches are merged within
    each task before the shuffle."""
    periods = F.explode(F.array(F.date_format("obs_date", "yyyy-MM"), F.date_format("obs_date", "yyyy"), F.lit("all")))
    merged = (days.select("station", "n", "sketch", periods.alias("period")).groupBy("station", "period")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch")))
    return merged.select("station", "period", "n", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in percentiles.items()))


def station_temperature_quantiles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The 5th, 50th and 95th percentile of the temperatures of each station and period."""
    name = table or result_table(spark, "daily_temperature_sketches")
    return period_percentiles(save_table(daily_sketches(load(spark, data_dir, "temp_readings")), name))
