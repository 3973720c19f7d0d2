"""Reports and forecasts made straight from raw text files.

The data folder holds ``temperature`` and ``precipitation`` (a file, or a folder of files at
any depth, of lines ``station;YYYY-MM-DD;HH:MM:SS;value;quality``) and ``stations`` (the
station list as :func:`tundra.sources.text.read_stations_csv` reads it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.plans.climate import from_tenths, in_years, precipitation_tenths, year_month
from tundra.plans.kernel import FINAL, KernelSpec, kernel_forecasts
from tundra.plans.storage import scan_reading_lines
from tundra.session import fresh_output_dir
from tundra.sources.lines import text_lines
from tundra.sources.text import read_delimited, read_stations_csv, write_and_read_back

READING_TEXT = "station string, obs_date date, obs_time string, temperature double, quality string"


def read_temperature_text(spark: SparkSession, path: str) -> DataFrame:
    """Temperature readings from clean text lines; an empty field is NULL and a malformed
    one fails the read."""
    return read_delimited(spark, path, READING_TEXT, recursiveFileLookup="true")


def text_files_forecast(spark: SparkSession, data_dir: str, latitude: float = FINAL.latitude,
                        longitude: float = FINAL.longitude, target_date: str = FINAL.target_date,
                        times=FINAL.times, widths=(FINAL.h_distance, FINAL.h_days, FINAL.h_hours),
                        swap_axes: bool = FINAL.swap_axes) -> DataFrame:
    """Forecast for any place and date from text files, with summed and multiplied weights.

    ``times`` are separated by commas if given as one text; ``widths`` are km, days, hours.
    """
    times = tuple(times.split(",")) if isinstance(times, str) else tuple(times)
    spec = KernelSpec(latitude, longitude, target_date, *widths, swap_axes=swap_axes, times=times)
    return kernel_forecasts(read_temperature_text(spark, f"{data_dir}/temperature"),
                            read_stations_csv(spark, f"{data_dir}/stations"), spec, ("sum", "product"))


def monthly_bulletin(temperatures: DataFrame, precipitations: DataFrame, stations: DataFrame,
                     years: tuple[int, int], threshold: float) -> DataFrame:
    """Per (year, month, station) with a reading of either kind: the station's name, counts,
    mean temperature, readings at or above ``threshold`` and the exact precipitation."""
    key = ["year", "month", "station"]
    warm = in_years(temperatures, years).groupBy(*year_month(), "station").agg(
        F.count(F.lit(1)).alias("n_temperatures"), F.avg("temperature").alias("mean_temperature"),
        F.count_if(F.col("temperature") >= threshold).alias("n_warm"))
    wet = in_years(precipitations, years).groupBy(*year_month(), "station").agg(
        F.count(F.lit(1)).alias("n_precipitations"),
        from_tenths(F.sum(precipitation_tenths())).alias("total_precipitation"))
    names = stations.groupBy("station").agg(F.min("name").alias("name"))
    return (warm.join(wet, key, "full").join(names, "station", "left")
            .fillna(0, ["n_temperatures", "n_warm", "n_precipitations"])
            .select(*key, "name", "n_temperatures", "mean_temperature", "n_warm", "n_precipitations",
                    "total_precipitation"))


def text_files_station_bulletin(spark: SparkSession, data_dir: str, first_year: int = 1993,
                                last_year: int = 2016, threshold: float = 10.0,
                                out_dir: str | None = None) -> DataFrame:
    """Monthly weather report per station from the text files of both feeds.

    ``out_dir`` gets the ordered report as text in ``report``, and each feed's parsed lines
    in a folder of its own, the malformed ones apart with their feed and file.
    """
    out_dir = out_dir or fresh_output_dir(spark, "text_files_station_bulletin")
    feeds = [scan_reading_lines(text_lines(spark, f"{data_dir}/{feed}").withColumn("feed", F.lit(feed)),
                                feed, f"{out_dir}/{feed}")[0] for feed in ("temperature", "precipitation")]
    report = monthly_bulletin(*feeds, read_stations_csv(spark, f"{data_dir}/stations"),
                              (first_year, last_year), threshold)
    return write_and_read_back(spark, report, f"{out_dir}/report", order_by=["year", "month", "station"])
