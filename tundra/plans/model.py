"""A temperature model trained on the readings before a date and applied to all later ones.

The model is a linear regression on the season, the time of day, the station's place and height and
the year, fitted from sums that Spark adds up over all training readings.  On top comes how much a
station's own readings lie above or below it, drawn towards zero where there are few.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.functions.timeofday import SECONDS_PER_DAY, second_of_day
from tundra.plans.quality import READING_KEY
from tundra.sources.tables import load

SPLIT_DATE = "2013-11-04"


def with_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of listed stations with a vector ``features``; what is missing counts as average."""
    places = stations.select("station", "latitude", "longitude", "elevation")
    turn = lambda part: F.lit(2 * math.pi) * part
    season, hour = turn(F.dayofyear("obs_date") / 365.25), turn(second_of_day("obs_time") / SECONDS_PER_DAY)
    north, height = F.col("latitude") - 62, F.col("elevation") / 1000
    terms = {
        "north": north, "east": F.col("longitude") - 17, "height": height, "no_height": F.isnull("elevation").cast("double"),
        "year": (F.unix_date("obs_date") - 11_000) / 3652.5,
        **{f"{f.__name__}_{name}": f(angle) for f in (F.sin, F.cos) for name, angle in (("season", season), ("half_year", season * 2), ("hour", hour))},
        **{f"{f.__name__}_{g.__name__}": f(season) * g(hour) for f in (F.sin, F.cos) for g in (F.sin, F.cos)},
        **{f"{f.__name__}_{name}": f(season) * by for f in (F.sin, F.cos) for name, by in (("north", north), ("height", height))},
    }
    joined = readings.join(places, "station").select(*readings.columns, *(F.coalesce(t, F.lit(0.0)).alias(f"_{n}") for n, t in terms.items()))
    return VectorAssembler(inputCols=[f"_{n}" for n in terms], outputCol="features").transform(joined).select(*readings.columns, "features")


def backtest_model(readings: DataFrame, stations: DataFrame, split_date: str = SPLIT_DATE, trust: float = 50.0) -> DataFrame:
    """A ``prediction`` for every distinct station, date and time from ``split_date`` on, by a model of
    the readings before it; repeated readings count.  A station with ``trust`` training readings keeps
    half of its own difference.  Without any training readings the prediction is 0."""
    day = F.lit(split_date).cast("date")
    known = readings.where((F.col("obs_date") < day) & F.col("temperature").between(-1e4, 1e4)).select(*READING_KEY, "temperature")
    asked = with_features(readings.where(F.col("obs_date") >= day).select(*READING_KEY).distinct(), stations)
    training = with_features(known, stations)
    if training.isEmpty():
        return asked.select(*READING_KEY, F.lit(0.0).alias("prediction"))
    model = LinearRegression(labelCol="temperature", solver="normal", regParam=1e-6).fit(training)
    own = (model.transform(training).groupBy("station")
           .agg((F.sum(F.col("temperature") - F.col("prediction")) / (F.count(F.lit(1)) + trust)).alias("own")))
    return model.transform(asked).join(own, "station", "left").select(
        *READING_KEY, (F.col("prediction") + F.coalesce("own", F.lit(0.0))).alias("prediction"))


def temperature_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for all readings since 2013-11-04 from a model of the readings before."""
    return backtest_model(load(spark, data_dir, "temp_readings"), load(spark, data_dir, "weather_stations"))
