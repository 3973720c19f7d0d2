"""The trained temperature model on readings it has not seen."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tundra.plans import model
from tundra.sources.tables import load


def test_beats_the_mean_of_the_month(spark, sf001):
    day = F.lit(model.SPLIT_DATE).cast("date")
    readings = load(spark, sf001, "temp_readings").join(load(spark, sf001, "weather_stations").select("station"), "station", "left_semi")
    later = readings.where((F.col("obs_date") >= day) & F.col("temperature").isNotNull())
    usual = readings.where(F.col("obs_date") < day).groupBy(F.month("obs_date").alias("month")).agg(F.avg("temperature").alias("usual"))
    predicted = model.temperature_model_backtest(spark, sf001)
    assert predicted.count() == readings.where(F.col("obs_date") >= day).select("station", "obs_date", "obs_time").distinct().count()
    both = later.join(predicted, ["station", "obs_date", "obs_time"]).withColumn("month", F.month("obs_date")).join(usual, "month")
    error = lambda c: F.sqrt(F.avg((F.col("temperature") - F.col(c)) ** 2))
    n, own, other = both.agg(F.count("prediction"), error("prediction"), error("usual")).first()
    assert n == later.count() and own < 0.95 * other


def test_later_temperatures_change_no_prediction(spark, make_temps, make_stations):
    rows = [("1", f"20{y:02d}-{m:02d}-10", "12:00:00", float(m)) for y in range(10, 13) for m in range(1, 13)]
    later = lambda t: [("1", "2014-07-01", "06:00:00", t), ("1", "2014-07-01", "06:00:00", 3.0), ("2", "2014-07-01", "odd", None, "G", dt.datetime(2014, 7, 2)), ("3", "2014-07-01", "06:00:00", 1.0)]
    stations = make_stations([("1", 60.0, 15.0), ("2", 61.0, 16.0)]).withColumn("elevation", F.lit(None).cast("double"))
    found = [sorted(map(tuple, model.backtest_model(make_temps(rows + later(t)), stations).collect())) for t in (50.0, None)]
    assert [r[3] for r in found[0]] == pytest.approx([r[3] for r in found[1]]) and [r[:3] for r in found[0]] == [("1", dt.date(2014, 7, 1), "06:00:00"), ("2", dt.date(2014, 7, 1), "odd")]
    assert [r[3] for r in model.backtest_model(make_temps(later(1.0)), stations).collect()] == [0.0, 0.0]
