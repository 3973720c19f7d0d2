"""Upserts, the batch merge ledger, partition overwrites, the climate batch and the
streaming jobs: restarts and repeated batches change nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tundra.plans import batch
from tundra.plans.quality import current_versions
from tundra.streaming import extremes, ingest


def _t(h):
    return dt.datetime(2000, 1, 1) + dt.timedelta(hours=h)


@pytest.fixture
def versions(spark):
    # Three versions of one key (a correction, an exact copy, a NULL later value) and a
    # second key; made up for the test.
    rows = [("1", dt.date(2000, 1, 1), "06:00:00", 1.0, "G", _t(1)),
            ("1", dt.date(2000, 1, 1), "06:00:00", 2.0, "G", _t(5)),
            ("1", dt.date(2000, 1, 1), "06:00:00", 2.0, "G", _t(5)),
            ("1", dt.date(2000, 1, 1), "06:00:00", None, None, _t(9)),
            ("2", dt.date(1999, 5, 1), "12:00:00", 7.0, "Y", _t(2)),
            ("2", dt.date(1999, 5, 1), "12:00:00", 7.0, None, _t(2))]
    return spark.createDataFrame(rows, "station string, obs_date date, obs_time string, "
                                       "temperature double, quality string, loaded_at timestamp_ntz")


def test_latest_version_rules(versions):
    got = {r.station: r for r in current_versions(versions, "temperature").collect()}
    assert got["1"].temperature is None and got["1"].n_versions == 4
    assert got["2"].quality == "Y" and got["2"].n_versions == 2


def test_climate_batch_rerun_keeps_complete_folders(spark, sf0001, scratch):
    out = os.path.join(scratch, "batch")
    first = {r.job: r.rows for r in batch.climate_jobs_batch(spark, sf0001, out).collect()}
    assert len(first) == 16 and first["warm_months_top20"] == 20
    kept = os.path.join(out, "yearly_max_temperature")
    stamp = sorted(os.listdir(kept))
    # A stopped run: one report never got published (the test removes its own output).
    shutil.rmtree(os.path.join(out, "station_screen"))
    again = {r.job: r.rows for r in batch.climate_jobs_batch(spark, sf0001, out).collect()}
    assert again == first and sorted(os.listdir(kept)) == stamp
    assert os.path.isdir(os.path.join(out, "station_screen"))


def test_stream_dedupe_restart_resumes(spark, sf0001, scratch):
    target, ckpt = os.path.join(scratch, "cur"), os.path.join(scratch, "ckpt")
    first = ingest.readings_stream_dedupe(spark, sf0001, target, ckpt).collect()
    again = ingest.readings_stream_dedupe(spark, sf0001, target, ckpt).collect()
    assert compare(first, again) is None
    readings = spark.read.parquet(os.path.join(sf0001, "temp_readings.parquet"))
    expected = current_versions(readings, "temperature").drop("n_versions").collect()
    assert compare(first, expected) is None


def test_streaming_extremes_equal_batch_summary(spark, sf0001, scratch):
    from tundra.plans.quality import daily_summary

    got = extremes.streaming_daily_extremes(spark, sf0001, os.path.join(scratch, "d"),
                                            os.path.join(scratch, "c")).collect()
    readings = spark.read.parquet(os.path.join(sf0001, "temp_readings.parquet"))
    want = daily_summary(readings).select(*extremes.EXTREME_COLUMNS).collect()
    assert compare(got, want) is None


def test_stream_parse_restart_does_not_repeat(spark, sf0001, scratch):
    out, ckpt = os.path.join(scratch, "o"), os.path.join(scratch, "c")
    first = ingest.reading_lines_stream_parse(spark, sf0001, out, ckpt).count()
    again = ingest.reading_lines_stream_parse(spark, sf0001, out, ckpt).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    lines = spark.read.parquet(os.path.join(sf0001, "reading_lines.parquet")).count()
    assert first == again and first + quarantined == lines


def test_saved_table_refuses_to_overwrite(spark, sf0001):
    from tundra.plans import retail
    from tundra.session import result_table

    name = result_table(spark, "items_below_mean_price_test")
    retail.items_below_mean_price(spark, sf0001, table=name, replace=True)
    with pytest.raises(Exception):
        retail.items_below_mean_price(spark, sf0001, table=name, replace=False)
    assert retail.items_below_mean_price(spark, sf0001, table=name, replace=True).count() > 0


def _arrivals(spark, sf0001, folder, where):
    readings = spark.read.parquet(os.path.join(sf0001, "temp_readings.parquet"))
    readings.where(where).repartition(3).write.mode("append").parquet(folder)
    return readings


def test_streaming_extremes_over_arriving_files(spark, sf0001, scratch):
    from tundra.plans.quality import daily_summary

    src, target, ckpt = (os.path.join(scratch, n) for n in ("arrivals", "daily", "ckpt"))
    readings = _arrivals(spark, sf0001, src, "year(loaded_at) < 1990")
    source = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
    extremes.stream_daily_extremes(source, target, ckpt)
    _arrivals(spark, sf0001, src, "year(loaded_at) >= 1990")
    source = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
    extremes.stream_daily_extremes(source, target, ckpt)
    got = extremes.daily_extremes(spark, target).collect()
    want = daily_summary(readings).select(*extremes.EXTREME_COLUMNS).collect()
    assert compare(got, want) is None
