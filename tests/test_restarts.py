"""Jobs keep their results apart and resume where they stopped."""

import os
import shutil

import pytest

from tundra.plans import batch, kernel, retail
from tundra.plans.quality import current_versions
from tundra.session import input_signature
from tundra.streaming import ingest


def test_reports_follow_the_input_files(spark, sf0001, tmp_path):
    for name in ("a.1", "a_1"):
        shutil.copytree(sf0001, tmp_path / name)
    first, second = (batch.reports_input(spark, str(tmp_path / n)) for n in ("a.1", "a_1"))
    assert first != second
    spark.read.parquet(f"{sf0001}/temp_readings.parquet").limit(5).write.mode("overwrite").parquet(str(tmp_path / "part"))
    before = input_signature(spark, [str(tmp_path / "part")])
    spark.range(3).write.mode("append").parquet(str(tmp_path / "part"))
    assert input_signature(spark, [str(tmp_path / "part")]) != before


def test_an_output_folder_refuses_other_input(spark, sf0001, odd_dir, tmp_path):
    batch.run_climate_reports(spark, sf0001, str(tmp_path / "out"), reports=["monthly_warm_readings"])
    with pytest.raises(ValueError, match="other input files"):
        batch.run_climate_reports(spark, odd_dir, str(tmp_path / "out"), reports=["monthly_warm_readings"])


def test_two_runs_stay_readable(spark, sf0001, odd_dir):
    first = retail.items_below_mean_price(spark, sf0001)
    n = first.count()
    retail.items_below_mean_price(spark, odd_dir)
    assert first.count() == n


def test_lines_that_arrive_later_are_added(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    lines = spark.read.parquet(f"{sf0001}/reading_lines.parquet")
    lines.where("line_no % 2 = 0").write.parquet(f"{data}/reading_lines.parquet")
    some = ingest.reading_lines_stream_parse(spark, str(data), out).count()
    lines.where("line_no % 2 = 1").write.mode("append").parquet(f"{data}/reading_lines.parquet")
    assert ingest.reading_lines_stream_parse(spark, str(data), out).count() > some
    assert ingest.reading_lines_stream_parse(spark, str(data), out).count() == ingest.reading_lines_stream_parse(spark, sf0001).count()


def test_a_seeded_sample_repeats_at_any_split_size(spark, sf001, monkeypatch):
    rows = lambda: sorted(map(tuple, kernel.kernel_features_sample(spark, sf001, fraction=0.01).collect()))
    first = rows()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert first and rows() == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
