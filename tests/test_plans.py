"""Plan checks: filters and column pruning reach the Parquet scan, no Python evaluation
sits in a hot path, and a forecast scans the readings once."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tundra.plans import climate, kernel, quality, retail


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    (climate, "build_report", "yearly_max_temperature"),
    (climate, "build_report", "monthly_mean_of_daily_means"),
    (climate, "build_report", "regional_monthly_precipitation"),
    (kernel, "kernel_forecast_sum", None),
    (kernel, "kernel_forecast_all_stations", None),
    (kernel, "kernel_forecast_daily_series", None),
    (quality, "reading_quality_summary", None),
    (retail, "supplier_shipped_weight", None),
]


@pytest.mark.parametrize("mod,fn,arg", JOBS, ids=[j[2] or j[1] for j in JOBS])
def test_no_python_evaluation(spark, sf0001, mod, fn, arg):
    df = getattr(mod, fn)(spark, sf0001, arg) if arg else getattr(mod, fn)(spark, sf0001)
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_year_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(climate.build_report(spark, sf0001, "yearly_max_temperature"))
    scans = [line for line in text.splitlines() if line.strip().startswith("PushedFilters")]
    assert any("obs_date" in s and "GreaterThanOrEqual" in s for s in scans)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("loaded_at" not in s and "quality" not in s for s in schemas)


def test_forecast_scans_readings_once(spark, sf0001):
    text = plan_text(kernel.kernel_forecast_product(spark, sf0001))
    scans = re.findall(r"Scan parquet[^\n]*", text)
    reading_scans = [s for s in text.split("\n\n") if "Scan parquet" in s and "temp_readings" in s]
    assert len(reading_scans) == 1, scans
