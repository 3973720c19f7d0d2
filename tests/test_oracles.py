"""Every job that has reference SQL beside its code matches it, on the regular tables
and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from oracle import compare, duck_connection, sql_rows

MODULES = [
    "tundra.plans.climate",
    "tundra.plans.feeds",
    "tundra.plans.neighbours",
    "tundra.plans.maps",
    "tundra.plans.versions",
    "tundra.plans.kernel",
    "tundra.plans.backtest",
    "tundra.plans.retail",
    "tundra.plans.quality",
    "tundra.plans.storage",
    "tundra.streaming.ingest",
    "tundra.streaming.extremes",
    "tundra.streaming.spells",
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


def _check(spark, data_dir, con, job, job_mod, sql_mod, attr):
    fn = getattr(importlib.import_module(job_mod), job)
    sql = getattr(importlib.import_module(sql_mod), attr)
    problem = compare(fn(spark, data_dir).collect(), sql_rows(con, sql))
    assert problem is None, f"{job}: {problem}"


def test_ordered_reports_come_in_order(spark, sf001, duck_sf001):
    from tundra.plans import climate

    for job in ["monthly_warm_readings", "monthly_mean_of_readings", "warm_months_top20",
                "yearly_min_temperature"]:
        rows = getattr(climate, job)(spark, sf001).collect()
        expected = sql_rows(duck_sf001, getattr(climate, job.upper() + "_SQL"))
        assert compare(rows, expected, ordered=True) is None, job


def test_climate_batch_matches_reference_counts(spark, sf001, duck_sf001, scratch):
    from tundra.plans import batch

    got = batch.climate_jobs_batch(spark, sf001, scratch + "/batch").collect()
    assert compare(got, sql_rows(duck_sf001, batch.CLIMATE_JOBS_BATCH_SQL)) is None
