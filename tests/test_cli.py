"""The command-line entry lists the jobs and runs one."""

from __future__ import annotations

import os

from tundra.__main__ import jobs, main


def test_lists_every_job(capsys):
    found = jobs()
    for name in ("yearly_max_temperature", "kernel_forecast_product", "supplier_shipped_weight",
                 "readings_stream_dedupe", "climate_jobs_batch", "correction_impact"):
        assert name in found
    assert main(["--list"]) == 0
    assert "kernel_forecast_sum" in capsys.readouterr().out


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "warm")
    assert main(["monthly_warm_readings_strict", sf0001, "--out", out]) == 0
    assert any(n.startswith("part-") for n in os.listdir(out))


def test_scale_settings_grow_with_input():
    from tundra.session import scale_settings

    small, large = scale_settings(1 << 30), scale_settings(100 * (1 << 40))
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_explains_a_job(spark, sf0001, capsys):
    assert main(["kernel_forecast_product", sf0001, "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_forecast_with_own_parameters(spark, sf0001, capsys):
    args = ["forecast", sf0001, "--lat", "58.4274", "--lon", "14.826", "--date", "2000-11-04",
            "--widths", "100", "50", "3", "--combine", "product", "--times", "12:00:00", "18:00:00"]
    assert main(args) == 0
    out = capsys.readouterr().out
    assert "12:00:00" in out and "18:00:00" in out and "04:00:00" not in out
