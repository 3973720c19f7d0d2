"""The width backtest equals forecasting each held-out reading one at a time."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tundra.plans import backtest, kernel


def test_backtest_matches_single_forecasts(make_temps, make_stations):
    history = [(s, f"2000-01-{d:02d}", f"{h:02d}:00:00", float((d * 3 + h + len(s)) % 11 - 4))
               for s in ("1", "22", "333") for d in range(1, 15) for h in (0, 6, 12, 18)]
    # Held-out readings at whole hours, plus one at a non-whole hour that is not a target.
    held_out = [("1", "2000-01-15", "06:00:00", 2.5), ("1", "2000-01-15", "06:00:00", 2.5),
                ("22", "2000-01-16", "12:00:00", -1.0), ("22", "2000-01-16", "12:30:00", 9.0)]
    temps = make_temps(history + held_out)
    stations = make_stations([("1", 58.0, 15.0), ("22", 58.6, 15.9), ("333", 60.0, 14.0)])
    places = stations.where("station in ('1', '22')")
    rows = backtest.forecast_backtest(temps, stations, places, "2000-01-15", "2000-01-16",
                                      (100.0,), (5.0,), (2.0,)).collect()
    assert len(rows) == 1
    spec = kernel.KernelSpec(0.0, 0.0, "", 100.0, 5.0, 2.0, combine="product")
    errors = []
    for station, day, time, obs in held_out[:3]:
        lat, lon = {"1": (58.0, 15.0), "22": (58.6, 15.9)}[station]
        one = replace(spec, latitude=lat, longitude=lon, target_date=day, times=(time,))
        pred = kernel.kernel_forecast(temps, stations, one).first().prediction
        errors.append(pred - obs)
    assert rows[0].n_targets == 3
    assert rows[0].mae == pytest.approx(sum(abs(e) for e in errors) / 3, rel=1e-9)
    assert rows[0].rmse == pytest.approx((sum(e * e for e in errors) / 3) ** 0.5, rel=1e-9)


def test_backtest_without_targets_reports_every_width(make_temps, make_stations):
    temps = make_temps([("1", "2000-01-01", "06:30:00", 1.0)])
    stations = make_stations([("1", 58.0, 15.0)])
    rows = backtest.forecast_backtest(temps, stations, stations, "2000-01-01", "2000-01-02").collect()
    assert len(rows) == 12 and all(r.n_targets == 0 and r.mae is None for r in rows)


def test_sums_over_stations_are_the_same_in_blocks_of_places(monkeypatch):
    wanted = pd.DataFrame([(f"p{k}", "day", s, 55.0 + k, 15.0) for k in range(7) for s in (0, 7200)],
                          columns=["place", "target_date", "target_second", "latitude", "longitude"])
    model = pd.DataFrame({"latitude": [55.0, 60.0], "longitude": [15.0, 15.0], "sums": [np.arange(6.0), np.ones(6)]})
    args = wanted, model, [0, 3600, 7200], (100.0, 500.0), ["s_100", "n_100", "s_500", "n_500"]
    whole = backtest.sums_over_stations(*args)
    monkeypatch.setattr(backtest, "PLACE_BLOCK", 2)
    pd.testing.assert_frame_equal(whole.reset_index(drop=True), backtest.sums_over_stations(*args).reset_index(drop=True))
    # The third place is two degrees from the first station and three from the second.
    degree = 6367.0 * np.pi / 180
    near, far = (np.exp(-(k * degree / 500.0) ** 2) for k in (2, 3))
    row = whole[(whole["place"] == "p2") & (whole["target_second"] == 7200)].iloc[0]
    assert (row["s_500"], row["n_500"]) == pytest.approx((2 * near + far, 5 * near + far))
