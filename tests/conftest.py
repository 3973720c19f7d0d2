"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tundra.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tundra-tests",
        master="local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


TEMP_SCHEMA = ("station string, obs_date date, obs_time string, temperature double, "
               "quality string, loaded_at timestamp_ntz")
PRECIP_SCHEMA = ("station string, obs_date date, obs_time string, precipitation double, "
                 "quality string, loaded_at timestamp_ntz")
STATION_SCHEMA = ("station string, name string, sensor_height double, latitude double, "
                  "longitude double, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                  "elevation double")


def reading_rows(rows, loaded_hours: int = 1):
    """(station, 'YYYY-MM-DD', 'HH:MM:SS', value[, quality[, loaded_at]]) -> typed rows."""
    out = []
    for r in rows:
        station, day, time, value = r[:4]
        quality = r[4] if len(r) > 4 else "G"
        d = dt.date.fromisoformat(day)
        loaded = r[5] if len(r) > 5 else (
            dt.datetime.combine(d, dt.time.fromisoformat(time)) + dt.timedelta(hours=loaded_hours))
        out.append((station, d, time, value, quality, loaded))
    return out


@pytest.fixture
def make_temps(spark):
    def build(rows):
        return spark.createDataFrame(reading_rows(rows), TEMP_SCHEMA)
    return build


@pytest.fixture
def make_precip(spark):
    def build(rows):
        return spark.createDataFrame(reading_rows(rows), PRECIP_SCHEMA)
    return build


@pytest.fixture
def make_stations(spark):
    def build(rows):
        full = [(s, f"Station {s}", 2.0, lat, lon, dt.datetime(1900, 1, 1), None, 100.0)
                for s, lat, lon in rows]
        return spark.createDataFrame(full, STATION_SCHEMA)
    return build


@pytest.fixture
def scratch(tmp_path):
    """A new folder for one test's output (the tests' own temporary folder)."""
    return str(tmp_path)
