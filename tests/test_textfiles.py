"""Jobs that start from text files give what the same jobs give from tables, in order."""

from __future__ import annotations

import os

import pytest

from tundra.__main__ import main
from tundra.plans import climate, kernel, textfiles, trends
from tundra.sources.tables import load
from tundra.sources.text import write_delimited

# Reading lines made up for the test; the third one is malformed on purpose.
TEMPERATURES = ["11;2000-01-05;06:00:00;12.0;G", "11;2000-01-06;06:00:00;8.0;Y", "11;2000-01-06;06:00;8.0;Y",
                "9;1999-12-31;06:00:00;10.0;G"]
RAIN = ["11;2000-01-05;06:00:00;0.1;G", "11;2000-01-05;07:00:00;0.2;G", "77;2000-02-01;06:00:00;3.0;G"]


@pytest.fixture
def raw(scratch):
    for feed, lines in (("temperature", TEMPERATURES), ("precipitation", RAIN)):
        os.makedirs(os.path.join(scratch, feed, "more"))
        for name, part in (("a.txt", lines[:2]), ("more/b.txt", lines[2:])):
            with open(os.path.join(scratch, feed, name), "w") as f:
                f.write("\n".join(part))
    with open(os.path.join(scratch, "stations"), "w") as f:
        f.write("11;Elva;;58.0;15.0;1950-01-01 00:00:00;;\n9;Nio;;59.0;16.0;1950-01-01 00:00:00;;")
    return scratch


def test_bulletin(spark, raw):
    out = os.path.join(raw, "out")
    rows = textfiles.text_files_station_bulletin(spark, raw, 1999, 2000, 10.0, out).collect()
    assert [tuple(r) for r in rows] == [
        (1999, 12, "9", "Nio", 1, 10.0, 1, 0, None), (2000, 1, "11", "Elva", 2, 10.0, 1, 2, 0.3),
        (2000, 2, "77", None, 0, None, 0, 1, 3.0)]
    bad = spark.read.parquet(f"{out}/temperature").where("status = 'malformed'").collect()
    assert [(r.feed, r.line, r.file_name[-5:]) for r in bad] == [("temperature", TEMPERATURES[2], "b.txt")]


def test_forecast_equals_the_one_from_tables(spark, sf0001, scratch):
    readings = load(spark, sf0001, "temp_readings").select("station", "obs_date", "obs_time", "temperature", "quality")
    write_delimited(readings, f"{scratch}/temperature")
    write_delimited(load(spark, sf0001, "weather_stations").select(
        "station", "name", "sensor_height", "latitude", "longitude", "valid_from", "valid_to", "elevation"), f"{scratch}/stations")
    found = {r.target_time: r for r in textfiles.text_files_forecast(spark, scratch).collect()}
    for job, column in ((kernel.kernel_forecast_sum, "prediction_sum"), (kernel.kernel_forecast_product, "prediction_product")):
        for r in job(spark, sf0001).collect():
            assert found[r.target_time][column] == pytest.approx(r.prediction)


def test_parameters_on_the_command_line(spark, raw, capsys):
    assert main(["text_files_station_bulletin", raw, "--set", "first_year=2000", "--set", "threshold=12.5"]) == 0
    shown = capsys.readouterr().out
    assert "Elva" in shown and "Nio" not in shown
    with pytest.raises(SystemExit):
        main(["text_files_station_bulletin", raw, "--set", "unknown=1"])


# Columns that each report is ordered by; a minus sign means descending.
ORDERS = {
    "yearly_max_temperature": "-temperature year", "yearly_max_temperature_ties": "-temperature year station",
    "yearly_min_temperature_ties": "temperature year station", "monthly_warm_readings_strict": "-n year month",
    "monthly_warm_stations_strict": "-n year month", "monthly_mean_of_daily_means": "-mean_temperature year month station",
    "monthly_mean_of_daily_midranges": "-year -month -station", "station_screen_strict": "-station",
    "regional_monthly_precipitation_joined": "-year -month",
}


@pytest.mark.parametrize("job", ORDERS)
def test_reports_are_ordered(spark, sf0001, job):
    rows = getattr(climate, job)(spark, sf0001).collect()
    expected = list(rows)
    for column in reversed(ORDERS[job].split()):
        expected.sort(key=lambda r: r[column.lstrip("-")], reverse=column[0] == "-")
    assert rows == expected


def test_text_parts_are_in_order(spark, sf0001, scratch):
    path = os.path.join(scratch, "report")
    climate.report_to_text(spark, sf0001, "monthly_warm_readings", path, years=(1990, 2000))
    months = [tuple(map(int, line.split(";")[:2])) for name in sorted(os.listdir(path)) if name.startswith("part-")
              for line in open(os.path.join(path, name))]
    assert months == sorted(months) and months[0][0] >= 1990 and months[-1][0] <= 2000


def test_trend_and_return_levels(make_temps, make_precip):
    warmer = make_temps([("1", f"{y}-0{m}-10", "12:00:00", m * 5 + 0.1 * y) for y in range(1990, 2000) for m in (1, 7) if (y + m) % 3]
                        + [("2", "1990-01-01", "12:00:00", 1.0)])
    found = {r.station: r for r in trends.warming_trend(warmer).collect()}
    assert found["1"].trend_per_decade == pytest.approx(1.0) and found["2"].trend_per_decade is None
    rain = make_precip([("1", f"{y}-05-01", "12:00:00", 10.0 * (y % 5)) for y in range(1990, 2000)] + [("2", "1990-01-01", "12:00:00", 1.0)])
    levels = {r.station: r for r in trends.return_levels(rain).collect()}
    assert levels["1"].mean_maximum == 20.0 < levels["1"].level_10 < levels["1"].level_50 < levels["1"].level_100
    assert levels["2"].level_10 is None
