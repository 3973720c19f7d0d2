"""Readers and sinks: raw-line parsing, delimited text round trips, feature part files."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tundra.sources.lines import malformed_lines, parse_reading_lines, well_formed_readings
from tundra.sources.text import (
    FEATURE_SCHEMA,
    read_delimited,
    read_feature_parts,
    read_stations_csv,
    write_delimited,
)

# Raw lines made up for the test, covering each malformation rule.
LINES = [
    ("f.csv", 1, "990170;2013-11-01;06:00:00;4.4;G"),
    ("f.csv", 2, " 990170;2013-11-01;18:00:00;-1.5;Y\r"),
    ("f.csv", 3, "990170;2013-11-02;06:00:00;x;G"),
    ("f.csv", 4, "990170;2013-11-02;06:00:00;;G"),
    ("f.csv", 5, "990170;2013-11-02;06:00:00;3,5;G"),
    ("f.csv", 6, "990170;2013-13-02;06:00:00;3.5;G"),
    ("f.csv", 7, "990170;2013-11-02;06:00;3.5;G"),
    ("f.csv", 8, "990170;2013-11-02;06:00:00;3.5"),
    ("f.csv", 9, "99017A;2013-11-02;06:00:00;3.5;G"),
    ("f.csv", 10, "990170;2013-02-30;06:00:00;3.5;G"),
    ("f.csv", 11, "990170;2013-11-02;24:00:00;3.5;G"),
    ("f.csv", 12, "990170;2013-11-02;23:59:59;+.5;G"),
    ("f.csv", 13, "990170;2013-11-02;23:59:59;1.0;G;extra"),
    ("f.csv", 14, "990170;2013-11-02;23:59:59;1.0;"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_parse_keeps_well_formed_and_quarantines_the_rest(lines):
    parsed = parse_reading_lines(lines)
    good = well_formed_readings(parsed, "temperature", ["file_name", "line_no"]).collect()
    assert sorted(r.line_no for r in good) == [1, 2, 12]
    first = [r for r in good if r.line_no == 2][0]
    assert (first.station, first.obs_second, first.temperature, first.quality) == (
        "990170", 18 * 3600, -1.5, "Y")
    assert [r for r in good if r.line_no == 12][0].temperature == 0.5
    bad = malformed_lines(parsed).collect()
    assert sorted(r.line_no for r in bad) == [3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14]
    assert [r.line for r in bad if r.line_no == 5] == ["990170;2013-11-02;06:00:00;3,5;G"]


def test_strict_mode_fails_on_a_malformed_line(lines):
    with pytest.raises(Exception, match="malformed reading line"):
        parse_reading_lines(lines, strict=True).where("not malformed").collect()


def test_strict_mode_passes_clean_lines(spark):
    clean = spark.createDataFrame([LINES[0]], "file_name string, line_no bigint, line string")
    assert parse_reading_lines(clean, strict=True).where("not malformed").count() == 1


def test_text_sink_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([(2000, 1, 5)], "year int, month int, n bigint")
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        write_delimited(df, path)
    assert sorted(os.listdir(path)) == before
    back = read_delimited(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == [(2000, 1, 5)]


def test_feature_parts_with_space_after_comma(spark, scratch):
    os.makedirs(os.path.join(scratch, "a", "b"))
    with open(os.path.join(scratch, "part-00000"), "w") as f:
        f.write("78.585484947164, 1, -3.5\n12.0, 20, 4.0\n")
    with open(os.path.join(scratch, "a", "b", "part-00001"), "w") as f:
        f.write("1.5, 300, 0.0")
    with open(os.path.join(scratch, "a", "notes.txt"), "w") as f:
        f.write("not, a, row\n")
    rows = read_feature_parts(spark, scratch).collect()
    assert sorted(tuple(r) for r in rows) == [(1.5, 300, 0.0), (12.0, 20, 4.0),
                                              (78.585484947164, 1, -3.5)]
    assert [f.name for f in read_feature_parts(spark, scratch).schema.fields] == FEATURE_SCHEMA.names


def test_station_text_round_trip(spark, scratch, make_stations):
    path = os.path.join(scratch, "stations.csv")
    # Place names made up for the test, with non-ASCII letters and a trailing ' A'.
    with open(path, "w", encoding="utf-8") as f:
        f.write("990240;Övertorp Norrsjön A;3.0;57.1234;14.4321;1951-02-03 00:00:00;;93.0\n"
                "9999;Ångermanälven;;63.1;17.2;1990-05-01 12:30:00;2001-12-31 23:59:59;")
    rows = read_stations_csv(spark, path).orderBy("station").collect()
    assert rows[0].name == "Övertorp Norrsjön A" and rows[0].valid_to is None
    assert rows[1].sensor_height is None and rows[1].elevation is None
    assert str(rows[1].valid_to) == "2001-12-31 23:59:59"


def test_reading_files_are_judged_like_lines(spark, scratch):
    from tundra.sources.lines import read_reading_files

    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("\n".join(line for _, _, line in LINES[:7]) + "\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("\n".join(line for _, _, line in LINES[7:]))
    parsed = read_reading_files(spark, folder)
    good = well_formed_readings(parsed, "temperature", ["file_name"]).collect()
    assert len(good) == 3 and {r.file_name.rsplit("/", 1)[-1] for r in good} == {"a.csv", "b.csv"}
    assert malformed_lines(parsed).count() == len(LINES) - 3


def test_malformed_station_file_fails(spark, scratch):
    path = os.path.join(scratch, "bad_stations.csv")
    # A station line with a latitude that is not a number, made up for the test.
    with open(path, "w", encoding="utf-8") as f:
        f.write("990240;Somewhere;2.0;north;15.5;1943-01-01 00:00:00;;93.0\n")
    with pytest.raises(Exception):
        read_stations_csv(spark, path).collect()
