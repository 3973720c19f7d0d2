"""Parsing raw reading lines (``station;YYYY-MM-DD;HH:MM:SS;value;quality``).

The input is a DataFrame of raw lines with their origin (``file_name``, ``line_no``), as
delivered by the feeds.  Every rule is a native column expression, so parsing runs inside
Spark's generated code:

* white space (spaces, tabs, carriage returns) at either end of the line is removed;
* the line must have exactly five ``;``-separated fields;
* station: one or more digits; date: a real calendar date ``YYYY-MM-DD``;
* time: ``HH:MM:SS`` with hour 00-23 and minutes and seconds 00-59;
* value: a decimal number with ``.`` as separator and an optional sign;
* quality: not empty.

Lines breaking any rule are malformed: they are set aside with their origin and text, or
fail the job in strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STATION = r"^[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

READING_FIELDS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("obs_second", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)


def parse_reading_lines(lines: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Judge and parse every line; keeps all input columns and adds the typed fields
    (``READING_FIELDS``, NULL for malformed lines) and a boolean ``malformed``.

    With ``strict`` the first malformed line met fails the job, naming its origin.
    """
    text = F.regexp_replace(F.col(line_col), r"^[ \t\r]+|[ \t\r]+$", "")
    fields = F.split(text, ";", -1)
    f = [F.get(fields, i) for i in range(5)]
    date = F.try_to_date(f[1], "yyyy-MM-dd")
    well_formed = (
        (F.size(fields) == 5)
        & f[0].rlike(_STATION)
        & f[1].rlike(_DATE)
        & date.isNotNull()
        & (F.date_format(date, "yyyy-MM-dd") == f[1])
        & f[2].rlike(_TIME)
        & f[3].rlike(_NUMBER)
        & (F.length(f[4]) > 0)
    )
    ok = F.coalesce(well_formed, F.lit(False))
    if strict:
        origin = F.concat_ws(":", *[F.col(c).cast("string") for c in ("file_name", "line_no")
                                    if c in lines.columns])
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed reading line "), origin)))
    seconds = (F.split_part(f[2], F.lit(":"), F.lit(1)).cast("int") * 3600
               + F.split_part(f[2], F.lit(":"), F.lit(2)).cast("int") * 60
               + F.split_part(f[2], F.lit(":"), F.lit(3)).cast("int"))
    typed = [
        F.when(ok, f[0]).alias("station"),
        F.when(ok, date).alias("obs_date"),
        F.when(ok, seconds).alias("obs_second"),
        F.when(ok, f[3].cast("double")).alias("value"),
        F.when(ok, f[4]).alias("quality"),
    ]
    return lines.select("*", *typed, (~ok).alias("malformed"))


def well_formed_readings(parsed: DataFrame, value_name: str, keep: list[str]) -> DataFrame:
    """The typed rows of well-formed lines, the value column renamed."""
    return parsed.where(~F.col("malformed")).select(
        *keep, "station", "obs_date", "obs_second", F.col("value").alias(value_name), "quality")


def malformed_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Origin and text of each malformed line, for the quarantine."""
    origin = [c for c in ("file_name", "line_no", "feed") if c in parsed.columns]
    return parsed.where(F.col("malformed")).select(*origin, line_col)


def text_lines(spark, path: str) -> DataFrame:
    """The lines of the text files at or below ``path`` with the file each is from.

    Lines have no position within their file here (text splits carry none), so ``line_no``
    is NULL and the origin is the file alone.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_reading_files(spark, path: str, strict: bool = False) -> DataFrame:
    """Read raw reading files (any number, any size) and judge and parse their lines by the
    rules above."""
    return parse_reading_lines(text_lines(spark, path), strict=strict)
