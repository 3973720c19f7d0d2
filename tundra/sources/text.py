"""Delimited text sinks and sources with fixed schemas.

Results are written as headerless delimited part files, one per partition, and read back
with the schema they were written with -- never an inferred one.  Writing into a folder
that already exists fails and leaves the folder untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Read options for text written by this library or by the station feeds: no header,
# no quoting (fields never carry the separator), empty field = NULL.
_NO_QUOTE = "\u0000"


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> str:
    """Write ``df`` as headerless ``sep``-separated text part files into ``path``.

    With the default ``mode`` an existing ``path`` is an error and is not modified.
    Values are written as they are: leading and trailing spaces are kept (Spark's CSV
    writer would trim them by default).  An empty text and NULL are both written as an
    empty field and read back as NULL.
    """
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quote", _NO_QUOTE)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   mode: str = "FAILFAST", **options: str) -> DataFrame:
    """Read headerless delimited text with an explicit schema."""
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", mode)
        .option("quote", _NO_QUOTE)
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as text sources produce it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str, order_by=None,
                        sep: str = ";") -> DataFrame:
    """Write a result as delimited text and return the rows read back from the folder.

    The written folder is the job's durable output; what the caller gets is read from it,
    so downstream work does not recompute the job and its lineage ends at the files.  With
    ``order_by`` the part files, in the order of their names, hold the rows in that order.
    """
    write_delimited(df.orderBy(*order_by) if order_by else df, path, sep=sep)
    back = read_delimited(spark, path, nullable(df.schema), sep=sep)
    if order_by:
        back = back.orderBy(*order_by)
    return back


STATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sensor_height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``;``-separated UTF-8 station list with its eight typed fields.

    Timestamps are ``yyyy-MM-dd HH:mm:ss``; an empty field is NULL.  A malformed field
    fails the read.
    """
    return read_delimited(spark, path, STATION_SCHEMA, sep=";")


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("days_before", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)


def write_feature_text(df: DataFrame, path: str) -> str:
    """Write kernel feature rows as ``distance_km, days_before, temperature`` lines."""
    return write_delimited(df.select(*FEATURE_SCHEMA.fieldNames()), path, sep=", ")


def read_feature_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``part-*`` file at any depth below ``folder`` as one feature table.

    Fields are separated by a comma and a space; the leading space is ignored so the
    numbers parse (without ``ignoreLeadingWhiteSpace`` they would silently become NULL).
    Files not named ``part-*`` are skipped.
    """
    return read_delimited(
        spark,
        folder,
        FEATURE_SCHEMA,
        sep=",",
        recursiveFileLookup="true",
        pathGlobFilter="part-*",
        ignoreLeadingWhiteSpace="true",
        ignoreTrailingWhiteSpace="true",
    )
