"""Reading the input tables.

Each input is one Parquet dataset named after the table inside a data folder
(``<data_dir>/<name>.parquet``).  Reads are lazy: Catalyst prunes the columns a job
selects and pushes its date and value filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEATHER_TABLES = (
    "temp_readings",
    "precip_readings",
    "weather_stations",
    "regional_stations",
    "reading_lines",
)
RETAIL_TABLES = (
    "staff",
    "depts",
    "towns",
    "makers",
    "stock_parts",
    "catalog_items",
    "part_supply",
)
INPUT_TABLES = WEATHER_TABLES + RETAIL_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def register_inputs(spark: SparkSession, data_dir: str, names=INPUT_TABLES) -> list[str]:
    """Register each named input as a session view under its own name."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)


def save_table(df: DataFrame, name: str, replace: bool = False) -> DataFrame:
    """Save ``df`` as a named table and return the table read back.

    An existing table is an error unless ``replace`` is asked for.
    """
    df.write.mode("overwrite" if replace else "errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)
