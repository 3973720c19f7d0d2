"""Every version of each temperature reading with the time it was valid, so that a report can be
repeated as it stood at any earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.plans.quality import READING_KEY
from tundra.session import result_table
from tundra.sources.tables import load, save_table


def version_history(readings: DataFrame) -> DataFrame:
    """One row per natural key and ``loaded_at``: temperature and quality, the version's number from
    1, known_from, and known_until, when the next version came (NULL for the last one).

    Rows of a key that arrived at the same moment are one version, that of the greatest temperature
    and then quality (NULL lowest).  They are combined before the shuffle."""
    versions = readings.groupBy(*READING_KEY, F.col("loaded_at").alias("known_from")).agg(
        F.max(F.struct("temperature", "quality")).alias("v"))
    line = Window.partitionBy(*READING_KEY).orderBy("known_from")
    return versions.select(
        *READING_KEY, F.row_number().over(line).cast("long").alias("version"), "v.temperature", "v.quality",
        "known_from", F.lead("known_from").over(line).alias("known_until"))


def readings_as_of(history: DataFrame, moment) -> DataFrame:
    """The readings as they were known at ``moment`` (a datetime, or a text such as
    '2001-05-01 00:00:00')."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))


def readings_version_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """All versions of the temperature readings with their validity, saved as a table and read back."""
    name = table or result_table(spark, "temp_reading_versions")
    return save_table(version_history(load(spark, data_dir, "temp_readings")), name)


# Reference SQL (DuckDB dialect)
READINGS_VERSION_HISTORY_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time, loaded_at
                                        ORDER BY temperature DESC NULLS LAST, quality DESC NULLS LAST) AS rank
           FROM temp_readings)
SELECT station, obs_date, obs_time, row_number() OVER w AS version, temperature, quality,
       loaded_at AS known_from, lead(loaded_at) OVER w AS known_until
FROM v WHERE rank = 1 WINDOW w AS (PARTITION BY station, obs_date, obs_time ORDER BY loaded_at)"""
