"""Data-quality and housekeeping reports over the reading tables.

Daily summaries, current versions of corrected readings, late arrivals, copies and
corrections, readings of unlisted stations, readings outside a station's operating
period, gaps in a station's record, and repeated natural keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tundra.functions.timeofday import observation_instant, second_of_day
from tundra.operators.keys import version_counts
from tundra.operators.latest import latest_per_key
from tundra.plans.climate import daily_precipitation, year_month
from tundra.session import result_table
from tundra.sources.tables import load, save_table

READING_KEY = ["station", "obs_date", "obs_time"]
LATE_AFTER_HOURS = 48.0


# ---------------------------------------------------------------------------
# Functions of DataFrames
# ---------------------------------------------------------------------------

def daily_summary(readings: DataFrame) -> DataFrame:
    """Per (station, obs_date): rows, NULL temperatures, min, max and mean of the rest."""
    t = F.col("temperature")
    return readings.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(t.isNull()).alias("n_missing"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg(t).alias("mean_temperature"),
    )


def current_versions(readings: DataFrame, value: str) -> DataFrame:
    """One current row per natural key: latest ``loaded_at``, then greatest ``value``,
    then greatest ``quality`` (NULL lowest), with ``n_versions``."""
    out = latest_per_key(readings, READING_KEY, ["loaded_at", value, "quality"], "n_versions")
    return out.select(*READING_KEY, value, "quality", "loaded_at", "n_versions")


def arrival_delays(readings: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per station: rows, rows that arrived more than ``late_after_hours`` after their
    observation, and the longest delay in hours (negative if a row came early)."""
    instant = observation_instant("obs_date", second_of_day("obs_time"))
    delay = F.timestamp_diff("MICROSECOND", instant, F.col("loaded_at")) / F.lit(3.6e9)
    return (
        readings.select("station", delay.alias("delay_hours"))
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay_hours") > late_after_hours).alias("n_late"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def yearly_quality(readings: DataFrame) -> DataFrame:
    """Per (station, year of obs_date): rows, missing values, suspect flags, exact copies
    and keys carrying conflicting versions.

    Rows are counted per whole row first (copies collapse map-side), then per natural
    key, then per (station, year); every step combines within each task before its
    shuffle, so a group of copies or a much-corrected key never reaches one task whole.
    """
    whole = readings.columns
    per_row = readings.groupBy(*whole).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*READING_KEY).agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("temperature").isNull(), F.col("_c")).otherwise(0)).alias("_missing"),
        F.sum(F.when(F.col("quality") == "Y", F.col("_c")).otherwise(0)).alias("_suspect"),
    )
    return per_key.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_missing").cast("long").alias("n_missing"),
        F.sum("_suspect").cast("long").alias("n_suspect"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_copies"),
        F.count_if(F.col("_distinct") >= 2).alias("n_corrected"),
    )


def unlisted_station_readings(feeds: dict[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Per (feed, station code) missing from ``stations``: rows and first/last date.

    Each feed is first reduced to one row per station code, so the anti-join against
    the station list handles station-sized inputs only.
    """
    parts = [
        df.groupBy("station").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        ).select(F.lit(feed).alias("feed"), "station", "n_rows", "first_date", "last_date")
        for feed, df in feeds.items()
    ]
    per_code = parts[0]
    for p in parts[1:]:
        per_code = per_code.unionByName(p)
    return per_code.join(stations.select("station"), "station", "left_anti").select(
        "feed", "station", "n_rows", "first_date", "last_date")


def outside_operating_period(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Listed stations with readings before ``valid_from`` or after ``valid_to``."""
    instant = observation_instant("obs_date", second_of_day("obs_time"))
    periods = stations.select("station", "valid_from", "valid_to")
    joined = readings.select("station", "obs_date", instant.alias("_at")).join(
        periods, "station", "inner")
    outside = (F.col("_at") < F.col("valid_from")) | (
        F.col("valid_to").isNotNull() & (F.col("_at") > F.col("valid_to")))
    return joined.where(outside).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_outside"),
        F.min("obs_date").alias("first_outside"),
        F.max("obs_date").alias("last_outside"),
    )


def record_gaps(readings: DataFrame) -> DataFrame:
    """Per station: first and last date, distinct dates, longest run of missing days.

    Rows are first reduced to distinct (station, date); the window then orders at most
    one row per calendar day of a station, however many readings that day had.
    """
    days = readings.select("station", "obs_date").distinct()
    prev = F.lag("obs_date").over(Window.partitionBy("station").orderBy("obs_date"))
    gaps = days.withColumn("_gap", F.datediff("obs_date", prev) - 1)
    return gaps.groupBy("station").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def repeated_keys(readings: DataFrame) -> DataFrame:
    """Natural keys held by two or more rows (or with a NULL part): rows and distinct rows."""
    counts = version_counts(readings, READING_KEY)
    any_null = F.col("station").isNull() | F.col("obs_date").isNull() | F.col("obs_time").isNull()
    return counts.where((F.col("n") > 1) | any_null).select(*READING_KEY, "n", "n_distinct")


def correction_effect(readings: DataFrame) -> DataFrame:
    """Per (year, month, station): how much keeping only the current version of each
    reading changes the monthly mean temperature.

    ``n_rows`` counts every delivered row and ``n_current`` the current versions (one
    per natural key); ``mean_delivered`` averages the non-NULL temperatures of all rows,
    ``mean_current`` those of the current versions, and ``change`` is their difference.
    Both sides are monthly aggregates before they are joined.
    """
    t = F.col("temperature")
    delivered = readings.groupBy(*year_month(), "station").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(t).alias("mean_delivered"))
    current = current_versions(readings, "temperature").groupBy(*year_month(), "station").agg(
        F.count(F.lit(1)).alias("n_current"), F.avg(t).alias("mean_current"))
    return delivered.join(current, ["year", "month", "station"], "inner").select(
        "year", "month", "station", "n_rows", "n_current", "mean_delivered", "mean_current",
        (F.col("mean_current") - F.col("mean_delivered")).alias("change"))


# ---------------------------------------------------------------------------
# Jobs over the input tables
# ---------------------------------------------------------------------------

def daily_station_summary(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily temperature summary per station, saved as a table and read back."""
    name = table or result_table(spark, "daily_station_summary")
    return save_table(daily_summary(load(spark, data_dir, "temp_readings")), name)


def precipitation_daily_totals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Exact daily precipitation total per station, saved as a table and read back."""
    name = table or result_table(spark, "precipitation_daily_totals")
    return save_table(daily_precipitation(load(spark, data_dir, "precip_readings")), name)


def readings_dedupe_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current version of each temperature reading, saved as a table and read back."""
    name = table or result_table(spark, "current_temp_readings")
    return save_table(current_versions(load(spark, data_dir, "temp_readings"), "temperature"),
                      name)


def precip_dedupe_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current version of each precipitation reading, saved as a table and read back."""
    name = table or result_table(spark, "current_precip_readings")
    return save_table(current_versions(load(spark, data_dir, "precip_readings"), "precipitation"),
                      name)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings that arrived more than two days late, and the longest delay."""
    return arrival_delays(load(spark, data_dir, "temp_readings"))


def reading_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of missing values, suspect flags, copies and corrections per station."""
    return yearly_quality(load(spark, data_dir, "temp_readings"))


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes in the reading tables that the station list lacks."""
    return unlisted_station_readings(
        {"temperature": load(spark, data_dir, "temp_readings"),
         "precipitation": load(spark, data_dir, "precip_readings")},
        load(spark, data_dir, "weather_stations"))


def station_validity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations with temperature readings outside their operating period."""
    return outside_operating_period(load(spark, data_dir, "temp_readings"),
                                    load(spark, data_dir, "weather_stations"))


def station_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of each station's temperature record and its longest gap in days."""
    return record_gaps(load(spark, data_dir, "temp_readings"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of all delivered temperature rows against the current versions."""
    return correction_effect(load(spark, data_dir, "temp_readings"))


def reading_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys of temperature readings that occur in more than one row."""
    return repeated_keys(load(spark, data_dir, "temp_readings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

DAILY_STATION_SUMMARY_SQL = """
SELECT station, obs_date, count(*) AS n_readings, count(*) - count(temperature) AS n_missing,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM temp_readings GROUP BY station, obs_date"""

PRECIPITATION_DAILY_TOTALS_SQL = """
SELECT station, obs_date, count(*) AS n_readings,
       CAST(sum(CAST(precipitation AS DECIMAL(18, 1))) AS DOUBLE) AS total_precipitation
FROM precip_readings GROUP BY station, obs_date"""


def _dedupe_sql(table: str, value: str) -> str:
    return f"""
SELECT station, obs_date, obs_time, {value}, quality, loaded_at, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY station, obs_date, obs_time) AS n_versions,
         row_number() OVER (PARTITION BY station, obs_date, obs_time
                            ORDER BY loaded_at DESC, {value} DESC NULLS LAST,
                                     quality DESC NULLS LAST) AS rn
  FROM {table}) WHERE rn = 1"""


READINGS_DEDUPE_LATEST_SQL = _dedupe_sql("temp_readings", "temperature")
PRECIP_DEDUPE_LATEST_SQL = _dedupe_sql("precip_readings", "precipitation")

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT station, date_diff('microsecond', CAST(obs_date AS TIMESTAMP) + CAST(obs_time AS INTERVAL),
                            loaded_at) / 3.6e9 AS h
  FROM temp_readings)
SELECT station, count(*) AS n_rows, count(*) FILTER (WHERE h > 48) AS n_late, max(h) AS max_delay_hours
FROM d GROUP BY station"""

READING_QUALITY_SUMMARY_SQL = """
WITH r AS (SELECT station, obs_date, obs_time, temperature, quality, loaded_at, count(*) AS c
           FROM temp_readings GROUP BY ALL),
k AS (SELECT station, obs_date, obs_time, count(*) AS nd FROM r GROUP BY ALL),
y AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_rows,
             count(*) FILTER (WHERE temperature IS NULL) AS n_missing,
             count(*) FILTER (WHERE quality = 'Y') AS n_suspect
      FROM temp_readings GROUP BY 1, 2),
d AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_distinct_rows
      FROM r GROUP BY 1, 2),
c AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) FILTER (WHERE nd >= 2) AS n_corrected
      FROM k GROUP BY 1, 2)
SELECT y.station, y.year, y.n_rows, y.n_missing, y.n_suspect, y.n_rows - d.n_distinct_rows AS n_copies,
       c.n_corrected
FROM y JOIN d USING (station, year) JOIN c USING (station, year)"""

ORPHAN_STATION_READINGS_SQL = """
WITH u AS (SELECT 'temperature' AS feed, station, obs_date FROM temp_readings
           UNION ALL SELECT 'precipitation', station, obs_date FROM precip_readings)
SELECT feed, station, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM u WHERE station NOT IN (SELECT station FROM weather_stations) GROUP BY feed, station"""

STATION_VALIDITY_VIOLATIONS_SQL = """
WITH r AS (SELECT t.station, t.obs_date,
                  CAST(t.obs_date AS TIMESTAMP) + CAST(t.obs_time AS INTERVAL) AS obs_at, s.valid_from, s.valid_to
           FROM temp_readings t JOIN weather_stations s ON t.station = s.station)
SELECT station, count(*) AS n_outside, min(obs_date) AS first_outside, max(obs_date) AS last_outside
FROM r WHERE obs_at < valid_from OR (valid_to IS NOT NULL AND obs_at > valid_to) GROUP BY station"""

STATION_READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, obs_date FROM temp_readings),
g AS (SELECT station, obs_date,
             date_diff('day', lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date), obs_date) - 1 AS gap
      FROM d)
SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY station"""

READING_KEY_VIOLATIONS_SQL = """
WITH r AS (SELECT station, obs_date, obs_time, temperature, quality, loaded_at, count(*) AS c
           FROM temp_readings GROUP BY ALL)
SELECT station, obs_date, obs_time, CAST(sum(c) AS BIGINT) AS n, count(*) AS n_distinct
FROM r GROUP BY station, obs_date, obs_time
HAVING sum(c) > 1 OR station IS NULL OR obs_date IS NULL OR obs_time IS NULL"""

CORRECTION_IMPACT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
                                 ORDER BY loaded_at DESC, temperature DESC NULLS LAST,
                                          quality DESC NULLS LAST) AS rn
    FROM temp_readings) WHERE rn = 1),
a AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station,
             count(*) AS n_rows, avg(temperature) AS mean_delivered FROM temp_readings GROUP BY 1, 2, 3),
c AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station,
             count(*) AS n_current, avg(temperature) AS mean_current FROM cur GROUP BY 1, 2, 3)
SELECT a.year, a.month, a.station, a.n_rows, c.n_current, a.mean_delivered, c.mean_current,
       c.mean_current - a.mean_delivered AS change
FROM a JOIN c ON a.year = c.year AND a.month = c.month AND a.station = c.station"""
