"""Station climate statistics: yearly extremes, warm-month counts, monthly means,
station screening and regional precipitation.

The DataFrame-level functions take the reading tables and return a result.  The job
functions named after each report take ``(spark, data_dir)``, read the Parquet inputs,
and, where the report is a file deliverable, write it as ``;``-separated text and return
the rows read back from that folder.

Plans, in short: every report filters on ``obs_date`` bounds (pushed into the Parquet
scan) and aggregates with map-side partial aggregation, so shuffles carry per-task
partial results rather than readings.  A hot station cannot skew these plans because no
shuffle key is the station alone before a partial aggregate has run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tundra.operators.extremes import extreme_with_holder, rows_at_extreme
from tundra.session import fresh_output_dir
from tundra.sources.tables import load
from tundra.sources.text import write_and_read_back

EXTREME_YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
REGIONAL_YEARS = (1993, 2016)
REGIONAL_JOINED_YEARS = (1992, 2016)
WARM_THRESHOLD = 10.0
TEMPERATURE_BAND = (25.0, 30.0)
PRECIPITATION_BAND = (100.0, 200.0)


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------

def in_years(df: DataFrame, years: tuple[int, int], date_col: str = "obs_date") -> DataFrame:
    """Rows whose date falls in an inclusive range of calendar years.

    Written as a date range, not ``year(date) BETWEEN``, so Parquet can skip row groups.
    """
    lo, hi = years
    return df.where(F.col(date_col).between(F.lit(f"{lo:04d}-01-01").cast("date"),
                                            F.lit(f"{hi:04d}-12-31").cast("date")))


def year_month(date_col: str = "obs_date") -> list[Column]:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def precipitation_tenths(col: str = "precipitation") -> Column:
    """Precipitation as a whole number of tenths of a mm, so sums are exact.

    A value that is not a finite amount (NaN, infinite, beyond a long) counts as missing
    rather than failing the job.
    """
    return F.round(F.col(col) * 10).try_cast("long")


def from_tenths(col: Column) -> Column:
    return col.cast("double") / 10.0


# ---------------------------------------------------------------------------
# Yearly extremes
# ---------------------------------------------------------------------------

def yearly_extreme(readings: DataFrame, kind: str = "max", years=EXTREME_YEARS,
                   ties: str = "one") -> DataFrame:
    """Yearly lowest or highest temperature with its station.

    ``ties='one'`` gives one row per year; a tie goes to the smallest station code for
    ``min`` and the largest for ``max``, compared as text.  ``ties='all'`` gives every
    reading equal to its year's extreme, copies included.
    """
    rows = in_years(readings, years).select(
        F.year("obs_date").alias("year"), "station", "temperature"
    )
    if ties == "one":
        return extreme_with_holder(rows, ["year"], "temperature", "station", kind)
    if ties == "all":
        # One group per year of a fixed range: the extremes are few and broadcast.
        return rows_at_extreme(rows, ["year"], "temperature", kind, bounded_groups=True)
    raise ValueError(f"ties must be 'one' or 'all', not {ties!r}")


# ---------------------------------------------------------------------------
# Warm months
# ---------------------------------------------------------------------------

def warm_readings(readings: DataFrame, threshold: float = WARM_THRESHOLD, inclusive: bool = True,
                  years=EXTREME_YEARS) -> DataFrame:
    t = F.col("temperature")
    hot = t >= F.lit(threshold) if inclusive else t > F.lit(threshold)
    return in_years(readings, years).where(hot)


def monthly_exceedance(readings: DataFrame, threshold: float = WARM_THRESHOLD,
                       inclusive: bool = True, count: str = "readings", years=EXTREME_YEARS,
                       rsd: float | None = None) -> DataFrame:
    """Per (year, month): how many readings, or distinct stations, pass a threshold.

    ``count='readings'`` counts rows (copies included); ``count='stations'`` counts
    distinct station codes, exactly, or approximately with HyperLogLog++ at relative
    standard deviation ``rsd`` when given.
    """
    rows = warm_readings(readings, threshold, inclusive, years).select(*year_month(), "station")
    if count == "readings":
        n = F.count(F.lit(1))
    elif count == "stations":
        n = F.count_distinct("station") if rsd is None else F.approx_count_distinct("station", rsd)
    else:
        raise ValueError(f"count must be 'readings' or 'stations', not {count!r}")
    return rows.groupBy("year", "month").agg(n.cast("long").alias("n"))


def top_months(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` months with the largest count (then earliest), with their 1-based rank.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by one merge of
    at most ``n`` rows per partition.
    """
    top = counts.orderBy(F.desc("n"), "year", "month").limit(n)
    order = F.row_number().over(Window.orderBy(F.desc("n"), "year", "month"))
    return top.select("year", "month", "n", order.cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Monthly means
# ---------------------------------------------------------------------------

def monthly_mean(readings: DataFrame, method: str = "readings", years=MEAN_YEARS) -> DataFrame:
    """Monthly mean temperature per station.

    ``method`` is ``'readings'`` (mean of all readings), ``'daily_mean'`` (mean of the
    daily means) or ``'daily_midrange'`` (mean of daily (min + max) / 2).  Days without
    readings are skipped; NULL temperatures are ignored.
    """
    rows = in_years(readings, years).where(F.col("temperature").isNotNull())
    if method == "readings":
        per_month = rows.select(*year_month(), "station", "temperature")
        value = "temperature"
    else:
        if method == "daily_mean":
            day_value = F.avg("temperature")
        elif method == "daily_midrange":
            day_value = (F.min("temperature") + F.max("temperature")) / 2
        else:
            raise ValueError(f"unknown method {method!r}")
        per_month = (
            rows.groupBy("station", "obs_date")
            .agg(day_value.alias("day_value"))
            .select(*year_month(), "station", "day_value")
        )
        value = "day_value"
    return per_month.groupBy("year", "month", "station").agg(
        F.avg(value).alias("mean_temperature")
    )


# ---------------------------------------------------------------------------
# Precipitation and screening
# ---------------------------------------------------------------------------

def daily_precipitation(precip: DataFrame) -> DataFrame:
    """Per (station, obs_date): ``n_readings`` rows and the exact ``total_precipitation``.

    The total sums every non-NULL amount, copies included, in tenths of a mm (so
    60.0 + 40.0 is exactly 100.0); it is NULL when all amounts are NULL.
    """
    return precip.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        from_tenths(F.sum(precipitation_tenths())).alias("total_precipitation"),
    )


def screen_stations(temps: DataFrame, precip: DataFrame, temp_band=TEMPERATURE_BAND,
                    precip_band=PRECIPITATION_BAND, precip_inclusive: bool = True) -> DataFrame:
    """Stations whose highest temperature and wettest day both lie in a band.

    Each side is reduced to one row per station before the join, so the join pairs two
    station-sized tables.  The temperature band is closed; the precipitation band is
    closed or open.
    """
    hottest = temps.groupBy("station").agg(F.max("temperature").alias("max_temperature"))
    day_tenths = precip.groupBy("station", "obs_date").agg(
        F.sum(precipitation_tenths()).alias("day_tenths"))
    return screen_from(hottest, day_tenths, temp_band, precip_band, precip_inclusive)


def screen_from(hottest: DataFrame, day_tenths: DataFrame, temp_band=TEMPERATURE_BAND,
                precip_band=PRECIPITATION_BAND, precip_inclusive: bool = True) -> DataFrame:
    """The station screen from per-station maxima (``station, max_temperature``) and
    daily precipitation totals in tenths (``station, obs_date, day_tenths``)."""
    wettest_tenths = day_tenths.groupBy("station").agg(F.max("day_tenths").alias("max_tenths"))
    lo, hi = (int(round(b * 10)) for b in precip_band)
    m = F.col("max_tenths")
    wet = m.between(lo, hi) if precip_inclusive else (m > lo) & (m < hi)
    wettest = wettest_tenths.where(wet).select(
        "station", from_tenths(m).alias("max_daily_precipitation"))
    hot = hottest.where(F.col("max_temperature").between(*temp_band))
    return hot.join(wettest, "station", "inner").select(
        "station", "max_temperature", "max_daily_precipitation")


def monthly_station_totals(precip: DataFrame, years=None) -> DataFrame:
    """Per (year, month, station): reading count and exact total in tenths of a mm."""
    rows = in_years(precip, years) if years else precip
    return rows.groupBy(*year_month(), "station").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(precipitation_tenths()).alias("total_tenths"),
    )


def regional_monthly_precipitation_of(precip: DataFrame, region: DataFrame,
                                      years=REGIONAL_YEARS, membership: str = "semi") -> DataFrame:
    """Mean over a region's reporting stations of their monthly precipitation totals.

    ``membership='semi'``: a station listed in ``region`` counts once however often it
    is listed.  ``membership='inner'``: readings pair with every listing, so a station
    listed k times contributes k times its total.  Readings of other stations go first; the
    rest is reduced to one row per (year, month, station) before it is paired with the
    station list, which is itself reduced to (station, listings).
    """
    if membership == "inner":  # the semi-join below moves to the scan by itself
        precip = precip.join(region.select("station"), "station", "left_semi")
    return regional_from_totals(monthly_station_totals(precip, years), region, membership)


def regional_from_totals(totals: DataFrame, region: DataFrame, membership: str = "semi") -> DataFrame:
    """Regional monthly means from station totals (``year, month, station, total_tenths``)."""
    listings = region.groupBy("station").agg(F.count(F.lit(1)).alias("listings"))
    if membership == "semi":
        members = totals.join(listings.select("station"), "station", "left_semi")
        station_total = F.col("total_tenths")
    elif membership == "inner":
        members = totals.join(listings, "station", "inner")
        station_total = F.col("total_tenths") * F.col("listings")
    else:
        raise ValueError(f"membership must be 'semi' or 'inner', not {membership!r}")
    return members.groupBy("year", "month").agg(
        (F.avg(station_total) / 10.0).alias("mean_precipitation")
    )


# ---------------------------------------------------------------------------
# The sixteen climate reports
# ---------------------------------------------------------------------------

def _temps(spark, data_dir):
    return load(spark, data_dir, "temp_readings")


def _precip(spark, data_dir):
    return load(spark, data_dir, "precip_readings")


def _region(spark, data_dir):
    return load(spark, data_dir, "regional_stations")


def build_report(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """The lazy result of one climate report, unordered; ``options`` replace its usual years,
    threshold or bands."""
    t = partial(_temps, spark, data_dir)
    p = partial(_precip, spark, data_dir)
    r = partial(_region, spark, data_dir)
    builders = {
        "yearly_min_temperature": lambda **o: yearly_extreme(t(), "min", ties="one", **o),
        "yearly_max_temperature": lambda **o: yearly_extreme(t(), "max", ties="one", **o),
        "yearly_max_temperature_ties": lambda **o: yearly_extreme(t(), "max", ties="all", **o),
        "yearly_min_temperature_ties": lambda **o: yearly_extreme(t(), "min", ties="all", **o),
        "monthly_warm_readings": lambda **o: monthly_exceedance(t(), inclusive=True, **o),
        "monthly_warm_readings_strict": lambda **o: monthly_exceedance(t(), inclusive=False, **o),
        "monthly_warm_stations": lambda **o: monthly_exceedance(t(), count="stations", **o),
        "monthly_warm_stations_strict": lambda **o: monthly_exceedance(
            t(), inclusive=False, count="stations", **o),
        "warm_months_top20": lambda **o: top_months(monthly_exceedance(t(), inclusive=False, **o), 20),
        "monthly_mean_of_readings": lambda **o: monthly_mean(t(), "readings", **o),
        "monthly_mean_of_daily_means": lambda **o: monthly_mean(t(), "daily_mean", **o),
        "monthly_mean_of_daily_midranges": lambda **o: monthly_mean(t(), "daily_midrange", **o),
        "station_screen": lambda **o: screen_stations(t(), p(), precip_inclusive=True, **o),
        "station_screen_strict": lambda **o: screen_stations(t(), p(), precip_inclusive=False, **o),
        "regional_monthly_precipitation": lambda **o: regional_monthly_precipitation_of(
            p(), r(), membership="semi", **o),
        "regional_monthly_precipitation_joined": lambda **o: regional_monthly_precipitation_of(
            p(), r(), membership="inner", **{"years": REGIONAL_JOINED_YEARS, **o}),
    }
    return builders[name](**options)


# Presentation order of each report (applied to the final, small result); a leading
# "-" means descending.
REPORT_ORDER = {
    "yearly_min_temperature": ["temperature", "year"],
    "yearly_max_temperature": ["-temperature", "year"],
    "yearly_max_temperature_ties": ["-temperature", "year", "station"],
    "yearly_min_temperature_ties": ["temperature", "year", "station"],
    "monthly_warm_readings": ["year", "month"],
    "monthly_warm_readings_strict": ["-n", "year", "month"],
    "monthly_warm_stations": [],
    "monthly_warm_stations_strict": ["-n", "year", "month"],
    "warm_months_top20": ["rank"],
    "monthly_mean_of_readings": ["-year", "-month", "-station"],
    "monthly_mean_of_daily_means": ["-mean_temperature", "year",
                                    "month", "station"],
    "monthly_mean_of_daily_midranges": ["-year", "-month", "-station"],
    "station_screen": [],
    "station_screen_strict": ["-station"],
    "regional_monthly_precipitation": [],
    "regional_monthly_precipitation_joined": ["-year", "-month"],
}

CLIMATE_REPORTS = tuple(REPORT_ORDER)


def report_order(name: str) -> list[Column]:
    """Sort columns that present a report."""
    return [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in REPORT_ORDER[name]]


def ordered_report(name: str, rows: DataFrame) -> DataFrame:
    """The rows of a report in its presentation order."""
    order = report_order(name)
    return rows.orderBy(*order) if order else rows


def report(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """One climate report, ordered for presentation, not written anywhere."""
    return ordered_report(name, build_report(spark, data_dir, name, **options))


def report_to_text(spark: SparkSession, data_dir: str, name: str, path: str | None = None,
                   **options) -> DataFrame:
    """Write one climate report as ``;``-separated text (one folder of part files) and
    return its rows read back from that folder; both are in presentation order."""
    path = path or fresh_output_dir(spark, name)
    return write_and_read_back(spark, build_report(spark, data_dir, name, **options), path,
                               order_by=report_order(name) or None)


def yearly_min_temperature(spark: SparkSession, data_dir: str, years=EXTREME_YEARS) -> DataFrame:
    """Coldest reading of each year 1950-2014 and its station; written as text."""
    return report_to_text(spark, data_dir, "yearly_min_temperature", years=years)


def yearly_max_temperature(spark: SparkSession, data_dir: str, years=EXTREME_YEARS) -> DataFrame:
    """Warmest reading of each year 1950-2014 and its station; written as text."""
    return report_to_text(spark, data_dir, "yearly_max_temperature", years=years)


def yearly_max_temperature_ties(spark: SparkSession, data_dir: str,
                                years=EXTREME_YEARS) -> DataFrame:
    """Every reading at its year's maximum, 1950-2014, ties and copies kept."""
    return report(spark, data_dir, "yearly_max_temperature_ties", years=years)


def yearly_min_temperature_ties(spark: SparkSession, data_dir: str,
                                years=EXTREME_YEARS) -> DataFrame:
    """Every reading at its year's minimum, 1950-2014, ties and copies kept."""
    return report(spark, data_dir, "yearly_min_temperature_ties", years=years)


def monthly_warm_readings(spark: SparkSession, data_dir: str,
                          years=EXTREME_YEARS, threshold=WARM_THRESHOLD) -> DataFrame:
    """Readings at or above 10 degrees per month, 1950-2014; written as text."""
    return report_to_text(spark, data_dir, "monthly_warm_readings", years=years, threshold=threshold)


def monthly_warm_readings_strict(spark: SparkSession, data_dir: str,
                                 years=EXTREME_YEARS, threshold=WARM_THRESHOLD) -> DataFrame:
    """Readings strictly above 10 degrees per month, 1950-2014."""
    return report(spark, data_dir, "monthly_warm_readings_strict", years=years, threshold=threshold)


def monthly_warm_stations(spark: SparkSession, data_dir: str,
                          years=EXTREME_YEARS, threshold=WARM_THRESHOLD) -> DataFrame:
    """Distinct stations with a reading at or above 10 degrees per month; written as text."""
    return report_to_text(spark, data_dir, "monthly_warm_stations", years=years, threshold=threshold)


def monthly_warm_stations_strict(spark: SparkSession, data_dir: str,
                                 years=EXTREME_YEARS, threshold=WARM_THRESHOLD) -> DataFrame:
    """Distinct stations with a reading strictly above 10 degrees per month."""
    return report(spark, data_dir, "monthly_warm_stations_strict", years=years, threshold=threshold)


def approx_monthly_warm_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the warm stations per month (1% relative error).

    The sketch is a fixed-size aggregation buffer per month, so the shuffle no longer
    carries one row per (month, station) as the exact count does.
    """
    return monthly_exceedance(_temps(spark, data_dir), count="stations", rsd=0.01)


def warm_months_top20(spark: SparkSession, data_dir: str,
                      years=EXTREME_YEARS, threshold=WARM_THRESHOLD) -> DataFrame:
    """The twenty months with the most readings above 10 degrees, with their rank."""
    return report(spark, data_dir, "warm_months_top20", years=years, threshold=threshold)


def monthly_mean_of_readings(spark: SparkSession, data_dir: str, years=MEAN_YEARS) -> DataFrame:
    """Mean of all readings per station and month, 1960-2014; written as text."""
    return report_to_text(spark, data_dir, "monthly_mean_of_readings", years=years)


def monthly_mean_of_daily_means(spark: SparkSession, data_dir: str, years=MEAN_YEARS) -> DataFrame:
    """Mean of daily mean temperatures per station and month, 1960-2014."""
    return report(spark, data_dir, "monthly_mean_of_daily_means", years=years)


def monthly_mean_of_daily_midranges(spark: SparkSession, data_dir: str,
                                    years=MEAN_YEARS) -> DataFrame:
    """Mean of daily (min + max) / 2 per station and month, 1960-2014; written as text."""
    return report_to_text(spark, data_dir, "monthly_mean_of_daily_midranges", years=years)


def station_screen(spark: SparkSession, data_dir: str,
                   temp_band=TEMPERATURE_BAND, precip_band=PRECIPITATION_BAND) -> DataFrame:
    """Stations with maximum in [25, 30] and wettest day in [100, 200] mm; written as text."""
    return report_to_text(spark, data_dir, "station_screen", temp_band=temp_band, precip_band=precip_band)


def station_screen_strict(spark: SparkSession, data_dir: str,
                          temp_band=TEMPERATURE_BAND, precip_band=PRECIPITATION_BAND) -> DataFrame:
    """As station_screen with the wettest day in (100, 200) mm; written as text."""
    return report_to_text(spark, data_dir, "station_screen_strict", temp_band=temp_band, precip_band=precip_band)


def regional_monthly_precipitation(spark: SparkSession, data_dir: str,
                                   years=REGIONAL_YEARS) -> DataFrame:
    """Regional mean of station monthly totals, 1993-2016, by membership; written as text."""
    return report_to_text(spark, data_dir, "regional_monthly_precipitation", years=years)


def regional_monthly_precipitation_joined(spark: SparkSession, data_dir: str,
                                          years=REGIONAL_JOINED_YEARS) -> DataFrame:
    """Regional mean of station monthly totals, 1992-2016, by inner join with the list."""
    return report(spark, data_dir, "regional_monthly_precipitation_joined", years=years)


def monthly_station_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precipitation total and reading count per station over all years."""
    totals = monthly_station_totals(_precip(spark, data_dir))
    return totals.select("year", "month", "station", "n_readings",
                         from_tenths(F.col("total_tenths")).alias("total_precipitation"))


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Per (year, month, station): the monthly mean of the readings, the station's normal
    for that calendar month (the mean of its monthly means over all years) and the
    difference.

    The normal is a window over (station, calendar month), so each window partition holds
    at most one row per year, however many readings the station has.
    """
    monthly = (
        readings.where(F.col("temperature").isNotNull())
        .groupBy(*year_month(), "station")
        .agg(F.avg("temperature").alias("mean_temperature"))
    )
    normal = F.avg("mean_temperature").over(Window.partitionBy("station", "month"))
    return monthly.select("year", "month", "station", "mean_temperature",
                          normal.alias("normal_temperature")).withColumn(
        "anomaly", F.col("mean_temperature") - F.col("normal_temperature"))


def dry_spells(precip: DataFrame) -> DataFrame:
    """Per station: days with a total, dry days (total exactly 0), the longest run of
    consecutive dry days, and the largest daily total.

    A day without readings, or whose amounts are all NULL, breaks a run.  Dry days are
    numbered per station in date order; consecutive days share ``date - number``, so each
    run is one group (gaps and islands).  A station's window holds at most one row per
    calendar day.
    """
    daily = precip.groupBy("station", "obs_date").agg(
        F.sum(precipitation_tenths()).alias("tenths"))
    dry = daily.where(F.col("tenths") == 0).select("station", "obs_date")
    order = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    runs = (
        dry.withColumn("_run", F.date_sub("obs_date", order))
        .groupBy("station", "_run").agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("station").agg(F.max("_len").cast("int").alias("longest_dry_spell"))
    )
    per_station = daily.groupBy("station").agg(
        F.count(F.col("tenths")).alias("n_days"),
        F.count_if(F.col("tenths") == 0).alias("n_dry_days"),
        from_tenths(F.max("tenths")).alias("max_daily_precipitation"),
    )
    return per_station.join(runs, "station", "left").select(
        "station", "n_days", "n_dry_days",
        F.coalesce("longest_dry_spell", F.lit(0)).alias("longest_dry_spell"),
        "max_daily_precipitation")


def monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly mean temperature against its normal for that month."""
    return monthly_anomalies(_temps(spark, data_dir))


def station_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive days without precipitation per station."""
    return dry_spells(_precip(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered under their names).
# Tests compare each report with the statement of the same name.
# ---------------------------------------------------------------------------

_EXTREME_ROWS = """
  SELECT CAST(year(obs_date) AS INTEGER) AS year, station, temperature FROM temp_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL"""

YEARLY_MIN_TEMPERATURE_SQL = f"""
WITH r AS ({_EXTREME_ROWS}),
m AS (SELECT year, min(temperature) AS temperature FROM r GROUP BY year)
SELECT m.year, min(r.station) AS station, m.temperature
FROM m JOIN r ON r.year = m.year AND r.temperature = m.temperature
GROUP BY m.year, m.temperature ORDER BY temperature, year"""

YEARLY_MAX_TEMPERATURE_SQL = f"""
WITH r AS ({_EXTREME_ROWS}),
m AS (SELECT year, max(temperature) AS temperature FROM r GROUP BY year)
SELECT m.year, max(r.station) AS station, m.temperature
FROM m JOIN r ON r.year = m.year AND r.temperature = m.temperature
GROUP BY m.year, m.temperature ORDER BY temperature DESC, year"""

YEARLY_MAX_TEMPERATURE_TIES_SQL = f"""
WITH r AS ({_EXTREME_ROWS}),
m AS (SELECT year, max(temperature) AS t FROM r GROUP BY year)
SELECT r.year, r.station, r.temperature FROM r JOIN m ON r.year = m.year AND r.temperature = m.t
ORDER BY r.temperature DESC, r.year, r.station"""

YEARLY_MIN_TEMPERATURE_TIES_SQL = f"""
WITH r AS ({_EXTREME_ROWS}),
m AS (SELECT year, min(temperature) AS t FROM r GROUP BY year)
SELECT r.year, r.station, r.temperature FROM r JOIN m ON r.year = m.year AND r.temperature = m.t
ORDER BY r.temperature, r.year, r.station"""


def _warm_counts_sql(op: str, what: str) -> str:
    return f"""
  SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST({what} AS BIGINT) AS n
  FROM temp_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature {op} 10.0
  GROUP BY 1, 2"""


MONTHLY_WARM_READINGS_SQL = _warm_counts_sql(">=", "count(*)") + " ORDER BY year, month"
MONTHLY_WARM_READINGS_STRICT_SQL = (
    _warm_counts_sql(">", "count(*)") + " ORDER BY n DESC, year, month")
MONTHLY_WARM_STATIONS_SQL = _warm_counts_sql(">=", "count(DISTINCT station)")
MONTHLY_WARM_STATIONS_STRICT_SQL = (
    _warm_counts_sql(">", "count(DISTINCT station)") + " ORDER BY n DESC, year, month")
WARM_MONTHS_TOP20_SQL = f"""
SELECT year, month, n, CAST(row_number() OVER (ORDER BY n DESC, year, month) AS INTEGER) AS rank
FROM ({_warm_counts_sql(">", "count(*)")}) c
ORDER BY rank LIMIT 20"""

_MEAN_ROWS = """
  SELECT station, obs_date, temperature FROM temp_readings
  WHERE obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL"""

MONTHLY_MEAN_OF_READINGS_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       station, avg(temperature) AS mean_temperature
FROM ({_MEAN_ROWS}) r GROUP BY 1, 2, 3 ORDER BY year DESC, month DESC, station DESC"""

MONTHLY_MEAN_OF_DAILY_MEANS_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       station, avg(v) AS mean_temperature
FROM (SELECT station, obs_date, avg(temperature) AS v FROM ({_MEAN_ROWS}) r GROUP BY 1, 2) d
GROUP BY 1, 2, 3 ORDER BY mean_temperature DESC, year, month, station"""

MONTHLY_MEAN_OF_DAILY_MIDRANGES_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       station, avg(v) AS mean_temperature
FROM (SELECT station, obs_date, (min(temperature) + max(temperature)) / 2 AS v
      FROM ({_MEAN_ROWS}) r GROUP BY 1, 2) d
GROUP BY 1, 2, 3 ORDER BY year DESC, month DESC, station DESC"""


def _screen_sql(wet: str) -> str:
    return f"""
WITH t AS (SELECT station, max(temperature) AS max_temperature FROM temp_readings GROUP BY station),
d AS (SELECT station, obs_date, sum(CAST(precipitation AS DECIMAL(18, 1))) AS total
      FROM precip_readings GROUP BY station, obs_date),
p AS (SELECT station, CAST(max(total) AS DOUBLE) AS max_daily_precipitation FROM d GROUP BY station)
SELECT t.station, t.max_temperature, p.max_daily_precipitation FROM t JOIN p ON t.station = p.station
WHERE t.max_temperature BETWEEN 25.0 AND 30.0 AND {wet}"""


STATION_SCREEN_SQL = _screen_sql("p.max_daily_precipitation BETWEEN 100.0 AND 200.0")
STATION_SCREEN_STRICT_SQL = _screen_sql(
    "p.max_daily_precipitation > 100.0 AND p.max_daily_precipitation < 200.0"
) + " ORDER BY station DESC"

REGIONAL_MONTHLY_PRECIPITATION_SQL = """
WITH s AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         station, sum(CAST(precipitation AS DECIMAL(18, 1))) AS total
  FROM precip_readings
  WHERE obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
    AND station IN (SELECT station FROM regional_stations)
  GROUP BY 1, 2, 3)
SELECT year, month, CAST(avg(total) AS DOUBLE) AS mean_precipitation FROM s GROUP BY 1, 2"""

REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL = """
WITH s AS (
  SELECT CAST(year(p.obs_date) AS INTEGER) AS year, CAST(month(p.obs_date) AS INTEGER) AS month,
         p.station, sum(CAST(p.precipitation AS DECIMAL(18, 1))) AS total
  FROM precip_readings p JOIN regional_stations r ON p.station = r.station
  WHERE p.obs_date BETWEEN DATE '1992-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3)
SELECT year, month, CAST(avg(total) AS DOUBLE) AS mean_precipitation FROM s
GROUP BY 1, 2 ORDER BY year DESC, month DESC"""

MONTHLY_STATION_PRECIPITATION_SQL = """
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station,
       count(*) AS n_readings, CAST(sum(CAST(precipitation AS DECIMAL(18, 1))) AS DOUBLE) AS total_precipitation
FROM precip_readings GROUP BY 1, 2, 3"""

MONTHLY_TEMPERATURE_ANOMALY_SQL = """
WITH m AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
                  station, avg(temperature) AS mean_temperature
           FROM temp_readings WHERE temperature IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, station, mean_temperature,
       avg(mean_temperature) OVER (PARTITION BY station, month) AS normal_temperature,
       mean_temperature - avg(mean_temperature) OVER (PARTITION BY station, month) AS anomaly
FROM m"""

STATION_DRY_SPELLS_SQL = """
WITH d AS (SELECT station, obs_date, sum(CAST(precipitation AS DECIMAL(18, 1))) AS total
           FROM precip_readings GROUP BY station, obs_date),
r AS (SELECT station, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS grp
      FROM d WHERE total = 0),
l AS (SELECT station, max(n) AS longest FROM (SELECT station, grp, count(*) AS n FROM r GROUP BY 1, 2) GROUP BY 1)
SELECT d.station, count(d.total) AS n_days, count(*) FILTER (WHERE d.total = 0) AS n_dry_days,
       CAST(coalesce(max(l.longest), 0) AS INTEGER) AS longest_dry_spell,
       CAST(max(d.total) AS DOUBLE) AS max_daily_precipitation
FROM d LEFT JOIN l ON d.station = l.station GROUP BY d.station"""
