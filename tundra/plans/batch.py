"""Entry point that runs every station climate report and writes each to its own folder.

Each report goes to ``<out_dir>/<report>`` as ``;``-separated text part files.  A report
is first written to its own attempt folder under ``<out_dir>/_attempts`` and renamed to
its final name only after Spark committed the write, so a report folder exists only when
it is complete.  A rerun after a stop skips the reports that exist and writes the missing
ones; nothing already written is removed or rewritten.  The result lists each report with
the number of rows its folder holds, counted from the files.

The readings are scanned once: a daily temperature rollup and a daily precipitation
rollup (one row per station and day, see :mod:`tundra.plans.rollup`) are written under
``<out_dir>/_rollups`` and every report is derived from them; only the two lists of tied
readings read the readings again.  The written rollups also end the reports' lineage, so
a lost executor recomputes from them, not from the readings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.plans.climate import CLIMATE_REPORTS, ordered_report
from tundra.plans.rollup import (
    daily_precipitation_rollup,
    daily_temperature_rollup,
    report_from_rollups,
)
from tundra.session import input_signature, path_exists, read_small_file, stable_output_dir, write_small_file
from tundra.sources.publish import publish_once
from tundra.sources.tables import load, table_path
from tundra.sources.text import write_delimited


def run_climate_reports(spark: SparkSession, data_dir: str, out_dir: str,
                        reports=CLIMATE_REPORTS, parallel_jobs: int = 4) -> DataFrame:
    """Write every report not yet complete under ``out_dir``; return ``job, rows``.

    An output folder serves one input: its rollups and reports are reused on a rerun.  The
    folder records which files it was made from, and other or changed ones are refused.
    """
    root = out_dir.rstrip("/")
    signature = reports_input(spark, data_dir)
    if not path_exists(spark, f"{root}/input.sha256"):
        write_small_file(spark, f"{root}/input.sha256", signature)
    elif read_small_file(spark, f"{root}/input.sha256") != signature:
        raise ValueError(f"{root} holds the reports of other input files; name another folder")
    missing = [name for name in reports if not path_exists(spark, f"{root}/{name}")]
    if missing:
        temps = load(spark, data_dir, "temp_readings")
        temp_daily = _written(spark, daily_temperature_rollup(temps), root, "temperature")
        precip_daily = _written(
            spark, daily_precipitation_rollup(load(spark, data_dir, "precip_readings")),
            root, "precipitation")
        region = load(spark, data_dir, "regional_stations")

        def publish(name: str) -> None:
            report_df = ordered_report(name, report_from_rollups(name, temp_daily, precip_daily, temps, region))
            publish_once(spark, lambda folder: write_delimited(report_df, folder, sep=";"),
                         f"{root}/{name}", f"{root}/_attempts")

        # The reports are small independent jobs over the rollups; a few at a time keep
        # the cluster busy while each one's short stages start and finish.
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            for done in [pool.submit(publish, name) for name in missing]:
                done.result()
    counts = [
        spark.read.text(f"{root}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("job"), "rows")
        for name in reports
    ]
    return reduce(DataFrame.unionByName, counts)


def reports_input(spark: SparkSession, data_dir: str) -> str:
    """Signature of the files that the reports read."""
    return input_signature(spark, [table_path(data_dir, t) for t in ("temp_readings", "precip_readings", "regional_stations")])


def _written(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``<root>/_rollups/<name>`` and read back."""
    folder = f"{root}/_rollups/{name}"
    publish_once(spark, lambda target: df.write.parquet(target), folder, f"{root}/_attempts")
    return spark.read.schema(df.schema).parquet(folder)


def climate_jobs_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all sixteen climate reports over the tables in ``data_dir``.

    Without ``out_dir`` the folder is fixed for the input files, so a rerun after a stop
    finishes what is missing.
    """
    out_dir = out_dir or stable_output_dir(spark, "climate_jobs_batch", reports_input(spark, data_dir))
    return run_climate_reports(spark, data_dir, out_dir)


def _report_count_sql(name: str) -> str:
    from tundra.plans import climate

    body = getattr(climate, name.upper() + "_SQL")
    return f"SELECT '{name}' AS job, CAST(count(*) AS BIGINT) AS rows FROM ({body}) q"


# Reference SQL (DuckDB dialect): the row count of every report.
CLIMATE_JOBS_BATCH_SQL = "\nUNION ALL\n".join(_report_count_sql(n) for n in CLIMATE_REPORTS)
