"""Running daily minimum, maximum and count per station over a stream of readings.

The streaming aggregate keeps one state row per (station, obs_date) in the state store,
with no watermark: a reading arriving years late still updates its day, and no row is
dropped.  Each micro-batch emits the days it changed (update mode) and upserts them into a
keyed table; counts only grow, so the emitted row with the
larger count is always the newer one and a replayed batch changes nothing.  State and
progress live in the checkpoint folder; point ``spark.sql.streaming.stateStore.providerClass``
at the RocksDB provider when the number of station-days outgrows executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.operators.upsert import read_table, upsert
from tundra.session import fresh_output_dir
from tundra.streaming.ingest import file_stream, run_to_end

DAY_KEY = ["station", "obs_date"]
EXTREME_COLUMNS = ["station", "obs_date", "n_readings", "min_temperature", "max_temperature"]
EXTREME_SCHEMA = ("station string, obs_date date, n_readings bigint, min_temperature double, "
                  "max_temperature double")


def running_daily_extremes(readings: DataFrame) -> DataFrame:
    """Per (station, obs_date): rows so far and the lowest and highest temperature."""
    return readings.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def stream_daily_extremes(source: DataFrame, target: str, checkpoint: str,
                          interval: str | None = None):
    """Keep running daily extremes in the table at ``target`` (see
    :func:`tundra.streaming.ingest.run_to_end` for ``interval``)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.select(*EXTREME_COLUMNS), target, DAY_KEY, ["n_readings"])

    writer = (running_daily_extremes(source).writeStream.outputMode("update")
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    return run_to_end(writer, interval)


def streaming_daily_extremes(spark: SparkSession, data_dir: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Stream the temperature readings into running daily extremes; return the table."""
    base = fresh_output_dir(spark, "streaming_daily_extremes")
    target = target or base + "/daily"
    checkpoint = checkpoint or base + "/checkpoint"
    stream_daily_extremes(file_stream(spark, data_dir, "temp_readings"), target, checkpoint)
    return daily_extremes(spark, target)


def daily_extremes(spark: SparkSession, target: str) -> DataFrame:
    """The running daily extremes kept at ``target``."""
    return read_table(spark, target, DAY_KEY, ["n_readings"], EXTREME_SCHEMA)


# Reference SQL (DuckDB dialect).
STREAMING_DAILY_EXTREMES_SQL = """
SELECT station, obs_date, count(*) AS n_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM temp_readings GROUP BY station, obs_date"""
