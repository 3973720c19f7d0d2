"""Warm spells of each station, reported as they end, from readings arriving as a stream.

A spell goes on for as long as the next warm reading comes within ``GAP_HOURS``.  Readings loaded more
than ``LATE_HOURS`` after they were taken are set apart.  Everything that arrives after a batch was
therefore taken at most ``LATE_HOURS`` before the batch's newest row was loaded: a spell that ended
``GAP_HOURS`` before that can't change any more and is reported.

Each batch leaves three folders, named after its number and published once: the spells that ended,
those still open, and the late rows.  The next batch goes on from the open ones, so a batch that is
repeated after a stop finds the same beginning and gives the same result.  Warm readings are first
reduced to one row per station and day, which keeps a station with many readings small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.functions.timeofday import observation_instant, second_of_day
from tundra.session import fresh_output_dir, list_names
from tundra.sources.publish import publish_once
from tundra.streaming.ingest import file_stream, run_to_end

WARM, GAP_HOURS, LATE_HOURS = 10.0, 24, 48
SPELL = ["station", "first_warm", "last_warm", "n_readings", "max_temperature"]
SPELL_SCHEMA = ("station string, first_warm timestamp_ntz, last_warm timestamp_ntz, n_readings bigint, "
                "max_temperature double")


def _hours_later(at: Column | str, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), F.col(at) if isinstance(at, str) else at)


def joined_spells(parts: DataFrame) -> DataFrame:
    """Spells and parts of spells, merged where one begins within ``GAP_HOURS`` of the end of another."""
    line = Window.partitionBy("station").orderBy("first_warm", "last_warm")
    before = F.max("last_warm").over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_warm") <= _hours_later(before, GAP_HOURS), 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(line))
    return numbered.groupBy("station", "_spell").agg(
        F.min("first_warm").alias("first_warm"), F.max("last_warm").alias("last_warm"), F.sum("n_readings").alias("n_readings"),
        F.max("max_temperature").alias("max_temperature")).select(*SPELL)


def warm_days(readings: DataFrame, warm: float = WARM) -> DataFrame:
    """The warm ``readings`` (with their instant ``at``) as one part of a spell per station and day."""
    return readings.where(F.col("temperature") >= warm).groupBy("station", "obs_date").agg(
        F.min("at").alias("first_warm"), F.max("at").alias("last_warm"), F.count(F.lit(1)).alias("n_readings"),
        F.max("temperature").alias("max_temperature")).select(*SPELL)


def stream_warm_spells(source: DataFrame, out_dir: str, checkpoint: str, interval: str | None = None):
    """Keep the spells below ``out_dir`` up to date with the readings in ``source``, whose batches come
    in order of ``loaded_at`` (see :func:`tundra.streaming.ingest.run_to_end` for ``interval``)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max("loaded_at")).first()[0]
        timed = batch.withColumn("at", observation_instant("obs_date", second_of_day("obs_time"))).where("at is not null")
        late = F.coalesce(F.col("loaded_at") > _hours_later("at", LATE_HOURS), F.lit(False))
        spells = joined_spells(warm_days(timed.where(~late)).union(open_spells(spark, out_dir, batch_id))).persist()
        ended = _hours_later("last_warm", GAP_HOURS + LATE_HOURS) < F.lit(newest).cast("timestamp_ntz")
        try:
            for name, rows in (("late", timed.where(late).drop("at")), ("ended", spells.where(F.coalesce(ended, F.lit(False)))),
                               ("open", spells.where(~F.coalesce(ended, F.lit(False))))):
                publish_once(spark, lambda folder, rows=rows: rows.write.parquet(folder), f"{out_dir}/{name}/batch={batch_id}", f"{out_dir}/_attempts")
        finally:
            spells.unpersist()

    return run_to_end(source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), interval)


def open_spells(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The spells still open after the newest batch, or after the newest one ``before`` a number."""
    numbers = [int(n.removeprefix("batch=")) for n in list_names(spark, f"{out_dir}/open") if n.startswith("batch=")]
    known = [n for n in numbers if before is None or n < before]
    if not known:
        return spark.createDataFrame([], SPELL_SCHEMA)
    return spark.read.schema(SPELL_SCHEMA).parquet(f"{out_dir}/open/batch={max(known)}").select(*SPELL)


def all_spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The spells that ended and those still open."""
    still = open_spells(spark, out_dir)
    if not list_names(spark, f"{out_dir}/ended"):
        return still
    return spark.read.schema(SPELL_SCHEMA).parquet(f"{out_dir}/ended").select(*SPELL).union(still)


def warm_spells_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Warm spells of every station from the stream of temperature readings; a later run with the
    same ``out_dir`` goes on with the readings that arrived since."""
    out_dir = (out_dir or fresh_output_dir(spark, "warm_spells_stream")).rstrip("/")
    stream_warm_spells(file_stream(spark, data_dir, "temp_readings"), out_dir, checkpoint or out_dir + "/_checkpoint")
    return all_spells(spark, out_dir)


# Reference SQL (DuckDB dialect)
WARM_SPELLS_STREAM_SQL = """
WITH r AS (SELECT station, CAST(obs_date AS TIMESTAMP) + CAST(obs_time AS INTERVAL) AS taken, loaded_at, temperature FROM temp_readings),
w AS (SELECT station, taken, temperature, taken - lag(taken) OVER (PARTITION BY station ORDER BY taken) AS pause
      FROM r WHERE temperature >= 10 AND loaded_at <= taken + INTERVAL 48 HOUR),
s AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 24 HOUR) OVER (PARTITION BY station ORDER BY taken) AS spell FROM w)
SELECT station, min(taken) AS first_warm, max(taken) AS last_warm, count(*) AS n_readings, max(temperature) AS max_temperature
FROM s GROUP BY station, spell"""
