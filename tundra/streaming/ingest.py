"""Streaming ingest: current readings kept up to date, raw lines parsed as they arrive.

Both jobs read a Parquet folder as a file stream and handle each micro-batch in
``foreachBatch``; Spark records progress in the query's checkpoint folder, so a restarted
query resumes with the first batch it had not committed.  Each batch's writes are
idempotent -- an upsert under a maximum rule, or a batch output folder published once by
renaming a completed attempt -- so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.plans.storage import current_readings, merge_reading_batch
from tundra.session import fresh_output_dir, is_directory
from tundra.sources.lines import malformed_lines, parse_reading_lines
from tundra.sources.publish import publish_once
from tundra.sources.tables import load, table_path


def file_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An input table read as a stream of its files, with the table's own schema.

    A table stored as a folder is watched as such; a table stored as a single file is
    watched through its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(load(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_to_end(stream_writer, interval: str | None = None):
    """Start the query.

    Without ``interval``: process everything available now, stop, and return ``None``.
    With an ``interval`` such as ``"1 minute"``: keep running with that trigger and
    return the running :class:`StreamingQuery` for the caller to manage.
    """
    if interval:
        return stream_writer.trigger(processingTime=interval).start()
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def stream_upsert_readings(source: DataFrame, target: str, checkpoint: str,
                           interval: str | None = None):
    """Upsert every arriving reading into the keyed table at ``target`` (see
    :func:`run_to_end` for ``interval``)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_reading_batch(batch, target)

    return run_to_end(source.writeStream.foreachBatch(apply)
                      .option("checkpointLocation", checkpoint), interval)


def readings_stream_dedupe(spark: SparkSession, data_dir: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Keep a current-readings table up to date from the temperature readings stream.

    Rows arriving late, even years after they were observed, still replace older
    versions; the final table equals the batch dedupe of all rows.
    """
    base = fresh_output_dir(spark, "readings_stream_dedupe")
    target = target or base + "/current"
    checkpoint = checkpoint or base + "/checkpoint"
    stream_upsert_readings(file_stream(spark, data_dir, "temp_readings"), target, checkpoint)
    return current_readings(spark, target)


PARSED_COLUMNS = ["file_name", "line_no", "feed", "station", "obs_date", "obs_second",
                  "value", "quality"]


def stream_parse_lines(source: DataFrame, out_dir: str, checkpoint: str,
                       interval: str | None = None):
    """Parse arriving lines; typed readings go to ``<out_dir>/readings`` and malformed
    lines to ``<out_dir>/quarantine``, each batch into its own ``batch=N`` folder published
    once (see
    :func:`run_to_end` for ``interval``)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_reading_lines(batch).persist()
        try:
            good = parsed.where(~F.col("malformed")).select(*PARSED_COLUMNS)
            publish_once(spark, lambda folder: good.write.parquet(folder),
                         f"{out_dir}/readings/batch={batch_id}", f"{out_dir}/_attempts")
            bad = malformed_lines(parsed)
            publish_once(spark, lambda folder: bad.write.parquet(folder),
                         f"{out_dir}/quarantine/batch={batch_id}", f"{out_dir}/_attempts")
        finally:
            parsed.unpersist()

    return run_to_end(source.writeStream.foreachBatch(apply)
                      .option("checkpointLocation", checkpoint), interval)


def reading_lines_stream_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Parse the raw reading lines of both feeds as a stream; return the typed readings.

    The progress is kept inside ``out_dir``, so a later run with the same folder adds the
    lines that arrived since."""
    out_dir = (out_dir or fresh_output_dir(spark, "reading_lines_stream_parse")).rstrip("/")
    checkpoint = checkpoint or out_dir + "/_checkpoint"
    stream_parse_lines(file_stream(spark, data_dir, "reading_lines"), out_dir, checkpoint)
    return spark.read.parquet(f"{out_dir}/readings").select(*PARSED_COLUMNS)


# Reference SQL (DuckDB dialect): the lines that pass every rule, for both feeds.
READING_LINES_STREAM_PARSE_SQL = r"""
WITH t AS (SELECT file_name, line_no, feed, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s
           FROM reading_lines),
g AS (SELECT file_name, line_no, feed, string_split(s, ';') AS p FROM t)
SELECT file_name, line_no, feed, p[1] AS station, CAST(p[2] AS DATE) AS obs_date,
       CAST(split_part(p[3], ':', 1) AS INTEGER) * 3600 + CAST(split_part(p[3], ':', 2) AS INTEGER) * 60
         + CAST(split_part(p[3], ':', 3) AS INTEGER) AS obs_second,
       CAST(p[4] AS DOUBLE) AS value, p[5] AS quality
FROM g
WHERE len(p) = 5 AND regexp_full_match(p[1], '[0-9]+')
  AND regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(p[2] AS DATE) IS NOT NULL AND strftime(try_cast(p[2] AS DATE), '%Y-%m-%d') = p[2]
  AND regexp_full_match(p[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(p[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND length(p[5]) > 0"""
