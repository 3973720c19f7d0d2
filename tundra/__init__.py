"""tundra: Spark jobs for weather-station time series and a small retail schema.

The library is organised by what the code does:

* ``tundra.sources``   -- reading the input tables, parsing raw delimited lines, text sinks.
* ``tundra.functions`` -- column expressions (great-circle distance, Gaussian kernels,
  time-of-day arithmetic) that stay inside Spark's generated code.
* ``tundra.operators`` -- reusable DataFrame operators: extremes with their holders,
  latest version per key, key checks, proximity pairs, keyed upserts.
* ``tundra.plans``     -- the jobs themselves (climate statistics, kernel forecasts and
  their backtest, retail queries, data-quality reports, storage jobs, the climate batch).
* ``tundra.streaming`` -- Structured Streaming versions of the ingest and dedupe jobs.

Every job is a function from DataFrames to a DataFrame, and a function named after the
report takes ``(spark, data_dir)`` and reads the Parquet tables named after the inputs.
``python -m tundra --list`` lists those jobs.
"""

__version__ = "0.3.0"
