"""As-of join: each row meets the latest earlier row of the same key.

Both inputs are laid on one time line, cut into buckets per key, and each bucket is read once in
order of time.  A row of the right side also goes into the following buckets that it can still
reach, so no bucket needs another one.  A key that holds much of the data is therefore spread over
as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: list[str], at: str, value: str,
              within: int, bucket: int = 86400) -> DataFrame:
    """``left`` with the ``value`` of the latest row of ``right`` that has the same ``by`` columns
    and is at most ``within`` older, that bound included; NULL without one.

    ``at`` is a whole number, such as seconds, in both inputs.  Rows of ``right`` with a NULL key,
    time or value are passed over.  Of several at the same time the greatest value counts.
    """
    bucket_of = lambda time: F.floor(time / bucket).cast("long")
    known = right.dropna(subset=[*by, at, value]).select(
        *by, F.col(at).alias("_at"), F.col(value).alias("_value"),
        F.explode(F.sequence(bucket_of(F.col(at)), bucket_of(F.col(at) + within))).alias("_bucket"))
    asked = left.select(*by, F.col(at).alias("_at"), bucket_of(F.col(at)).alias("_bucket"), F.struct("*").alias("_row"))
    line = Window.partitionBy(*by, "_bucket").orderBy("_at", F.col("_row").isNotNull(), "_value")
    latest = F.last(F.when(F.col("_row").isNull(), F.struct("_at", "_value")), ignorenulls=True).over(
        line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (asked.unionByName(known, allowMissingColumns=True)
             .withColumn("_latest", latest).where(F.col("_row").isNotNull()))
    return found.select("_row.*", F.when(F.col("_at") - F.col("_latest._at") <= within, F.col("_latest._value")).alias(value))
