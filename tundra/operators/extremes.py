"""Grouped extremes together with the rows or labels that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AGG = {"min": F.min, "max": F.max}


def extreme_with_holder(df: DataFrame, group_cols: list[str], value: str, holder: str,
                        kind: str = "max") -> DataFrame:
    """One row per group: the extreme ``value`` and the ``holder`` that recorded it.

    Ties go to the smallest holder for ``min`` and the largest for ``max``, compared in
    the holder's own ordering (text order for strings).  NULL values are ignored.

    Plan: the first aggregate, per (group, holder), keeps a fixed-width buffer so Spark
    runs it as a map-side hash aggregate over the raw rows; only its small output
    (groups x holders) is reduced with the struct-valued extreme that breaks ties.
    """
    agg = _AGG[kind]
    per_holder = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, holder)
        .agg(agg(value).alias(value))
    )
    best = per_holder.groupBy(*group_cols).agg(agg(F.struct(value, holder)).alias("_best"))
    return best.select(*group_cols, F.col(f"_best.{holder}").alias(holder),
                       F.col(f"_best.{value}").alias(value))


def rows_at_extreme(df: DataFrame, group_cols: list[str], value: str, kind: str = "max",
                    bounded_groups: bool = False) -> DataFrame:
    """Every row whose ``value`` equals the extreme of its group (ties and copies kept).

    The per-group extremes are joined back to the rows on (group, value).  When the
    caller knows the number of groups is bounded (for example one per year of a fixed
    range) the extremes are broadcast, so the rows are scanned without a shuffle.
    """
    agg = _AGG[kind]
    rows = df.where(F.col(value).isNotNull())
    renamed = {c: f"_group_{c}" for c in group_cols}
    bounds = rows.groupBy(*[F.col(c).alias(renamed[c]) for c in group_cols]).agg(
        agg(value).alias("_extreme"))
    if bounded_groups:
        bounds = F.broadcast(bounds)
    cond = [F.col(c) == F.col(renamed[c]) for c in group_cols] + [
        F.col(value) == F.col("_extreme")]
    joined = rows.join(bounds, cond, "inner")
    return joined.select(*rows.columns)
