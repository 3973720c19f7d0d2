"""Key checks: repeated or missing keys, dangling references, conflicting versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Key values held by two or more rows, and keys with a NULL part, with row counts.

    An empty result means ``keys`` identify the rows.  The count is a partial aggregate,
    so a hot key costs one counter per task before the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counted.where((F.col(count_col) > 1) | any_null)


def dangling_references(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                        count_col: str = "n_rows") -> DataFrame:
    """Distinct non-NULL child keys that match no parent key, with their row counts.

    The child side is counted per key before the anti-join, so the join sees one row
    per distinct key; repeated parent keys still count as present.
    """
    counted = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).where(
        F.col(child_key).isNotNull()
    )
    return counted.join(parents, child_key, "left_anti")


def version_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``n`` rows and ``n_distinct`` distinct whole rows (NULLs equal).

    The rows are first counted per whole row, which collapses copies map-side, then per
    key; both steps combine within each task before their shuffle, so neither a group
    of copies nor a key with many versions reaches one task whole.
    """
    whole = df.columns
    rows = df.groupBy(*whole).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.groupBy(*keys).agg(
        F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("n_distinct")
    )
