"""Remove passages of three or more lines that an earlier document already has.

Consecutive lines are hashed in overlapping windows of three.  Of all windows with the same
hash in the corpus the earliest one, by document id and line number, stays whole; the lines
covered by later ones are merged into runs and removed.  The line text itself is compared
without regard to case and runs of blanks.

Defined results for unusual rows: a NULL or empty text, or one with fewer than three lines,
is returned unchanged; windows without any word are ignored; rows that repeat both the id
and the text of another row are one document and are treated alike; a NULL id ranks first.
Every other column of the input is passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.common import let, merged_runs, text_of, without_runs
from tundra.sources.tables import load


def remove_repeated_windows(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with its text cut, plus ``removed_lines``: an array of (start, end) line
    numbers of the original text, from 0, end excluded."""
    text = F.regexp_replace(F.lower(text_of()), r"[\x20\x09\x0B-\x0D]+", " ")
    lines = F.transform(F.split(text, "\n"), F.trim)
    codes = F.transform(lines, lambda x: F.when(x != "", F.xxhash64(x)))

    def windows(codes):
        part = lambda i: [F.get(codes, i + k) for k in range(window)]
        placed = lambda i: [F.coalesce(code, F.lit(0)) for code in part(i)]  # a hash skips NULLs, so blank lines need a code
        at = F.when(F.size(codes) >= window, F.sequence(F.lit(0), F.size(codes) - window))
        return F.filter(
            F.transform(at, lambda i: F.when(F.coalesce(*part(i)).isNotNull(), F.struct(
                i.alias("line"), F.xxhash64(*placed(i)).alias("code"), F.hash(*placed(i)).alias("more")))),
            lambda w: w.isNotNull())

    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
                       F.explode(let(codes, windows)).alias("w")).select("id", "version", "w.*")

    here = F.struct("id", "version", "line")
    repeated = (rows.groupBy("code", "more").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    ahead = (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
             & (F.col("line") < F.col("first.line") + window))  # shares lines with the first one, which stay
    later = (rows.join(repeated, ["code", "more"]).where((here > F.col("first")) & ~ahead)
             .groupBy("id", "version").agg(F.array_sort(F.collect_set("line")).alias("starts"))
             .select("id", "version", merged_runs(F.col("starts"), window).alias("runs")))

    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                      F.xxhash64("text").alias("version")).alias("d")
    joined = row.join(later.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id"))
                      & (F.col("d.version") == F.col("r.version")), "left")
    kept = F.array_join(without_runs(F.split("row.text", "\n"), F.col("runs")), "\n")
    cut = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(kept)
    none = F.array().cast("array<struct<start:int,end:int>>")
    columns = [cut.alias(c) if c == "text" else F.col("row")[c].alias(c)
               for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce("runs", none).alias("removed_lines"))


def repeated_line_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that stay and the line ranges that were removed."""
    docs = load(spark, data_dir, "documents")
    return remove_repeated_windows(docs).select("doc_id", "text", "removed_lines")
