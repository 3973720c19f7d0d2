"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundra.session import work_dir

#: The characters between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from a copy in the shared checkpoint folder, so a
    lost executor never forces the work before it to run again."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def text_batches(docs: DataFrame, size: str = "8m") -> DataFrame:
    """``docs``, in a session that passes at most ``size`` bytes at a time to Python.  Spark's
    usual ten thousand rows are too much memory when each holds a long text."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return docs


def with_chance(rows: DataFrame, key: Column, known: DataFrame, known_key: Column, parts: int = 1024) -> DataFrame:
    """``rows`` with a column ``listed``, which is false only if ``key`` (a long) is not among the
    ``known_key`` of ``known``.  Rows that need nothing from ``known`` can so be told without a join.

    One bit in ``parts`` bitmaps of 32,768 stands for each known key: the broadcast has the same size
    however many there are, and more of them only make more rows look listed."""
    bit = lambda k: F.pmod(k, F.lit(parts * 32_768)) + 1
    maps = (known.select(bit(known_key).alias("bit"))
            .select(F.bitmap_bucket_number("bit").alias("part"), F.bitmap_bit_position("bit").alias("at")).repartition("part")
            .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")))
    at = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), F.bitmap_bucket_number(bit(key)) == F.col("part"), "left")
            .select(*(rows[c] for c in rows.columns), F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("listed")))


def text_of(column: str = "text") -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.  Inside the lambdas of array
    functions an expression would otherwise be computed again for every element."""
    return F.get(F.transform(F.array(value), body), 0)


def merged_runs(starts: Column, width: int) -> Column:
    """Merge overlapping or touching intervals ``[s, s + width)`` given by a sorted array of
    distinct starts into ``array<struct<start, end>>``.  Linear in the array's length."""
    def merge(at: Column) -> Column:
        last = F.size(at) - 1
        opens = F.filter(at, lambda s, i: (i == 0) | (s > F.get(at, i - 1) + width))
        closes = F.filter(at, lambda s, i: (i == last) | (F.get(at, i + 1) > s + width))
        return F.zip_with(opens, closes, lambda s, e: F.struct(s.alias("start"), (e + width).alias("end")))
    return let(starts, merge)


def without_runs(items: Column, runs: Column) -> Column:
    """``items`` without the positions covered by ``runs`` (sorted, disjoint, from 0)."""
    def cut(items: Column, runs: Column) -> Column:
        end = F.size(items)
        gaps = F.concat(runs, F.array(F.struct(end.alias("start"), end.alias("end"))))
        before = lambda i: F.when(i > 0, F.get(runs, i - 1)["end"]).otherwise(F.lit(0))
        return F.flatten(F.transform(gaps, lambda r, i: F.slice(items, before(i) + 1, r["start"] - before(i))))
    return let(items, lambda x: let(runs, lambda r: cut(x, r)))
