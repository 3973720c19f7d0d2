"""Remove lines and parts of lines that repeat earlier ones of the corpus.

Texts are cut into units at line ends and behind punctuation, so that a passage is recognised inside
other lines too.  Every unit is normalised -- letter case, blanks and punctuation don't count --
and reduced to a digest of 64 bits.  Of all units with the same digest the first by document id and position
stays; the later ones are repeats.  Repeats that follow each other directly are removed if they have
``min_words`` words together, each with its character offsets in the original text: shorter runs are
headings, greetings and phrases that recur in texts that have nothing else in common.

Defined results for unusual rows: NULL and empty texts have no units, and lines without any word are
passed over; a NULL id ranks before all others; rows that repeat both the id and the text of a document
count as one document, other rows that share an id count one by one; texts of any length are read
whole, with one row per unit.  Other columns are passed through by ``without_units`` and ignored otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.llm.common import let, settle, text_batches, text_of
from tundra.session import fresh_output_dir
from tundra.sources.tables import load

#: Line ends, blanks behind punctuation, and the places behind punctuation of scripts without blanks.
CLAUSES = r"\n|(?<=[.!?…,;:])[^\S\n]+|(?<=[。！？，、；：])(?=[^\n])"
#: A word, or one character of a script that doesn't part words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
WORD = re.compile(r"[฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿]|\w+")


def units_of(text: str, boundaries: re.Pattern) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each unit with a word.  Blanks behind punctuation belong to the
    unit before them, line ends to none."""
    start = 0
    for cut in (*boundaries.finditer(text), None):
        end = len(text) if cut is None else cut.start() if "\n" in cut[0] else cut.end()
        words = WORD.findall(text[start:end].lower())
        if words:
            yield start, end, len(words), xxhash.xxh3_64_intdigest(" ".join(words))
        start = len(text) if cut is None else cut.end()


def version_of(text: str = "text") -> Column:
    """A small hash that tells apart the texts of rows with the same id."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 15)).cast("short")


def repeated_units(docs: DataFrame, boundaries: str = CLAUSES, min_words: int = 30) -> DataFrame:
    """One row per unit to remove: doc_id, start, end (character offsets in the text, end
    excluded), n_words, where its first occurrence is (first_doc_id, first_start), and version, a hash
    of the text.  Other ``boundaries``, such as ``\\n\\n+`` for paragraphs, give other units."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(boundaries)
        for batch in batches:
            rows = [(i, k, *u) for i, text in enumerate(batch["text"]) if text for k, u in enumerate(units_of(text, pattern))]
            found = pd.DataFrame(rows, columns=["row", "number", "start", "end", "n_words", "digest"])
            own = found.pop("row").astype(int)
            found["digest"] = found["digest"].to_numpy(np.uint64).view(np.int64)
            yield found.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy()[own], version=batch["version"].to_numpy()[own])

    # Written as Parquet, which keeps the ids of neighbouring units in little space.
    folder = fresh_output_dir(docs.sparkSession, "text_units")
    text_batches(docs).select("doc_id", version_of().alias("version"), "text").mapInPandas(
        cut, "doc_id long, version short, number int, start int, end int, n_words int, digest long").write.parquet(folder)
    units = docs.sparkSession.read.parquet(folder)
    here = F.struct("doc_id", "version", "start")
    first = settle(units.groupBy("digest").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # At most a thousand digests can each have over a thousandth of all units: these are looked up in
    # a broadcast table, so that no task gets all units of one digest.
    often = F.col("n") * 1000 > units.count()
    known = units.join(F.broadcast(first.where(often).select("digest", F.col("first").alias("known"))), "digest", "left")
    met = (known.where("known is null").drop("known").join(first.where(~often).select("digest", "first"), "digest")
           .unionByName(known.where("known is not null").withColumnRenamed("known", "first")))
    repeats = (met.where(here != F.col("first"))
               .select("doc_id", "version", "number", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
               .repartition("doc_id", "version").dropDuplicates(["doc_id", "version", "number"]))
    # Units that follow each other directly have the same difference of number and rank.
    text = Window.partitionBy("doc_id", "version")
    runs = repeats.withColumn("run", F.col("number") - F.row_number().over(text.orderBy("number")))
    total = F.sum("n_words").over(Window.partitionBy("doc_id", "version", "run"))
    return runs.withColumn("total", total).where(F.col("total") >= min_words).select(
        "doc_id", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), F.col("n_words").cast("long").alias("n_words"),
        "first_doc_id", F.col("first_start").cast("long").alias("first_start"), "version")


def without_units(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the character ranges of ``removed`` (doc_id, version, start, end) cut out."""
    spans = removed.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    text = text_of("row.text")

    def rest(spans):
        stops = F.concat(spans, F.array(F.struct(F.length(text).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))))
        after = lambda i: F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0).cast("long"))
        return F.array_join(F.transform(stops, lambda s, i: F.substring(
            text, (after(i) + 1).cast("int"), (s["start"] - after(i)).cast("int"))), "")

    row = docs.select(F.struct("*").alias("row"), version_of().alias("own")).join(
        spans, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("version")), "left")
    cut = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(let(F.col("spans"), rest))
    return row.select(*(cut.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line or part of one that an earlier document, or an earlier place in the same one,
    already has, where at least 30 words repeat in a row."""
    return repeated_units(load(spark, data_dir, "documents"))
