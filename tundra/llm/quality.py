"""Quality rules for documents, with boilerplate judged across the documents of a host.

Rules on a single text: it has at least fifty words, and at most half of its words lie in
three-word windows that occur more than once.  Across documents: normalised lines are
hashed and counted by host (the ``source`` column).  A line found in more than a fixed number
of documents is boilerplate however large the host; on a host too small for that, so is one in
most of its documents.  Boilerplate is removed from the text, and a document of which boilerplate makes up over half is rejected as depleted.  Exact copies of a text count once there, so that copies alone
don't turn a text into boilerplate.

Defined results for unusual rows: a NULL or empty text has no words and fails; documents
without a source form a host of their own; rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.common import SPACES, let, merged_runs, settle, text_of, with_chance, without_runs
from tundra.sources.tables import load

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeat_words(words: Column, size: int = 3) -> Column:
    """Number of words inside windows of ``size`` words that occur at least twice.

    Sorting the windows' hashes with their places brings equal ones together."""
    def windows(codes: Column) -> Column:
        at = F.when(F.size(codes) >= size, F.sequence(F.lit(0), F.size(codes) - size))
        return F.sort_array(F.transform(at, lambda i: F.struct(
            F.xxhash64(*(F.get(codes, i + k) for k in range(size))).alias("code"), i.alias("at"))))

    def repeated(found: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(found, i)["code"] == w["code"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(found, lambda w, i: same(w, i + 1) | ((i > 0) & same(w, i - 1))), lambda w: w["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.coalesce(F.least(F.get(at, i + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.coalesce(let(let(let(codes, windows), repeated), covered), F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """The figures of ``BASE`` as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeat_words(words).alias("n_repeat_words")))


def judge_documents(docs: DataFrame, max_documents: int = 20, small_host_share: float = 0.5) -> DataFrame:
    """Per row of ``docs``: doc_id, the figures of ``BASE``, base_failed, kept, boilerplate_chars
    (in lines of more than ``max_documents`` documents of the host, or of at least three and more
    than ``small_host_share`` of them), the text without those lines, and removed_lines:
    their (start, end) line numbers in the original text, from 0, end excluded."""
    plain = F.trim(F.regexp_replace(F.lower(text_of()), r"[\x20\x09\x0B-\x0D]+", " "))
    lines = F.filter(F.transform(F.split(plain, " ?\n ?"), lambda x, i: F.struct(
        F.xxhash64(x).alias("line"), F.length(x).alias("chars"), i.alias("at"))), lambda x: x["chars"] > 0)
    place = [F.col("doc_id").alias("id"), F.xxhash64("source").alias("host"), F.xxhash64("text").alias("version")]
    rows = settle(docs.select(*place, lines.alias("lines")))

    texts = rows.select("host", "version").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    single = rows.select("id", "host", "version", chars.alias("all_chars"), F.explode("lines").alias("l")).select(
        "id", "host", "version", "all_chars", "l.*")
    common = (single.select("host", "line", "version").distinct()
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where("n >= 3").join(texts, "host")
              .where((F.col("n") > max_documents) | (F.col("n") > small_host_share * F.col("texts"))).select("host", "line"))
    lost = (single.join(common, ["host", "line"]).groupBy("id", "host", "version", "all_chars")
            .agg(F.array_sort(F.collect_set(F.struct("at", "chars"))).alias("found"))
            .select("id", "host", "version", "all_chars", merged_runs(F.transform("found", lambda x: x["at"]), 1).alias("runs"),
                    F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total + x["chars"]).alias("lost_chars")))

    # Most documents lose nothing.  They are judged where they are; only the others meet their lines.
    lost = settle(lost)
    code = F.xxhash64("id", "host", "version")
    own = with_chance(docs.select("doc_id", "text", *place), code, lost, code)
    given = own.where("listed").alias("d").join(
        lost.alias("l"), F.col("d.id").eqNullSafe(F.col("l.id")) & (F.col("d.host") == F.col("l.host"))
        & (F.col("d.version") == F.col("l.version")), "left").select("d.doc_id", "d.text", "runs", "lost_chars", "all_chars")
    spans = "array<struct<start:int,end:int>>"
    rest = own.where("not listed").select("doc_id", "text", F.lit(None).cast(spans).alias("runs"),
                                          *(F.lit(None).cast("long").alias(c) for c in ("lost_chars", "all_chars")))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    depleted = F.coalesce(2 * F.col("lost_chars") > F.col("all_chars"), F.lit(False))
    cut = F.array_join(without_runs(F.split("text", "\n"), F.col("runs")), "\n")
    judge = lambda part: part.withColumn("m", measures(text_of())).select(
        "doc_id", "m.*", failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        F.coalesce("lost_chars", F.lit(0).cast("long")).alias("boilerplate_chars"),
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(cut).alias("text"), F.coalesce("runs", F.array().cast(spans)).alias("removed_lines"))
    return judge(given).union(judge(rest))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without boilerplate, its quality figures and whether it is kept."""
    return judge_documents(load(spark, data_dir, "documents"))
