"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: every number becomes ``#``, a name (a capitalised word inside
a sentence) ``@`` and a unit behind a number ``%``; case and punctuation go.  A capitalised
word at the start of a sentence may be a name or not, so windows with one count in both
readings: as that word and as ``@``.  Windows of eight template words are hashed and joined.  A document that has at least half of a
question's windows is a candidate; then the slots are checked: a re-parameterised copy
replaces one value by the same other value throughout, a chance match does not.  A shorter
question is one window.  One that is little else than numbers and names is matched word for word.

Defined results for unusual rows: NULL and empty texts match nothing, nor do questions without
a word; questions with the same id count one by one; rows that repeat both the id and the text
of a document give one result; texts of any length are read whole; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.llm.common import let, settle, text_of, with_chance
from tundra.sources.tables import load

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs hour hours minute minutes "
         "second seconds day days week weeks month months year years meter meters metre metres kilometer "
         "kilometers kilometre kilometres mile miles gram grams kilogram kilograms liter liters litre litres "
         "dollar dollars euro euros pound pounds cent cents percent degrees").split()
PLACEHOLDERS = ("#", "@", "%")


def plain_words(text: Column) -> Column:
    """The text's words one blank apart, names marked with a leading control character and
    other capitalised words, which may be names, with another."""
    names = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu})", "\x01")
    starts = F.regexp_replace(names, r"(?=\p{Lu})(?<![\p{L}\p{N}\x01])", "\x02")
    return F.trim(F.regexp_replace(starts, r"[^\p{L}\p{N}\x01\x02]+", " "))


def values(plain: Column) -> Column:
    """The words of ``plain_words`` as an array, without marks."""
    return F.split(F.translate(plain, "\x01\x02", ""), " ")


def template(plain: Column) -> Column:
    """The words of ``plain_words`` with typed placeholders, as many as before; words that may
    be names keep their mark."""
    numbers = F.regexp_replace(plain, r"\x01?\p{N}[\p{L}\p{N}\x01]*", "#")
    names = F.regexp_replace(numbers, r"\x01[^ ]*", "@")
    return F.regexp_replace(F.lower(names), f"(?<=# )\x02?(?:{'|'.join(UNITS)})(?= |$)", "%")


def readings(marked: Column) -> tuple[Column, Column]:
    """The words of a ``template``, those that may be names read as words and as names."""
    return F.split(F.translate(marked, "\x02", ""), " "), F.split(F.regexp_replace(marked, "\x02[^ ]*", "@"), " ")


def _windows(words: Column, size: int) -> Column:
    def hashed(codes: Column) -> Column:
        at = F.when(F.size(codes) >= size, F.sequence(F.lit(0), F.size(codes) - size))
        return F.transform(at, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(size))))
    return let(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def _placed_windows(plain: Column, sizes: list[int], literal_sizes: list[int]) -> Column:
    """(place, code) of a text's windows of each of ``sizes``, in the first reading and in the second
    where it differs, and of its unchanged words for each of ``literal_sizes``."""
    at = lambda code, i: F.struct(i.alias("place"), code.alias("code"))

    def both(marked: Column) -> Column:
        first, second = readings(marked)
        differs = lambda p, n: F.concat(F.transform(p, at), F.filter(F.transform(n, at), lambda w: w["code"] != F.get(p, w["place"])))
        merged = lambda p, n: let(p, lambda x: let(n, lambda y: F.coalesce(differs(x, y), none)))
        return F.concat(none, *(merged(_windows(first, size), _windows(second, size)) for size in sizes))

    none = F.array().cast("array<struct<place:int,code:long>>")
    words = [F.coalesce(F.transform(_windows(F.transform(values(plain), F.lower), size), at), none) for size in literal_sizes]
    return F.concat(let(template(plain), both), *words)


def find_templates(docs: DataFrame, questions: DataFrame, window: int = 8, coverage: float = 0.5,
                   broadcast_rows: int = 1_000_000) -> DataFrame:
    """One row per document and question found in it: doc_id, item_id, coverage (the share
    of the question's windows), slots (its distinct values) and changed_slots.

    The question windows are broadcast if there are at most ``broadcast_rows``; otherwise
    both sides are shuffled by window.
    """
    plain = plain_words(text_of())
    asked = settle(questions.select(F.monotonically_increasing_id().alias("row"), "item_id", plain.alias("plain")).where("plain <> ''").select(
        "row", "item_id", values(F.col("plain")).alias("asked"), F.array(
            *readings(template(F.col("plain"))), F.transform(values(F.col("plain")), F.lower)).alias("forms"))
        .withColumn("size", F.least(F.size("asked"), F.lit(window))))
    # Windows that are mostly placeholders tell nothing; a question of only such ones is matched word for word.
    slots = lambda i: F.size(F.filter(F.slice("form", i + 1, F.col("size")), lambda w: w.isin(*PLACEHOLDERS)))
    codes = F.coalesce(*(F.when(F.col("size") == n, _windows(F.col("form"), n)) for n in range(1, window + 1)))
    windows = (asked.select("row", "size", F.posexplode("forms").alias("reading", "form"))
               .select("row", "size", "reading", "form", F.posexplode(codes).alias("at", "code"))
               .where((F.col("reading") == 2) | (slots(F.col("at")) * 2 <= F.col("size"))).drop("form"))
    literal = F.min("reading").over(Window.partitionBy("row")) == 2
    telling = settle(windows.withColumn("literal", literal).where((F.col("reading") < 2) | F.col("literal"))
                     .groupBy("row", "at", "code", "size", "literal").agg(F.min("reading").alias("reading")))
    kinds = sorted((r.literal, r["size"]) for r in telling.select("literal", "size").distinct().collect())
    small = telling.count() <= broadcast_rows
    totals = telling.groupBy("row").agg(F.countDistinct("at").alias("windows"))

    own = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), text_of().alias("text"))
    placed = let(plain_words(F.col("text")), lambda words: _placed_windows(words, *([n for kind, n in kinds if kind == k] for k in (False, True))))
    found = own.select("id", "version", F.explode(placed).alias("w")).select("id", "version", "w.*")
    matches = settle(found.join(F.broadcast(telling) if small else telling, "code")
                     .groupBy("id", "version", "row", "at").agg(F.min(F.struct("reading", "place")).alias("m"))
                     .groupBy("id", "version", "row").agg(F.collect_list(F.struct("at", "m.*")).alias("met"))
                     .join(totals, "row").withColumn("coverage", F.size("met") / F.col("windows"))
                     .where(F.col("coverage") >= coverage))

    # Only texts with a match are read again for their slots; the others stay where they are.
    code = F.xxhash64("id", "version")
    texts = with_chance(own, code, matches, code).where("listed").select(F.col("id").alias("own_id"), F.col("version").alias("own_version"), "text")

    def pairs(words: Column) -> Column:
        """Each slot's value in the question beside the one in the document."""
        return F.flatten(F.transform("met", lambda m: F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda k: F.when(
            F.get(F.get("forms", m["reading"]), m["at"] + k).isin(*PLACEHOLDERS),
            F.struct(F.get("asked", m["at"] + k).alias("was"), F.get(words, m["place"] + k).alias("now"))))))

    checked = (
        matches.join(texts, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version")))
        .join(asked, "row")
        .withColumn("pairs", F.array_distinct(F.filter(
            let(values(plain_words(F.col("text"))), pairs), lambda p: p.isNotNull())))
        .withColumn("slots", F.size(F.array_distinct(F.transform("pairs", lambda p: p["was"]))))
        .where((F.size("pairs") - F.col("slots")) * 2 <= F.col("slots")))
    changed = F.size(F.filter("pairs", lambda p: p["was"] != p["now"]))
    return checked.select(F.col("id").alias("doc_id"), "item_id", "coverage", "slots", changed.alias("changed_slots")).distinct()


def benchmark_questions_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark question found in a document, re-parameterised ones included."""
    return find_templates(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
