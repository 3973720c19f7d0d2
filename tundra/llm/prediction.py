"""Score texts with prediction by partial matching (PPM), learnt from the corpus itself.

A text is its lower-cased words, one blank apart, and an end mark.  The model is a trie of byte
contexts: it counts which byte follows the last five bytes, the last four, and so on.  A
byte unseen in a context costs an escape to the next shorter one (method C), where the
bytes that the longer context would have offered are excluded.  The score is the base-ten
logarithm of the text's probability.

A word-frequency model with additive smoothing scores the same tokens as a baseline.

Counts cover every training document.  They are summed per task before the shuffle and stay
distributed.  What the most frequent ``max_sequences`` byte sequences and ``max_words`` words add to
a score is broadcast; the other sequences and words of a document meet their counts in a
shuffle, so the limits change the speed and not the scores.  Sequences are dealt by the last
``SHARED`` bytes of context: each task then has all counts of its longer contexts, and
those of shorter ones, which are few in any corpus, are broadcast.

Defined results for unusual rows: a NULL or empty text is its end mark alone; a NULL id counts
as held out; rows that repeat an id are scored, and learnt from, one by one.  Columns of the
input that are named like one of the result are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.llm.common import settle, text_batches
from tundra.sources.tables import load

END = b"\n"
ORDER = 5
SHARED = 3
SLICE = 1 << 20
GRAM, WORD = 0, 1


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


def groups(texts: pd.Series, size: int = 4 << 20) -> Iterator[list[list[bytes]]]:
    """The texts' tokens, in groups of about ``size`` characters."""
    held, length = [], 0
    for text in texts:
        held.append(tokens(text))
        length += len(text or "")
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


def byte_stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, ``ORDER`` end marks before each, and where each starts."""
    parts = [END * ORDER + b" ".join(words[:-1]) + END for words in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.frombuffer(b"".join(parts), np.uint8), starts


def contexts(stream: np.ndarray, start: int, stop: int) -> np.ndarray:
    """For each place from ``start`` to ``stop``: its byte and the ``ORDER`` before it in one number."""
    keys = np.zeros(stop - start, np.uint64)
    for back in range(ORDER, -1, -1):
        keys = keys << np.uint64(8) | stream[start - back:stop - back]
    return keys


def places(stream: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Slices of the stream and which of their places belong to texts, not to the marks before them."""
    real = np.ones(len(stream), bool)
    for k in range(ORDER):
        real[starts + k] = False
    for at in range(ORDER, len(stream), SLICE):
        yield at, min(at + SLICE, len(stream)), real[at:at + SLICE]


def tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys; keys come out in ascending order."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[:len(keys)]
    return keys[first], np.add.reduceat(counts, first)


class Index:
    """Finds 64-bit keys among known ones: one look into a hash table, in which the more
    frequent of two colliding keys stays, then a search among the others."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        self.table = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        rising = np.argsort(counts, kind="stable").astype(np.int32)
        self.table[self.slots(keys[rising])] = rising
        self.others = np.flatnonzero(self.table[self.slots(keys)] != np.arange(len(keys)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the known ones (which are in ascending order), or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        at = self.table[self.slots(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        if len(missed):
            found = np.full(len(missed), -1, np.int32)
            if len(self.others):
                near = np.searchsorted(self.keys[self.others], keys[missed]).clip(max=len(self.others) - 1)
                near = self.others[near]
                found = np.where(self.keys[near] == keys[missed], near, -1)
            at[missed] = found
        return at


class Level:
    """What follows the contexts of one length."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: Level | None, order: int):
        self.order, self.counts, self.grams = order, counts.astype(np.float64), Index(keys, counts)
        context = keys >> np.uint64(8)
        first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1]))) if len(keys) else np.empty(0, int)
        self.kinds = np.diff(np.append(first, len(keys))).astype(np.float64)
        self.total = np.add.reduceat(self.counts, first) if len(keys) else np.empty(0)
        self.owner = np.repeat(np.arange(len(first)), self.kinds.astype(int))
        self.contexts = Index(context[first], self.total)
        # What the same bytes count in the next shorter context: excluded there after an escape.
        also = shorter.counts[shorter.grams.find(self.cut(keys, order))] if shorter else np.zeros(len(keys))
        self.excluded = np.add.reduceat(also, first) if len(keys) else np.empty(0)
        self.first_log = np.log10(self.counts / (self.total + self.kinds)[self.owner])

    @staticmethod
    def cut(keys: np.ndarray, length: int) -> np.ndarray:
        return keys & np.uint64((1 << 8 * length) - 1)


class Model:
    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: Sequence[Level] = (), longest: int = ORDER):
        """From the counts of all sequences of ``longest + 1`` bytes.  With the levels of the
        ``shorter`` contexts given, all sequences that share longer ones are enough."""
        self.levels: list[Level] = [*shorter]
        for order in range(len(shorter), longest + 1):
            self.levels.append(Level(*tally([(Level.cut(keys, order + 1), counts)]),
                                     self.levels[-1] if self.levels else None, order))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Base-ten logarithm of the probability of each last byte behind those before it."""
        top = self.levels[-1]
        at = top.grams.find(keys)
        result = top.first_log[at] if len(top.first_log) else np.zeros(len(keys))
        todo = np.flatnonzero(at < 0)
        result[todo] = 0
        gone_total, gone_kinds = np.zeros(len(todo)), np.zeros(len(todo))
        for level in reversed(self.levels):
            own = Level.cut(keys[todo], level.order + 1)
            at = level.grams.find(own)
            hit = at >= 0
            context = level.contexts.find(own >> np.uint64(8))
            known = context >= 0
            if known.any():
                kinds = np.where(known, level.kinds[context], 0) - gone_kinds * known
                room = np.where(known, level.total[context], 0) - gone_total * known + kinds
                share = np.where(hit, level.counts[at], kinds)
                some = known & (room > 0)
                result[todo[some]] += np.log10(share[some] / room[some])
                gone_total = np.where(known, level.excluded[context], gone_total)
                gone_kinds = np.where(known, level.kinds[context], gone_kinds)
            todo, gone_total, gone_kinds = todo[~hit], gone_total[~hit], gone_kinds[~hit]
        result[todo] -= np.log10(256 - gone_kinds)
        return result


def known_logs(texts: list[list[bytes]], index: Index, logs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text, the sum of ``logs`` over its sequences in ``index``, and its other sequences."""
    stream, starts = byte_stream(texts)
    found, others, spots = np.zeros(len(stream)), [], []
    for start, stop, real in places(stream, starts):
        keys = contexts(stream, start, stop)
        at = index.find(keys)
        found[start:stop] = np.where(real & (at >= 0), logs[at], 0)
        missed = np.flatnonzero(real & (at < 0))
        others.append(keys[missed].view(np.int64))
        spots.append(missed + start)
    return np.add.reduceat(found, starts), np.split(np.concatenate(others), np.searchsorted(np.concatenate(spots), starts[1:]))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(kind, key, n): how often each byte sequence (GRAM) and each token (WORD) occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list] = {GRAM: [], WORD: []}
        for batch in batches:
            for texts in groups(batch["text"]):
                stream, starts = byte_stream(texts)
                for start, stop, real in places(stream, starts):
                    found[GRAM].append(np.unique(contexts(stream, start, stop)[real], return_counts=True))
                found[WORD].append(np.unique(word_codes([w for words in texts for w in words]), return_counts=True))
        for kind, parts in found.items():
            if parts:
                keys, counts = tally(parts)
                for at in range(0, len(keys), SLICE):
                    yield pd.DataFrame({"kind": kind, "key": keys[at:at + SLICE].view(np.int64), "n": counts[at:at + SLICE]})

    return (docs.select("text").mapInPandas(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, limit: int, value: str = "n") -> tuple[Index, np.ndarray]:
    """At most ``limit`` of the most frequent keys, and the ``value`` of each with a 0 behind them."""
    size = F.floor(F.log2("n")).cast("int")
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    least, total = 64, 0
    for row in sizes:
        if (total := total + row["count"]) > limit:
            break
        least = row["size"]
    table = counts.where(F.col("n") >= F.lit(2.0) ** least).select("key", "n", F.col(value).alias("value")).toArrow()
    keys, n, values = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), table["value"].to_numpy()
    order = np.argsort(keys)
    return Index(keys[order], n[order]), np.append(values[order], 0)


def sequence_logs(grams: DataFrame, asked: DataFrame) -> DataFrame:
    """(row, more_score): the summed logarithms of the sequences (row, key) in ``asked``, by the
    counts (key, n) of all sequences in ``grams``.  Each distinct sequence is looked up once, however
    many texts have it."""
    low = F.col("key").bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    table = grams.groupBy(low.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    few = Model(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), longest=SHARED - 1)
    shared = grams.sparkSession.sparkContext.broadcast(few.levels)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, counted = None, [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for batch in batches:
            keys, n = batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            asks = n == 0
            if not asks.all():
                counted.append((keys[~asks], n[~asks]))
            if asks.any():
                model = model or Model(*tally(counted), shared.value)
                yield pd.DataFrame({"key": batch["key"].to_numpy()[asks], "log": model.log_probabilities(keys[asks])})

    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    both = grams.select("key", "n").union(asked.select("key").distinct().select("key", F.lit(0).cast("long")))
    logs = both.repartition(context).sortWithinPartitions(F.col("n") == 0).mapInPandas(look_up, "key long, log double")
    return asked.join(logs, "key").groupBy("row").agg(F.sum("log").alias("more_score"))


def score_documents(docs: DataFrame, training: DataFrame, max_sequences: int = 4_000_000,
                    max_words: int = 1_000_000) -> DataFrame:
    """``docs`` (without its text) with n_tokens, n_known, train_tokens, base_score and score."""
    spark = docs.sparkSession
    counts = settle(corpus_counts(text_batches(training)))
    word_counts, grams = (counts.where(F.col("kind") == kind).select("key", "n") for kind in (WORD, GRAM))
    distinct, total = word_counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    context = Window.partitionBy(F.shiftright("key", 8))
    first_log = F.log10(F.col("n") / (F.sum("n").over(context) + F.count("n").over(context)))
    shared = spark.sparkContext.broadcast((
        *most_frequent(grams.withColumn("log", first_log), max_sequences, "log"), *most_frequent(word_counts, max_words)))

    @F.pandas_udf("n_tokens long, n_known long, logs double, score double, rare array<long>, others array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sequences, first_logs, index, often = shared.value
        for batch in batches:
            parts = []
            for texts in groups(batch):
                sizes = np.array([len(words) for words in texts])
                codes = word_codes([w for words in texts for w in words])
                at, starts = index.find(codes), np.cumsum(sizes) - sizes
                common = at >= 0
                logs = np.where(common, np.log10(often[at] + 0.1), 0)
                rare = [codes[s:s + n][~common[s:s + n]].view(np.int64) for s, n in zip(starts, sizes)]
                known, others = known_logs(texts, sequences, first_logs)
                parts.append(pd.DataFrame({
                    "n_tokens": sizes, "n_known": np.add.reduceat(common.astype(np.int64), starts),
                    "logs": np.add.reduceat(logs, starts), "score": known, "rare": rare, "others": others}))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "logs", "score", "rare", "others"])

    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    scored = settle(docs.select(F.struct(*kept).alias("doc"), score("text").alias("s"))
                    .select(F.monotonically_increasing_id().alias("row"), "doc", "s.*"))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(word_counts.select("key", "n"), "key", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs")))
    others = sequence_logs(grams, scored.select("row", F.explode("others").alias("key")))
    whole = float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.join(rare, "row", "left").join(others, "row", "left").select(
        "doc.*", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents.  A tenth of them, chosen by a checksum of the id, is held out."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)).alias("held_out"), "text")
    return score_documents(docs, docs.where("not held_out"))
