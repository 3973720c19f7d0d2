"""Pack tokenised documents into sequences of equal length.

Each partition keeps a fixed number of open sequences.  A document goes whole into the open
sequence that it fills best.  If it fits none, the fullest one is topped up with its first
tokens and emitted full, and the rest is placed again.  When the documents end, the open
sequences of neighbouring partitions are merged; the tokens that still don't fill a sequence
go into shorter ones whose lengths are powers of two, which need no padding.

The pieces are written once to the shared folder, since what is left open must belong to the
same run of a task as what it emitted.

Defined results for unusual rows: a NULL or empty text is its end token alone; rows that
repeat an id are packed one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tundra.llm.common import text_batches
from tundra.session import fresh_output_dir
from tundra.sources.tables import load

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
COLUMNS = [c.split()[0] for c in PIECE.split(", ")]
BYTES = 4


class WordTokenizer:
    """Token ids (little-endian, four bytes each) by a tokenizer that drops white space and
    marks word ends with ``</w>``, so that words can be encoded once and remembered.  The
    first ``remembered`` words, the frequent ones among them, stay for as long as the worker
    lives; later ones are forgotten after use."""

    def __init__(self, model: str, remembered: int = 500_000):
        self.tokenizer = Tokenizer.from_str(model)
        words = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(words.values()) + 1, bool)
        self.ends[[i for w, i in words.items() if w.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def encode_alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Remember new words.  Those of letters only are encoded in one call and told apart
        by their ends; a comma or full stop behind them is a word of its own."""
        letters = {}
        for word in words:
            text = word.decode()
            core = text[:-1] if text[-1] in ",." else text
            if core.isalpha() and core.lower().isalpha():  # some letters turn into a letter and a mark
                letters[word] = core
            else:
                self.known[word] = self.encode_alone(text)
        cores = list(set(letters.values()))
        lines = [" ".join(cores[k:k + 100]) for k in range(0, len(cores), 100)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in encoded for i in line.ids], "<u4")
        ends = ((np.flatnonzero(self.ends[ids]) + 1) * BYTES).tolist() if len(ids) else []
        if len(ends) == len(cores):
            line = ids.tobytes()
            found = dict(zip(cores, map(line.__getitem__, map(slice, [0, *ends], ends))))
        else:
            found = {c: self.encode_alone(c) for c in cores}
        marks = {ord(m): self.encode_alone(m) for m in ",."}
        for word, core in letters.items():
            self.known[word] = found[core] + marks.get(word[-1], b"")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for k in range(0, len(texts), 256):
            lines = [(t or "").encode() for t in texts[k:k + 256]]
            lines = [(x if b"<|" in x else x.lower()).split() for x in lines]
            full = len(self.known) >= self.remembered
            parts = [list(map(self.known.get, line)) for line in lines]
            gaps = [[i for i, ids in enumerate(found) if ids is None] for found in parts]
            new = {line[i] for line, gap in zip(lines, gaps) for i in gap}
            if new:
                self.learn(new)
            for line, found, gap in zip(lines, parts, gaps):
                for i in gap:
                    found[i] = self.known[line[i]]
            yield from map(b"".join, parts)
            if full:
                for word in new:
                    del self.known[word]


@lru_cache(maxsize=1)
def word_tokenizer(model: str) -> WordTokenizer:
    """The worker's tokenizer, which keeps the words it knows from one task to the next."""
    return WordTokenizer(model)


class OpenSequences:
    """The open sequences of one partition; full ones are appended to ``done``."""

    def __init__(self, size: int, count: int, first_id: int):
        self.size, self.count, self.next_id = size, count, first_id
        self.open: list[tuple[int, list]] = []  # tokens in it, pieces
        self.done: list[tuple] = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids) // BYTES, total, self.next_id, offset, ids))
            offset += len(ids) // BYTES
        self.next_id += 1

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        while ids:
            length = len(ids) // BYTES
            if length >= self.size:
                head = self.size
                self.emit([(doc, start, ids[:head * BYTES], total)])
            else:
                fits = [(used, k) for k, (used, _) in enumerate(self.open) if used + length <= self.size]
                if not fits and len(self.open) < self.count:
                    self.open.append((0, []))
                    fits = [(0, len(self.open) - 1)]
                used, k = max(fits) if fits else max((used, k) for k, (used, _) in enumerate(self.open))
                head = min(length, self.size - used)
                pieces = [*self.open[k][1], (doc, start, ids[:head * BYTES], total)]
                self.open[k] = (used + head, pieces)
                if used + head == self.size:
                    self.emit(self.open.pop(k)[1])
            start, ids = start + head, ids[head * BYTES:]

    def close(self) -> None:
        """Emit what is open in sequences whose lengths are powers of two."""
        for used, pieces in self.open:
            while pieces:
                room, now = 1 << (used.bit_length() - 1), []
                used -= room
                while room:
                    doc, start, ids, total = pieces.pop(0)
                    head = min(room, len(ids) // BYTES)
                    now.append((doc, start, ids[:head * BYTES], total))
                    if ids[head * BYTES:]:
                        pieces.insert(0, (doc, start + head, ids[head * BYTES:], total))
                    room -= head
                self.emit(now)
        self.open = []


def pack_documents(docs: DataFrame, model: str, size: int = 2048, open_sequences: int = 16,
                   end_id: int = 1, merged_partitions: int = 32) -> DataFrame:
    """One row per piece of a document: where it starts in its document, its sequence and
    offset there, and its token ids.  ``model`` is the tokenizer's JSON text."""
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part = word_tokenizer(model), TaskContext.get().partitionId()
        state = OpenSequences(size, open_sequences, part << 32)
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].astype(object), tokenizer.encode(batch["text"].tolist())):
                state.add(None if pd.isna(doc) else int(doc), 0, ids + end, len(ids) // BYTES + 1)
                if len(state.done) >= 500:
                    yield pd.DataFrame(state.done, columns=COLUMNS).assign(part=part, left=False)
                    state.done = []
        yield pd.DataFrame(state.done, columns=COLUMNS).assign(part=part, left=False)
        state.done = []
        for _, pieces in state.open:
            state.emit(pieces)
        yield pd.DataFrame(state.done, columns=COLUMNS).assign(part=part, left=True)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        state = OpenSequences(size, 1, int(rows["part"].min()) << 32 | 1 << 31)
        rows = rows.sort_values(["sequence_id", "offset"])
        for doc, start, ids, total in zip(rows["doc_id"].astype(object), rows["start"], rows["ids"], rows["doc_tokens"]):
            state.add(None if pd.isna(doc) else int(doc), start, ids, total)
        state.close()
        return pd.DataFrame(state.done, columns=COLUMNS)

    spark = docs.sparkSession
    folder = fresh_output_dir(spark, "packed_documents")
    text_batches(docs).select("doc_id", "text").mapInPandas(pack, PIECE + ", part int, left boolean").write.parquet(folder)
    pieces = spark.read.parquet(folder)
    left = pieces.where("left").withColumn("group", F.floor(F.col("part") / merged_partitions))
    return pieces.where("not left").select(COLUMNS).union(
        left.groupBy("group").applyInPandas(lambda rows: merge(rows), PIECE))


def tokenizer_model(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON text of a tokenizer in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, each piece with a checksum of its ids."""
    packed = pack_documents(load(spark, data_dir, "documents"), tokenizer_model())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
