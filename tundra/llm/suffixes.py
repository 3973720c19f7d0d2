"""Remove every byte that an earlier document already has in a string of 50 bytes.

A byte goes if a 50-byte string over it also starts in a document with a smaller id; overlaps
count, and all strings are those of the input.

Sorting all suffixes of a corpus would move it fifty times over, so each 50-byte string is
first represented by the smallest hash among its 20-byte pieces.  Equal strings have equal
representatives, and neighbouring strings mostly share theirs, so that a text becomes a few runs.
Runs meet by representative.  One whose bytes an earlier document has as a whole is removed right
there, mostly before anything is shuffled.  Of the others that share a representative, the first of
each kind sends its bytes, which are put in suffix order.  The previous and the next smaller document
in that order are the only ones that can hold the longest earlier match of a suffix; if it has 50
bytes, the string goes.

A representative that very many different runs share doesn't bring them into one task: these runs are
cut into their single strings, which meet by their own bytes.

Defined results for unusual rows: a NULL text is empty, and texts of fewer than 50 bytes lose
nothing; rows that share an id never remove anything from each other; a row with a NULL id
neither loses bytes nor takes them from others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.llm.common import text_batches, text_of
from tundra.session import fresh_output_dir
from tundra.sources.tables import load

PIECE = 20
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hasher:
    """Hashes of any piece of a text, from running sums; powers are kept for the next text."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def runs(self, data: bytes, length: int) -> tuple[np.ndarray, ...]:
        """(code, kind, start, size) of the runs of ``length``-byte strings with the same
        representative; ``kind`` is a hash of all bytes that the run covers."""
        n = len(data)
        if n > len(self.up) - 1:
            self.up, self.down = powers(BASE, 2 * n), powers(pow(BASE, -1, 1 << 64), 2 * n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * self.up[:n], out=sums[1:])

        def mixed(codes: np.ndarray) -> np.ndarray:
            codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            return codes ^ codes >> np.uint64(32)

        least = mixed((sums[PIECE:] - sums[:-PIECE]) * self.down[:n - PIECE + 1])
        width, wanted = 1, length - PIECE + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        size = np.diff(np.append(start, len(least)))
        kind = mixed((sums[start + size + length - 1] - sums[start]) * self.down[start])
        return least[start].view(np.int64), kind.view(np.int64), start, size


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in frames that never part equal keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            last = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1]))
            if last or (held and held[-1][key].iloc[-1] != batch[key].iloc[0]):
                yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
                held = []
            held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def firsts(*columns: np.ndarray) -> np.ndarray:
    """For each row, the place of the first one in its stretch of equal values."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def shared_bytes(strings: np.ndarray, length: int) -> np.ndarray:
    """How many bytes each of the sorted ``strings`` begins with that the one before has too."""
    shared, rows = np.zeros(len(strings), np.int32), strings.view(np.uint8).reshape(-1, length)
    for at in range(1, len(rows), 1 << 16):
        differ = rows[at:at + (1 << 16)] != rows[at - 1:at - 1 + len(rows[at:at + (1 << 16)])]
        shared[at:at + (1 << 16)] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    return shared


def previous_factors(doc: np.ndarray, shared: np.ndarray, enough: int) -> np.ndarray:
    """For each suffix, in suffix order, the longest beginning that a smaller document has too;
    0 where that is shorter than ``enough``.

    ``shared`` tells what neighbours have in common.  The search for the previous smaller document
    skips what its neighbour has skipped already, so its steps double; the next smaller one is the
    previous one of the reversed order."""
    longest = np.zeros(len(doc), np.int32)
    for values, common, out in ((doc, shared, longest), (doc[::-1], np.append(shared[1:], 0)[::-1], longest[::-1])):
        before, match = np.arange(len(values)) - 1, common.copy()
        open_ = np.flatnonzero(match >= enough)
        while len(open_):
            open_ = open_[values[before[open_]] >= values[open_]]
            over = before[open_]
            match[open_], before[open_] = np.minimum(match[open_], match[over]), before[over]
            open_ = open_[match[open_] >= enough]
        np.maximum(out, np.where(match >= enough, match, 0), out=out)
    return longest


def remove_earlier_strings(docs: DataFrame, length: int = 50, crowd: int = 1 << 16) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``spans``, the
    byte ranges removed.  More than ``crowd`` different runs with one representative are compared
    string by string; the result doesn't depend on it."""
    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            docs, parts = [], []
            for doc, text in sorted(zip(batch["doc_id"], batch["text"]), key=lambda row: row[0]):
                data = text.encode()
                parts.append(hasher.runs(data, length))
                docs.append((doc, crc32(data), len(parts[-1][0])))
            if docs:
                ids, versions, counts = (np.array(x, np.int64) for x in zip(*docs))
                code, kind, start, size = (np.concatenate(x) for x in zip(*parts))
                doc = np.repeat(ids, counts)
                order = np.argsort(kind, kind="stable")
                whole = np.empty(len(order), bool)
                whole[order] = doc[order] > doc[order][firsts(code[order], kind[order])]
                # What is decided here meets nobody; any task may take it.
                code = np.where(whole, kind ^ doc * BYTE_CODES[0].astype(np.int64), code)
                yield pd.DataFrame({"code": code, "kind": np.where(whole, 0, kind), "doc": doc, "version": np.repeat(versions, counts),
                                    "start": start, "size": size, "whole": whole})

    texts = text_batches(docs).where("doc_id is not null").select("doc_id", "text").where(F.octet_length("text") >= length)
    runs = texts.mapInPandas(find_runs, "code long, kind long, doc long, version long, start int, size int, whole boolean")
    alike, around = Window.partitionBy("code", "kind").orderBy("doc"), Window.partitionBy("code")
    first = F.when(~F.col("whole"), F.col("doc"))
    met = (runs.repartition("code").withColumn("whole", F.col("whole") | (F.col("doc") > F.min("doc").over(alike)))
           .withColumn("several", F.min(first).over(around) < F.max(first).over(around))
           .withColumn("crowded", F.count(first).over(around) > crowd)
           .where("whole or several").select("doc", "version", "code", "start", "size", "whole", "crowded"))
    folder = fresh_output_dir(docs.sparkSession, "repeated_strings")
    met.write.parquet(folder)
    met = docs.sparkSession.read.parquet(folder)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, single = [], {}
            for doc, version, text, parts in sorted(zip(batch["doc"], batch["version"], batch["text"], batch["parts"]), key=lambda row: row[0]):
                data = text.encode()
                for p in parts:
                    if not p["crowded"]:
                        rows.append((p["code"], doc, version, p["start"], data[p["start"]:p["start"] + p["size"] + length - 1]))
                        continue
                    for start in range(p["start"], p["start"] + p["size"]):
                        string = data[start:start + length]
                        known = single.setdefault(string, doc) < doc
                        key = hashlib.blake2b(b"%d" % doc if known else string, digest_size=8).digest()
                        rows.append((int.from_bytes(key, "little", signed=True), doc, version, start, b"" if known else string))
            yield pd.DataFrame(rows, columns=["code", "doc", "version", "start", "data"])

    def order_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "code"):
            known = rows["data"].map(len) == 0
            if known.any():
                yield rows.loc[known, ["doc", "version", "start"]].assign(size=1)
                rows = rows[~known]
            if rows.empty:
                continue
            rows = rows.sort_values("doc", kind="stable")
            sizes = rows["data"].map(len).to_numpy() - length + 1
            stream = np.frombuffer(b"".join(rows["data"]), np.uint8)
            row = np.repeat(np.arange(len(rows)), sizes)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = np.repeat(np.cumsum(sizes + length - 1) - sizes - length + 1, sizes) + inside
            suffixes = np.lib.stride_tricks.sliding_window_view(stream, length)[at].view(f"S{length}").ravel()
            order = np.argsort(suffixes, kind="stable")
            doc = rows["doc"].to_numpy()[row[order]]
            earlier = order[previous_factors(doc, shared_bytes(suffixes[order], length), length) >= length]
            yield pd.DataFrame({"doc": rows["doc"].to_numpy()[row[earlier]], "version": rows["version"].to_numpy()[row[earlier]],
                                "start": rows["start"].to_numpy()[row[earlier]] + inside[earlier], "size": 1})

    own = F.crc32(F.col("text").cast("binary"))
    parts = (met.where("not whole").groupBy("doc", "version")
             .agg(F.collect_list(F.struct("code", "start", "size", "crowded")).alias("parts")))
    sent = texts.join(parts, (F.col("doc_id") == F.col("doc")) & (own == F.col("version"))).select("doc", "version", "text", "parts")
    ends = (sent.mapInPandas(send, "code long, doc long, version long, start int, data binary")
            .repartition("code").sortWithinPartitions("code")
            .mapInPandas(order_suffixes, "doc long, version long, start int, size int"))
    covered = (met.where("whole").select("doc", "version", "start", "size").union(ends)
               .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "size")).alias("covered")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>")
    def cut(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, covered):
            data, spans = text.encode(), []
            for start, size in sorted((p["start"], p["size"]) for p in found) if found is not None else ():
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], start + size + length - 1)
                else:
                    spans.append({"start": start, "end": start + size + length - 1})
            kept = [data[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(data)])]
            rows.append((len(data), sum(s["end"] - s["start"] for s in spans), len(spans), hashlib.sha256(b"".join(kept)).hexdigest(), spans))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    whole = docs.select("doc_id", "text").join(covered, (F.col("doc_id") == F.col("doc")) & (own == F.col("version")), "left")
    return whole.select("doc_id", cut(text_of(), F.col("covered")).alias("c")).select("doc_id", "c.*")


def earlier_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier ones, in strings of 50 bytes."""
    return remove_earlier_strings(load(spark, data_dir, "documents")).drop("spans")
