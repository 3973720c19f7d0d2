"""Near-duplicate documents by SimHash fingerprints.

A fingerprint summarises the word shingles of a text in 64 bits; texts that share most
shingles differ in few bits.  Pairs within ``distance`` bits are found by pigeonhole: with
the 64 bits cut into ``distance + 2`` blocks, such a pair agrees on at least two whole
blocks.  Fingerprints meet on every pair of blocks, their Hamming distance is verified, and
the links form connected components.

Copies share a fingerprint and are searched once.  Where very many fingerprints agree on a
pair of blocks, they are compared slice by slice in separate groups, and a group reports
just the links that connect it, never all its pairs.

Defined results for unusual rows: a NULL or blank text has fingerprint zero and is linked
like any other; a text shorter than a shingle is one shingle; rows with a NULL id get the
smallest id of their component, or NULL if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.common import settle, text_batches
from tundra.llm.components import connected_components
from tundra.sources.tables import load

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles: a bit is set if over half the hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    shingles = map(line.__getitem__, map(slice, starts.tolist(), ends[size - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(starts))
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint column (its 64 bits as a signed long)."""
    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((fingerprint(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))
    return compute(text)


def spanning_links(values: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Positions of linked values (signed longs), just enough links to connect what is connected."""
    left, right = [], []
    unseen = np.arange(len(values))
    while len(unseen):
        todo, unseen = [unseen[0]], unseen[1:]
        while todo and len(unseen):
            at = todo.pop()
            near = np.bitwise_count((values[unseen] ^ values[at]).view(np.uint64)) <= distance
            found = unseen[near]
            if len(found):
                left += [at] * len(found)
                right += found.tolist()
                todo += found.tolist()
                unseen = unseen[~near]
    return left, right


def _block_masks(distance: int) -> list[int]:
    """Bit masks, as signed longs, of every pair of the ``distance + 2`` blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if (m := x | y) >> 63 else m for x, y in combinations(blocks, 2)]


def near_links(prints: DataFrame, distance: int, slice_rows: int = 4096) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (``print``, ``id``) that connect
    all those within ``distance`` bits of each other."""
    masks = _block_masks(distance)
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)))
    rows = prints.select("print", "id", F.explode(keys).alias("k")).select("print", "id", "k.*")
    crowded = (rows.groupBy("block", "bits").count().where(F.col("count") > slice_rows)
               .select("block", "bits", F.ceil(F.col("count") / slice_rows).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    cells = (rows.join(crowded, ["block", "bits"], "left")
             .select("*", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
             .select("print", "id", "block", "bits", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    group = ["block", "bits", "x", "y"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            where = held[group].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (where[1:] != where[:-1]).any(axis=1))))
            yield search(held, starts)
            held = held.iloc[starts[-1]:] if len(starts) else None
        if held is not None and len(held):
            yield search(held, np.array([0, len(held)]))

    def search(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        """Links within all groups but the last, which may go on in the next batch."""
        values, ids = rows["print"].to_numpy(), rows["id"].to_numpy()
        left, right = [], []
        for k in np.flatnonzero(np.diff(starts) > 1):
            a, b = spanning_links(values[starts[k]:starts[k + 1]], distance)
            left += [starts[k] + x for x in a]
            right += [starts[k] + x for x in b]
        return pd.DataFrame({"a": ids[np.array(left, int)], "b": ids[np.array(right, int)]})

    return cells.repartition(*group).sortWithinPartitions(*group).mapInPandas(link, "a long, b long")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, ``version`` (a hash of the text), ``print`` (the fingerprint
    as a long) and component_id."""
    marked = settle(text_batches(docs).select(
        "doc_id", F.xxhash64("text").alias("version"), fingerprints(F.col("text"), shingle_words).alias("print")))
    prints = settle(marked.groupBy("print").agg(F.min("doc_id").alias("id")))
    linked = connected_components(near_links(prints.where("id is not null"), distance))
    groups = (prints.join(linked, prints["id"] == linked["node"], "left")
              .select("print", F.coalesce("component", "id").alias("component_id")))
    return marked.join(groups, "print").select("doc_id", "version", "print", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates only.  Rows that repeat
    an id give one row; a row without an id stays if its whole group has none."""
    found = near_duplicate_components(docs, shingle_words, distance)
    first = (found.where("doc_id <=> component_id").groupBy(F.col("doc_id").alias("first"), "print")
             .agg(F.min("version").alias("kept")))
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    return (marked.join(first, F.col("id").eqNullSafe(F.col("first")) & (F.col("version") == F.col("kept")), "left_semi")
            .dropDuplicates(["id", "version"]).select("row.*"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document: four-word shingles,
    linked at four or fewer differing bits."""
    found = near_duplicate_components(load(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
