"""Shared prefixes of conversations: how much of a corpus is said more than once.

Every distinct sequence of first turns is a node of a trie; the conversations that start with
it are its members.  Turns are reduced to 128-bit codes and conversations sorted by them, so
that all members of a node are neighbours.  The sorted conversations are cut into shards.  Each
shard writes its part of the trie as balanced parentheses.  The excess of open over closed
parentheses, with its minimum kept for blocks of 2, 4, 8, ... places, gives the closing partner
of each opening one and so the end of each subtree; sums over a subtree are then differences of
cumulative arrays.

Only the nodes on the first and the last path of a shard can go on in another one.  These spines
are merged in one small task, as a trie of their own.  It receives two paths per shard, besides
the ids of conversations that end on them.

Defined results for unusual rows: turns are ordered by number (NULL first); those that share a
number by role, then in a fixed order of no meaning; a NULL role or text is empty; a turn without a conversation id belongs to none; conversations of the
same turns share all nodes; other columns are ignored.  A shard holds ``shard_turns`` turns, or
one conversation if that is longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra.llm.common import settle

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def closing(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The place of the closing parenthesis of each one in ``opens``: the next place where the
    excess falls below that before the opening one.

    Blocks in which it stays higher are skipped as a whole, then the block found is searched."""
    blocks = [np.append(excess, np.iinfo(np.int64).min)]
    while len(blocks[-1]) > 1:
        below = blocks[-1]
        below = np.append(below, below[-1]) if len(below) % 2 else below
        blocks.append(below.reshape(-1, 2).min(axis=1))
    flat, starts = np.concatenate(blocks), np.cumsum([0, *map(len, blocks)])
    least = excess[opens] - 1
    at, level = opens + 1, np.zeros(len(opens), np.int64)
    todo = np.arange(len(opens))
    while len(todo):
        higher = flat[starts[level[todo]] + at[todo]] > least[todo]
        todo = todo[higher]
        at[todo] += 1
        up = todo[at[todo] % 2 == 0]
        at[up] //= 2
        level[up] += 1
    todo = np.flatnonzero(level)
    while len(todo):
        level[todo] -= 1
        at[todo] *= 2
        at[todo] += flat[starts[level[todo]] + at[todo]] > least[todo]
        todo = todo[level[todo] > 0]
    return at


class Parentheses:
    """A trie, given by the depths of its nodes (at least the root's 0) in preorder."""

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        closed = np.append(depths[:-1] - depths[1:] + 1, depths[-1:] + 1)
        opens = np.arange(n) + np.cumsum(closed) - closed
        steps = np.full(2 * n, -1, np.int64)
        steps[opens] = 1
        nodes = np.cumsum(steps > 0)
        #: The number of the node behind each subtree, in preorder.
        self.end = nodes[closing(np.cumsum(steps), opens)]
        #: Leaves are opened and closed at once.
        self.leaf = steps[opens + 1] < 0
        ranked = np.sort(depths * n + np.arange(n))
        above = np.searchsorted(ranked, (depths - 1) * n + np.arange(n)) - 1
        #: The parent's number, -1 for the root.
        self.parent = np.where(depths > 0, ranked[above] % n, -1)

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree: of leaf marks, the leaves in it."""
        sums = np.append(0, np.cumsum(values))
        return sums[self.end] - sums[:-1]


def lowest(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The minimum of ``values[start:stop]`` for each pair of places."""
    wide = np.frexp(stop - start)[1] - 1
    found, span = np.empty(len(start), values.dtype), values
    for power in range(int(wide.max(initial=0)) + 1):
        own = np.flatnonzero(wide == power)
        found[own] = np.minimum(span[start[own]], span[stop[own] - (1 << power)])
        span = np.minimum(span[:-(1 << power)], span[1 << power:])
    return found


def shard_nodes(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, chars: np.ndarray) -> pd.DataFrame:
    """The nodes of a shard in preorder.  Conversations are sorted; ``sizes`` are their numbers of
    turns, ``codes`` (two columns) and ``chars`` those of all turns, one after the other."""
    n, first = len(ids), np.cumsum(sizes) - sizes
    both = np.minimum(sizes[1:], sizes[:-1])
    within = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    conv = np.repeat(np.arange(1, n), both)
    equal = (codes[first[conv] + within] == codes[first[conv - 1] + within]).all(axis=1)
    shared = both.copy()
    np.minimum.at(shared, conv[~equal] - 1, within[~equal])

    shared = np.append(-1, shared)  # the root comes with the first conversation
    new = sizes - shared
    owner = np.repeat(np.arange(n), new)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(new) - new, new) + np.repeat(shared, new) + 1
    turn = first[owner] + depth - 1
    trie = Parentheses(depth)
    last = np.append(owner, n)[trie.end]
    members = last - owner
    spine = (owner == 0) | (last == n)
    length = np.where(depth > 0, np.append(chars, 0)[turn], 0)

    own = np.where(spine, 0, 1)
    own = np.where(spine, 0, 1)
    saved, leaves = trie.total(own * (members - 1) * length), trie.total(own * trie.leaf)
    children = np.bincount(trie.parent[1:], minlength=len(depth))
    # A spine node keeps what its other children bring; the merged spines add their own.
    below = np.flatnonzero(spine & (trie.parent >= 0))
    for values, lost in ((saved, saved[below]), (leaves, leaves[below]), (children, 1)):
        np.subtract.at(values, trie.parent[below], lost)

    ends = np.flatnonzero(new > 0)
    ends_at = np.full(len(depth), -1)
    ends_at[np.cumsum(new)[ends] - 1] = np.arange(len(ends))
    stops = np.append(ends[1:], n)
    lists = [",".join(map(str, ids[a:b].tolist())) if k >= 0 else "" for k, a, b in
             zip(ends_at, ends[ends_at], stops[ends_at])]
    low = lowest(ids, owner, last)
    codes_of = [codes[t].tobytes() if s and d else b"" for s, d, t in zip(spine, depth, turn)]
    return pd.DataFrame({
        "node": np.arange(len(depth)), "parent": trie.parent, "spine": spine, "conv_id": low, "depth": depth,
        "parent_conv_id": np.where(trie.parent >= 0, low[trie.parent], 0), "n_convs": members,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "chars": length, "code": codes_of,
        "ends": [x if s else hashlib.sha256(x.encode()).hexdigest() for s, x in zip(spine, lists)]})


def merge_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One trie from the spine nodes of all shards, which come in order.  Returns every node with
    its figures once, and its smallest member for every shard that has it."""
    known: dict[tuple[int, bytes], int] = {}
    totals: list[list[int]] = []  # conv_id, depth, n_convs, chars, children, leaves, saved
    digests, seen, here = [], [], {}
    for batch in batches:
        for r in batch.itertuples(index=False):
            above = here[r.shard, r.parent] if r.parent >= 0 else -1
            key = (above, r.code)
            if key not in known:
                known[key] = len(totals)
                totals.append([r.conv_id, r.depth, 0, r.chars, 0, 0, 0])
                digests.append((hashlib.sha256(), []))
            at = known[key]
            if r.parent < 0:
                here = {}
            here[r.shard, r.node] = at
            node = totals[at]
            node[0] = min(node[0], r.conv_id)
            for k, more in ((2, r.n_convs), (4, r.n_children), (5, r.n_leaves), (6, r.saved_tokens)):
                node[k] += more
            digest, some = digests[at]
            if r.ends:
                digest.update((("," if some else "") + r.ends).encode())
                some[:] = [True]
            seen.append((r.shard, r.node, at))
    if not totals:
        return
    low, depth, members, chars, children, leaves, saved = np.array(totals, np.int64).T
    trie = Parentheses(depth)
    below = np.bincount(trie.parent[1:], minlength=len(depth))
    figures = pd.DataFrame({
        "conv_id": low, "depth": depth, "parent_conv_id": pd.Series(low[trie.parent], dtype="Int64").mask(trie.parent < 0),
        "n_convs": members, "n_children": children + below, "n_leaves": trie.total(leaves + (children + below == 0)),
        "saved_tokens": trie.total(saved + (members - 1) * chars), "ends_sha256": [d.hexdigest() for d, _ in digests]})
    shard, node, at = np.array(seen, np.int64).T
    first = np.zeros(len(at), bool)
    first[np.unique(at, return_index=True)[1]] = True
    for a in range(0, len(at), 10_000):
        part = slice(a, a + 10_000)
        yield figures.iloc[at[part]].assign(shard=shard[part], node=node[part], first=first[part])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 200_000) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).  ``conversations``
    (conv_id) may name more conversations, which have no turns.

    Per node: conv_id, its smallest member; depth, its number of turns; parent_conv_id, that of the
    parent; n_convs, its members; n_children; n_leaves, the childless nodes below or at it;
    saved_tokens, the characters that repeat in it and below; ends_sha256, a hash of the ids of the
    members that end there, in ascending order and joined by commas."""
    part = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    codes = [F.xxhash64(F.lit(salt), part("role"), part("text")).alias(f"code{salt}") for salt in (1, 2)]
    said = (turns.where("conv_id is not null")
            .select("conv_id", F.struct("turn", part("role").alias("role"), *codes, F.length(part("text")).alias("chars")).alias("t")))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).alias("t")), True)
    order = F.array_sort(F.collect_list("t"))
    sorted_turns = said.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(order.alias("t")).select(
        "conv_id", F.flatten(F.transform("t", lambda t: F.array(t["code1"], t["code2"]))).alias("codes"),
        F.transform("t", lambda t: t["chars"]).alias("chars"))
    placed = (sorted_turns.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
              .select((F.spark_partition_id().cast("long") * (1 << 32)).alias("shard"), "*"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = [], 0, 0
        for batch in batches:
            lengths = np.cumsum([len(c) + 1 for c in batch["chars"]])
            while len(batch):
                fits = int(np.searchsorted(lengths, shard_turns - size, "right"))
                if fits < len(batch) and not (fits or held):
                    fits = 1
                held.append(batch.iloc[:fits])
                size += int(lengths[fits - 1]) if fits else 0
                batch, lengths = batch.iloc[fits:], lengths[fits:] - (lengths[fits - 1] if fits else 0)
                if len(batch):
                    yield from encode(pd.concat(held), number)
                    held, size, number = [], 0, number + 1
        if size:
            yield from encode(pd.concat(held), number)

    def encode(rows: pd.DataFrame, number: int) -> Iterator[pd.DataFrame]:
        chars = np.concatenate([np.asarray(c, np.int64) for c in rows["chars"]])
        codes = np.concatenate([np.asarray(c, np.int64) for c in rows["codes"]]).reshape(-1, 2)
        sizes = rows["chars"].map(len).to_numpy(np.int64)
        nodes = shard_nodes(rows["conv_id"].to_numpy(np.int64), sizes, codes, chars)
        for a in range(0, len(nodes), 10_000):
            yield nodes.iloc[a:a + 10_000].assign(shard=rows["shard"].iloc[0] + number)

    nodes = settle(placed.mapInPandas(
        shards, f"shard long, node long, parent long, spine boolean, {NODE}, chars long, code binary, ends string"))
    spines = settle(nodes.where("spine").repartition(1).sortWithinPartitions("shard", "node").mapInPandas(
        merge_spines, f"shard long, node long, first boolean, {NODE}, ends_sha256 string"))
    figures = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = nodes.where("not spine").select("shard", "parent", "conv_id", "parent_conv_id", *figures, F.col("ends").alias("ends_sha256"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures[1:], "ends_sha256"]
    above = spines.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = (whole.join(above, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    return inner.select(*columns).union(spines.where("first").select(*columns))
