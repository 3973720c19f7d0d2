"""Shared prefixes of conversations against brute force, on turns made up for the tests."""

import hashlib
import random

import pytest

from tundra.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, turns_left long"


def made_up_turns():
    """Short chats from few phrases, copies of one chat, a long one, NULLs and a repeated row."""
    pick = random.Random(3)
    chats = {c: [(pick.choice("ua"), pick.choice(["hi", "né", "", "bye now"])) for _ in range(pick.randint(1, 4))] for c in range(40)}
    chats |= {c: [("u", "hi"), ("a", "same answer")] for c in range(100, 160)}
    chats[200] = [("u", f"turn {k % 7}") for k in range(300)]
    rows = [(c, k, r, t, 0) for c, chat in chats.items() for k, (r, t) in enumerate(chat)]
    rows += [(300, None, "u", "hi", 1), (300, 1, None, None, 1), (300, 1, None, None, 1), (None, 0, "u", "hi", 1)]
    chats |= {300: [("u", "hi"), ("", ""), ("", "")], 301: [], 302: []}
    return chats, rows


def brute_force(chats):
    members = {}
    for c, chat in sorted(chats.items()):
        for d in range(len(chat) + 1):
            members.setdefault(tuple(chat[:d]), []).append(c)
    leaves, saved, children = ({p: 0 for p in members} for _ in range(3))
    for p, own in members.items():
        children[p[:-1]] = children.get(p[:-1], 0) + (len(p) > 0)
        is_leaf = not any(len(chats[c]) > len(p) for c in own)
        for d in range(len(p) + 1):
            leaves[p[:d]] += is_leaf
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1]) if p else 0
    return sorted((own[0], len(p), members[p[:-1]][0] if p else None, len(own), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in own if len(chats[c]) == len(p)).encode()).hexdigest())
                  for p, own in members.items())


@pytest.mark.parametrize("shard_turns", [200_000, 25, 1])
def test_tries_match_brute_force(spark, shard_turns):
    chats, rows = made_up_turns()
    ids = spark.createDataFrame([(c,) for c in (*chats, None)], "conv_id long")
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns).collect()
    assert sorted(map(tuple, found)) == brute_force(chats)


def test_no_conversations(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
