"""Repeated units against brute force, on texts made up for the tests."""

import random
import re

from tundra.llm import units


def made_up_texts():
    """Sentences from a small stock, with passages of it inside other lines, and odd rows."""
    pick = random.Random(9)
    word = lambda: "".join(pick.choice("abdeknorst") for _ in range(pick.randint(3, 7)))
    sentence = lambda: " ".join(word() for _ in range(pick.randint(4, 12))).capitalize() + pick.choice([".", "!", ",", ";"])
    passages = [" ".join(sentence() for _ in range(8)) for _ in range(4)]
    rows = []
    for i in range(40):
        parts = [sentence() for _ in range(10)]
        if i % 3 == 0:
            at = pick.randrange(10)
            parts[at] = parts[at][:-1] + " " + pick.choice(passages).replace(" ", pick.choice([" ", "  "])) + " and more"
        rows.append((i, pick.choice([" ", "\n"]).join(parts)))
    rows += [(50, "中文没有空格，但是也会重复。" * 3), (51, "前面。中文没有空格，但是也会重复。" * 2), (52, None), (53, ""), (54, " \n\n"), (None, rows[0][1])]
    return passages, rows + [rows[3], (1, rows[3][1])]


def brute_force(rows, min_words):
    cut = re.compile(units.CLAUSES)
    texts = sorted({r for r in rows if r[1]}, key=lambda r: (r[0] is not None, r[0] or 0))
    own = {r: list(units.units_of(r[1], cut)) for r in texts}
    first = {}
    for r in texts:
        for start, _, _, digest in own[r]:
            first.setdefault(digest, (r, start))
    found = set()
    for r in texts:
        run = []
        for u in (*own[r], None):
            if u and first[u[3]] != (r, u[0]):
                run.append(u)
                continue
            if sum(x[2] for x in run) >= min_words:
                found |= {(r[0], r[1][s:e], s, e, n, first[d][0][0], first[d][1]) for s, e, n, d in run}
            run = []
    return found


def test_repeats_match_brute_force(spark):
    passages, rows = made_up_texts()
    rows = [r for r in rows if r != (1, rows[3][1])]  # which of two texts with one id is first isn't defined
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, version int")
    text = dict(rows)
    found = units.repeated_units(docs, min_words=20).collect()
    assert {(r.doc_id, text[r.doc_id][r.start:r.end], r.start, r.end, r.n_words, r.first_doc_id, r.first_start) for r in found} == brute_force(rows, 20)
    rest = units.without_units(docs, units.repeated_units(docs, min_words=20))
    assert rest.columns == docs.columns and rest.count() == len(rows)
    removed = {}
    for r in found:
        removed.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    for r in rest.collect():
        whole = text[r.doc_id]
        assert r.text == (whole and "".join(c for k, c in enumerate(whole) if k not in removed.get(r.doc_id, ())))


def test_passages_inside_lines_are_found_once(spark):
    passages, rows = made_up_texts()
    rest = units.without_units(docs := spark.createDataFrame(rows[:40], "doc_id long, text string"), units.repeated_units(docs)).collect()
    for passage in passages:
        inner = " ".join(re.split(r"(?<=[.!,;]) ", passage)[1:-1])
        holders = [i for i, t in rows[:40] if inner in " ".join(t.split())]
        left = [r.doc_id for r in rest if inner in " ".join(r.text.split())]
        assert left == holders[:1]


def test_rows_that_share_an_id_are_cut_one_by_one(spark):
    line = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(1, line), (2, "own text"), (2, f"a\n{line}")], "doc_id long, text string")
    assert sorted(r.text for r in units.without_units(docs, units.repeated_units(docs)).collect()) == ["a\n", "own text", line]
