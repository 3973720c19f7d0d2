"""Benchmark questions of all kinds, copied and changed, in documents made up for the tests."""

import random

from tundra.llm import templates
from tundra.llm.common import with_chance

QUESTIONS = {
    1: "What is the capital city of France?",
    2: "12 + 7 - 3 * 4 + 8 / 2 - 9 = ?",
    3: "Compute 3 4 5 6 7 8 9 10 11 12",
    4: "Who wrote it?",
    5: "A farmer has 12 cows and sells 5 of them on Monday before he buys 3 sheep. How many animals does the farmer own now?",
}


def made_up_documents():
    pick = random.Random(1)
    filler = lambda n: " ".join(pick.choice("some other words that stand around the question here and there".split()) for _ in range(n))
    rows = [(i, f"{filler(20)}. {q} {filler(20)}") for i, q in QUESTIONS.items()]
    rows += [(10, filler(200)), (11, QUESTIONS[5].replace("12", "31").replace("5", "17")), (12, QUESTIONS[2].replace("7", "6")),
             (13, None), (14, ""), (15, "what is the capital -- city of Spain")]
    return rows


def test_short_and_numeric_questions_are_found(spark):
    docs = spark.createDataFrame([(*r, 0, 0) for r in made_up_documents()], "doc_id long, text string, row int, size int")
    asked = spark.createDataFrame([*QUESTIONS.items(), (8, None), (9, " ?! ")], "item_id long, text string")
    found = templates.find_templates(docs, asked).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, i) for i in QUESTIONS), (11, 5), (15, 1)}
    assert {r.doc_id for r in found if r.changed_slots} == {11, 15} and len(found) == len(QUESTIONS) + 2


def test_every_question_is_found_word_for_word(spark):
    pick = random.Random(2)
    word = lambda: pick.choice([str(pick.randint(1, 99)), pick.choice(["Anna", "Peter"]), *["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(3)]])
    asked = [(i, " ".join(word() for _ in range(pick.randint(1, 14)))) for i in range(60)]
    docs = [(i, f"zz yy. {q}. xx ww") for i, q in asked]
    found = templates.find_templates(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string"))
    assert {i for i, _ in asked} <= {r.doc_id for r in found.collect() if r.doc_id == r.item_id}


def test_only_listed_rows_may_be_known(spark):
    known = spark.range(0, 3000, 3).selectExpr("xxhash64(id) as k")
    found = {r.id: r.listed for r in with_chance(spark.range(3000).selectExpr("id", "xxhash64(id) as k"), templates.F.col("k"), known, templates.F.col("k"), 4).collect()}
    assert all(found[i] for i in range(0, 3000, 3)) and sum(found.values()) < 1100
    assert not any(r.listed for r in with_chance(spark.range(9), templates.F.col("id"), known.limit(0), templates.F.col("k")).collect())
