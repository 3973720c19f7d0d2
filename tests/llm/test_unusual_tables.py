"""Columns with clashing names, very long texts and the corpus pipeline, on rows made up for the tests."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tundra.llm import language, line_windows, packing, prediction, quality, simhash, suffixes, templates, units

CLASHING = ["id", "row", "key", "n", "at", "part", "code", "doc", "s", "score", "found", "listed", "unit", "lines", "start",
            "others", "rare", "host", "kept", "hash", "text_sha", "position", "digest", "line", "size", "bits", "block"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeghilmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def plain(spark):
    texts = [prose(1, 90), prose(1, 90), prose(2, 30) + "\n" + prose(1, 90), None, "", prose(3, 70)]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long").checkpoint()


OPERATORS = {
    "units": lambda docs: units.without_units(docs, units.repeated_units(docs)),
    "suffixes": suffixes.remove_earlier_strings,
    "line windows": line_windows.remove_repeated_windows,
    "scores": lambda docs: prediction.score_documents(docs, docs, 5, 5),
    "packing": lambda docs: packing.pack_documents(docs, packing.tokenizer_model()),
    "fingerprints": lambda docs: simhash.one_of_each_group(docs, shingle_words=4, distance=4),
    "languages": lambda docs: language.identify_languages(docs, docs),
    "quality": quality.judge_documents,
    "templates": lambda docs: templates.find_templates(docs, docs.selectExpr("doc_id as item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_change_nothing(plain, name):
    extra = plain.selectExpr("*", *(f"'other' as `{c}`" for c in CLASHING))
    expected, found = OPERATORS[name](plain), OPERATORS[name](extra)
    assert len(set(found.columns)) == len(found.columns)
    assert set(expected.columns) <= set(found.columns)
    def content(df):
        return Counter(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.select(*expected.columns).collect())
    assert content(found) == content(expected)


def test_sequences_of_a_long_text_are_counted_in_slices():
    text = prose(4, 3000) + " É"
    b = f" {text.lower()} ".encode()
    hashed = [((b[i] << 16 | b[i + 1] << 8 | b[i + 2]) * 2654435761 % 2**32) >> 16 for i in range(len(b) - 2)]
    for size in (1000, len(b) - 2, 1 << 20):
        assert (language.features(text, size) == np.bincount(hashed, minlength=language.FEATURES)).all()


def test_memory_for_a_long_text_is_bounded():
    text = prose(5, 1000) * 2000
    likely = np.full((language.FEATURES, 20), 1 / language.FEATURES)
    tracemalloc.start()
    n = language.features(text)
    at = np.flatnonzero(n)
    language.languages_of(likely[at], n[at], 3.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 10_000_000 and peak < 6 * len(text)


def test_a_rare_sequence_in_most_texts(spark):
    """Every text repeats a passage that no training text has; each gets the same score as alone."""
    passage = prose(7, 40)
    training = spark.createDataFrame([(1, prose(8, 300))], "doc_id long, text string")
    many = spark.createDataFrame([(i, passage) for i in range(500)], "doc_id long, text string")
    scores = {round(r.score, 6) for r in prediction.score_documents(many, training, 5, 5).collect()}
    alone = prediction.score_documents(many.limit(1), training).first().score
    assert scores == {round(alone, 6)}


def test_pipeline(spark, tmp_path):
    """Made-up documents: copies and benchmark questions go, the others stay whole."""
    question = "Which of the four rivers named above carries the most water past the old harbour in spring?"
    clean = {i: prose(100 + i, 120) for i in range(20)}
    passage = "\n".join(prose(200 + k, 12) for k in range(6))
    texts = [*clean.items(), (30, clean[3]), (31, clean[4] + " end"), (32, prose(300, 60) + "\n" + question + "\n" + prose(301, 60)),
             (33, prose(302, 80) + "\n" + passage), (34, prose(303, 80) + "\n" + passage + "\nlast"), (35, None), (36, ""), (37, "12 34")]
    rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in texts] + [(None, None, None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {*clean, 33, 34}

    tokenizer = Tokenizer.from_str(packing.tokenizer_model())
    whole = {**clean, 33: dict(texts)[33], 34: prose(303, 80) + "\nlast"}
    lengths = Counter()
    for p in pieces:
        lengths[p.doc_id] += p.length
    assert lengths == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in whole.items()}


def test_pipeline_on_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
