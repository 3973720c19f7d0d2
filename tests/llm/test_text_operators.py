"""The text operators against brute force on small rows made up for the tests, odd ones included."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tundra.llm import archives, language, line_windows, packing, prediction, quality, simhash, suffixes, templates, units

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdeéghilmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n)]


def rows():
    """Copies, near copies, a shared passage, NULLs, an empty and a blank text, a repeated row."""
    base, passage = " ".join(words(1, 120)), " ".join(words(2, 60))
    texts = [base, base, base.replace(words(1, 120)[5], "changed"), passage, " ".join(words(3, 40)) + "\n" + passage + "\nend",
             "one line here\nsecond line here\nthird line here\nown", "x\none line here\nsecond line here\nthird line here\ny",
             None, "", " \t\n", "aaaaaaaaaa" * 12, "aaaaaaaaaa" * 13, "ß ΑΣ. İ, <|endoftext|>", " ".join(words(4, 3000))]
    made = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    return [*made, made[4], (100, base, None, None, 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def model():
    return packing.tokenizer_model()


@pytest.mark.parametrize("crowd", [1 << 16, 1])
def test_earlier_strings_match_brute_force(docs, crowd):
    seen, expected = {}, {}
    for doc, text in sorted({(r[0], r[1]) for r in rows()}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[s:s + 50] for s in range(len(data) - 49)]
        for s, string in enumerate(own):
            if string in seen:
                gone[s:s + 50] = b"\1" * 50
        seen.update(dict.fromkeys(own))
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    found = suffixes.remove_earlier_strings(docs, crowd=crowd).collect()
    assert len(found) == len(rows())
    assert all(tuple(r)[1:5] == expected[r.doc_id] for r in found)


def test_previous_factors_match_brute_force():
    pick = random.Random(3)
    for _ in range(200):
        made = sorted((bytes(pick.choice(b"ab") for _ in range(6)), pick.randrange(8)) for _ in range(pick.randrange(1, 40)))
        pick.shuffle(made)
        made.sort(key=lambda m: m[0])
        strings, doc = np.array([m[0] for m in made], "S6"), np.array([m[1] for m in made])
        common = lambda a, b: len(os.path.commonprefix([a, b]))
        longest = [max([common(a, b) for b, e in made if e < d], default=0) for a, d in made]
        for enough in (1, 4, 6):
            found = suffixes.previous_factors(doc, suffixes.shared_bytes(strings, 6), enough)
            assert found.tolist() == [n if n >= enough else 0 for n in longest]


def test_many_texts_around_one_common_piece(spark):
    common = " ".join(words(6, 9))[:45]
    texts = [f"{' '.join(words(k % 40 + 50, 20))} {common} {' '.join(words(k % 7 + 100, 20))}" for k in range(120)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    few, many = ({tuple(r) for r in suffixes.remove_earlier_strings(made, crowd=n).drop("spans").collect()} for n in (3, 1 << 16))
    seen, removed = set(), {}
    for doc, text in enumerate(texts):
        own = [text.encode()[s:s + 50] for s in range(len(text.encode()) - 49)]
        removed[doc] = len({b for s, x in enumerate(own) if x in seen for b in range(s, s + 50)})
        seen.update(own)
    assert few == many and {r[0]: r[2] for r in many} == removed


def test_repeated_units_keep_the_first(docs):
    found = units.repeated_units(docs, min_words=20)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(1, 0), (100, 0), (4, 3)}
    cut = {r.doc_id: r.text for r in units.without_units(docs, found).collect()}
    assert cut[1] == "" and cut[4].endswith("\n\nend") and cut[7] is None and cut[0] == rows()[0][1]


def test_repeated_line_windows(docs):
    found = {r.doc_id: r for r in line_windows.remove_repeated_windows(docs).collect()}
    assert found[6].text == "x\ny" and [tuple(s) for s in found[6].removed_lines] == [(1, 4)]
    assert found[5].text == rows()[5][1] and found[7].text is None and not found[4].removed_lines


def test_blank_lines_around_a_line_do_not_repeat_it(spark):
    made = spark.createDataFrame([(1, "\n\nonly once\n\n"), (2, "a\n\nb\nc"), (3, "\na\nb\nd")], "doc_id long, text string")
    assert all(not r.removed_lines for r in line_windows.remove_repeated_windows(made).collect())


def test_the_first_of_overlapping_windows_stays(spark):
    made = spark.createDataFrame([(1, "\n".join("a" * 5)), (2, "\n".join(["b"] * 7)), (3, "b\nb\nb")], "doc_id long, text string")
    assert [r.text for r in line_windows.remove_repeated_windows(made).orderBy("doc_id").collect()] == ["\n".join("a" * 5), "b\nb\nb", ""]


def test_fingerprints_link_all_pairs_within_distance(docs):
    found = simhash.near_duplicate_components(docs).collect()
    prints = {r.doc_id: r.print & (1 << 64) - 1 for r in found}
    groups = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    assert {r.doc_id: r.component_id for r in found} == groups
    kept = [r.doc_id for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(kept) == sorted(set(groups.values()))


def test_links_are_those_of_all_pairs(spark):
    pick = random.Random(11)
    centres = [pick.getrandbits(64) | 1 << 63 for _ in range(30)]
    flipped = [c ^ (1 << 63 if k % 2 else 0) ^ sum(1 << b for b in pick.sample(range(63), k % 5)) for c in centres for k in range(6)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in (*centres, *flipped)})
    groups = list(range(len(values)))
    for a, x in enumerate(values):
        for b, y in enumerate(values[:a]):
            if ((x ^ y) & (1 << 64) - 1).bit_count() <= 4:
                groups = [groups[b] if g == groups[a] else g for g in groups]
    prints = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "print long, id long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(prints, 4)).collect()}
    least = {g: groups.index(g) for g in groups}
    assert {i: found.get(i, i) for i in range(len(values))} == {i: least[g] for i, g in enumerate(groups)}
    assert len(set(groups)) < len(values) - 60


def test_slices_of_a_crowded_block_stay_connected(spark):
    pick = random.Random(5)
    values = sorted({sum(1 << pick.randrange(20) for _ in range(3)) for _ in range(200)})
    prints = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "print long, id long")
    whole, sliced = ({frozenset((r.node, r.component)) for r in simhash.connected_components(
        simhash.near_links(prints, 4, slice_rows=n)).collect()} for n in (4096, 16))
    assert whole == sliced


def test_packed_ids_and_gapless_sequences(docs, model):
    found = packing.pack_documents(docs.where("doc_id < 100").dropDuplicates(["doc_id"]), model, size=256).collect()
    tokenizer = packing.Tokenizer.from_str(model)
    for doc, text, *_ in rows()[:14]:
        pieces = sorted((p for p in found if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = Counter()
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>x\r\n\r\nWARC/1.1\r\n</p>"), (2, None, "same"), (3, "http://c", "same"), (4, "u", None), (5, "u", ""), (3, "http://c", "same")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    found = archives.read_archives(spark, f"{tmp_path}/w").collect()
    assert len(found) == len(pages)
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 22, "response", None), (2, 4, "response", None), (3, 4, "revisit", 2), (4, 0, "response", None), (5, 0, "revisit", 4)}


def test_quality_figures_match_brute_force(docs):
    for r in quality.judge_documents(docs).collect():
        text = dict((x[0], x[1]) for x in rows())[r.doc_id] or ""
        own = text.encode().split()
        threes = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        repeated = {i + k for i in range(len(own) - 2) if threes[tuple(own[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), len(b"".join(own).decode()), len(repeated))


def test_boilerplate_depletes_a_document(spark):
    line = " ".join(words(9, 60))
    made = [(i, f"{line}\n{' '.join(words(i + 50, 200 if i else 5))}", "en", "host", 0) for i in range(30)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert not kept[0] and all(kept[i] for i in range(1, 30))


def test_boilerplate_on_large_and_small_hosts(spark):
    line = " ".join(words(9, 60))
    made = [(i, f"{line}\nown {i}" if i < 25 else f"text {i}", "en", "large", 0) for i in range(600)]
    made += [(1000 + i, f"{line}\nown {i}", "en", "small", 0) for i in range(4)]
    made += [(2000 + i, f"{line}\nown {i}" if i < 4 else f"text {i}", "en", "medium", 0) for i in range(30)]
    found = {r.doc_id for r in quality.judge_documents(spark.createDataFrame(made, SCHEMA)).collect() if r.boilerplate_chars}
    assert found == {*range(25), *range(1000, 1004)}


def test_boilerplate_is_cut_from_the_text(spark):
    made = [(i, f"Menu\n\nown {i}\n  MENU \nAll rights\nend {i}\n", "en", None, 0) for i in (0, 1, 2, 3, 3)]
    found = quality.judge_documents(spark.createDataFrame([*made, (None, None, "en", None, 0)], SCHEMA)).collect()
    assert len(found) == 6
    for r in found:
        assert r.text == (None if r.doc_id is None else f"\nown {r.doc_id}\nend {r.doc_id}\n")
        assert [tuple(x) for x in r.removed_lines] == ([] if r.doc_id is None else [(0, 1), (3, 5)])
        assert r.boilerplate_chars == (0 if r.doc_id is None else 18)


def test_word_baseline_and_model_probabilities(docs):
    training = docs.where("doc_id % 2 = 0")
    seen = Counter(w for r in training.collect() for w in prediction.tokens(r.text))
    total = sum(seen.values())
    whole = math.log10(total + 0.1 * (len(seen) + 1))
    for r in prediction.score_documents(docs.select("doc_id", "text"), training, max_words=5).collect():
        own = prediction.tokens(dict((x[0], x[1]) for x in rows())[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(seen[w] + 0.1) - whole for w in own))


def test_scores_count_every_sequence_however_few_are_broadcast(docs):
    training = docs.where("doc_id % 2 = 0")
    stream, starts = prediction.byte_stream([prediction.tokens(r.text) for r in training.collect()])
    whole = prediction.Model(*prediction.tally([np.unique(prediction.contexts(stream, a, b)[real], return_counts=True)
                                                for a, b, real in prediction.places(stream, starts)]))
    for limits in ((), (40,)):
        for r in prediction.score_documents(docs.select("doc_id", "text"), training, *limits).collect():
            own, first = prediction.byte_stream([prediction.tokens(dict((x[0], x[1]) for x in rows())[r.doc_id])])
            keys = np.concatenate([prediction.contexts(own, a, b)[real] for a, b, real in prediction.places(own, first)])
            assert r.score == pytest.approx(whole.log_probabilities(keys).sum())


def test_next_byte_probabilities_sum_to_one():
    stream, starts = prediction.byte_stream([prediction.tokens(t) for t in ("abra cadabra abra", "bar", "")])
    parts = [np.unique(prediction.contexts(stream, a, b)[real], return_counts=True) for a, b, real in prediction.places(stream, starts)]
    trie = prediction.Model(*prediction.tally(parts))
    for context in (b"cadab", b"zzzbr", b"zzzzz"):
        keys = np.array([int.from_bytes(context + bytes([x]), "big") for x in range(256)], np.uint64)
        assert (10 ** trie.log_probabilities(keys)).sum() == pytest.approx(1)


def test_languages_held_out(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{data}/documents.parquet").where("lang is not null and n_chars > 200").select("doc_id", "lang")
    right = language.document_languages(spark, data).where("held_out").join(truth, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.95
    blank = language.identify_languages(spark.createDataFrame([(1, None), (2, "123 !")], "doc_id long, text string"), truth.limit(0).withColumn("text", F.lit("")))
    assert {r.lang_pred for r in blank.collect()} == {"und"}


def test_questions_with_other_numbers_are_found(spark):
    ask = "A train leaves the station with {} passengers and stops after {} km where another {} passengers get on board"
    made = [(1, "Intro words. " + ask.format(30, 12, 30)), (2, ask.format(77, 5, 77)), (3, ask.format(1, 2, 3)), (4, None), (5, " ".join(words(8, 50)))]
    found = templates.find_templates(spark.createDataFrame(made, "doc_id long, text string"),
                                     spark.createDataFrame([(9, ask.format(30, 12, 30)), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed_slots > 0) for r in found.collect()} >= {(1, 9, False), (2, 9, True)}
    assert not {r.doc_id for r in found.collect()} & {4, 5}


def test_questions_whose_sentences_start_with_other_names_are_found(spark):
    ask = "{0} has {2} apples. {1} has {3} apples. {0} gives {1} {4} apples. How many apples does {0} have?"
    made = [(1, "Some words before. " + ask.format("Anna", "Peter", 7, 4, 6) + " And after."),
            (3, ask.format("Mary", "John", 5, 3, 2))]
    found = templates.find_templates(spark.createDataFrame(made, "doc_id long, text string"),
                                     spark.createDataFrame([(9, ask.format("Mary", "John", 5, 3, 2))], "item_id long, text string"))
    changed = {r.doc_id: r.changed_slots for r in found.collect()}
    assert changed[1] == 5 and changed[3] == 0


def test_empty_tables(spark, docs, model):
    none = docs.limit(0)
    for result in (suffixes.remove_earlier_strings(none), units.repeated_units(none), line_windows.remove_repeated_windows(none),
                   simhash.near_duplicate_components(none), packing.pack_documents(none, model), quality.judge_documents(none),
                   prediction.score_documents(none.select("doc_id", "text"), none), language.identify_languages(none, none),
                   templates.find_templates(none, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
