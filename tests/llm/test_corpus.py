"""Corpus operators on small rows made up for the test, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from anomark.llm import (boosting, byte_bpe, exact_dedup, language, licenses, masked_lm, mixing, personal_data, quality,
                         simhash, text, toxicity, xxh)
from anomark.llm.components import connected_components
from anomark.llm.cuckoo import CuckooIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string"
ENGLISH = "the cat and the dog were with that other thing in this house when it was cold"
FRENCH = "le chat et le chien dans la maison avec une autre chose quand il pleut sur les toits"


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, long and repeated texts; two columns clash with internal names."""
    texts = [None, "", " \n\t", ENGLISH, ENGLISH.replace(" ", "  "), ENGLISH + " x", FRENCH, "word " * 3000, "a b", "a\x0bb",
             "Mail jo@ex.org or +1 (743) 555-3824, 10.0.0.1, 4111 1111 1111 1111!", "é" * 50, "it's 'll  \n x" * 40]
    rows = [(i, t, None if i % 4 == 0 else "en", [None, "b", "a"][i % 3], 1, "s", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_hashes_agree_with_the_library():
    words = [b"x" * n for n in range(70)] + [bytes(range(n, n + 40)) for n in range(50)]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words) + b"\0" * text.PAD, np.uint8)
    got = xxh.xxh64(data, ends - [len(w) for w in words], ends)
    assert got.tolist() == [xxhash.xxh64_intdigest(w, 42) for w in words]


def test_cuckoo_index_inserts_deletes_and_grows():
    rng = np.random.default_rng(0)
    digests = rng.integers(0, 1 << 62, (9000, 4)).astype(np.uint64)
    index = CuckooIndex(buckets=16)
    keys = np.arange(len(digests))
    index.merge(np.vstack([digests, digests[:100]]), np.concatenate([keys, keys[:100] - 500]), np.ones(9100, np.int64))
    assert len(index) == 9000 and (index.find(digests) >= 0).all()
    index.delete(digests[:8000])
    assert len(index) == 1000 and (index.find(digests[:8000]) == -1).all() and (index.find(digests[8000:]) >= 0).all()
    index.merge(digests[:10], keys[:10], np.ones(10, np.int64))
    assert len(index) == 1010


def test_exact_duplicates(docs):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts_of(docs).items()}
    found = by_id(exact_dedup.exact_duplicates(docs))
    for i, t in texts.items():
        same = [j for j in texts if texts[j] == t]
        assert tuple(found[i]) == (i, min(same), len(same), min(same) == i, hashlib.sha256(t.encode()).hexdigest())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(99, i) for i in range(40, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(1, 21)}, **{i: 40 for i in [*range(41, 60), 99]}}


def test_near_links_reach_what_all_pairs_reach(spark):
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(0, 1 << 62, 30)}
    for x in list(prints):  # chains of one and two flipped bits
        for _ in range(4):
            x ^= (1 << int(rng.integers(0, 62))) | (1 << int(rng.integers(0, 62)))
            prints.add(x)
    root = {x: x for x in prints}
    for _ in prints:
        for x in prints:
            root[x] = min(root[y] for y in prints if (x ^ y).bit_count() <= 2)
    found = connected_components(simhash.near_links(spark.createDataFrame([(x,) for x in prints], "fingerprint long")))
    assert {r["node"]: r["root"] for r in found.collect()} == {x: r for x, r in root.items() if r != x}


def test_missing_and_repeated_keys(spark):
    other = FRENCH + " encore"
    rows = [(3, ENGLISH), (5, ENGLISH), (5, FRENCH), (None, ENGLISH), (None, other), (None, other), (7, None)]
    docs = spark.createDataFrame([(k, t, "s", "x", "x") for k, t in rows],
                                 "doc_id long, text string, source string, id string, mark string")
    kept = [(3, ENGLISH), (5, FRENCH), (None, other), (None, other), (7, None)]
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns
        assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(
            map(str, spark.createDataFrame(kept, "doc_id long, text string").collect()))
    groups = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert groups == {(3, 3, 3, True), (5, 3, 3, False), (None, 3, 3, False), (5, 5, 1, True), (None, None, 2, True), (7, 7, 1, True)}
    near = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert near == {(3, 3), (5, 3), (None, 3), (5, 5), (None, None), (7, 7)}
    assert mixing.mix_sources(docs).columns == docs.columns and mixing.repetitions(docs).count() == len(rows)


def test_near_duplicates_keep_every_row(docs):
    found = by_id(simhash.near_duplicates(docs))
    assert len(found) == 13 and {found[i]["component_id"] for i in (0, 1, 2)} == {0}
    assert found[0]["fingerprint"] == 0 and found[4]["component_id"] == found[3]["doc_id"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_mixing(docs):
    found = by_id(mixing.repetitions(docs))
    for i, t in texts_of(docs).items():
        assert found[i]["size"] == len(re.findall(text.WORD, t)) and 0 <= found[i]["copies"] <= 3
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in found.values())
    assert mixing.repetitions(docs.limit(0)).count() == 0


def test_targets_are_filled_up_to_their_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 300), (None, 0)], "source string, source_size long")
    # 810 words at 5 : 2 : 1 : 5; "a" stops at 30, the empty source at 0, and 780 are left at 2 : 1.
    assert {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()} == pytest.approx(
        {"a": 30, "b": 520, "c": 260, None: 0})


def test_tokens_do_not_depend_on_chunks(docs):
    vocabulary = byte_bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = {i: vocabulary.encode(t) for i, t in texts_of(docs).items()}
    for chunk, overlap in ((1 << 16, 1 << 10), (64, 24), (40, 8)):
        ids = byte_bpe.encode(docs, vocabulary, chunk=chunk, overlap=overlap)
        got = by_id(ids.select("doc_id", "ids", byte_bpe.decode("ids", vocabulary, docs.sparkSession).alias("back")))
        assert {i: bytes(r["ids"]) for i, r in got.items()} == expected
        assert {i: bytes(r["back"]).decode() for i, r in got.items()} == texts_of(docs)


def test_language_of_held_out_texts(spark, docs):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.permutation(s.split())[:9].tolist()), lang)
            for i in range(100) for s, lang in ((ENGLISH, "en"), (FRENCH, "fr"))]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = by_id(docs.select("doc_id", language.identify("text", model).alias("l")))
    assert [found[i]["l"]["lang"] for i in (0, 1, 2, 3, 6)] == ["und", "und", "und", "en", "fr"]
    assert language.keep_identified(docs, model).columns == docs.columns
    assert language.fit(docs.where("lang IS NULL")) is None
    assert docs.select(language.identify("text", None)["lang"]).distinct().collect()[0][0] == "und"


def test_a_rare_language_is_learnt(spark):
    rng = np.random.default_rng(6)
    spanish = "el gato y el perro estaban con aquella otra cosa en esta casa cuando hacía frío"
    rows = [(i, " ".join(rng.permutation(s.split())[:9].tolist()), lang)
            for i, (s, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr")] * 6000 + [(spanish, "es")] * 3)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["en", "es", "fr"]
    found = by_id(spark.createDataFrame([(0, spanish), (1, ENGLISH), (2, FRENCH)], "doc_id long, text string")
                  .select("doc_id", language.identify("text", model).alias("l")))
    assert [(found[i]["l"]["lang"], found[i]["l"]["accepted"]) for i in range(3)] == [("es", True), ("en", True), ("fr", True)]


def test_personal_data(docs):
    found = personal_data.find(docs, None).withColumn("all", personal_data.written("spans"))
    at = texts_of(docs)[10].index
    expected = [("email", "jo@ex.org"), ("phone", "+1 (743) 555-3824"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert by_id(found)[10]["all"] == ",".join(f"{k}:{at(v)}:{at(v) + len(v)}" for k, v in expected)
    assert by_id(personal_data.redact(docs, None))[10]["text"] == "Mail <email> or <phone>, <ip>, <card>!"


def test_personal_data_in_other_forms(spark):
    rng = np.random.default_rng(9)
    # All addresses and numbers are made up for the test.
    sure = ["+1 ({}) 555-{}", "jo.{}@mail{}.example.com", "10.1.0.7", "4111 1111 1111 1111"]
    rows = [(i, f"the cat {sure[i % 4].format(rng.integers(200, 999), rng.integers(1000, 9999))} was there") for i in range(400)]
    rows += [(i, f"the dog ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)} was there") for i in range(400, 600)]
    model = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [("phone", "(212) 555-0123"), ("phone", "212-555-0123"), ("email", "jo [at] ex [dot] org"), ("ip", "10[.]0[.]0[.]1"),
             ("card", "4111.1111.1111.1111")]
    plain = ["2024-05-17", "17/05/2024", "1.234.567", "999[.]0[.]0[.]1", "4111.1111.1111.1112"]
    texts = [(i, f"and a {v} in it") for i, v in enumerate([v for _, v in found] + plain)]
    spans = by_id(personal_data.find(spark.createDataFrame(texts, "doc_id long, text string"), model)
                  .withColumn("all", personal_data.written("spans")))
    assert [spans[i]["all"] for i in range(len(texts))] == [f"{k}:6:{6 + len(v)}" for k, v in found] + [""] * len(plain)


def test_many_addresses_in_one_text(spark):
    parts = [f"10.{i // 250 % 250}.{i % 250}.7" + ("é " if i % 3 else " é ") for i in range(100_000)]
    docs = spark.createDataFrame([(0, "".join(parts)), (1, "")], "doc_id long, text string")
    began = time.monotonic()
    found = by_id(personal_data.find(docs, None).select("doc_id", personal_data.written("base").alias("base")))
    assert time.monotonic() - began < 90
    at, spans = 0, []
    for part in parts:
        spans.append(f"ip:{at}:{at + len(part.split('é')[0].strip())}")
        at += len(part)
    assert found[0]["base"].split(",") == spans and found[1]["base"] == ""


def test_licenses_with_a_missing_word(spark):
    line = "x.\nThis work is licensed under the GNU Public License, version 3. é"
    rows = [(1, line), (2, None), (3, "nothing of the kind is licensed"), (4, "é RELEASED under the\nMIT license")]
    found = by_id(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    (notice,) = found[1]["licenses"]
    assert notice["license"] == "GPL-3.0" and 0.8 <= notice["coverage"] < 1
    assert line[notice["start"]:notice["end"]] == "This work is licensed under the GNU Public License, version 3"
    assert not found[2]["licenses"] and not found[3]["licenses"]
    assert [(n["license"], n["start"]) for n in found[4]["licenses"]] == [("MIT", 2)]


def test_variants_of_a_license_are_told_apart(spark):
    lines = {"under the GNU General Public License, version 2": "GPL-2.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
             "Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0", "the Mozilla Public License 2.0": "MPL-2.0",
             "the GNU Lesser General Public License, version 2.1": "LGPL-2.1", "Licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND-3.0",
             "under the GNU Affero General Public License v3": "AGPL-3.0", "Creative Commons CC0 1.0 Universal": "CC0-1.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "GPL-2.0",
             "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    found = by_id(licenses.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    assert [[n["license"] for n in found[i]["licenses"]] for i in range(len(lines))] == [[name] for name in lines.values()]


def test_masked_model_prefers_the_order_it_learnt(spark):
    lines = [(i, " ".join(["red green blue white"] * 60)) for i in range(40)]
    docs = spark.createDataFrame(lines, "doc_id long, text string").coalesce(1)
    model = masked_lm.fit(docs)
    test = spark.createDataFrame([(0, "red green blue white red green blue white"), (1, "white red red blue green white blue green"),
                                  (2, None)], "doc_id long, text string")
    found = by_id(test.select("doc_id", masked_lm.score("text", model).alias("s")))
    assert found[0]["s"]["log_probability"] > found[1]["s"]["log_probability"] + 5
    assert tuple(found[2]["s"]) == (0, 0.0)


def test_rare_words_score_by_their_counts_and_above_invented_ones(spark):
    rng = np.random.default_rng(6)
    names = [f"word{n}" for n in range(2000)]
    rows = [(i, " ".join(["the", "of"] * 10 + rng.choice(names, 60).tolist() + ["sometimes"] * 3 + ["seldom"] * (i % 50 == 0))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = masked_lm.fit(docs)
    counts = masked_lm.count_words(docs.select(text.bounded("text").alias("text")))
    assert counts.sum() == sum(len(t.split()) for _, t in rows)
    # "qzorvel" is invented for the test and stands in no document.
    test = spark.createDataFrame(list(enumerate(["word7", "seldom", "qzorvel"])), "doc_id long, text string")
    scores = [r["s"]["log_probability"] for _, r in sorted(by_id(test.select("doc_id", masked_lm.score("text", model).alias("s"))).items())]
    assert min(scores[:2]) > scores[2] + 1


def test_the_scores_of_all_words_are_a_distribution():
    words = masked_lm.Vocabulary.of(np.bincount([5, 5, 5, 9, 70, 70], minlength=1 << masked_lm.CELL_BITS))
    classes = words.classes(np.arange(1 << masked_lm.CELL_BITS))
    sums = np.bincount(classes, np.exp(words.log_share.astype(float)), masked_lm.CLASSES)
    assert np.allclose(sums[np.unique(classes)], 1, atol=1e-3)


def test_masked_model_without_words(spark):
    docs = spark.createDataFrame([(0, None), (None, " ")], "doc_id long, text string")
    for rows in (docs, docs.where("false")):
        scores = docs.select(masked_lm.score("text", masked_lm.fit(rows)).alias("s")).collect()
        assert [tuple(r["s"]) for r in scores] == [(0, 0.0)] * 2


def test_toxicity_from_examples_and_unlabelled_text(spark):
    rng = np.random.default_rng(4)
    # "grolk" and "vermp" are insults made up for the test.
    rows = [(i, " ".join(rng.choice(ENGLISH.split(), 12).tolist() + [["grolk", "vermp"][i % 2]] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 300"), docs.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("toxic", toxicity.score("text", model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == bool(r["toxic"]) for r in found]) > 0.95


def test_short_and_rare_insults_count(spark):
    rng = np.random.default_rng(5)
    # Made up for the test: "gom" is short, and each of the 40 longer insults stands in about one toxic text of forty.
    insults = ["gom"] + [f"{a}{b}rk" for a in ("bl", "sn", "dr", "kw", "pf") for b in ("a", "e", "i", "o", "u", "oo", "ee", "ai")]
    rows = [(i, " ".join(rng.choice([f"word{n}" for n in range(500)], 40).tolist() + [insults[i // 5 % 41] + "!"] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 2000"), docs.where("doc_id < 2000"))
    found = docs.where("doc_id >= 2000").select("toxic", toxicity.score("text", model).alias("p")).collect()
    assert np.mean([r["p"] >= 0.5 for r in found if r["toxic"]]) > 0.9
    assert np.mean([r["p"] < 0.5 for r in found if not r["toxic"]]) > 0.95


def test_toxicity_without_examples(docs):
    labels = docs.selectExpr("doc_id", "0 AS toxic")
    assert toxicity.fit(docs, labels) is None and toxicity.fit(docs, labels.where("false")) is None
    assert {r["p"] for r in docs.select(toxicity.score("text", None).alias("p")).collect()} == {0.0}


def test_quality_counts(docs):
    for t in texts_of(docs).values():
        words = re.findall(text.WORD, t)
        windows = list(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)} if len(words) < 500 else set(range(len(words)))
        counts = dict(zip(quality.COUNTS, quality.text_counts(t.encode())))
        assert (counts["n_words"], counts["word_chars"], counts["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    judged = by_id(quality.judge(docs, None))
    assert judged[0]["base_failed"] and not judged[7]["kept"]


def test_wrong_quality_labels_do_not_let_bad_documents_through(spark):
    rng = np.random.default_rng(8)
    # Made up for the test: bad documents are full of symbols, and one in fifty of them is labelled as good.
    rows = [(i, " ".join(rng.choice([f"word{n}" for n in range(900)], 80).tolist() + ["#$%"] * (40 * (i % 2))), int(i % 2 == 0 or i % 100 == 1))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs)
    kept = {r["doc_id"] for r in quality.judge(docs, model).where("kept").collect()}
    assert kept == set(range(0, 3000, 2))
    assert model.bad_kept == 0 and model.bad_seen > 200


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, (4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(8 * x[:, 0]) + x[:, 1] ** 2 > 0.3).astype(float)
    trees = boosting.fit_trees(x[:3000], y[:3000], monotone={0: 1})
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    line = np.zeros((200, 3))
    line[:, 0] = np.linspace(-1, 1, 200)
    assert (np.diff(trees.margin(line)) >= -1e-9).all()


def test_row_slices_cover_all_rows():
    column = pa.array(["ab", "", None, "x" * 50, "y"]).slice(1)
    assert [v for part in text.row_slices(column, 10) for v in part.to_pylist()] == column.to_pylist()
