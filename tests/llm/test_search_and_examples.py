"""Infilling examples, ranked search and piece ids, against plain Python on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from anomark.llm import byte_bpe, infill, piece_bpe, queries, ranked_search

SCHEMA = "doc_id long, text string, ids string, n string"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, long, tied, repeated and marked texts; a null key and repeated keys."""
    rng = random.Random(3)
    words = ["red", "Green", "BLUE", "white", "été", "日本", "42", "x\u0000y", "▁", "😀", "it's"]
    texts = [None, "", " \n\t", "a", "é", "😀", "<P>x", "red red red", "red red red", "x" * 9000, "word " * 3000, "  a  b\r\n"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)]
    rows = [(None if i == 20 else i - i % 2 if i > 150 else i, t, "s", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def example(key, text):
    text, h = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return key, len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return key, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return key, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilling_examples(docs):
    made = docs.select("doc_id", "text", infill.rearranged("text", "doc_id").alias("e"))
    assert rows_of(made.select("doc_id", "e.*")) == sorted((example(r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    back = made.select("text", infill.restored("e.output", "e.form").alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in back)
    assert {r["form"] for r in made.select("e.form").collect()} == {"plain", "psm", "spm"}
    assert docs.limit(0).select(infill.rearranged("text", "doc_id")).count() == 0


def ranking(docs, items, top=10):
    counts = [(key, Counter(TERM.findall((text or "").translate(SMALL)))) for key, text in docs]
    counts = [(key, c, sum(c.values())) for key, c in counts if c]
    size, total = len(counts), sum(n for _, _, n in counts)
    df = Counter(term for _, c, _ in counts for term in c)
    out = []
    for item, text in items:
        wanted, scores = TERM.findall((text or "").translate(SMALL)), []
        for key, c, n in counts:
            m = 100 - 75 + 75 * n * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            scores += [(-score, key is None, key)] * (score > 0)
        out += [(item, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("visit", [1, 256])
def test_ranked_documents(spark, docs, monkeypatch, visit):
    monkeypatch.setattr(ranked_search, "FIRST_VISIT", visit)
    items = [(1, "red Red green"), (2, "été, 日本 42!"), (3, None), (4, "nowhere"), (5, "word"), (None, "blue it's x y"), (7, "white 😀")]
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    plain = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert rows_of(ranked_search.ranked_documents(docs, asked)) == ranking(plain, items)
    assert rows_of(ranked_search.ranked_documents(docs, asked, top=3)) == ranking(plain, items, 3)
    monkeypatch.setattr(ranked_search, "BLOCK", 16)
    assert rows_of(ranked_search.ranked_documents(docs, asked)) == ranking(plain, items)
    assert ranked_search.ranked_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.ranked_documents(docs, asked.limit(0)).count() == 0


def test_piece_ids_equal_those_of_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE)
    library, proto = sentencepiece.SentencePieceProcessor(model_file=path), piece_bpe.read_model(path)
    made = docs.select("text", piece_bpe.encode("text", proto, spark).alias("made"))
    for row in made.select("*", piece_bpe.decode("made", proto, spark).alias("back")).collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["made"], "<u4").tolist() == ids and row["back"] == library.decode(ids)
    model = piece_bpe.PieceModel(proto)
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b", " ", "   ", "the", "\n", "é", "ing", "梦", "́", "▁", "<s>", "\x00"], k=k % 90)) for k in range(4000)]
    for text, ids in zip(texts, model.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_very_long_runs_are_encoded(spark):
    texts = [" " * 1_000_000, "a" * 300_000, "ab é\n" * 60_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    vocabulary = byte_bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    proto = piece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE))
    tokens = byte_bpe.encode(docs, vocabulary)
    assert tokens.columns == [*docs.columns, "ids"]
    for row in tokens.select("doc_id", byte_bpe.decode("ids", vocabulary, spark).alias("back")).collect():
        assert bytes(row["back"]).decode() == texts[row["doc_id"]]
    for row in docs.select("doc_id", piece_bpe.round_trip("text", proto, spark)["text"].alias("back")).collect():
        assert row["back"] == texts[row["doc_id"]]
