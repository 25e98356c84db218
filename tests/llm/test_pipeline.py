"""The whole chain of stages on small tables made up for the test."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, ids string, base string, spans string, _copy string"
TEXTS = ["the cat and the dog were with that other thing", "the cat and  the dog were with that other thing", None, "",
         "in this house it was cold when they came back", "le chat et le chien dans la maison avec une autre chose"]


def run(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return corpus_pipeline.run(spark, str(tmp_path))


def test_without_labels_nothing_is_lost(spark, tmp_path):
    out = run(spark, tmp_path, [(i, t, None, "s", "x", "x", "x", "x") for i, t in enumerate(TEXTS)])
    found = {r["doc_id"]: r["n_tokens"] for r in out.collect()}
    # The second text is a copy of the first and the fourth of the third; the mix takes every source once.
    assert set(found) == {0, 2, 4, 5} and found[2] == 0 and found[0] == 10


def test_an_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0
