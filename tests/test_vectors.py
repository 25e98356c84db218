"""Worked examples for the building blocks, run through the Spark operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from anomark.functions.sax import breakpoints, letter
from anomark.operators import markov, metrics, symbolic
from anomark.plans import runs


def segment_means(spark, values, k):
    n = len(values)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "pos long, v double")
    seg = df.withColumn("s", symbolic.segment_of(F.col("pos"), F.lit(n), F.lit(k)))
    rows = seg.groupBy("s").agg(F.avg("v").alias("m"), F.count(F.lit(1)).alias("c")).orderBy("s").collect()
    return [r.m for r in rows], [r.c for r in rows]


def test_paa_examples(spark):
    assert segment_means(spark, [1, 3, 5, 7], 2)[0] == [2.0, 6.0]
    assert segment_means(spark, [1, 2, 3, 4], 1)[0] == [2.5]
    assert segment_means(spark, [1, 2, 3, 4, 5], 3)[0] == [1.5, 3.5, 5.0]
    assert segment_means(spark, list(range(19)), 4)[1] == [5, 5, 5, 4]
    assert segment_means(spark, [4, 1, 3], 3)[0] == [4.0, 1.0, 3.0]


def test_breakpoints_and_letters(spark):
    assert breakpoints(2) == [0.0]
    assert [round(b, 6) for b in breakpoints(3)] == [-0.430727, 0.430727]
    assert [round(b, 6) for b in breakpoints(4)] == [-0.67449, 0.0, 0.67449]
    assert [round(b, 6) for b in breakpoints(5)] == [-0.841621, -0.253347, 0.253347, 0.841621]
    assert [round(b, 6) for b in breakpoints(6)] == [-0.967422, -0.430727, 0.0, 0.430727, 0.967422]
    with pytest.raises(ValueError):
        breakpoints(1)
    df = spark.createDataFrame([(-100.0,), (100.0,), (0.0,)], "v double")
    got = df.select(letter(F.col("v"), 3).alias("a3"), letter(F.col("v"), 5).alias("a5"),
                    letter(F.col("v"), 2).alias("a2"), letter(F.col("v"), 4).alias("a4")).collect()
    assert [r.a3 for r in got] == ["a", "c", "b"]
    assert got[1].a5 == "e"
    assert (got[2].a2, got[2].a4) == ("a", "b")


def words_of(spark, text, w):
    syms = spark.createDataFrame([("s", i, c, i, i) for i, c in enumerate(text)],
                                 "series string, segment long, symbol string, first_pos long, last_pos long")
    syms = syms.withColumn("w", F.lit(w)).withColumn("a", F.lit(3))
    out = symbolic.sliding_patterns(syms, ["series"], w).orderBy("step").collect()
    return [r.pattern for r in out]


def test_sliding_words(spark):
    assert words_of(spark, "aabbc", 3) == ["aab", "abb", "bbc"]
    assert words_of(spark, "aaaa", 2) == ["aa", "aa", "aa"]
    assert words_of(spark, "ab", 3) == []


def word_table(spark, seq):
    return spark.createDataFrame([("s", i, p) for i, p in enumerate(seq)], "series string, step long, pattern string")


def test_markov_examples(spark):
    counts = {(r.src, r.dst): r.n for r in
              markov.transition_counts(word_table(spark, list("ababab")), ["series"], []).collect()}
    assert counts == {("a", "b"): 3, ("b", "a"): 2}
    counts = {(r.src, r.dst): r.n for r in
              markov.transition_counts(word_table(spark, list("aaa")), ["series"], []).collect()}
    assert counts == {("a", "a"): 2}
    probs = markov.transition_probabilities(
        markov.transition_counts(word_table(spark, list("abababac")), ["series"], []), [])
    got = {(r.src, r.dst): r.probability for r in probs.collect()}
    assert got[("a", "b")] == 0.75 and got[("a", "c")] == 0.25
    states = markov.state_vocabulary(word_table(spark, ["abc", "abc", "def"]), [])
    assert states.count() == 2
    w = word_table(spark, list("abab"))
    dens = markov.transition_density(markov.state_vocabulary(w, []),
                                     markov.transition_counts(w, ["series"], []), []).first()
    assert dens.transition_density == 0.5


def test_path_probability_examples(spark):
    edges = spark.createDataFrame([("x", "y", 0.72), ("y", "z", 0.15)], "src string, dst string, probability double")
    words = word_table(spark, ["x", "y", "z"]).unionByName(
        spark.createDataFrame([("t", 0, "x"), ("t", 1, "z")], "series string, step long, pattern string")).unionByName(
        spark.createDataFrame([("u", 0, "x")], "series string, step long, pattern string"))
    got = {r.series: r.probability for r in markov.path_probability(words, edges, ["series"], []).collect()}
    assert got["s"] == pytest.approx(0.108) and got["t"] == 0.0 and got["u"] == 1.0


def test_curve_examples(spark):
    df = spark.createDataFrame([("r", 0, 0.1), ("r", 0, 0.4), ("r", 1, 0.35), ("r", 1, 0.8)],
                               "run_id string, y_true int, y_prob double")
    assert metrics.roc_auc(df, ["run_id"]).first().roc_auc == pytest.approx(0.75)
    assert metrics.average_precision(df, ["run_id"]).first().average_precision == pytest.approx(0.833333, abs=1e-6)
    assert metrics.pr_auc(df, ["run_id"]).first().pr_auc == pytest.approx(0.791667, abs=1e-6)


def test_early_stopping_example(spark):
    hist = spark.createDataFrame([("r", e, float(v)) for e, v in enumerate([5, 4, 4, 6, 1], start=1)],
                                 "run_id string, epoch int, val_loss double")
    r = runs.early_stopping(hist, "val_loss", 2, "min").first()
    assert (r.stop_epoch, r.best_epoch, r.best_val_loss) == (4, 2, 4.0)
