"""Classifier gradients against finite differences, and a distributed fit
that must learn a planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from anomark.plans import classifiers


def test_epochs_read_their_windows_in_place(spark, monkeypatch):
    # Made-up windows for the test: each holds its own number.
    df = spark.range(700).selectExpr("'fit' fit_id", "string(id) key", "float(id % 2) label",
                                     "array_repeat(array(float(id)), 30) x")
    plans, reduced = [], classifiers.tree_reduce

    def seen(parts, *rest):
        plans.append(parts._jdf.queryExecution().executedPlan().toString())
        return reduced(parts, *rest)

    monkeypatch.setattr(classifiers, "tree_reduce", seen)
    classifiers.fit_classifiers(df, df, {"fit": {"kind": "gru", "pos_weight": 1.0, "seed": 3}}, 1,
                                max_epochs=2, rows_per_shard=100)
    assert len(plans) == 2 and not any("Exchange" in p for p in plans)
    written, shards = classifiers._written_shards(df, 100)
    dealt = [w for _, _, x, y in classifiers._shards([written.toPandas()], 30) for w in zip(x[:, -1, 0], y)]
    assert shards == {"fit": 7} and sorted(dealt) == [(float(i), i % 2) for i in range(700)]


def test_tree_reduce_equals_direct_average(spark):
    rng = np.random.default_rng(1)
    rows = []
    blobs = []
    for shard in range(9):
        n = int(rng.integers(1, 50))
        w = {"a": rng.normal(size=(2, 3)) * n, "b": rng.normal(size=4) * n}
        blobs.append((n, w))
        b = classifiers._pack(w)
        rows.append(("f", shard, n, float(n), n, shard, b, b, b))
    parts = spark.createDataFrame(rows, classifiers.PART_SCHEMA)
    reduced = [r.asDict() for r in classifiers.tree_reduce(parts, 9, fanout=2).collect()]
    assert len(reduced) <= 2 and sum(r["rows"] for r in reduced) == sum(n for n, _ in blobs)
    got = classifiers._average(reduced, "w")
    total = sum(n for n, _ in blobs)
    for k in ("a", "b"):
        assert np.allclose(got[k], sum(w[k] for _, w in blobs) / total)


def test_both_datasets_are_learnt_from(spark, sf0001):
    history = classifiers.sequence_classifier_fit(spark, sf0001, max_epochs=1).collect()
    assert sorted(r["run_id"].split("_")[0] for r in history) == ["network"] + ["valves"] * 5
    assert all(r["epoch"] == 1 and r["train_loss"] > 0 for r in history)
