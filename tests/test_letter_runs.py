"""Counted runs of letters give the model and decisions of the words themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from anomark.plans import detector, valves
from anomark.session import cut_lineage


def test_runs_stand_for_all_words(spark, data_root):
    r = cut_lineage(valves.readings(spark, f"{data_root}/sf0.01"))
    ws, alphabets, keys = [3, 4], [3, 5], ["fold", "w", "a"]
    words, runs = valves.words_in_folds(r, ws, alphabets), valves.runs_in_folds(r, ws, alphabets)
    assert runs.agg(F.sum("times")).first()[0] == words.count() > 3 * runs.count()
    plain = detector.fit(words.where("split = 'train'"), valves.SERIES, keys, ws, alphabets, valves.K)
    counted = detector.fit_runs(runs.where("split = 'train'"), keys, ws, alphabets, valves.K)
    for a, b in ((plain.states, counted.states), (plain.edges, counted.edges)):
        assert {tuple(x[c] for c in a.columns) for x in a.collect()} == {tuple(x[c] for c in a.columns) for x in b.collect()}
    told = [*keys, "mapped_prev", "mapped_current", "mapped_next", "label", "decision"]
    one = detector.score(words.where("split = 'test'"), plain, valves.SERIES, ws).groupBy(told).count()
    other = detector.score_runs(runs.where("split = 'test'"), counted, ws).groupBy(told).agg(F.sum("times"))
    assert sorted(map(str, map(tuple, one.collect()))) == sorted(map(str, map(tuple, other.collect())))
