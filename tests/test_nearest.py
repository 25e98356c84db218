"""Exact nearest-state search against brute force, on both search paths."""

from __future__ import annotations

import random

import pytest

import brute
from anomark.operators import detect


def test_levenshtein_examples():
    assert brute.levenshtein("abca", "bcab") == 2
    assert brute.nearest("adc", ["aab", "abc", "bcc"]) == ("abc", 1)
    assert brute.nearest("bccc", ["bccb", "bcac"]) == ("bcac", 1)


@pytest.mark.parametrize("pair_bound", [None, 10])
def test_nearest_states_matches_brute_force(spark, pair_bound):
    rnd = random.Random(11)
    rows_s, rows_u = [], []
    expected = {}
    for model, (w, a, n_states, n_words) in enumerate([(6, 4, 60, 80), (4, 3, 10, 30), (5, 6, 3, 20)]):
        letters = "abcdef"[:a]
        states = sorted({"".join(rnd.choice(letters) for _ in range(w)) for _ in range(n_states)})
        words = {"".join(rnd.choice(letters) for _ in range(w)) for _ in range(n_words)} - set(states)
        rows_s += [(model, st) for st in states]
        rows_u += [(model, u) for u in words]
        expected.update({(model, u): brute.nearest(u, states) for u in words})
    states_df = spark.createDataFrame(rows_s, "m int, state string")
    unseen_df = spark.createDataFrame(rows_u, "m int, unseen_pattern string")
    got = detect.nearest_states(unseen_df, states_df, ["m"], [4, 5, 6], pair_bound=pair_bound).collect()
    assert {(r.m, r.unseen_pattern): (r.mapped_pattern, r.distance) for r in got} == expected
