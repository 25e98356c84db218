"""Signed-rank and McNemar tests: worked examples and the grouped Spark jobs."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pytest
from anomark.plans import runs

RUN_ID = re.compile(r"^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$")


def test_wilcoxon_pairs_and_statistic(spark, data_root):
    folder = f"{data_root}/sf0.01"
    m = pd.read_parquet(f"{folder}/run_metrics.parquet")
    parts = m["run_id"].str.extract(RUN_ID)
    m = m.assign(dataset=parts[0], model=parts[1], scenario=parts[2], seed=parts[3], fold=parts[4],
                 loss=np.where(parts[5].notna(), "weighted", "plain"))
    m = m[parts[0].notna() & m["f1"].notna()]
    got = {(r.dataset, r.scenario, r.loss, r.model_1, r.model_2): r
           for r in runs.wilcoxon_pairwise(spark, folder).collect()}
    n_checked = 0
    for (d, s, lo), g in m.groupby(["dataset", "scenario", "loss"]):
        for m1, m2 in itertools.combinations(sorted(g["model"].unique()), 2):
            a = g[g["model"] == m1].set_index(["seed", "fold"])["f1"]
            b = g[g["model"] == m2].set_index(["seed", "fold"])["f1"]
            j = a.to_frame("x").join(b.to_frame("y"), how="inner")
            if j.empty:
                continue
            r = got[(d, s, lo, m1, m2)]
            assert r.n_pairs == len(j)
            assert r.mean_1 == pytest.approx(j["x"].mean()) and r.mean_2 == pytest.approx(j["y"].mean())
            diff = (j["x"] - j["y"]).to_numpy()
            diff = diff[diff != 0]
            if len(diff) == 0:
                assert r.statistic is None and r.p_value == 1.0
            else:
                ranks = pd.Series(np.abs(diff)).rank(method="average").to_numpy()
                wp, wm = ranks[diff > 0].sum(), ranks[diff < 0].sum()
                assert r.statistic == pytest.approx(min(wp, wm))
                assert 0.0 <= r.p_value <= 1.0
            n_checked += 1
    assert n_checked > 0
