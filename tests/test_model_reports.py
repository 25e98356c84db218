"""Reports on models, against plain Python over the run and log tables."""

from __future__ import annotations

import re
from statistics import mean, stdev

import pandas as pd
import pytest

import brute
from anomark.plans import reports, runs

RUN = re.compile(r"(valves|network)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed\d+_fold(\d+|NA)")


def same(a, b):
    return a is None and b is None or a == pytest.approx(b)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_model_families(spark, data_root, part):
    folder = f"{data_root}/{part}"
    found = {}
    for r in pd.read_parquet(f"{folder}/run_metrics.parquet").drop_duplicates().itertuples():
        if m := RUN.fullmatch(r.run_id or ""):
            found.setdefault((m[2], m[1], m[3]), []).append((r.f1, r.recall))
    log = pd.read_parquet(f"{folder}/experiment_log.parquet").sort_values(["logged_at", "entry_id"])
    log = log[(log["window_size"] == 4) & (log["alphabet_size"] == 3)]
    log["dataset"] = log["dataset"].str.lower()
    names = {("valves", "group_cv"): "original", ("network", "holdout"): "original"}
    for r in log.drop_duplicates(["dataset", "experiment", "fold", "seed"], keep="last").itertuples():
        scenario = names.get((r.dataset, r.experiment), {"noise": "noise", "mutation": "unseen"}.get(r.experiment))
        pair = [r.test_f1_score if pd.isna(r.f1_score) else r.f1_score, r.test_recall if pd.isna(r.recall) else r.recall]
        found.setdefault(("automaton", r.dataset, scenario), []).append(pair)

    def values(*key, metric=0):
        return [v[metric] for v in found.get(key, []) if not pd.isna(v[metric])]

    got = {(r["model"], r["dataset"]): tuple(r)[2:] for r in reports.model_family_comparison(spark, folder).collect()}
    assert set(got) == {(m, d) for m in reports.FAMILIES for d in reports.DATASETS}
    for (model, dataset), row in got.items():
        first = values(model, dataset, "original")
        spread = (0.0 if first else None) if (model, dataset) == ("automaton", "network") else stdev(first) if len(first) > 1 else None
        means = [values(model, dataset, "noise"), values(model, dataset, "unseen", metric=1), values(model, dataset, "unseen")]
        expected = [mean(first) if first else None, spread, *(mean(v) if v else None for v in means)]
        assert all(map(same, row, expected)), (model, dataset, row, expected)


def test_thresholds_are_tuned_on_earlier_windows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["run_id"]: r for r in runs.decision_threshold_tuning(spark, folder).collect()}
    table = pd.read_parquet(f"{folder}/run_predictions.parquet").sort_values("row_pos")
    for run, g in table.groupby("run_id"):
        y, p = g["y_true"].tolist(), g["y_prob"].tolist()
        half = len(y) // 2

        def f1(part, threshold):
            return brute.rates(y[part], [int(x >= threshold) for x in p[part]])["f1"]

        early, late = slice(0, half), slice(half, None)
        best = max(set(p[early]), key=lambda t: (round(f1(early, t), 12), t)) if 1 in y[early] else 0.5
        r = got.pop(run)
        assert (r["threshold"], r["test_rows"], r["test_positives"]) == (best, len(y) - half, sum(y[late]))
        assert (r["default_f1"], r["tuned_f1"]) == pytest.approx((f1(late, 0.5), f1(late, best)))
        assert same(r["roc_auc"], brute.roc_auc(y[late], p[late])) and r["rescued"] == (r["default_f1"] <= 0.05 < r["tuned_f1"])
    assert not got
