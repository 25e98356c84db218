"""Valve recordings: ingest, grouped folds, per-fold preparation and the
grouped cross-validation of the detector, against pandas and NumPy code."""

from __future__ import annotations

import re
from contextlib import nullcontext

import numpy as np
import pandas as pd
import pytest

import brute
from anomark import session
from anomark.plans import valves

FEATURES = ["vib_x", "vib_y", "motor_current", "pressure", "temp_body", "temp_fluid",
            "voltage", "flow_rate"]
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_voltage(v):
    if v is None:
        return np.nan
    t = v.strip()
    return float(t) if PLAIN.match(t) else np.nan


def readings(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/valve_readings.parquet").drop_duplicates("reading_id")
    df["source_file"] = df["source_group"] + "_" + df["file_name"]
    df["voltage"] = df["voltage"].map(parse_voltage)
    df = df.sort_values(["source_file", "recorded_at", "reading_id"])
    df["pos"] = df.groupby("source_file").cumcount()
    return df.reset_index(drop=True)


def folds_of(df: pd.DataFrame, k: int = 5) -> dict[str, int]:
    sizes = df.groupby("source_file").size().reset_index(name="rows")
    sizes = sizes.sort_values(["rows", "source_file"], ascending=[False, False])
    load = [0] * k
    out = {}
    for name, n in zip(sizes["source_file"], sizes["rows"]):
        f = min(range(k), key=lambda i: (load[i], i))
        out[name] = f
        load[f] += n
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, readings(folder)


def test_ingest_and_positions(spark, case):
    folder, df = case
    got = valves.valve_recordings_ingest(spark, folder).toPandas().sort_values("reading_id")
    want = df.sort_values("reading_id")
    assert list(got["reading_id"]) == list(want["reading_id"])
    assert list(got["pos"]) == list(want["pos"])
    assert np.allclose(got["voltage"].to_numpy(float), want["voltage"].to_numpy(float), equal_nan=True)


def test_group_kfold(spark, case):
    folder, df = case
    got = {r.source_file: (r.fold, r.rows) for r in valves.group_kfold(spark, folder).collect()}
    sizes = df.groupby("source_file").size()
    assert got == {f: (k, int(sizes[f])) for f, k in folds_of(df).items()}


def test_group_leakage_is_zero(spark, case):
    folder, _ = case
    rows = valves.group_leakage_check(spark, folder).collect()
    assert sorted(r.fold for r in rows) == [0, 1, 2, 3, 4]
    assert all(r.shared_groups == 0 for r in rows)


def prepared(df: pd.DataFrame):
    """Per fold: the reading table with split and pc1, NumPy-fitted on train."""
    folds = folds_of(df)
    out = {}
    for f in range(5):
        x = df.copy()
        x["split"] = np.where(x["source_file"].map(folds) == f, "test", "train")
        tr = x["split"] == "train"
        for c in FEATURES:
            x[c] = x[c].fillna(x.loc[tr, c].mean())
        for c in FEATURES:
            m, s = x.loc[tr, c].mean(), x.loc[tr, c].std(ddof=0)
            x[c] = (x[c] - m) / (s if s != 0 else 1.0)
        v, _ = brute.first_component(x.loc[tr, FEATURES].to_numpy(float))
        x["pc1"] = x[FEATURES].to_numpy(float) @ v
        out[f] = x
    return out


def test_fold_preparation_pc1(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = prepared(readings(folder))
    got = valves.valve_fold_preparation(spark, folder).toPandas()
    for f, x in want.items():
        g = got[got["fold"] == f].set_index("reading_id").loc[x["reading_id"]]
        assert list(g["split"]) == list(x["split"])
        assert np.allclose(g["pc1"].to_numpy(), x["pc1"].to_numpy(), rtol=1e-7, atol=1e-7)


def test_grouped_cross_validation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = prepared(readings(folder))
    got = {r.fold: r for r in valves.grouped_cross_validation(spark, folder).collect()}
    f1s = []
    for f, x in want.items():
        seqs = {}
        for (split, rec), g in x.groupby(["split", "source_file"]):
            g = g.sort_values("pos")
            seqs[(split, rec)] = brute.encode(g["pc1"].to_numpy(), 4, 3, g["anomaly"].to_numpy())
        states, edges = brute.fit([[w[1] for w in ws] for (s, _), ws in seqs.items() if s == "train"])
        y, p = [], []
        for (s, _), ws in seqs.items():
            if s != "test":
                continue
            for d in brute.decide([w[1] for w in ws], states, edges):
                y.append(int(ws[d["step"]][4]))
                p.append(d["decision"])
        r = brute.rates(y, p)
        row = got[f]
        assert row.state_count == len(states)
        assert row.transition_density == pytest.approx(len(edges) / len(states) ** 2)
        for k in ("accuracy", "precision", "recall", "f1"):
            assert getattr(row, k) == pytest.approx(r[k], abs=1e-12)
        f1s.append(r["f1"])
    assert got[None].f1 == pytest.approx(np.mean(f1s))
    assert got[None].std_f1 == pytest.approx(np.std(f1s, ddof=1))


def test_unseen_patterns_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = prepared(readings(folder))
    got = {(r.fold, r.unseen_pattern): r for r in valves.unseen_patterns(spark, folder).collect()}
    n = 0
    for f, x in want.items():
        seqs = {}
        for (split, rec), g in x.groupby(["split", "source_file"]):
            g = g.sort_values("pos")
            seqs[(split, rec)] = [w[1] for w in brute.encode(g["pc1"].to_numpy(), 6, 6)]
        vocab = {w for (s, _), ws in seqs.items() if s == "train" for w in ws}
        test = [w for (s, _), ws in seqs.items() if s == "test" for w in ws]
        unseen = [w for w in test if w not in vocab]
        for u in set(unseen):
            r = got[(f, u)]
            assert r.occurrences == unseen.count(u)
            assert (r.fold_unseen, r.fold_test_words) == (len(unseen), len(test))
            assert r.unseen_ratio == pytest.approx(len(unseen) / len(test))
            n += 1
    assert n == len(got)


def test_mean_impute_fit_on(spark, data_root):
    from pyspark.sql import functions as F
    folder = f"{data_root}/odd"
    df = readings(folder)
    cond = df["source_group"] == "valve1"
    got = valves.mean_impute(spark, folder, F.col("source_group") == "valve1").toPandas().set_index("reading_id")
    for c in ["vib_x", "pressure"]:
        m = df.loc[cond, c].mean()
        missing = df.loc[df[c].isna(), "reading_id"]
        assert np.allclose(got.loc[missing, c].to_numpy(), m)


def test_cross_validated_grid_pairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = prepared(readings(folder))
    got = {(r.fold, r.window_size, r.alphabet_size): r
           for r in valves.cross_validated_grid(spark, folder).collect()}
    assert len(got) == 5 * 16 + 16
    for w, a in [(5, 4), (3, 6)]:
        f1s = []
        for f, x in want.items():
            seqs = {}
            for (split, rec), g in x.groupby(["split", "source_file"]):
                g = g.sort_values("pos")
                seqs[(split, rec)] = brute.encode(g["pc1"].to_numpy(), w, a, g["anomaly"].to_numpy())
            states, edges = brute.fit([[t[1] for t in ws] for (s, _), ws in seqs.items() if s == "train"])
            y, p = [], []
            for (s, _), ws in seqs.items():
                if s == "test":
                    for d in brute.decide([t[1] for t in ws], states, edges):
                        y.append(int(ws[d["step"]][4]))
                        p.append(d["decision"])
            r = got[(f, w, a)]
            assert r.state_count == len(states)
            assert r.f1_score == pytest.approx(brute.rates(y, p)["f1"], abs=1e-12)
            f1s.append(brute.rates(y, p)["f1"])
        assert got[(None, w, a)].f1_score == pytest.approx(np.mean(f1s))


def test_validation_tail_split(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = readings(folder)
    folds = folds_of(df)
    got = valves.validation_tail_split(spark, folder).toPandas()
    for f in range(5):
        own = df["source_file"].map(folds) == f
        rest = df[~own].sort_values(["source_file", "recorded_at", "reading_id"])
        n = len(rest)
        v = max(1, int(0.2 * n)) if n > 1 else 0
        want = {rid: "train" for rid in rest["reading_id"].iloc[:n - v]}
        want.update({rid: "val" for rid in rest["reading_id"].iloc[n - v:]})
        want.update({rid: "test" for rid in df.loc[own, "reading_id"]})
        g = got[got["fold"] == f]
        assert dict(zip(g["reading_id"], g["split"])) == want


def test_approximate_sketches_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = readings(folder)
    q = valves.approx_feature_quantiles(spark, folder).toPandas()
    for _, r in q.iterrows():
        vals = np.sort(df.loc[df["source_file"] == r["source_file"], r["feature"]].dropna().to_numpy())
        assert r["n"] == len(vals)
        if len(vals) == 0:
            assert pd.isna(r["p50"]) and pd.isna(r["p95"])
            continue
        for col, frac in (("p50", 0.5), ("p95", 0.95)):
            lo = np.searchsorted(vals, r[col], side="left")
            hi = np.searchsorted(vals, r[col], side="right")
            target = frac * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
    d = valves.approx_distinct_words(spark, folder).toPandas()
    assert (d["distinct_words"] <= d["words"]).all()


def test_validation_tail_moves_no_fold_rows(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tail = valves.validation_tail_split(spark, f"{data_root}/sf0.001")
        assert "SortMergeJoin" not in tail._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quantiles_keep_one_row_per_reading(spark, data_root):
    plan = valves.approx_feature_quantiles(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate stack") < plan.index("Aggregate [source_file")  # features are listed after summing up


def test_more_readings_are_numbered_in_more_tasks(spark, monkeypatch):
    typed = spark.range(2500).selectExpr("id AS reading_id", "string(id % 50) AS source_file", "'2020-01-01 00:00:00' AS recorded_at")
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    numbered = valves.number_readings(typed, "reading_id")
    assert numbered.rdd.getNumPartitions() == 25
    assert numbered.where("pos = reading_id div 50 AND n = 50").count() == 2500


def test_written_tables_are_shuffled_in_as_many_parts_as_their_rows_need(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    seen = []
    with monkeypatch.context() as m:
        m.setattr(session, "settings", lambda s, chosen: seen.append(dict(chosen)) or nullcontext())
        session.cut_lineage(spark.range(10), rows=2500)
        session.cut_lineage(spark.range(10), rows=700)
    assert seen == [{"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "25"}, {}]
