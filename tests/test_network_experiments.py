"""Network preparation and detector experiments against NumPy code."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

import brute
from anomark.plans import evaluation, network

FEATURES = ["level_t1", "level_t2", "level_t3", "level_t4", "flow_pu1", "flow_pu2", "flow_pu3",
            "pressure_j1", "pressure_j2", "pressure_j3"]


def timeline(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/network_readings.parquet").sort_values(["district", "row_id"])
    df["pos"] = df.groupby("district").cumcount()
    n = df.groupby("district")["row_id"].transform("size")
    df["split"] = np.where(df["pos"] < np.floor(0.6 * n), "train",
                           np.where(df["pos"] < np.floor(0.8 * n), "val", "test"))
    df["anomaly"] = np.where(df["att_flag"] == -999, 0, df["att_flag"])
    return df.reset_index(drop=True)


def prepared(folder: str):
    df = timeline(folder)
    tr = df["split"] == "train"
    x = df[FEATURES].astype(float)
    x = x.fillna(x[tr].mean())
    x = (x - x[tr].mean()) / x[tr].std(ddof=0).replace(0, 1.0)
    v, evr = brute.first_component(x[tr].to_numpy())
    df["pc1"] = x.to_numpy() @ v
    return df, x


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def test_split_preparation(spark, sf001):
    df, _ = prepared(sf001)
    got = network.network_split_preparation(spark, sf001).toPandas().set_index("row_id").loc[df["row_id"]]
    assert list(got["split"]) == list(df["split"]) and list(got["pos"]) == list(df["pos"])
    assert np.allclose(got["pc1"].to_numpy(), df["pc1"].to_numpy(), rtol=1e-7, atol=1e-7)


def test_standard_scale_and_drift(spark, sf001):
    df = timeline(sf001)
    tr = df["split"] == "train"
    x = df[FEATURES].astype(float)
    z = (x - x[tr].mean()) / x[tr].std(ddof=0).replace(0, 1.0)
    got = network.standard_scale(spark, sf001).toPandas().set_index("row_id").loc[df["row_id"]]
    assert np.allclose(got[FEATURES].to_numpy(float), z.to_numpy(), equal_nan=True, rtol=1e-9)
    te = df["split"] == "test"
    drift = network.affine_drift(spark, sf001).toPandas().set_index("row_id").loc[df.loc[te, "row_id"]]
    assert np.allclose(drift[FEATURES].to_numpy(float), (1.15 * z[te] + 0.3).to_numpy(),
                       equal_nan=True, rtol=1e-9)


def test_pca_first_component(spark, sf001):
    df = pd.read_parquet(f"{sf001}/network_readings.parquet")[FEATURES].astype(float).dropna()
    v, evr = brute.first_component(df.to_numpy())
    got = network.pca_first_component(spark, sf001).toPandas().sort_values("ordinal")
    assert list(got["feature"]) == FEATURES
    assert np.allclose(got["loading"].to_numpy(), v, atol=1e-8)
    assert np.allclose(got["mean"].to_numpy(), df.mean().to_numpy())
    assert got["explained_variance_ratio"].iloc[0] == pytest.approx(evr)


def pc1_words(df: pd.DataFrame, w: int, a: int):
    out = {}
    for (d, s), g in df.groupby(["district", "split"]):
        out[(d, s)] = brute.encode(g["pc1"].to_numpy(), w, a, g["anomaly"].to_numpy())
    return out


def evaluate(words, w_split: str):
    states, edges = brute.fit([[x[1] for x in ws] for (d, s), ws in words.items() if s == "train"])
    y, p, score = [], [], []
    for (d, s), ws in words.items():
        if s != w_split:
            continue
        for dec in brute.decide([x[1] for x in ws], states, edges):
            y.append(int(ws[dec["step"]][4]))
            p.append(dec["decision"])
            score.append(1.0 - dec["probability"])
    return states, edges, y, p, score


def test_holdout_evaluation(spark, sf001):
    df, _ = prepared(sf001)
    words = pc1_words(df, 4, 3)
    got = {r.split: r for r in evaluation.holdout_evaluation(spark, sf001).collect()}
    assert set(got) == {"val", "test"}
    for split in ("val", "test"):
        states, edges, y, p, score = evaluate(words, split)
        r = got[split]
        assert r.state_count == len(states) and r.decisions == len(y)
        for k, v in brute.rates(y, p).items():
            assert getattr(r, k) == pytest.approx(v, abs=1e-12)
        auc = brute.roc_auc(y, score)
        ap = brute.average_precision(y, score)
        assert (r.roc_auc is None) == (auc is None) and (auc is None or r.roc_auc == pytest.approx(auc))
        assert (ap is None) == (r.average_precision is None)
        if ap is not None:
            assert r.average_precision == pytest.approx(ap)


def test_parameter_grid(spark, sf001):
    df, _ = prepared(sf001)
    got = {(r.window_size, r.alphabet_size): r for r in evaluation.parameter_grid(spark, sf001).collect()}
    assert len(got) == 16
    for w, a in [(3, 3), (4, 6), (6, 5)]:
        states, edges, y, p, _ = evaluate(pc1_words(df, w, a), "test")
        r = got[(w, a)]
        assert r.state_count == len(states)
        assert r.f1_score == pytest.approx(brute.rates(y, p)["f1"], abs=1e-12)


def test_gaussian_noise_laws(spark, sf001):
    got = network.gaussian_noise(spark, sf001).toPandas()
    again = network.gaussian_noise(spark, sf001).toPandas()
    key = ["seed", "row_id"]
    a = got.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    for _, g in a.groupby("seed"):
        d = (g["noisy_pc1"] - g["pc1"]).to_numpy()
        n = len(d)
        assert abs(d.mean()) < 4 * 0.05 / math.sqrt(n)
        assert abs(d.std(ddof=1) - 0.05) < 0.005


def test_pattern_mutation_laws(spark, sf001):
    got = evaluation.pattern_mutation(spark, sf001).toPandas()
    for _, g in got.groupby("seed"):
        assert g["mutated"].sum() == math.floor(len(g) * 0.10)
        m = g[g["mutated"]]
        assert (m["pattern"].str[:-1] == m["original"].str[:-1]).all()
        assert (m["pattern"].str[-1] != m["original"].str[-1]).all()
        assert set("".join(m["pattern"])) <= set("abc")
        assert (g.loc[~g["mutated"], "pattern"] == g.loc[~g["mutated"], "original"]).all()
    rob = {r.seed: r for r in evaluation.unseen_robustness(spark, sf001).collect()}
    counts = got.groupby("seed")["mutated"].sum().to_dict()
    assert {s: r.mutated for s, r in rob.items()} == counts


def draw(seed: int, key: int) -> float:
    """The library's normal draw: Box-Muller on two 52-bit slices of MD5("seed|key")."""
    d = hashlib.md5(f"{seed}|{key}".encode()).hexdigest()
    u1 = (int(d[0:13], 16) + 0.5) / 2 ** 52
    u2 = (int(d[13:26], 16) + 0.5) / 2 ** 52
    return math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)


def test_noise_robustness_exact(spark, sf001):
    df, _ = prepared(sf001)
    clean = pc1_words(df, 4, 3)
    states, edges = brute.fit([[x[1] for x in ws] for (d, s), ws in clean.items() if s == "train"])
    got = {r.seed: r for r in evaluation.noise_robustness(spark, sf001).collect()}
    f1s = []
    for seed in (42, 123, 2026, 7, 999):
        y, p, unseen = [], [], 0
        for d, g in df[df["split"] == "test"].groupby("district"):
            noisy = g["pc1"].to_numpy() + 0.05 * np.array([draw(seed, int(r)) for r in g["row_id"]])
            ws = brute.encode(noisy, 4, 3, g["anomaly"].to_numpy())
            unseen += sum(1 for x in ws if x[1] not in states)
            for dec in brute.decide([x[1] for x in ws], states, edges):
                y.append(int(ws[dec["step"]][4]))
                p.append(dec["decision"])
        r = got[seed]
        want = brute.rates(y, p)
        assert r.unseen_count == unseen
        for k, v in want.items():
            assert getattr(r, k) == pytest.approx(v, abs=1e-12)
        f1s.append(want["f1"])
    assert got[None].std_f1 == pytest.approx(np.std(f1s, ddof=1), abs=1e-12)
