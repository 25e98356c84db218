"""The symbolic detector over district level series against plain-Python code."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

import brute
from anomark.plans import evaluation, network

W, A = 4, 3


def level_frames(folder: str):
    df = pd.read_parquet(f"{folder}/network_readings.parquet")
    df = df[df["level_t1"].notna() & ~np.isnan(df["level_t1"].astype(float))]
    df = df.sort_values(["district", "row_id"])
    for d, g in df.groupby("district"):
        yield d, g["level_t1"].to_numpy(float), np.where(g["att_flag"] == -999, 0, g["att_flag"]).astype(int)


def district_words(folder: str, w=W, a=A):
    """Per district: train words, test words with labels, test rows' labels."""
    out = {}
    for d, v, y in level_frames(folder):
        cut = int(math.floor(0.6 * len(v)))
        tr, te = v[:cut], v[cut:]
        m, s = tr.mean() if len(tr) else 0.0, tr.std() if len(tr) else 0.0
        s = 1.0 if s == 0 else s
        out[d] = (brute.encode((tr - m) / s, w, a), brute.encode((te - m) / s, w, a, y[cut:]),
                  y[cut:])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    words = district_words(folder)
    states, edges = brute.fit([[x[1] for x in tr] for tr, _, _ in words.values()])
    return folder, words, states, edges


def test_paa_segments_laws():
    for n in range(1, 60):
        for w in range(1, 7):
            segs = brute.paa_segments(n, w)
            sizes = [b - a + 1 for a, b in segs]
            assert len(segs) == n // w
            if sizes:
                assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
                assert sum(sizes) == n


def test_paa(spark, case):
    folder, _, _, _ = case
    got = {(r.district, r.segment): r for r in network.paa(spark, folder).collect()}
    n = 0
    for d, v, _ in level_frames(folder):
        for i, (f, l) in enumerate(brute.paa_segments(len(v), W)):
            r = got[(d, i)]
            assert (r.first_pos, r.last_pos, r.rows) == (f, l, l - f + 1)
            assert r.value == pytest.approx(v[f:l + 1].mean(), rel=1e-12, abs=1e-12)
            n += 1
    assert n == len(got)


def test_sliding_patterns(spark, case):
    folder, _, _, _ = case
    got = {(r.district, r.step): (r.pattern, r.first_pos, r.last_pos)
           for r in network.sliding_patterns(spark, folder).collect()}
    want = {}
    for d, v, _ in level_frames(folder):
        z = (v - v.mean()) / (v.std() or 1.0)
        for step, wd, f, l, _ in brute.encode(z, W, A):
            want[(d, step)] = (wd, f, l)
    assert got == want


def test_state_vocabulary_and_edges(spark, case):
    folder, _, states, edges = case
    got = {r.state: r.occurrences for r in network.state_vocabulary(spark, folder).collect()}
    assert got == dict(states)
    probs = {(r.src, r.dst): (r.n, r.probability)
             for r in network.transition_probabilities(spark, folder).collect()}
    assert set(probs) == set(edges)
    for k, (n, p) in edges.items():
        assert probs[k][0] == n and probs[k][1] == pytest.approx(p, rel=1e-12)
    per_src = {}
    for (s, _), (_, p) in probs.items():
        per_src[s] = per_src.get(s, 0.0) + p
    assert all(abs(t - 1.0) < 1e-9 for t in per_src.values())


def test_path_probability(spark, case):
    folder, words, _, edges = case
    got = {r.district: r for r in network.path_probability(spark, folder).collect()}
    for d, (_, te, _) in words.items():
        ws = [x[1] for x in te]
        if not ws:
            continue
        p = 1.0
        for s, t in zip(ws, ws[1:]):
            p *= edges.get((s, t), (0, 0.0))[1]
        assert got[d].words == len(ws)
        assert got[d].probability == pytest.approx(p, rel=1e-9, abs=1e-300)
        if p == 0:
            assert got[d].log_probability is None


def test_nearest_state_join(spark, case):
    folder, words, states, _ = case
    occ = {}
    for _, te, _ in words.values():
        for x in te:
            if x[1] not in states:
                occ[x[1]] = occ.get(x[1], 0) + 1
    got = {r.unseen_pattern: (r.mapped_pattern, r.distance, r.occurrences)
           for r in network.nearest_state_join(spark, folder).collect()}
    want = {u: (*brute.nearest(u, states), n) for u, n in occ.items()}
    assert got == want


def test_decisions_and_explanations(spark, case):
    folder, words, states, edges = case
    got = {(r.district, r.time_step): r for r in network.decision_explanations(spark, folder).collect()}
    labels = {(r.district, r.step): r for r in network.label_alignment(spark, folder).collect()}
    n = 0
    for d, (_, te, y) in words.items():
        for dec in brute.decide([x[1] for x in te], states, edges):
            r = got[(d, dec["step"])]
            assert r.pattern == dec["pattern"] and r.state == dec["prev"]
            assert (r.mapped_prev, r.mapped_current, r.mapped_next) == (
                dec["mapped_prev"], dec["mapped_current"], dec["mapped_next"])
            assert r.status == ("unseen" if dec["unseen"] else "known")
            assert r.levenshtein_distance == dec["distance"]
            assert r.probability == pytest.approx(dec["probability"], rel=1e-12, abs=0)
            assert r.decision == ("ANOMALY" if dec["decision"] else "NORMAL")
            assert r.transition_prev_cur == f"{dec['mapped_prev']} -> {dec['mapped_current']}"
            lab = labels[(d, dec["step"])]
            assert lab.span_label == te[dec["step"]][4]
            assert lab.positional_label == (int(y[dec["step"]]) if dec["step"] < len(y) else None)
            n += 1
    assert n == len(got) == len(labels)


def test_transition_density_grid(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.window_size, r.alphabet_size): r for r in network.transition_density(spark, folder).collect()}
    assert len(got) == 16
    for w in (3, 4, 5, 6):
        for a in (3, 4, 5, 6):
            words = district_words(folder, w, a)
            states, edges = brute.fit([[x[1] for x in tr] for tr, _, _ in words.values()])
            r = got[(w, a)]
            assert r.state_count == len(states) and r.edge_count == len(edges)
            assert r.transition_density == pytest.approx(len(edges) / len(states) ** 2 if states else 0.0)


def uniform(*parts) -> float:
    d = hashlib.md5("|".join(str(p) for p in parts).encode()).hexdigest()
    return (int(d[0:13], 16) + 0.5) / 2 ** 52


def test_mutation_and_unseen_robustness_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    words = district_words(folder)
    states, edges = brute.fit([[x[1] for x in tr] for tr, _, _ in words.values()])
    known = {}
    for st in states:
        known.setdefault(st[:-1], set()).add(st[-1])
    test = [(d, x) for d, (_, te, _) in sorted(words.items()) for x in te]
    k = math.floor(len(test) * 0.10)
    got_m = {(r.seed, r.district, r.step): r for r in evaluation.pattern_mutation(spark, folder).collect()}
    got_r = {r.seed: r for r in evaluation.unseen_robustness(spark, folder).collect()}
    for seed in (42, 123, 2026, 7, 999):
        order = sorted(test, key=lambda t: (uniform(seed, t[0], t[1][0]), t[0], t[1][0]))
        chosen = {(d, x[0]) for d, x in order[:k]}
        seqs = {}
        for d, x in test:
            word = x[1]
            if (d, x[0]) in chosen:
                orig = ord(word[-1]) - 97
                draws = [chr(97 + (orig + 1 + math.floor(uniform(seed, d, x[0], t) * 2)) % 3)
                         for t in range(1, 21)]
                fresh = [c for c in draws if c not in known.get(word[:-1], set())]
                word = word[:-1] + (fresh[0] if fresh else draws[-1])
            r = got_m[(seed, d, x[0])]
            assert (r.pattern, r.mutated) == (word, (d, x[0]) in chosen)
            seqs.setdefault(d, []).append((x, word))
        y, p, unseen = [], [], 0
        for d, items in seqs.items():
            ws = [wd for _, wd in items]
            unseen += sum(1 for wd in ws if wd not in states)
            for dec in brute.decide(ws, states, edges):
                y.append(int(items[dec["step"]][0][4]))
                p.append(dec["decision"])
        r = got_r[seed]
        assert (r.mutated, r.unseen_count) == (k, unseen)
        for key, v in brute.rates(y, p).items():
            assert getattr(r, key) == pytest.approx(v, abs=1e-12)
