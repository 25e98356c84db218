"""Held-out users' event series against the plain-Python detector."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import brute
from anomark.plans import events


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_event_series_anomalies(spark, data_root, which):
    folder = f"{data_root}/{which}"
    ev = pd.read_parquet(f"{folder}/events.parquet").sort_values(["user_id", "ts", "event_id"])
    train = ev[ev["user_id"] % 5 != 0]
    m, s = train["value"].mean(), train["value"].std(ddof=0)
    seqs = {}
    for u, g in ev.groupby("user_id"):
        z = ((g["value"] - m) / s).to_numpy()
        seqs[u] = brute.encode(z, 4, 3, (g["value"] > 200).astype(int).to_numpy())
    states, edges = brute.fit([[w[1] for w in ws] for u, ws in seqs.items() if u % 5 != 0])
    got = {(r.user_id, r.step): r for r in events.event_series_anomalies(spark, folder).collect()}
    n = 0
    for u, ws in seqs.items():
        if u % 5 != 0:
            continue
        for d in brute.decide([w[1] for w in ws], states, edges):
            r = got[(u, d["step"])]
            assert r.pattern == d["pattern"] and r.decision == d["decision"]
            assert r.probability == pytest.approx(d["probability"], abs=1e-12)
            assert r.label == ws[d["step"]][4]
            n += 1
    assert n == len(got)
    if which == "sf0.001":
        assert n == 32
