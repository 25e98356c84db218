"""Transfer between datasets against the plain-Python detector."""

from __future__ import annotations

import pytest

import brute
import test_network_experiments as net
import test_valves as val
from anomark.plans import evaluation


def test_cross_dataset_transfer(spark, data_root):
    folder = f"{data_root}/sf0.01"
    v = val.prepared(val.readings(folder))[0]
    n, _ = net.prepared(folder)
    seqs = {"valves": {}, "network": {}}
    for (split, rec), g in v.groupby(["split", "source_file"]):
        g = g.sort_values("pos")
        seqs["valves"][(split, rec)] = brute.encode(g["pc1"].to_numpy(), 4, 3, g["anomaly"].to_numpy())
    for (d, split), g in n[n["split"] != "val"].groupby(["district", "split"]):
        seqs["network"][(split, d)] = brute.encode(g["pc1"].to_numpy(), 4, 3, g["anomaly"].to_numpy())
    models = {k: brute.fit([[t[1] for t in ws] for (s, _), ws in sq.items() if s == "train"])
              for k, sq in seqs.items()}
    got = {(r.train_dataset, r.test_dataset): r for r in evaluation.cross_dataset_transfer(spark, folder).collect()}
    assert len(got) == 4
    for train_ds, (states, edges) in models.items():
        for test_ds, sq in seqs.items():
            y, p, words, unseen = [], [], 0, 0
            for (s, _), ws in sq.items():
                if s != "test":
                    continue
                words += len(ws)
                unseen += sum(1 for t in ws if t[1] not in states)
                for d in brute.decide([t[1] for t in ws], states, edges):
                    y.append(int(ws[d["step"]][4]))
                    p.append(d["decision"])
            r = got[(train_ds, test_ds)]
            assert r.decisions == len(y)
            assert r.unseen_ratio == pytest.approx(unseen / words)
            rates = brute.rates(y, p)
            for k in ("precision", "recall", "f1"):
                assert getattr(r, k) == pytest.approx(rates[k], abs=1e-12)
