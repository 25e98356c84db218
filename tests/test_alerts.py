"""Alerts, their causes and missed attacks, against plain loops over each series."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

import brute
import test_network_experiments as net
import test_valves as rigs
from anomark.plans import alerts, detector, evaluation, reports


def decisions_by_series(words: dict, train, test):
    """Plain decisions of every series ``test`` picks, by the model of those ``train`` picks."""
    states, edges = brute.fit([[w[1] for w in ws] for k, ws in words.items() if train(k)])
    return {k: [d | {"word": ws[d["step"]]} for d in brute.decide([w[1] for w in ws], states, edges)]
            for k, ws in words.items() if test(k)}


def runs_of(numbers):
    """Longest runs of consecutive numbers, as lists."""
    return [[n for _, n in g] for _, g in groupby(enumerate(numbers), key=lambda t: t[1] - t[0])]


@pytest.fixture(scope="module")
def network_case(data_root):
    folder = f"{data_root}/sf0.1"
    df, scaled = net.prepared(folder)
    held = decisions_by_series(net.pc1_words(df, 4, 3), lambda k: k[1] == "train", lambda k: k[1] != "train")
    return folder, df, scaled, held


def test_attacks_and_their_delay(spark, network_case):
    folder, df, _, held = network_case
    expected = []
    for (district, split), g in df.groupby(["district", "split"]):
        if split == "train":
            continue
        alarms = [(d["word"][2], d["word"][3]) for d in held[district, split] if d["decision"]]
        ids, flags = g["row_id"].to_numpy(), g["att_flag"].to_numpy()
        for run in runs_of(np.flatnonzero(flags != -999).tolist()):
            seen = [last for first, last in alarms if first <= run[-1] and run[0] <= last]
            expected.append((district, split, ids[run[0]], ids[run[-1]], len(run), bool(seen), seen[0] - run[0] if seen else None))
    got = alerts.attack_detection_delay(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len({e[5] for e in expected}) == 2


def test_sensors_behind_alerts(spark, network_case):
    folder, df, scaled, held = network_case
    loadings, _ = brute.first_component(scaled[df["split"] == "train"].to_numpy())
    got = alerts.alert_sensor_contributions(spark, folder).toPandas()
    found = {k: g.sort_values("rank") for k, g in got.groupby(["district", "split", "first_row_id", "last_row_id"])}
    count = 0
    for (district, split), decided in held.items():
        rows = df[(df["district"] == district) & (df["split"] == split)]
        words = {d["step"]: d["word"] for d in decided if d["decision"]}
        for run in runs_of(sorted(words)):
            at = rows.index[words[run[0]][2]:words[run[-1]][3] + 1]
            g = found[district, split, df["row_id"][at[0]], df["row_id"][at[-1]]]
            shares = dict(zip(net.FEATURES, loadings * scaled.loc[at].to_numpy().mean(axis=0)))
            assert list(g["rank"]) == list(range(1, 11)) and g["contribution"].sum() == pytest.approx(df["pc1"][at].mean())
            assert dict(zip(g["feature"], g["contribution"])) == pytest.approx(shares)
            assert np.all(np.diff(g["contribution"].abs()) <= 1e-12)
            count += 1
    assert count == len(found) > 10


def fold_decisions(df: pd.DataFrame):
    """Plain decisions of every recording, by the fold that holds it out."""
    for fold, x in rigs.prepared(df).items():
        words = {(s, r): brute.encode(g["pc1"].to_numpy(), 4, 3, g["anomaly"].to_numpy()) for (s, r), g in x.groupby(["split", "source_file"])}
        for (_, recording), decided in decisions_by_series(words, lambda k: k[0] == "train", lambda k: k[0] == "test").items():
            yield fold, recording, decided


def test_reasons_of_alarms(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = defaultdict(list)
    for _, recording, decided in fold_decisions(rigs.readings(folder)):
        for d in decided:
            if d["decision"]:
                found[" -> ".join([d["mapped_prev"], d["mapped_current"], d["mapped_next"]])].append((recording, d["word"][4] == 1, d["unseen"]))
    expected = {k: (len(v), sum(y for _, y, _ in v), sum(y for _, y, _ in v) / len(v), len({r for r, _, _ in v}), sum(u for _, _, u in v))
                for k, v in found.items()}
    assert {r[0]: tuple(r)[1:] for r in alerts.alarm_reason_review(spark, folder).collect()} == expected


def test_each_run_of_letters_is_scored_once_for_all_recordings(spark, data_root, monkeypatch):
    scored, score = [], detector.score_runs
    monkeypatch.setattr(detector, "score_runs", lambda runs, *args: scored.append(runs) or score(runs, *args))
    alerts.alarm_reason_review(spark, f"{data_root}/sf0.01").count()
    assert 0 < scored[0].count() == scored[0].select("fold", "run").distinct().count()


def test_results_are_logged_and_read_back(spark, data_root, tmp_path):
    folder, log = f"{data_root}/sf0.01", str(tmp_path / "log")
    table = spark.read.parquet(f"{folder}/experiment_log.parquet")
    first = {r["dataset"]: r for r in evaluation.logged_evaluation(spark, folder, log, clock="2030-01-01 00:00:00").collect()}
    again = {r["dataset"]: r for r in evaluation.logged_evaluation(spark, folder, log).collect()}
    assert {k: r["log_rows"] for k, r in first.items()} == {"network": 1, "valves": 1}
    assert {k: r["log_rows"] for k, r in again.items()} == {"network": 2, "valves": 2}
    written = spark.read.parquet(log)
    assert written.dtypes == table.dtypes and written.select("entry_id").distinct().count() == 4
    assert written.where("logged_at = timestamp_ntz'2030-01-01 00:00:00'").count() == 2
    assert written.where("logged_at > timestamp_ntz'2030-01-01 00:00:00'").count() == 2
    copied = reports.started_log(spark, folder)
    evaluation.logged_evaluation(spark, folder, copied)
    assert spark.read.parquet(copied).exceptAll(table).count() == 2 and table.exceptAll(spark.read.parquet(copied)).count() == 0
