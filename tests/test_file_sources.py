"""File readers over small files the tests write themselves."""

from __future__ import annotations

import json

from anomark.sources import files


def test_recordings_from_folders(spark, tmp_path):
    # Made-up recordings for the test: two folders, semicolon separated, padded headers.
    (tmp_path / "valve1").mkdir()
    (tmp_path / "other").mkdir()
    (tmp_path / "valve1" / "0.csv").write_text(" datetime ;Volume Flow RateRMS; anomaly\n"
                                              "2020-01-01 00:00:00;32,1;0\n2020-01-01 00:00:01;n/a;1\n")
    (tmp_path / "other" / "9.csv").write_text("datetime;anomaly;extra\n2020-02-01 00:00:00;0;x\n")
    df = files.recordings_from_folders(spark, str(tmp_path), ["valve1", "other"])
    rows = sorted(df.collect(), key=lambda r: (r.source_file, r.datetime))
    assert [r.source_file for r in rows] == ["other_9.csv", "valve1_0.csv", "valve1_0.csv"]
    assert "Volume Flow RateRMS" in df.columns and "datetime" in df.columns
    assert rows[0]["Volume Flow RateRMS"] is None and rows[0].extra == "x"
    assert rows[1]["Volume Flow RateRMS"] == "32,1"


def test_cp1254_csv(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_bytes("ad;değer\nçay;1\n".encode("cp1254"))
    df = files.read_csv(spark, str(p), sep=";", encoding="cp1254")
    assert df.columns == ["ad", "değer"] and df.first().ad == "çay"


def test_tolerant_log_scan(spark, tmp_path):
    p = tmp_path / "log.csv"
    # Made-up log lines: one too long, one too short, one blank.
    p.write_text("dataset,f1,note\nskab,0.5,ok\nbatadal,0.1,a,b,c\nskab,0.2\n\n")
    got = sorted(tuple(r) for r in files.tolerant_log_scan(spark, str(p), ["dataset", "f1", "note"]).collect())
    assert got == [("skab", "0.2", None), ("skab", "0.5", "ok")]
    missing = files.tolerant_log_scan(spark, str(tmp_path / "absent.csv"), ["dataset", "f1"])
    assert missing.count() == 0 and missing.columns == ["dataset", "f1"]


def test_run_metrics_scan(spark, tmp_path):
    for run, body in [("valves_gru_original_seed42_fold0", {"f1": 0.5, "accuracy": 0.9, "loss_type": "bce"}),
                      ("broken-id", {"f1": 0.1})]:
        (tmp_path / run).mkdir()
        (tmp_path / run / "metrics.json").write_text(json.dumps(body, indent=2))
    got = {r.run_id: r for r in files.run_metrics_scan(spark, str(tmp_path)).collect()}
    assert got["valves_gru_original_seed42_fold0"].f1 == 0.5
    assert got["valves_gru_original_seed42_fold0"].parsed
    assert got["broken-id"].loss_type == "" and got["broken-id"].recall is None
    assert not got["broken-id"].parsed
