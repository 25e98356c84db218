"""Jobs that write: JSON lines with explicit nulls, split tables, the log append
and the artefact round trip."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from anomark.plans import evaluation, network, reports, runs, valves
from anomark.session import ensure_checkpoint_dir


def test_explanations_json_keeps_nulls(spark, data_root, tmp_path):
    out = str(tmp_path / "expl")
    nested = network.explanation_json_export(spark, f"{data_root}/sf0.001", out)
    lines = [json.loads(x) for f in glob.glob(f"{out}/*.json") for x in open(f)]
    assert len(lines) == nested.count() > 0
    assert all("mapped_to" in x and "nearest_distance" in x for x in lines)
    assert all(len(x["transitions"]) == 2 for x in lines)
    assert any(x["mapped_to"] is None for x in lines)


def test_holdout_writes_and_appends(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out, path = str(tmp_path / "holdout"), str(tmp_path / "log")
    evaluation.holdout_evaluation(spark, folder, out, clock="2026-01-01 00:00:00", log_path=path)
    evaluation.holdout_evaluation(spark, folder, clock="2026-01-02 00:00:00", log_path=path)
    log = spark.read.parquet(path)
    assert log.count() == 4
    assert log.select("entry_id").distinct().count() == 4
    assert sorted(r[0].day for r in log.select("logged_at").distinct().collect()) == [1, 2]
    assert spark.read.json(f"{out}/explanations").count() > 0
    assert os.path.isdir(f"{out}/unseen_mappings")


def test_split_tables_partitioned(spark, data_root, tmp_path):
    out = str(tmp_path / "split")
    network.network_split_preparation(spark, f"{data_root}/sf0.001", out)
    parts = sorted(os.path.basename(p) for p in glob.glob(f"{out}/pc1/split=*"))
    assert parts == ["split=test", "split=train", "split=val"]
    back = spark.read.parquet(f"{out}/pc1").where(F.col("split") == "test")
    assert back.count() > 0


def test_log_append_keeps_earlier_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    existing = spark.read.parquet(f"{folder}/experiment_log.parquet")
    out = reports.experiment_log_append(spark, folder, clock="2030-01-01 00:00:00")
    assert out.count() == existing.count() + reports.holdout_copies(spark, folder).count()
    top = existing.agg(F.max("entry_id")).first()[0]
    new = out.where(F.col("entry_id") > top)
    assert new.where(F.col("logged_at") != F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")).count() == 0


def test_artifact_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "artefacts")
    a = sorted(tuple(r) for r in runs.run_artifact_tables(spark, folder, out).collect())
    b = sorted(tuple(r) for r in runs.run_artifact_tables(spark, folder).collect())
    assert a == b
    w0 = spark.read.parquet(f"{folder}/model_weights.parquet")
    w1 = spark.read.parquet(f"{out}/weights")
    assert w0.exceptAll(w1).count() == 0 and w1.exceptAll(w0).count() == 0


def test_cross_validation_writes(spark, data_root, tmp_path):
    out = str(tmp_path / "gcv")
    res = valves.grouped_cross_validation(spark, f"{data_root}/sf0.001", out)
    folds = spark.read.option("header", True).csv(f"{out}/fold_results")
    assert folds.count() == res.where(F.col("fold").isNotNull()).count()


def test_fold_preparation_writes(spark, data_root, tmp_path):
    out = str(tmp_path / "folds")
    back = valves.valve_fold_preparation(spark, f"{data_root}/sf0.001", out)
    plain = valves.valve_fold_preparation(spark, f"{data_root}/sf0.001")
    assert back.columns == plain.columns and back.count() == plain.count()
    report = spark.read.parquet(f"{out}/report").collect()
    assert sorted(r.fold for r in report) == [0, 1, 2, 3, 4]
    assert all(r.shared_groups == 0 and 0 < r.explained_variance_ratio <= 1 for r in report)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/scaled/fold=*")) == [f"fold={i}" for i in range(5)]


def test_fold_preparation_keeps_no_second_copy_of_the_fold_rows(spark, data_root, tmp_path):
    tables = f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/tables/*"
    before = set(glob.glob(tables))
    rows = valves.valve_fold_preparation(spark, f"{data_root}/sf0.001", str(tmp_path / "folds")).count()
    kept = [spark.read.parquet(p).count() for p in set(glob.glob(tables)) - before]
    assert kept and max(kept) * valves.K == rows
