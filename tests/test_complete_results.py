"""Rows that are easily lost, and numbers that are easily spoilt; all input made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from anomark.operators import prepare
from anomark.sources import files


def test_fold_fit_with_constant_and_large_columns(spark):
    rng = np.random.default_rng(0)
    x = np.stack([np.full(500, 0.1), 1e7 + rng.normal(size=500), rng.normal(size=500)], axis=1)
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    (fit,) = prepare.fit_fold_components(prepare.moment_sums(df, None, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert fit["s_a"] == 1.0 and fit["m_a"] == pytest.approx(0.1)
    assert fit["s_b"] == pytest.approx(x[:, 1].std(), rel=1e-6) and fit["m_b"] == pytest.approx(x[:, 1].mean())
    values = np.linalg.eigvalsh(np.corrcoef(x[:, 1:].T))
    assert fit["explained_variance_ratio"] == pytest.approx(values[-1] / 2)


def test_columns_of_files_are_matched_by_name(spark, tmp_path):
    folder = tmp_path / "valve1"
    folder.mkdir()
    (folder / "0.csv").write_text("pressure;anomaly\n1.5;0\n")
    (folder / "1.csv").write_text("anomaly; pressure \n1;2.5\n")
    rows = files.recordings_from_folders(spark, str(tmp_path), ["valve1"]).collect()
    assert {(r["file_name"], r["pressure"], r["anomaly"]) for r in rows} == {("0.csv", "1.5", "0"), ("1.csv", "2.5", "1")}


def test_log_header_with_another_separator(spark, tmp_path):
    (tmp_path / "log.csv").write_text("a;b\n1;2\n")
    assert [tuple(r) for r in files.tolerant_log_scan(spark, str(tmp_path / "log.csv"), ["a", "b"], sep=";").collect()] == [("1", "2")]
