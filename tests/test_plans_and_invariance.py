"""Plan shape of the detector and results that do not depend on partitioning."""

from __future__ import annotations

import random
from anomark.plans import network


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plan_has_no_python_and_no_unpartitioned_window(spark, data_root):
    df = network.path_anomaly_score(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text
    assert "Window" in text


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in network.path_anomaly_score(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in network.path_anomaly_score(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0
