"""Session helpers: a tuned local session and the lineage-cutting checkpoint."""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that one task sorts or sums up, and the most tasks that rows are dealt to: up to
# this number Spark writes a shuffle without sorting it first.
ROWS_A_TASK, MOST_TASKS = 1 << 19, 200


def local_session(cores: int | str = "*", shuffle_partitions: int | None = None,
                  app: str = "anomark") -> SparkSession:
    """A single-machine session with adaptive execution on and the web UI off."""
    if shuffle_partitions is None:
        shuffle_partitions = 8 if cores == "*" else max(2, int(cores))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ANOMARK_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder. A local session with no
    setting gets a fresh folder of its own, since all its tasks share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        conf = tempfile.mkdtemp(prefix="anomark-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for what one run of a job writes, in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/jobs/{job}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]) -> Iterator[None]:
    """Settings of the session for a while; those that it already has stay."""
    added = {k: v for k, v in chosen.items() if spark.conf.get(k, None) is None}
    for k, v in added.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """The number of tasks that ``rows`` need, or None if the session's number is enough."""
    tasks = min(-(-rows // ROWS_A_TASK), MOST_TASKS)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def cut_lineage(df: DataFrame, rows: int = 0) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it back.

    The plan is computed once (an RDD checkpoint would compute it twice unless
    cached), later stages read compact columnar files with known sizes, so
    adaptive execution can size joins from them, and a lost executor costs a
    re-read instead of a recomputation of the lineage.

    ``rows`` tells how many rows are shuffled for it, if they may be too many for the
    session's number of shuffle partitions; adaptive execution joins parts that are small.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    tasks = tasks_for(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(tasks)} if tasks else {}):
        df.write.parquet(path)
    return spark.read.parquet(path)
