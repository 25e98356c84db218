"""Writers for result tables, explanation records and the experiment log.

A path that already holds something is refused, unless the caller names another mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "error") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    df.write.mode(mode).option("header", True).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """JSON Lines with null fields written out explicitly."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append without rewriting existing files; creates the table when absent."""
    df.write.mode("append").format(fmt).save(path)


def stamp(df: DataFrame, clock=None, col: str = "logged_at") -> DataFrame:
    """Add the append time: the injected ``clock`` value, else the current time."""
    t = F.lit(clock).cast("timestamp_ntz") if clock is not None else F.localtimestamp()
    return df.withColumn(col, t)
