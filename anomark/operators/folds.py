"""Grouped folds: whole groups (recordings) go to K folds, balancing rows."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _greedy(k: int, group_col: str):
    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["rows", group_col], ascending=[False, False], kind="mergesort")
        heap = [(0, f) for f in range(k)]
        folds = []
        for n in pdf["rows"]:
            load, f = heapq.heappop(heap)
            folds.append(f)
            heapq.heappush(heap, (load + int(n), f))
        return pd.DataFrame({group_col: pdf[group_col].to_numpy(), "rows": pdf["rows"].to_numpy(),
                             "fold": folds})
    return assign


def group_kfold(df: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """Assign each group to a fold: groups by row count descending, then name
    descending, each to the fold with the fewest rows so far (lowest fold on ties).

    The greedy pass is sequential by nature; it runs in one task over the group
    summary (one row per group, far smaller than the rows), never over rows.
    """
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    schema = StructType([StructField(group_col, StringType()), StructField("rows", LongType()),
                         StructField("fold", IntegerType())])
    return (sizes.withColumn("_all", F.lit(0)).groupBy("_all")
            .applyInPandas(lambda p: _greedy(k, group_col)(p.drop(columns=["_all"])), schema))


def expand_folds(df: DataFrame, folds: DataFrame, group_col: str, k: int = 5,
                 only: Sequence[int] | None = None) -> DataFrame:
    """One copy of every row per fold (or per fold in ``only``), with ``split`` =
    'test' in its own fold and 'train' in the others. The fold table has one row per
    group and was made in one task, so it is broadcast and no row moves."""
    x = df.join(F.broadcast(folds.select(group_col, F.col("fold").alias("_own"))), group_col)
    x = x.withColumn("fold", F.explode(F.array(*[F.lit(f) for f in (range(k) if only is None else only)])))
    return (x.withColumn("split", F.when(F.col("fold") == F.col("_own"), "test").otherwise("train"))
            .drop("_own"))
