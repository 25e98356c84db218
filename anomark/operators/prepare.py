"""Feature preparation fitted per key (fold): mean imputation, standard scaling
and projection on the first principal component.

Statistics are Spark aggregates per key. The only non-aggregate step is the
F x F eigenproblem of each key's covariance matrix, solved in
``applyInPandas`` on one summary row per key, so nothing passes through the
driver and the plan stays lazy.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def fit_means(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Mean of each feature over non-null values, per key."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"m_{c}") for c in features])


def impute(df: DataFrame, means: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Fill nulls with the key's mean; present values stay."""
    keys = list(keys)
    joined = df.join(F.broadcast(means), keys) if keys else df.crossJoin(F.broadcast(means))
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"m_{c}")) for c in features}) \
        .drop(*[f"m_{c}" for c in features])


def fit_scaler(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Mean and population std per feature and key; a std of 0 becomes 1."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = df.groupBy(*keys).agg(*aggs)
    return stats.withColumns({f"s_{c}": F.when(F.col(f"s_{c}") == 0, F.lit(1.0))
                              .otherwise(F.col(f"s_{c}")) for c in features})


def scale(df: DataFrame, scaler: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    keys = list(keys)
    joined = df.join(F.broadcast(scaler), keys) if keys else df.crossJoin(F.broadcast(scaler))
    out = joined.withColumns({c: (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}") for c in features})
    return out.drop(*[f"m_{c}" for c in features], *[f"s_{c}" for c in features])


def covariance_summary(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per key: feature means and every population covariance."""
    aggs = [F.avg(c).alias(f"m_{c}") for c in features]
    for a, b in combinations_with_replacement(range(len(features)), 2):
        aggs.append(F.covar_pop(features[a], features[b]).alias(f"c_{a}_{b}"))
    return df.groupBy(*keys).agg(*aggs)


def _leading_component(features: list[str], keys: list[str]):
    f = len(features)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            c = np.zeros((f, f))
            for a, b in combinations_with_replacement(range(f), 2):
                v = r[f"c_{a}_{b}"]
                c[a, b] = c[b, a] = 0.0 if pd.isna(v) else float(v)
            vals, vecs = np.linalg.eigh(c)
            v = vecs[:, -1]
            # Sign rule: the largest-magnitude loading is positive (first on near-ties).
            mag = np.abs(v)
            i = int(np.argmax(mag >= mag.max() - 1e-12))
            if v[i] < 0:
                v = -v
            trace = float(np.trace(c))
            out = {k: r[k] for k in keys}
            out.update({f"l_{x}": float(v[j]) for j, x in enumerate(features)})
            out["explained_variance_ratio"] = float(vals[-1] / trace) if trace > 0 else None
            rows.append(out)
        cols = keys + [f"l_{x}" for x in features] + ["explained_variance_ratio"]
        return pd.DataFrame(rows, columns=cols)

    return solve


def fit_first_component(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per key: unit loadings ``l_<feature>`` of the covariance's leading
    eigenvector (largest-magnitude entry positive), the feature means ``m_<feature>``
    and the explained-variance ratio."""
    keys, features = list(keys), list(features)
    summary = covariance_summary(df, keys, features)
    key_fields = [f for f in summary.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField(f"l_{x}", DoubleType()) for x in features]
                        + [StructField("explained_variance_ratio", DoubleType())])
    grouped = summary.groupBy(*keys) if keys else summary.withColumn("_one", F.lit(0)).groupBy("_one")
    solve = _leading_component(features, keys)
    if keys:
        comp = grouped.applyInPandas(solve, schema)
    else:
        comp = grouped.applyInPandas(lambda p: solve(p.drop(columns=["_one"])), schema)
    means = summary.select(*keys, *[f"m_{c}" for c in features])
    return comp.join(means, keys) if keys else comp.crossJoin(means)


def project(df: DataFrame, component: DataFrame, keys: Sequence[str], features: Sequence[str],
            out_col: str = "pc1", center: bool = True) -> DataFrame:
    """Dot product of each row with its key's loadings (centred on the fitted means)."""
    keys = list(keys)
    c = component.select(*keys, *[f"l_{x}" for x in features], *[f"m_{x}" for x in features])
    joined = df.join(F.broadcast(c), keys) if keys else df.crossJoin(F.broadcast(c))
    terms = [(F.col(x) - (F.col(f"m_{x}") if center else F.lit(0.0))) * F.col(f"l_{x}")
             for x in features]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return joined.withColumn(out_col, total).drop(*[f"l_{x}" for x in features],
                                                  *[f"m_{x}" for x in features])


# ---------------------------------------------------------------- one-pass fitting

def moment_sums(df: DataFrame, group_col: str | None, features: Sequence[str]) -> DataFrame:
    """Per group, the sums that determine mean imputation, scaling and the covariance
    of any union of groups, in one pass over the rows.

    With a row written as a = (1, values, missing marks), missing values as 0, the sums
    of all products a_i * a_j hold the row count, the sums and products of the features
    and how often each is missing, alone and beside the others. Returns ``own`` (the
    group, an integer; 0 without ``group_col``), ``at`` (the place in that square matrix,
    row by row), ``value`` and the overall means ``shift``: values are taken relative to
    them, so that squares of large values lose no digits.
    """
    f = list(features)
    shift = [m or 0.0 for m in df.agg(*[F.avg(a) for a in f]).first()]

    def products(batches):
        totals = {}
        for batch in batches:
            own = batch["own"].to_numpy(zero_copy_only=False)
            x = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in f]) - shift
            missing = np.isnan(x)
            a = np.column_stack([np.ones(len(x)), np.where(missing, 0.0, x), missing])
            for group in np.unique(own).tolist():
                part = a[own == group]
                totals[group] = totals.get(group, 0.0) + part.T @ part
        yield pa.RecordBatch.from_pydict(
            {"own": list(totals), "sums": [t.ravel() for t in totals.values()]},
            schema=pa.schema([("own", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    own = (F.col(group_col) if group_col else F.lit(0)).cast("int").alias("own")
    parts = df.select(own, *f).mapInArrow(products, "own int, sums array<double>")
    return (parts.select("own", F.posexplode("sums").alias("at", "value")).groupBy("own", "at")
            .agg(F.sum("value").alias("value")).withColumn("shift", F.array(*map(F.lit, shift))))


def _solve_from_sums(sums: np.ndarray, shift: np.ndarray) -> dict:
    """Imputation means, stds and the leading component of the scaled, imputed features."""
    nf = len(shift)
    values, missing = slice(1, nf + 1), slice(nf + 1, None)
    n = sums[0, 0]
    present = n - sums[0, missing]
    with np.errstate(invalid="ignore", divide="ignore"):
        m = np.where(present > 0, sums[0, values] / np.where(present > 0, present, 1.0), np.nan)
    mz = np.nan_to_num(m)
    # A missing value counts as the mean: it adds the mean to sums and products.
    beside = sums[values, missing] * mz
    both = sums[values, values] + beside + beside.T + sums[missing, missing] * np.outer(mz, mz)
    cov = both / n - np.outer(mz, mz) if n > 0 else np.zeros((nf, nf))
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    # A constant column differs from its computed mean by rounding only.
    flat = sd <= 1e-12 * np.abs(shift + mz)
    cov[flat, :] = cov[:, flat] = 0.0
    sd = np.where(flat, 1.0, sd)
    cs = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(cs)
    v = vecs[:, -1]
    mag = np.abs(v)
    k = int(np.argmax(mag >= mag.max() - 1e-12))
    if v[k] < 0:
        v = -v
    tr = float(np.trace(cs))
    return {"m": m + shift, "s": sd, "l": v, "evr": float(vals[-1] / tr) if tr > 0 else None}


def fit_fold_components(sums: DataFrame, features: Sequence[str], folds: Sequence[int] | None = None) -> DataFrame:
    """Per fold: imputation means ``m_*``, population stds ``s_*`` (0 becomes 1),
    unit loadings ``l_*`` and the explained-variance ratio, from ``moment_sums``.

    With ``folds`` each fold is fitted on every group except its own (grouped
    cross-validation); otherwise on all groups, reported as fold null. The sums of
    all rows are a handful of numbers by now, solved in one task.
    """
    f = list(features)
    fields = [StructField("fold", IntegerType())]
    fields += [StructField(f"{p}_{c}", DoubleType()) for p in ("m", "s", "l") for c in f]
    fields.append(StructField("explained_variance_ratio", DoubleType()))
    width = 2 * len(f) + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        shift, out = np.array(pdf["shift"].iloc[0], float), []
        for fold in [None] if folds is None else folds:
            part = pdf if fold is None else pdf[pdf["own"] != fold]
            total = np.bincount(part["at"], part["value"], width * width).reshape(width, width)
            r = _solve_from_sums(total, shift)
            means = [None if np.isnan(x) else x for x in r["m"]]
            out.append([fold, *means, *r["s"], *r["l"], r["evr"]])
        return pd.DataFrame(out, columns=[x.name for x in fields])

    return sums.withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(solve, StructType(fields))


def mean_components(segments: DataFrame, params: DataFrame, features: Sequence[str],
                    folds: Sequence[int], out_col: str = "values") -> DataFrame:
    """The mean first component of each segment in each of ``folds``, from its sums (see ``segment_sums``).

    Imputation, scaling and projection are linear, so they are applied to the sums:
    a missing value adds nothing, since it is replaced by the mean that scaling takes off.
    The fitted parameters are a few numbers per fold and become part of the plan; each
    segment stays one row, with an array of one value per fold.
    """
    fitted = {p["fold"]: p for p in params.collect()}

    def value(p):
        m, s, l = ({c: F.lit(p[f"{x}_{c}"] or 0.0) for c in features} for x in "msl")
        return sum((F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) - F.col(f"c_{c}") * m[c]) / s[c] * l[c] for c in features) / F.col("rows")

    return (segments.withColumn(out_col, F.array(*[value(fitted[f]) for f in folds]))
            .drop(*[f"{p}_{c}" for c in features for p in ("s", "c")]))


def apply_fold_components(df: DataFrame, params: DataFrame, features: Sequence[str],
                          keys: Sequence[str], out_col: str = "pc1") -> DataFrame:
    """Impute, scale and project every row with its key's fitted parameters
    (a broadcast of a few rows); the scaled features replace the raw ones."""
    keys = list(keys)
    p = F.broadcast(params if keys else params.drop("fold"))
    x = df.join(p, keys) if keys else df.crossJoin(p)
    scaled = {c: (F.coalesce(F.col(c), F.col(f"m_{c}")) - F.col(f"m_{c}")) / F.col(f"s_{c}")
              for c in features}
    x = x.withColumns(scaled)
    total = None
    for c in features:
        t = F.col(c) * F.col(f"l_{c}")
        total = t if total is None else total + t
    extra = [f"{pfx}_{c}" for pfx in ("m", "s", "l") for c in features] + ["explained_variance_ratio"]
    return x.withColumn(out_col, total).drop(*extra)
