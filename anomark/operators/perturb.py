"""Perturbations of test rows for robustness checks.

Scenarios change test data only. Every random draw is a function of
(seed, row key[, feature, attempt]) (see ``functions.draws``), so results do not
depend on partitioning and a recomputed task gives the same rows. Seeds become
a key column: one plan evaluates every seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anomark.functions.draws import normal, uniform

SEEDS = (42, 123, 2026, 7, 999)
DRIFT_SCALE, DRIFT_SHIFT = 1.15, 0.3
SCENARIO_NOISE_STD = 0.1
# Scenario names accepted by ``scenario_expand``; 'unseen' is the older name of 'drift'.
SCENARIO_ALIASES = {"unseen": "drift", "gaussian_noise": "noise"}
SCENARIOS = ("original", "noise", "drift")
# Buckets of the exact sample: only the bucket holding the k-th draw is ranked.
SAMPLE_BUCKETS = 1 << 16


def with_seeds(df: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """One copy of every row per seed (a narrow explode, no shuffle)."""
    return df.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))


def affine_drift(df: DataFrame, features: Sequence[str], scale: float = DRIFT_SCALE,
                 shift: float = DRIFT_SHIFT) -> DataFrame:
    """x -> scale * x + shift on every feature; null stays null."""
    return df.withColumns({c: F.col(c) * F.lit(scale) + F.lit(shift) for c in features})


def gaussian_noise(df: DataFrame, value_col: str, out_col: str, key_cols: Sequence[str],
                   sigma: float, seeds: Sequence[int]) -> DataFrame:
    """Per seed, ``out_col`` = value + N(0, sigma^2) drawn from (seed, key)."""
    x = with_seeds(df, seeds)
    e = normal(F.col("seed"), *key_cols) * F.lit(sigma)
    return x.withColumn(out_col, F.col(value_col) + e)


def canonical_scenarios(names: Sequence[str]) -> list[str]:
    out = []
    for n in names:
        c = SCENARIO_ALIASES.get(n.strip().lower(), n.strip().lower())
        if c not in SCENARIOS:
            raise ValueError(f"unknown scenario {n!r}; expected one of {SCENARIOS}")
        out.append(c)
    return list(dict.fromkeys(out))


def scenario_expand(df: DataFrame, features: Sequence[str], key_cols: Sequence[str],
                    scenarios: Sequence[str] = SCENARIOS, seeds: Sequence[int] = SEEDS,
                    noise_std: float = SCENARIO_NOISE_STD) -> DataFrame:
    """One copy of the rows per (scenario, seed): 'original' unchanged, 'noise'
    with an independent N(0, noise_std^2) draw per (seed, row, feature),
    'drift' with the affine drift. Unknown names raise ``ValueError``."""
    names = canonical_scenarios(scenarios)
    x = with_seeds(df, seeds).withColumn("scenario", F.explode(F.array(*[F.lit(n) for n in names])))
    sc = F.col("scenario")
    cols = {}
    for c in features:
        noisy = F.col(c) + normal(F.col("seed"), *key_cols, F.lit(c)) * F.lit(noise_std)
        drift = F.col(c) * F.lit(DRIFT_SCALE) + F.lit(DRIFT_SHIFT)
        cols[c] = F.when(sc == "noise", noisy).when(sc == "drift", drift).otherwise(F.col(c))
    return x.withColumns(cols)


def exact_sample(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str],
                 ratio: float, flag_col: str = "chosen") -> DataFrame:
    """Flag exactly floor(P * ratio) of the P rows of each group, every row
    equally likely, from hash draws of (seed, key) ("seed" must be a column).

    Draws fall into ``SAMPLE_BUCKETS`` equal ranges; a small table of bucket
    counts and their running sum gives, per group, the bucket holding the k-th
    smallest draw. Rows in earlier buckets are taken, later ones not, and only
    ranks inside a bucket are computed, so no group is sorted as a whole.
    """
    group_cols = list(group_cols)
    u = uniform(F.col("seed"), *key_cols)
    x = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * SAMPLE_BUCKETS).cast("int"))
    counts = x.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    total = Window.partitionBy(*group_cols)
    upto = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = (counts.withColumn("_k", F.floor(F.sum("_n").over(total).cast("double")
                                              * F.lit(float(ratio))))
              .withColumn("_before", F.sum("_n").over(upto) - F.col("_n")))
    x = x.join(counts.select(*group_cols, "_b", "_k", "_before"), group_cols + ["_b"])
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy("_u", *key_cols)
    x = x.withColumn("_r", F.row_number().over(in_bucket))
    chosen = (F.col("_before") + F.col("_r")) <= F.col("_k")
    return x.withColumn(flag_col, chosen).drop("_u", "_b", "_k", "_before", "_r")


def mutate_last_letter(words: DataFrame, states: DataFrame, model_cols: Sequence[str],
                       key_cols: Sequence[str], a_col: str = "a", attempts: int = 20,
                       chosen_col: str = "chosen") -> DataFrame:
    """Change the last letter of chosen words to a different random letter among
    the first ``a``; redraw while the result is a known state, at most
    ``attempts`` draws, keeping the last. Adds ``original`` and ``mutated``.

    Known last letters per (model, prefix) come from the states table, whose
    size is bounded by the alphabet and word length, not by the data.
    """
    model_cols = list(model_cols)
    prefix = F.expr("substring(pattern, 1, length(pattern) - 1)")
    known = (states.select(*model_cols, F.expr("substring(state, 1, length(state) - 1)").alias("_pre"),
                           F.expr("substring(state, length(state), 1)").alias("_last"))
             .groupBy(*model_cols, "_pre").agg(F.collect_set("_last").alias("_known")))
    x = words.withColumn("_pre", prefix).join(known, model_cols + ["_pre"], "left")
    a = F.col(a_col)
    orig = F.ascii(F.substring(F.col("pattern"), -1, 1)) - F.lit(97)

    def draw(t: Column) -> Column:
        step = F.floor(uniform(F.col("seed"), *key_cols, t) * (a - 1)).cast("int")
        return F.chr(F.lit(97) + ((orig + 1 + step) % a))

    letters = F.transform(F.sequence(F.lit(1), F.lit(attempts)), draw)
    fresh = F.filter(letters, lambda c: ~F.array_contains(F.coalesce(F.col("_known"),
                                                                      F.array().cast("array<string>")), c))
    pick = F.when(F.size(fresh) > 0, F.element_at(fresh, 1)).otherwise(F.element_at(letters, attempts))
    chosen = F.col(chosen_col) & (a >= 2)
    return (x.withColumn("original", F.col("pattern"))
            .withColumn("pattern", F.when(chosen, F.concat(F.col("_pre"), pick)).otherwise(F.col("pattern")))
            .withColumn("mutated", F.coalesce(chosen, F.lit(False)))
            .drop("_pre", "_known"))
