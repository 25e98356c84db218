"""Mixing of sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.session import cut_lineage

# Weights of the sources in code-point order, null last, repeating.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Hash seeds tried for each source; the draw whose size lies nearest to the target is taken.
SEEDS = 64


def word_count(text: Column | str) -> Column:
    """Number of words separated by ASCII white space; null has none."""
    return F.regexp_count(tx.whole(text), F.lit(tx.WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target size of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source. All sizes together are shared by weight; no
    target exceeds ``most_repeats`` times its source, and what is cut off is
    shared by weight among the rest. Sources are filled up in the order of
    limit over weight: from the first one that its share does not fill, all
    have the same share per weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("limit_per_weight", "place")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def left(column: str, total: str) -> Column:
        return F.sum(total).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))

    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * most_repeats)
        .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("share", left("most", "source_size") / left("weight", "weight"))
        .withColumn("level", F.min_by(F.when(F.col("limit_per_weight") >= F.col("share"), F.col("share")),
                                      F.when(F.col("limit_per_weight") >= F.col("share"), F.col("limit_per_weight")))
                    .over(everything))
        .select("source", "source_size",
                F.coalesce(F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")),
                           F.col("most").cast("double")).alias("target")))


def _extra(key: Column, seed: Column, fraction: Column) -> Column:
    """A Bernoulli draw from the hash of key and seed."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) < fraction * F.lit(float(1 << 40))


def mixing_plan(sized: DataFrame, key: str, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Per source: size, target, whole repeats, fraction and hash seed."""
    sizes = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = cut_lineage(source_targets(sizes, weights, most_repeats)
                        .withColumn("repeats", F.floor(rate)).withColumn("fraction", rate - F.floor(rate)))
    draws = [F.sum(F.when(_extra(F.col(key), F.lit(seed), F.col("fraction")), F.col("size")).otherwise(0)).alias(f"drawn{seed}")
             for seed in range(SEEDS)]
    drawn = _with_source(sized, rates.select("source", "fraction")).groupBy("source").agg(*draws)
    wanted = F.col("target") - F.col("repeats") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"drawn{seed}") - wanted), F.lit(seed).alias("seed"))
                                    for seed in range(SEEDS)]))
    return cut_lineage(_with_source(rates, drawn).withColumn("seed", nearest["seed"])
                       .select("source", "source_size", "target", "repeats", "fraction", "seed"))


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the few columns of a source to its rows; null is a source too."""
    plan = plan.withColumnRenamed("source", "planned")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``key``, ``size`` in words, ``source_size``, ``target`` and
    ``copies``. A document is taken floor(rate) times and once more with the
    probability of the fraction, by a draw from the hash of its key. An empty
    source has target 0 and no copies; without rows the result is empty.
    """
    sized = cut_lineage(docs.select(F.col(key).alias(key), F.col(source).alias("source"), word_count(text).alias("size")))
    plan = mixing_plan(sized, key, weights, most_repeats)
    copies = F.col("repeats") + _extra(F.col(key), F.col("seed"), F.col("fraction")).cast("long")
    return _with_source(sized, plan).select(key, "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns as they are."""
    sized = docs.select(F.col(key).alias(key), F.col(source).alias("source"), word_count(text).alias("size"))
    plan = mixing_plan(cut_lineage(sized), key, weights, most_repeats)
    plan = plan.select(F.struct("source", "repeats", "fraction", "seed").alias("_plan"))
    copies = F.col("_plan.repeats") + _extra(F.col(key), F.col("_plan.seed"), F.col("_plan.fraction")).cast("long")
    taken = docs.join(plan, F.col(source).eqNullSafe(F.col("_plan.source"))).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
    return taken.select(*docs.columns)
