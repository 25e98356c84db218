"""Markov transition models over symbolic words.

A model is a pair of tables keyed by ``model_cols`` (for example fold, w, a):
states ``(model..., state, occurrences)`` and edges
``(model..., src, dst, n, probability)``. Their size is bounded by the
parameters (at most a^w states and a^w * a edges per model), not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anomark.operators.series import sliding_frames


def state_vocabulary(words: DataFrame, model_cols: Sequence[str], times: Column | None = None) -> DataFrame:
    """Distinct training words with their occurrence counts. A row counts ``times``, or once."""
    return (words.groupBy(*model_cols, F.col("pattern").alias("state"))
            .agg(F.sum(F.lit(1) if times is None else times).alias("occurrences")))


def word_pairs(words: DataFrame, series_cols: Sequence[str], model_cols: Sequence[str],
               width: int = 2) -> DataFrame:
    """Consecutive words of each sequence as frames of ``width`` patterns.

    Returns the starting word's columns plus ``frame`` = [pattern_i, ...,
    pattern_i+width-1]; sequences never mix.
    """
    keys = list(dict.fromkeys(list(series_cols) + list(model_cols)))
    return sliding_frames(words, keys, "step", width, F.col("pattern"), "frame")


def transition_counts(words: DataFrame, series_cols: Sequence[str],
                      model_cols: Sequence[str]) -> DataFrame:
    """Count (word_i, word_i+1) pairs within each sequence, self-loops included."""
    return count_pairs(word_pairs(words, series_cols, model_cols, 2), model_cols)


def count_pairs(pairs: DataFrame, model_cols: Sequence[str], times: Column | None = None) -> DataFrame:
    """Count the pairs in ``frame``. A row counts ``times``, or once."""
    return (pairs.groupBy(*model_cols, F.col("frame")[0].alias("src"),
                          F.col("frame")[1].alias("dst"))
            .agg(F.sum(F.lit(1) if times is None else times).alias("n")))


def transition_probabilities(counts: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Edge count over the source's outgoing total; no smoothing."""
    out = Window.partitionBy(*model_cols, "src")
    return counts.withColumn("probability", F.col("n") / F.sum("n").over(out))


def transition_density(states: DataFrame, edges: DataFrame, model_cols: Sequence[str],
                       models: DataFrame | None = None) -> DataFrame:
    """State count, edge count and edges / states^2 (0 with no states) per model.

    ``models`` lists the model keys to report, so a model with no state still
    gets a row.
    """
    model_cols = list(model_cols)
    s = states.groupBy(*model_cols).agg(F.count(F.lit(1)).alias("state_count"))
    e = edges.groupBy(*model_cols).agg(F.count(F.lit(1)).alias("edge_count"))
    if not model_cols:
        # One global model: each count is a single row.
        out = s.crossJoin(e)
    else:
        base = models if models is not None else s.select(*model_cols)
        out = base.join(s, model_cols, "left").join(e, model_cols, "left")
    sc = F.coalesce(F.col("state_count"), F.lit(0)).cast("long")
    ec = F.coalesce(F.col("edge_count"), F.lit(0)).cast("long")
    return out.select(*model_cols, sc.alias("state_count"), ec.alias("edge_count"),
                      F.coalesce(F.try_divide(ec.cast("double"), (sc * sc).cast("double")),
                                 F.lit(0.0)).alias("transition_density"))


def transition_matrix(edges: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Zero-filled matrix in long form: every edge source against every edge target.

    The cross product is per model and bounded by its states squared.
    """
    model_cols = list(model_cols)
    cur = edges.select(*model_cols, F.col("src").alias("current_state")).distinct()
    nxt = edges.select(*model_cols, F.col("dst").alias("next_state")).distinct()
    grid = cur.join(nxt, model_cols) if model_cols else cur.crossJoin(nxt)
    e = edges.select(*model_cols, F.col("src").alias("current_state"),
                     F.col("dst").alias("next_state"), "probability")
    return (grid.join(e, model_cols + ["current_state", "next_state"], "left")
            .withColumn("probability", F.coalesce("probability", F.lit(0.0))))


def strong_transitions(edges: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Edges with probability >= threshold, weight rounded half up to 2 places."""
    return (edges.where(F.col("probability") >= F.lit(threshold))
            .withColumn("weight", F.round("probability", 2)))


def path_probability(words: DataFrame, edges: DataFrame, series_cols: Sequence[str],
                     model_cols: Sequence[str]) -> DataFrame:
    """Product of edge probabilities along each whole word path.

    A missing edge gives 0 and a path of fewer than two words gives 1. The log
    probability is the sum of logs (null when the product is 0); it stays
    finite where the product of a long path underflows.
    """
    keys = list(dict.fromkeys(list(series_cols) + list(model_cols)))
    model_cols = list(model_cols)
    pairs = word_pairs(words, series_cols, model_cols, 2).select(
        *keys, F.col("frame")[0].alias("src"), F.col("frame")[1].alias("dst"))
    e = edges.select(*model_cols, "src", "dst", "probability")
    scored = pairs.join(e, model_cols + ["src", "dst"], "left")
    p = F.coalesce(F.col("probability"), F.lit(0.0))
    per = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(p == 0).alias("_zeros"),
        F.sum(F.when(p > 0, F.log(p))).alias("_logp"),
        F.product(p).alias("_prod"))
    n = words.groupBy(*keys).agg(F.count(F.lit(1)).alias("words"))
    out = n.join(per, keys, "left")
    prob = F.when(F.col("_pairs").isNull(), F.lit(1.0)).otherwise(F.col("_prod"))
    logp = (F.when(F.col("_pairs").isNull(), F.lit(0.0))
            .when((F.col("_zeros") > 0) | (prob == 0), F.lit(None).cast("double"))
            .otherwise(F.col("_logp")))
    return out.select(*keys, "words", prob.alias("probability"), logp.alias("log_probability"))
