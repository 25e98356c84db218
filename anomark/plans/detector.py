"""The symbolic detector as one lazy plan: encode, fit, map and score.

Series tables carry ``series_cols``, a dense ``pos`` within the series and a
value column. Window sizes ``ws`` and alphabet sizes ``alphabets`` may hold
several values: they become key columns ``w`` and ``a``, so a whole parameter
grid (and folds, via the series and model keys) is one plan with a few
shuffles rather than one job per configuration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomark.operators import detect, markov, symbolic
from anomark.operators.series import with_series_length
from anomark.session import cut_lineage

DEFAULT_THRESHOLD = 0.10


def encode(series: DataFrame, series_cols: Sequence[str], value_col: str,
           ws: Sequence[int] = (4,), alphabets: Sequence[int] = (3,),
           pos_col: str = "pos", label_col: str | None = None,
           materialize: bool = True) -> DataFrame:
    """PAA (k = floor(N / w)) -> letters -> words of w letters, per series, w and a.

    Returns (series..., w, a, step, pattern, first_pos, last_pos[, label]).
    Series shorter than w*w rows give no words. The word table (about N / w rows
    per configuration) feeds both fitting and scoring, so by default it is
    checkpointed once instead of being recomputed by each branch.
    """
    series_cols = list(series_cols)
    ws, alphabets = list(ws), list(alphabets)
    # Series lengths are counted once, before each row is copied per window size.
    df = with_series_length(series, series_cols, "_n")
    df = df.withColumn("w", F.explode(F.array(*[F.lit(w) for w in ws])) if len(ws) > 1
                       else F.lit(ws[0]))
    segs = symbolic.paa(df, series_cols, value_col, pos_col, "w", label_col, n_col="_n")
    segs = segs.withColumn("a", F.explode(F.array(*[F.lit(a) for a in alphabets]))
                           if len(alphabets) > 1 else F.lit(alphabets[0]))
    syms = symbolic.sax(segs, "a", alphabets)
    words = symbolic.sliding_patterns(syms, series_cols, max(ws), with_label=label_col is not None)
    return cut_lineage(words) if materialize else words


@dataclass
class Model:
    """A fitted word model: states and edges keyed by ``model_cols``."""

    states: DataFrame
    edges: DataFrame
    model_cols: list[str]
    edge_bound: int
    pair_bound: int | None = None
    state_bound: int | None = None


def fit(train_words: DataFrame, series_cols: Sequence[str], model_cols: Sequence[str],
        ws: Sequence[int], alphabets: Sequence[int], models: int = 1) -> Model:
    """States and transition probabilities of the training words (labels ignored).

    Both tables are small (bounded by the parameters) and are read by every
    scoring step, so they are checkpointed once.
    """
    model_cols = list(model_cols)
    return _model(markov.state_vocabulary(train_words, model_cols),
                  markov.transition_counts(train_words, series_cols, model_cols), model_cols, ws, alphabets, models,
                  rows=train_words.count())


def _model(states: DataFrame, counts: DataFrame, model_cols: list[str], ws: Sequence[int],
           alphabets: Sequence[int], models: int, rows: int = 0) -> Model:
    states = cut_lineage(states)
    edges = cut_lineage(markov.transition_probabilities(counts, model_cols), rows)
    return Model(states, edges, model_cols, detect.model_edge_bound(ws, alphabets, models),
                 detect.word_pair_bound(ws, alphabets, models),
                 detect.state_bound(ws, alphabets, models))


def words_in(runs: DataFrame, n: int) -> list:
    """The first ``n`` words of ``w`` letters in ``run``, which must be long enough."""
    return [F.substring("run", F.lit(i + 1), F.col("w")) for i in range(n)]


def fit_runs(runs: DataFrame, model_cols: Sequence[str], ws: Sequence[int], alphabets: Sequence[int], models: int = 1) -> Model:
    """Like ``fit``, from counted letter runs: each stands for its first word and the step to the next."""
    model_cols, times = list(model_cols), F.col("times")
    first, _ = words_in(runs, 2)
    pairs = runs.where(F.length("run") > F.col("w")).withColumn("frame", F.array(*words_in(runs, 2)))
    return _model(markov.state_vocabulary(runs.withColumn("pattern", first), model_cols, times),
                  markov.count_pairs(pairs, model_cols, times), model_cols, ws, alphabets, models)


def score_runs(runs: DataFrame, model: Model, lengths: Sequence[int], threshold: float = DEFAULT_THRESHOLD,
               carried: Sequence[str] = ()) -> DataFrame:
    """Like ``score``, for counted letter runs: one decision, counted ``times``, on the middle one of three words.
    Runs that are counted apart by other columns than the model's keep these if they are ``carried``."""
    whole = runs.where(F.length("run") == F.col("w") + 2).withColumn("_y", F.col("label"))
    words = whole.select("*", F.posexplode(F.array(*words_in(whole, 3))).alias("step", "pattern"),
                         F.lit(None).cast("long").alias("first_pos"), F.lit(None).cast("long").alias("last_pos"))
    return score(words, model, ["run", "_y", "times", *carried], lengths, threshold)


def map_to_model(words: DataFrame, model: Model, lengths: Sequence[int]) -> DataFrame:
    """Mark unseen words and map them to their nearest state."""
    unseen = (detect.unseen_words(words, model.states, model.model_cols, model.state_bound)
              .select(*model.model_cols, F.col("pattern").alias("unseen_pattern")))
    nearest = cut_lineage(detect.nearest_states(unseen, model.states, model.model_cols, lengths,
                                                pair_bound=model.pair_bound))
    return detect.map_words(words, model.states, nearest, model.model_cols, model.state_bound)


def score(test_words: DataFrame, model: Model, series_cols: Sequence[str],
          lengths: Sequence[int], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Decisions for steps 1..P-2 of every test sequence."""
    mapped = map_to_model(test_words, model, lengths)
    return detect.score_decisions(mapped, model.edges, series_cols, model.model_cols,
                                  threshold, model.edge_bound)


def scale_with(df: DataFrame, stats: DataFrame, keys: Sequence[str], value_col: str,
               out_col: str) -> DataFrame:
    """(value - mean) / std with std 0 counted as 1; ``stats`` holds mean and std per key."""
    keys = list(keys)
    s = stats.select(*keys, F.col("mean").alias("_m"), F.col("std").alias("_s"))
    # Without keys the statistics are a single row, broadcast to every task.
    joined = df.crossJoin(F.broadcast(s)) if not keys else df.join(s, keys)
    std = F.when(F.col("_s") == 0, F.lit(1.0)).otherwise(F.col("_s"))
    return joined.withColumn(out_col, (F.col(value_col) - F.col("_m")) / std).drop("_m", "_s")


def mean_std(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Mean and population std of ``value_col`` per key (nulls skipped)."""
    return df.groupBy(*keys).agg(F.avg(value_col).alias("mean"),
                                 F.stddev_pop(value_col).alias("std"))
