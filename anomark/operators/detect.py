"""Detection with a Markov word model: unseen words, nearest-state mapping,
path scores, explanations and labels.

Nearest-state search is an exact fuzzy join. Two words within edit distance r
share a string obtained by deleting at most r letters from each, so for
r = 1, 2, ... the unseen words and the states are joined on those deletion
keys, candidates are measured with ``levenshtein`` and a word is settled as
soon as its best candidate is within r. Only words with no state within the
last small radius are compared against every state of their model. Candidate
counts per word are bounded by the word length and alphabet (at most a^w
states per model), not by the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.operators.series import sliding_frames

# Largest model size (rows) that may be broadcast on the strength of its
# parameter bound alone; bigger models are left to adaptive execution, which
# broadcasts only after measuring the real size.
BROADCAST_ROW_BOUND = 200_000
# Largest proven number of (unseen word, state) pairs measured without deletion keys.
DIRECT_PAIR_BOUND = 1_000_000


def broadcast_if_bounded(df: DataFrame, bound_rows: int) -> DataFrame:
    """Hint a broadcast only when ``bound_rows`` is a proven upper bound under the limit."""
    return F.broadcast(df) if bound_rows <= BROADCAST_ROW_BOUND else df


def model_edge_bound(ws: Iterable[int], alphabets: Iterable[int], models: int = 1) -> int:
    """Upper bound of edges over all (w, a) models: a^w states with at most a successors."""
    return models * sum(a ** (w + 1) for w in ws for a in alphabets)


def state_bound(ws: Iterable[int], alphabets: Iterable[int], models: int = 1) -> int:
    """Upper bound of states (or of any set of distinct words) over all (w, a) models."""
    return models * sum(a ** w for w in ws for a in alphabets)


def word_pair_bound(ws: Iterable[int], alphabets: Iterable[int], models: int = 1) -> int:
    """Upper bound of (word, state) pairs over all (w, a) models: (a^w)^2 each."""
    return models * sum(a ** (2 * w) for w in ws for a in alphabets)


def _kept_positions(length: int, max_deletions: int) -> list[list[int]]:
    keep = []
    for d in range(0, min(max_deletions, length) + 1):
        for kept in combinations(range(1, length + 1), length - d):
            keep.append(list(kept))
    return keep


def deletion_keys(word: Column, lengths: Iterable[int], radius: int | None) -> Column:
    """All distinct strings made by deleting at most ``radius`` letters (None: any number)."""
    pairs = []
    for n in sorted(set(lengths)):
        r = n if radius is None else radius
        pairs += [F.lit(n), F.array(*[F.array(*[F.lit(i) for i in kept])
                                      for kept in _kept_positions(n, r)])]
    plans = F.element_at(F.create_map(*pairs), F.length(word))
    return F.array_distinct(F.transform(
        plans, lambda kept: F.array_join(F.transform(kept, lambda i: F.substring(word, i, 1)), "")))


def unseen_words(words: DataFrame, states: DataFrame, model_cols: Sequence[str],
                 state_bound: int | None = None) -> DataFrame:
    """Test word occurrences whose pattern is not a state of their model.

    ``state_bound`` (states over all models, known from the parameters) lets
    the states be broadcast when it is small enough."""
    model_cols = list(model_cols)
    s = states.select(*model_cols, F.col("state").alias("pattern"))
    if state_bound is not None:
        s = broadcast_if_bounded(s, state_bound)
    return words.join(s, model_cols + ["pattern"], "left_anti")


def _best_candidates(cand: DataFrame, model_cols: list[str]) -> DataFrame:
    return (cand.withColumn("_d", F.levenshtein("unseen_pattern", "state"))
            .groupBy(*model_cols, "unseen_pattern")
            .agg(F.min(F.struct(F.col("_d"), F.col("state"))).alias("_b"))
            .select(*model_cols, "unseen_pattern", F.col("_b.state").alias("mapped_pattern"),
                    F.col("_b._d").cast("int").alias("distance")))


def nearest_states(unseen: DataFrame, states: DataFrame, model_cols: Sequence[str],
                   lengths: Iterable[int], radii: Sequence[int] = (1,),
                   pair_bound: int | None = None) -> DataFrame:
    """Nearest state of each distinct unseen word: least Levenshtein distance,
    then the alphabetically first state.

    ``unseen`` has (model..., unseen_pattern); ``states`` has (model..., state).
    Returns (model..., unseen_pattern, mapped_pattern, distance). A model with no
    state gives its words no row.

    ``pair_bound`` is a proven upper bound of (distinct unseen words x states)
    over all models, known from the parameters (a^w words of each kind); when
    it is at most ``DIRECT_PAIR_BOUND`` every pair is measured in one join,
    otherwise the deletion-key rounds keep the candidates few.
    """
    model_cols = list(model_cols)
    lengths = list(lengths)
    todo = unseen.select(*model_cols, "unseen_pattern").distinct()
    if pair_bound is not None and pair_bound <= DIRECT_PAIR_BOUND:
        cand = todo.join(states.select(*model_cols, "state"), model_cols) if model_cols \
            else todo.crossJoin(states.select("state"))
        return _best_candidates(cand, model_cols)
    pairs = states.select(*model_cols, "state")
    found: DataFrame | None = None
    for r in radii:
        # Words within distance r of a state share a key with it, so a best
        # candidate at distance <= r is the exact nearest state (ties included).
        u = todo.select(*model_cols, "unseen_pattern",
                        F.explode(deletion_keys(F.col("unseen_pattern"), lengths, r)).alias("_k"))
        s = pairs.select(*model_cols, "state",
                         F.explode(deletion_keys(F.col("state"), lengths, r)).alias("_k"))
        cand = u.join(s, model_cols + ["_k"]).select(*model_cols, "unseen_pattern", "state").distinct()
        best = _best_candidates(cand, model_cols).where(F.col("distance") <= r)
        todo = todo.join(best.select(*model_cols, "unseen_pattern"),
                         model_cols + ["unseen_pattern"], "left_anti")
        found = best if found is None else found.unionByName(best)
    # Words farther than the last radius from every state are measured against
    # every state of their model. Both sides are distinct words of one model,
    # so this is at most a^w x a^w pairs whatever the data volume.
    rest = todo.join(pairs, model_cols) if model_cols else todo.crossJoin(pairs)
    last = _best_candidates(rest, model_cols)
    return last if found is None else found.unionByName(last)


def map_words(words: DataFrame, states: DataFrame, nearest: DataFrame,
              model_cols: Sequence[str], state_bound: int | None = None) -> DataFrame:
    """Add ``known``, ``mapped`` (the word itself if known, else its nearest
    state) and ``distance`` (only for unseen words). Both lookup tables hold at
    most ``state_bound`` rows (all words of the alphabet), so they are broadcast
    under that bound."""
    model_cols = list(model_cols)
    s = states.select(*model_cols, F.col("state").alias("pattern"), F.lit(True).alias("_known"))
    nn = nearest.select(*model_cols, F.col("unseen_pattern").alias("pattern"),
                        F.col("mapped_pattern").alias("_m"), F.col("distance").alias("_dist"))
    if state_bound is not None:
        s, nn = broadcast_if_bounded(s, state_bound), broadcast_if_bounded(nn, state_bound)
    x = words.join(s, model_cols + ["pattern"], "left").join(nn, model_cols + ["pattern"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return (x.withColumn("known", known)
            .withColumn("mapped", F.when(known, F.col("pattern")).otherwise(F.col("_m")))
            .withColumn("distance", F.when(~known, F.col("_dist")))
            .drop("_known", "_m", "_dist"))


def score_decisions(mapped: DataFrame, edges: DataFrame, series_cols: Sequence[str],
                    model_cols: Sequence[str], threshold: float = 0.10,
                    edge_bound: int | None = None) -> DataFrame:
    """Score steps 1..P-2 of each word sequence.

    p = P(prev -> cur) * P(cur -> next) over mapped words, a missing edge being
    0; decision = 1 if p < threshold (strict). Returns series and model keys,
    ``step`` and, for prev/cur/next, the raw word, mapped word and unseen flag,
    the current word's distance, span positions and label, both edge
    probabilities, ``probability``, ``score`` = 1 - p and ``decision``.
    """
    model_cols = list(model_cols)
    keys = list(dict.fromkeys(list(series_cols) + model_cols))
    fields = [F.col(c) for c in ("pattern", "mapped", "known", "distance", "first_pos", "last_pos")]
    if "label" in mapped.columns:
        fields.append(F.col("label"))
    framed = sliding_frames(mapped, keys, "step", 3, F.struct(*fields), "_fr")
    prev, cur, nxt = (F.col("_fr")[i] for i in range(3))
    tri = framed.select(
        *keys, (F.col("step") + 1).alias("step"),
        prev["pattern"].alias("prev_pattern"), cur["pattern"].alias("pattern"),
        nxt["pattern"].alias("next_pattern"),
        prev["mapped"].alias("mapped_prev"), cur["mapped"].alias("mapped_current"),
        nxt["mapped"].alias("mapped_next"),
        (~prev["known"] | ~cur["known"] | ~nxt["known"]).alias("any_unseen"),
        (~cur["known"]).alias("current_unseen"), cur["distance"].alias("distance"),
        cur["first_pos"].alias("first_pos"), cur["last_pos"].alias("last_pos"),
        *([cur["label"].alias("label")] if "label" in mapped.columns else []))
    e = edges.select(*model_cols, "src", "dst", "probability")
    if edge_bound is not None:
        e = broadcast_if_bounded(e, edge_bound)
    e1 = e.select(*model_cols, F.col("src").alias("mapped_prev"),
                  F.col("dst").alias("mapped_current"), F.col("probability").alias("prob_prev_cur"))
    e2 = e.select(*model_cols, F.col("src").alias("mapped_current"),
                  F.col("dst").alias("mapped_next"), F.col("probability").alias("prob_cur_next"))
    scored = (tri.join(e1, model_cols + ["mapped_prev", "mapped_current"], "left")
              .join(e2, model_cols + ["mapped_current", "mapped_next"], "left"))
    p1 = F.coalesce(F.col("prob_prev_cur"), F.lit(0.0))
    p2 = F.coalesce(F.col("prob_cur_next"), F.lit(0.0))
    return (scored.withColumn("prob_prev_cur", p1).withColumn("prob_cur_next", p2)
            .withColumn("probability", p1 * p2)
            .withColumn("score", F.lit(1.0) - F.col("probability"))
            .withColumn("decision", (F.col("probability") < F.lit(threshold)).cast("int")))


def explanations(decisions: DataFrame, keys: Sequence[str], threshold: float = 0.10) -> DataFrame:
    """One flat explanation record per decision."""
    unseen = F.col("any_unseen")
    return decisions.select(
        *keys, F.col("step").alias("time_step"),
        F.col("prev_pattern").alias("state"), "pattern",
        "mapped_prev", "mapped_current", "mapped_next",
        F.when(unseen, "unseen").otherwise("known").alias("status"),
        F.when(unseen, F.col("mapped_current")).alias("mapped_to"),
        F.when(F.col("current_unseen"), F.col("distance")).cast("int").alias("levenshtein_distance"),
        F.concat_ws(" -> ", "mapped_prev", "mapped_current").alias("transition_prev_cur"),
        "prob_prev_cur",
        F.concat_ws(" -> ", "mapped_current", "mapped_next").alias("transition_cur_next"),
        "prob_cur_next", "probability",
        F.col("probability").alias("confidence_score"),
        F.when(F.col("probability") < F.lit(threshold), "ANOMALY").otherwise("NORMAL").alias("decision"))


def nested_explanations(flat: DataFrame, keys: Sequence[str], digits: int = 6) -> DataFrame:
    """Nest each explanation: a two-element transitions array, probabilities rounded."""
    tr = F.array(
        F.struct(F.col("transition_prev_cur").alias("transition"),
                 F.round("prob_prev_cur", digits).alias("probability")),
        F.struct(F.col("transition_cur_next").alias("transition"),
                 F.round("prob_cur_next", digits).alias("probability")))
    return flat.select(*keys, "time_step", "state", "pattern", "status", "mapped_to",
                       F.col("levenshtein_distance").alias("nearest_distance"),
                       tr.alias("transitions"),
                       F.round("probability", digits).alias("probability"),
                       F.round("confidence_score", digits).alias("confidence_score"),
                       "decision")


def positional_labels(decisions: DataFrame, rows: DataFrame, series_cols: Sequence[str],
                      pos_col: str = "pos", label_col: str = "anomaly") -> DataFrame:
    """Label each decision with the row whose position equals its step (null if none)."""
    series_cols = list(series_cols)
    r = rows.select(*series_cols, F.col(pos_col).alias("step"),
                    F.col(label_col).alias("positional_label"))
    return decisions.join(r, series_cols + ["step"], "left")
