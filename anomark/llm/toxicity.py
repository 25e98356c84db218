"""Toxic texts, learnt from confirmed examples and unlabelled text.

A linear model over all words of a text, short and rare ones included, is
trained in NumPy with the non-negative risk estimator for positive and
unlabelled data: the loss of the unlabelled texts as negatives is corrected by
the share of toxic texts among them (the class prior), and that corrected part
is never driven below zero. Words that chance alone may have put into the toxic
examples get no weight; the others, however rare, get a regularised one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.session import cut_lineage

# Longer words also count by their beginning of these many bytes, which inflected forms share.
BEGINNING = 5
# Confirmed toxic and unlabelled documents that the model is fitted on, unless told otherwise.
TOXIC_ROWS, UNLABELLED_ROWS = 1500, 4000
# A word gets a weight if it stands in more toxic examples than the unlabelled ones explain, by
# this many standard deviations.
CHANCE = 3.0
RIDGE = 1e-4
STEPS = 400
# Bytes of words: letters and digits, and all of other scripts.
LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def word_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words between white space start, and their sizes in bytes."""
    return _runs(data > 32)


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of true values; the last value is false."""
    inside = np.concatenate([[False], inside])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return edge[::2], edge[1::2] - edge[::2]


def row_features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs; with ``known`` (sorted), only those, as places in it."""
    rows, found, base = [np.zeros(0, np.int64)], [np.zeros(0, np.int64 if known is not None else np.uint64)], 0
    maybe = np.zeros(1 << 16, bool)
    if known is not None:
        maybe[(known >> np.uint64(48)).astype(np.int64)] = True
    for part in tx.row_slices(column):
        data, offsets = tx.buffer(part)
        at, sizes = _runs(LETTER[data])
        longer = at[sizes > BEGINNING]
        h = np.concatenate([tx.word_hashes(data, at, sizes), tx.low_bytes(tx.words8(data)[longer], BEGINNING) * tx.MIX])
        at = np.concatenate([at, longer])
        if known is not None:
            hit = maybe[(h >> np.uint64(48)).astype(np.int64)]
            at, h = at[hit], h[hit]
            place = np.minimum(np.searchsorted(known, h), len(known) - 1)
            at, h = at[known[place] == h], place[known[place] == h]
        row = np.searchsorted(offsets, at, side="right") - 1
        order = np.lexsort((h, row))
        row, h = row[order], h[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
        rows.append(row[new] + base)
        found.append(h[new])
        base += len(part)
    return np.concatenate(rows), np.concatenate(found)


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def telling_features(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features, sorted, that stand in more toxic texts than chance explains; ``toxic`` marks these texts."""
    names, place = np.unique(feature, return_inverse=True)
    found = np.bincount(place, toxic[row], len(names))
    expected = (np.bincount(place, ~toxic[row], len(names)) + 0.5) * toxic.sum() / max((~toxic).sum(), 1)
    return names[found - expected > CHANCE * np.sqrt(expected + 1)]


def fit_non_negative(row: np.ndarray, place: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    Text ``row[i]`` holds feature ``place[i]``; ``toxic`` marks the confirmed texts.
    """
    n = int(place.max(initial=-1)) + 1
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    w = np.append(np.zeros(n), np.log(prior / (1 - prior)))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = w[-1] + np.bincount(row, w[place], len(toxic))
        p = 1 / (1 + np.exp(-z))
        loss_as_clean = np.logaddexp(0, z) * share
        clean = loss_as_clean[~toxic].sum() - loss_as_clean[toxic].sum()
        as_clean = np.where(toxic, -p, p) * share
        # Below zero, the corrected part is overfitted: step back on it alone.
        pull = as_clean + np.where(toxic, (p - 1) * share, 0) if clean >= 0 else -as_clean
        g = np.append(np.bincount(place, pull[row], n), pull.sum()) + RIDGE * w
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel | None:
    """Fit on about ``toxic_rows`` toxic and ``unlabelled_rows`` unlabelled documents, chosen by hash.

    The class prior is the share of toxic documents among all labels given.
    Without a toxic example there is no model.
    """
    prior = labels.agg(F.avg(label)).first()[0]
    if not prior:
        return None
    confirmed = cut_lineage(tx.bounded_sample(labels.where(F.col(label) == 1).select(key), key, toxic_rows))
    texts = docs.select(key, tx.bounded(text).alias("text"))
    sample = (texts.join(confirmed, key, "left_semi").select("text", F.lit(True).alias("toxic"))
              .unionByName(tx.bounded_sample(texts, key, unlabelled_rows, seed=11).select("text", F.lit(False).alias("toxic"))))

    def present(column: pa.Array) -> pa.Array:
        row, h = row_features(column)
        cuts = np.searchsorted(row, np.arange(len(column) + 1))
        return tx.binary_array(h[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))

    rows = sorted(map(tuple, sample.select("toxic", F.arrow_udf(present, "binary")("text")).collect()))
    toxic = np.array([is_toxic for is_toxic, _ in rows], bool)
    if not toxic.any():
        return None
    row = np.repeat(np.arange(len(rows)), [len(h) // 8 for _, h in rows])
    feature = np.frombuffer(b"".join(h for _, h in rows), np.uint64)
    telling = telling_features(row, feature, toxic)
    kept = np.isin(feature, telling)
    weights, bias = fit_non_negative(row[kept], np.searchsorted(telling, feature[kept]), toxic, min(float(prior), 0.95))
    return ToxicityModel(telling, weights, bias)


def score(text: Column | str, model: ToxicityModel | None) -> Column:
    """Probability that the whole text is toxic; null reads as empty, 0 without a model."""
    if model is None:
        return F.lit(0.0)
    if not len(model.features):
        return F.lit(1 / (1 + np.exp(-model.bias))).cast("double")

    def probability(column: pa.Array) -> pa.Array:
        row, place = row_features(column, model.features)
        z = model.bias + np.bincount(row, model.weights[place], len(column))
        return pa.array(1 / (1 + np.exp(-z)))

    return F.arrow_udf(probability, "double")(tx.bounded(text))
