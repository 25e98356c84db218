"""Quality of documents: fixed rules and boosted trees over text statistics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.llm.boosting import Trees, fit_trees
from anomark.session import cut_lineage

log = logging.getLogger(__name__)

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Labelled documents that the trees are fitted on.
SAMPLE_ROWS = 8000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits"]
BLANKS = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
# Shares whose growth must never raise the quality: symbols, repeated lines, repeated passages.
FALLING = {1: -1, 2: -1, 3: -1}


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


# Bytes that begin a character of a word: no white space, no UTF-8 continuation.
CHARACTER = ~_bytes(BLANKS) & ((np.arange(256) & 0xC0) != 0x80)
UPPER, DIGIT = _bytes(bytes(range(65, 91))), _bytes(b"0123456789")
MARKS = _bytes(b"!?|=_~^{}[]")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    with np.errstate(over="ignore"):
        windows = (h[:-2] * tx.MIX + h[1:-1]) * tx.MIX + h[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(windows) + shift] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def text_counts(text: bytes) -> list[int]:
    """The ``COUNTS`` of one whole text."""
    words = text.split()  # bytes: splits at ASCII white space
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [len(words), int(seen[CHARACTER].sum()), int(seen[_SYMBOL].sum()), repeated_lines(text), repeated_words(words),
            int(seen[10]) + 1, int(seen[UPPER].sum()), int(seen[MARKS].sum()), int(seen[DIGIT].sum())]


_SYMBOL = _bytes(SYMBOLS)


def features(counts: np.ndarray) -> np.ndarray:
    """Statistics the trees see: shares and means, so that length alone decides little."""
    words, chars = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    return np.stack([counts[:, 1] / words, counts[:, 2] / words, counts[:, 3] / counts[:, 5], counts[:, 4] / words,
                     counts[:, 6] / chars, counts[:, 7] / words, counts[:, 8] / chars, np.log1p(counts[:, 0])], axis=1)


def count(text: Column | str) -> Column:
    """Struct of the ``COUNTS`` of the whole text; null has no words."""

    def counts(column: pa.Array) -> pa.Array:
        rows = [text_counts(x.as_py()) for x in column.cast(pa.large_binary())]
        table = np.array(rows, np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], COUNTS)

    # As "nondeterministic", it runs once however many fields are read.
    return F.arrow_udf(counts, "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">").asNondeterministic()(tx.whole(text))


def fails_rules(n_words, n_repeat_words):
    """Too few words, or too many of them in repeated passages; for columns and arrays."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


@dataclass
class QualityModel:
    """``bad_kept`` of the ``bad_seen`` held-back bad documents reach the threshold."""

    trees: Trees
    threshold: float
    bad_kept: int
    bad_seen: int


def best_threshold(score: np.ndarray, good: np.ndarray) -> float:
    """The score from which keeping documents has the best balanced accuracy; 0.5 if a label is missing."""
    if good.all() or not good.any():
        return 0.5
    order = np.argsort(score, kind="stable")
    score, good = score[order], good[order]
    gain = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    cuts = np.flatnonzero(score[1:] > score[:-1])
    if not len(cuts):
        return 0.5
    best = cuts[gain[cuts].argmax()]
    return float(score[best:best + 2].mean())


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on about ``rows`` labelled documents (1 is good) chosen by a hash of their key.

    Every fifth one is held back. Of these, the good and bad ones that pass the rules set the
    threshold, as it decides on such documents only. Without both labels there is no model.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_good"))
    drawn = cut_lineage(tx.bounded_sample(known, key, rows))
    seen = docs.select(key, text).join(drawn, key).select(F.col("_good"), count(text).alias("c")).select("_good", "c.*").collect()
    seen = np.array(sorted(map(tuple, seen)), np.float64).reshape(-1, len(COUNTS) + 1)
    x, y = features(seen[:, 1:]), seen[:, 0]
    if len(np.unique(y)) < 2:
        return None
    held_back = np.arange(len(y)) % 5 == 0
    trees = fit_trees(x[~held_back], y[~held_back], monotone=FALLING)
    judged = held_back & ~fails_rules(seen[:, 1 + COUNTS.index("n_words")], seen[:, 1 + COUNTS.index("n_repeat_words")])
    score, good = trees.probability(x[judged]), y[judged] == 1
    threshold = best_threshold(score, good)
    model = QualityModel(trees, threshold, int((score[~good] >= threshold).sum()), int((~good).sum()))
    log.info("quality threshold %.3f keeps %d of %d held-back bad documents", threshold, model.bad_kept, model.bad_seen)
    return model


def verdict(counts: Column | str, model: QualityModel | None) -> Column:
    """Probability of good quality for a struct of counts; 1 without a model."""
    if model is None:
        return F.lit(1.0)

    def score(column: pa.Array) -> pa.Array:
        table = np.stack([column.field(c).to_numpy(zero_copy_only=False) for c in COUNTS], axis=1)
        return pa.array(model.trees.probability(features(table)))

    return F.arrow_udf(score, "double")(counts)


def judge(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, rules and verdict of every document.

    Rules: at least 50 words, at most half of them in repeated passages.
    A document that passes them is kept if the trees' score reaches the threshold.
    """
    judged = docs.select(key, count(text).alias("counts")).select(key, "counts.*", verdict("counts", model).alias("score"))
    failed = fails_rules(F.col("n_words"), F.col("n_repeat_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= F.lit(model.threshold if model else 0.0))))
