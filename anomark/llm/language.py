"""Language identification by averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte windows (subwords of
two to four bytes, word ends included), followed by a linear softmax. Both are
trained by stochastic gradient descent in NumPy on a sample of labelled texts
that is bounded for each language, so that rare languages are learnt as well.
Part of the sample is held back: it sets the softmax temperature and the
confidence below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx

BITS = 15
SIZES = (2, 3, 4)
WIDTH = 16
EPOCHS = 4
# Labelled texts of each language a model is fitted on; the rest of the corpus never reaches the driver.
LANGUAGE_ROWS = 750
# One calibration text in so many may fall below the confidence that rejection starts from.
REJECTED_ONE_IN = 1000


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the window of ``size`` bytes at every position."""
    return ((tx.low_bytes(tx.words8(data), size) + np.uint64(size)) * tx.MIX
            >> np.uint64(64 - BITS)).astype(np.int32)


BAG = "struct<buckets:binary,counts:binary>"
BLANK = [subwords(np.full(tx.PAD, 32, np.uint8), size)[0] for size in SIZES]


def subword_bags(column: pa.Array) -> pa.Array:
    """Distinct buckets of each whole text and how often they occur, blank windows left out."""
    buckets, counts = [], []
    for i in range(len(column)):
        data, _ = tx.buffer(column.slice(i, 1))
        total = np.zeros(1 << BITS, np.int64)
        for a in range(0, len(data) - tx.PAD, tx.BLOCK):
            part = data[a:a + tx.BLOCK + tx.PAD]
            for size in SIZES:
                total += np.bincount(subwords(part, size)[:-1], minlength=1 << BITS)
        total[BLANK] = 0
        seen = np.flatnonzero(total)
        buckets.append(seen.astype(np.int32).tobytes())
        counts.append(total[seen].astype(np.float32).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())], ["buckets", "counts"])


@dataclass
class LanguageModel:
    """``weights`` holds the class scores of every bucket: embedding times output layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    floor: float


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 5) -> LanguageModel | None:
    """Fit embeddings and output layer, then calibrate on every fifth text of each language.

    A language with fewer texts than the largest one has its texts seen more often.
    """
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    embed = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    out = np.zeros((WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    own = [rng.permutation(np.flatnonzero(target == i)) for i in range(len(languages))]
    kept_back = np.concatenate(own)
    if len(bags) >= 50 and max(map(len, own)) >= 5:
        kept_back = np.concatenate([texts[4::5] for texts in own])
        own = [np.delete(texts, np.s_[4::5]) for texts in own]
    most = max(map(len, own))
    fitted = np.concatenate([np.resize(texts, most) for texts in own])
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(fitted):
            seen, counts = bags[i]
            if not len(seen):
                continue
            if rng.random() < 0.5:  # short texts are made of few subwords
                some = rng.integers(0, len(seen), 30)
                seen, counts = np.unique(seen[some], return_counts=True)
            share = (counts / counts.sum()).astype(np.float32)
            x = share @ embed[seen]
            error = softmax((x @ out + bias)[None])[0]
            error[target[i]] -= 1
            step = out @ error
            out -= rate * np.outer(x, error)
            bias -= 0.1 * rate * error
            embed[seen] -= rate * 20 * np.outer(share, step)
    weights = (embed @ out).astype(np.float32)
    weights[BLANK] = 0
    raw = np.array([(c / max(c.sum(), 1)) @ weights[b] + bias for b, c in (bags[i] for i in kept_back)])
    truth = target[kept_back]
    hits = np.arange(len(truth))
    temperature = min(np.geomspace(0.05, 100, 60),
                      key=lambda t: -np.log(softmax(raw / t)[hits, truth] + 1e-9).mean())
    sure = softmax(raw / temperature).max(axis=1)
    chance = 1 / len(languages)
    floor = (chance + np.quantile(sure, 1 / REJECTED_ONE_IN)) / 2 if len(languages) > 1 else 0.0
    return LanguageModel(languages, weights, bias, float(temperature), float(floor))


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        rows: int = LANGUAGE_ROWS) -> LanguageModel | None:
    """Fit on about ``rows`` texts of every language, chosen by a hash of their key; on all if it has fewer.

    Rows without label are ignored; without any labelled row there is no model.
    """
    known = labelled.where(F.col(label).isNotNull())
    drawn = (tx.bounded_samples(known, key, label, rows)
             .select(F.col(label).alias("label"), F.arrow_udf(subword_bags, BAG)(tx.bounded(text)).alias("bag")).collect())
    drawn.sort(key=lambda r: (r["label"], r["bag"]["buckets"], r["bag"]["counts"]))
    bags = [(np.frombuffer(r["bag"]["buckets"], np.int32), np.frombuffer(r["bag"]["counts"], np.float32))
            for r in drawn]
    return train(bags, [r["label"] for r in drawn])


def identify(text: Column | str, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` (``und`` for a text that is null or has no letter), its
    ``score`` from 0 to 1, and ``accepted``: false for ``und`` and low confidence."""
    has_letter = tx.whole(text).rlike(r"\p{L}")
    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return nothing

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def predict(column: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for rows in tx.row_slices(column):
            data, at = tx.buffer(rows)
            total = np.zeros((len(rows), len(model.languages)))
            for a in range(0, len(data) - tx.PAD, tx.BLOCK // 4):
                part = data[a:a + tx.BLOCK // 4 + tx.PAD]
                scores = sum(model.weights[subwords(part, size)[:-1]] for size in SIZES)
                first, last = np.searchsorted(at, [a, a + len(scores) - 1], side="right") - 1
                # Rows are never empty here: every text stands between spaces.
                begins = np.maximum(at[first:last + 1] - a, 0)
                total[first:last + 1] += np.add.reduceat(scores, begins, axis=0)
            n = np.diff(at)[:, None] * len(SIZES)
            p = softmax((total / n + model.bias) / model.temperature)
            best.append(p.argmax(axis=1))
            score.append(p.max(axis=1))
        best, score = np.concatenate(best), np.concatenate(score)
        names = pa.array(model.languages, pa.string())
        return pa.StructArray.from_arrays(
            [names.take(pa.array(best)), pa.array(score), pa.array(score >= model.floor)],
            ["lang", "score", "accepted"])

    return F.when(has_letter, predict(tx.bounded(text))).otherwise(nothing)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The rows whose language is told with enough confidence, all columns as they are.

    Without a model (no row was labelled) no language can be told, and every row stays.
    """
    return docs.where(identify(text, model)["accepted"]) if model else docs
