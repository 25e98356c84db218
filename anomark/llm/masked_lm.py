"""Language-model scores by masked pseudo-likelihood.

Every word of a document is hidden in turn and predicted from two words on
either side by a small window network; the sum of the log-probabilities scores
the document. The network predicts the class of a word: the most frequent words
are classes of their own, all others share classes by hash. Within its class, a
word has its share of the class's occurrences in the whole corpus, so that
every word of the corpus has a probability of its own and an invented one less.

The network is trained in NumPy on all documents, in rounds: every task trains
on its own part of a round's documents, and the weights of the tasks are
averaged by the words they saw before the next round starts from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.llm.toxicity import word_starts

FREQUENT, SHARED = 95, 32
CLASSES = 1 + FREQUENT + SHARED  # class 0 stands for the ends of a text
# Words are counted in 2**21 cells, which bounds the table that every task holds (8 MB). In a
# corpus with more words than that, rare ones share cells.
CELL_BITS = 21
# Occurrences added to every cell, so that a word never seen has a probability too.
UNSEEN = 0.1
REACH = 2
EMBED, HIDDEN = 12, 24
ROUNDS = 4
BATCH = 256
STEP_WORDS = 1 << 14
SHAPES = [(CLASSES, EMBED), (2 * REACH * EMBED, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]


def word_cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell and the row of every word, in order."""
    data, offsets = tx.buffer(column)
    at, sizes = word_starts(data)
    cells = (tx.word_hashes(data, at, sizes) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return cells, np.searchsorted(offsets, at, side="right") - 1


@dataclass
class Vocabulary:
    """Cells of the most frequent words (sorted), and the log share of every cell in its class."""

    frequent: np.ndarray
    log_share: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        """From the occurrences in every cell."""
        top = np.argsort(-counts, kind="stable")[:FREQUENT]
        words = cls(np.sort(top[counts[top] > 0]), np.zeros(0, np.float32))
        classes = words.classes(np.arange(len(counts)))
        smoothed = counts + UNSEEN
        share = np.log(smoothed / np.bincount(classes, smoothed, CLASSES)[classes])
        return cls(words.frequent, share.astype(np.float32))

    def classes(self, cells: np.ndarray) -> np.ndarray:
        shared = 1 + FREQUENT + cells % SHARED
        if not len(self.frequent):
            return shared
        place = np.minimum(np.searchsorted(self.frequent, cells), len(self.frequent) - 1)
        return np.where(self.frequent[place] == cells, 1 + place, shared)


def framed(classes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Word classes of all rows, each row after and before ``REACH`` ends."""
    out = np.zeros(len(classes) + 2 * REACH * rows, np.int64)
    out[np.arange(len(classes)) + REACH * (2 * row + 1)] = classes
    return out


def count_words(texts: DataFrame) -> np.ndarray:
    """Occurrences in every cell, over the column ``text`` of all rows."""

    def tally(batches):
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for part in tx.row_slices(batch["text"]):
                counts += np.bincount(word_cells(part)[0], minlength=len(counts))
        cells = np.flatnonzero(counts)
        for i in range(0, len(cells), STEP_WORDS):
            some = cells[i:i + STEP_WORDS]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["cell", "n"])

    found = texts.mapInArrow(tally, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


@dataclass
class WindowNetwork:
    """Embeddings of the neighbours, one hidden layer, and a softmax over the classes."""

    weights: list[np.ndarray]

    @classmethod
    def initial(cls) -> WindowNetwork:
        rng = np.random.default_rng(3)
        return cls([rng.normal(0, 0.2, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in SHAPES])

    @classmethod
    def of(cls, flat: np.ndarray) -> WindowNetwork:
        cuts = np.cumsum([int(np.prod(s)) for s in SHAPES])[:-1]
        return cls([w.reshape(s).astype(np.float32) for w, s in zip(np.split(flat, cuts), SHAPES)])

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def _forward(self, tokens: np.ndarray, at: np.ndarray):
        embed, inner, inner_bias, outer, outer_bias = self.weights
        around = np.stack([tokens[at + d] for d in range(-REACH, REACH + 1) if d], axis=1)
        x = embed[around].reshape(len(at), -1)
        hidden = np.tanh(x @ inner + inner_bias)
        z = hidden @ outer + outer_bias
        z -= z.max(axis=1, keepdims=True)
        return around, x, hidden, z

    def log_probability(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the class at each place, given both sides."""
        out = np.empty(len(at))
        for i in range(0, len(at), STEP_WORDS):
            part = at[i:i + STEP_WORDS]
            z = self._forward(tokens, part)[3]
            out[i:i + STEP_WORDS] = z[np.arange(len(part)), tokens[part]] - np.log(np.exp(z).sum(axis=1))
        return out

    def train(self, tokens: np.ndarray, at: np.ndarray, rate: float = 0.5) -> None:
        """One pass of stochastic gradient descent over the places."""
        embed, inner, inner_bias, outer, outer_bias = self.weights
        for i in range(0, len(at), BATCH):
            part = at[i:i + BATCH]
            around, x, hidden, z = self._forward(tokens, part)
            p = np.exp(z)
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(part)), tokens[part]] -= 1
            p /= len(part)
            back = (p @ outer.T) * (1 - hidden ** 2)
            seen = (back @ inner.T).reshape(-1, EMBED)
            outer -= rate * hidden.T @ p
            outer_bias -= rate * p.sum(axis=0)
            inner -= rate * x.T @ back
            inner_bias -= rate * back.sum(axis=0)
            np.subtract.at(embed, around.ravel(), rate * seen)


@dataclass
class MaskedModel:
    words: Vocabulary
    network: WindowNetwork


def _trained(texts: DataFrame, words: Vocabulary, start: WindowNetwork) -> WindowNetwork:
    """The network after one pass over all rows, each task starting from ``start``."""
    frequent, weights = Vocabulary(words.frequent, np.zeros(0)), start.flat()

    def local_pass(batches):
        network, seen = WindowNetwork.of(weights), 0
        for batch in batches:
            for part in tx.row_slices(batch["text"]):
                cells, row = word_cells(part)
                tokens = framed(frequent.classes(cells), row, len(part))
                network.train(tokens, np.random.default_rng(len(tokens)).permutation(np.flatnonzero(tokens)))
                seen += len(cells)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(weights))), pa.array(network.flat().astype(np.float64) * seen), pa.array(np.full(len(weights), seen))],
                ["place", "weight", "seen"])

    mean = (texts.mapInArrow(local_pass, "place long, weight double, seen long")
            .groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toArrow().sort_by("place"))
    return WindowNetwork.of(mean["weight"].to_numpy()) if len(mean) else start


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> MaskedModel:
    """Count the words of all documents, then train on all of them, a part in each of ``rounds``.

    Null and empty texts teach nothing; without any word, the untrained network stays.
    """
    texts = docs.select(tx.bounded(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(rounds)).alias("round"))
    words, network = Vocabulary.of(count_words(texts.select("text"))), WindowNetwork.initial()
    for i in range(rounds):
        network = _trained(texts.where(F.col("round") == i).select("text"), words, network)
    return MaskedModel(words, network)


def score(text: Column | str, model: MaskedModel) -> Column:
    """Struct of ``n_words`` and ``log_probability``, summed over the whole text; 0 without words."""

    def likelihood(column: pa.Array) -> pa.Array:
        count, total = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in tx.row_slices(column):
            cells, row = word_cells(part)
            tokens = framed(model.words.classes(cells), row, len(part))
            each = model.network.log_probability(tokens, np.flatnonzero(tokens)) + model.words.log_share[cells]
            total.append(np.bincount(row, each, len(part)))
            count.append(np.bincount(row, minlength=len(part)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(count)), pa.array(np.concatenate(total))],
                                          ["n_words", "log_probability"])

    return F.arrow_udf(likelihood, "struct<n_words:long,log_probability:double>")(tx.bounded(text))
