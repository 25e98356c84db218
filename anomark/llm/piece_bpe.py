"""SentencePiece token ids of whole texts, for vocabularies learnt by merging.

Every word starts as single characters. Its agenda holds the adjacent pairs that
form a piece of the vocabulary; the pair with the best score is merged, the
leftmost of equal ones, until no pair is left. Where no piece has a space inside,
no merge crosses the start of a word, so words are merged by themselves, many at
a time, and those that a worker remembers are not merged again. The ids of every
Arrow batch are checked against those of the sentencepiece library.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from anomark.llm import text as tx

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in pieces and normalised texts
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Words whose ids a Python worker remembers; words with more characters have an agenda of their own.
REMEMBERED, LONGEST = 1 << 19, 40
# Words merged side by side, and bytes of text split into words at a time.
TOGETHER, PART = 1 << 13, 1 << 21
# An agenda entry: the place of a piece in the order of scores, then 32 bits of its id or position.
LOW = (1 << 32) - 1
NONE = 1 << 62


class PieceModel:
    """A sentencepiece model, with what the agenda needs to know of its pieces."""

    def __init__(self, proto: bytes):
        lib = self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = self.pad = lib.vocab_size()
        if any(map(lib.is_unused, range(size))):
            raise ValueError("vocabularies with unused pieces are not supported")
        # Text is never merged to bytes, control symbols or the unknown piece.
        self.ids = ids = {lib.id_to_piece(i): i for i in range(size)
                          if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        scores = np.array([lib.get_score(i) for i in ids.values()])
        self.places = dict(zip(ids, np.unique(-scores, return_inverse=True)[1].tolist()))
        self.fallback = np.array([lib.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in ids)
        # Characters without a piece have numbers of their own above all ids; no pair holds one.
        self.characters = np.arange(sys.maxunicode + 1) + size + 1
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        pairs = sorted((ids[piece[:k]] << 32 | ids[piece[k:]], self.places[piece] << 32 | i) for piece, i in ids.items()
                       for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids)
        self.pairs, self.merges = np.array(pairs or [(-1, NONE)]).T.copy()
        self.remembered: dict[str, bytes] = {}

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Agenda entries of adjacent pieces; NONE where they form no piece."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merges[at], NONE)

    def written(self, held: np.ndarray) -> list[bytes]:
        """The ids of words that are merged; characters without a piece become bytes."""
        word, _ = np.nonzero(held != self.pad)
        ids = held[held != self.pad]
        unknown, code = ids > self.pad, ids - self.pad - 1
        sizes = np.where(unknown, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        data = "".join(map(chr, code[unknown].tolist())).encode()
        ids = np.repeat(ids, sizes)
        ids[np.repeat(unknown, sizes)] = self.fallback[np.frombuffer(data, np.uint8)]
        ends = (4 * np.cumsum(np.bincount(word, sizes, len(held)))).astype(int).tolist()
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, words: list[str]) -> None:
        """Merge words side by side, a pair of each at a time, and remember their ids."""
        sizes = np.array([len(w) for w in words])
        column = np.arange(sizes.max() + 1)
        held = np.full((len(words), len(column)), self.pad)
        held[column < sizes[:, None]] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        agenda, word = self.entries(held[:, :-1], held[:, 1:]), np.arange(len(words))
        while True:
            best = (agenda >> 32).argmin(axis=1)
            top = agenda[np.arange(len(word)), best]
            done = top == NONE
            if done.any():
                self.remembered.update(zip([words[w] for w in word[done].tolist()], self.written(held[done])))
                held, agenda, word, best, top = held[~done], agenda[~done], word[~done], best[~done], top[~done]
            if not len(word):
                return
            row, column = np.arange(len(word)), np.arange(held.shape[1])
            held[row, best] = top & LOW
            held = held[column != best[:, None] + 1].reshape(len(word), -1)
            agenda = agenda[column[:-1] != best[:, None]].reshape(len(word), -1)
            # The last column is padding, so a merge always has a right neighbour, and a place to its right or none.
            inner = best < agenda.shape[1]
            agenda[row[inner], best[inner]] = self.entries(top[inner] & LOW, held[row[inner], best[inner] + 1])
            inner = best > 0
            agenda[row[inner], best[inner] - 1] = self.entries(held[row[inner], best[inner] - 1], top[inner] & LOW)

    def merge_alone(self, word: str) -> bytes:
        """Merge one word of any length and any characters; unknown ones become bytes."""
        places, end = self.places, len(word)
        held, after, before = list(word), list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [place << 32 | i for i in range(end - 1) if (place := places.get(word[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            i = top & LOW
            j = after[i]
            # Merges since the pair was noted may have taken one side or made it longer.
            if j >= end or places.get(held[i] + held[j]) != top >> 32:
                continue
            held[i] += held[j]
            after[i], after[j], held[j] = after[j], end, ""
            if (k := after[i]) < end:
                before[k] = i
                if (place := places.get(held[i] + held[k])) is not None:
                    heappush(agenda, place << 32 | i)
            if (k := before[i]) >= 0 and (place := places.get(held[k] + held[i])) is not None:
                heappush(agenda, place << 32 | k)
        ids = [self.ids.get(piece, self.characters[ord(piece[0])]) for piece in held if piece]
        return self.written(np.array([ids]))[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text, between those of its begin and its end."""
        lib = self.library
        begin, end = (i.to_bytes(4, "little") for i in (lib.bos_id(), lib.eos_id()))
        split = [WORDS.findall(t) if self.by_word else [t] * bool(t) for t in map(lib.normalize, texts)]
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        new = sorted(set().union(*split).difference(self.remembered), key=len)
        short = bisect_right(new, LONGEST, key=len)
        for start in range(0, short, TOGETHER):
            self.learn(new[start:min(start + TOGETHER, short)])
        self.remembered.update((w, self.merge_alone(w)) for w in new[short:])
        ids = [b"".join([begin, *map(self.remembered.__getitem__, words), end]) for words in split]
        for w in new[short:]:  # long words are rare and may be of any size
            del self.remembered[w]
        return ids


@lru_cache(2)
def loaded(proto: bytes) -> PieceModel:
    """The model of a file's bytes, built once in each Python worker."""
    return PieceModel(proto)


def read_model(path: str) -> bytes:
    """The bytes of a model file of the driver."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column | str, proto: bytes, spark: SparkSession) -> Column:
    """The token ids of whole texts with begin and end, as little-endian 32-bit integers.

    Null counts as empty. An id that differs from the library's stops the job.
    """
    shared = spark.sparkContext.broadcast(proto)
    return F.arrow_udf(lambda column: checked(column, loaded(shared.value)), "binary").asNondeterministic()(tx.whole(text))


def checked(column: pa.Array, model: PieceModel) -> pa.Array:
    """The ids of texts, compared with those of the library."""

    def rows():
        for part in tx.row_slices(column, PART):
            texts = part.to_pylist()
            for text, ids in zip(texts, model.encode(texts)):
                expected = model.library.encode_as_numpy(text, add_bos=True, add_eos=True)
                if not np.array_equal(np.frombuffer(ids, "<u4"), expected):
                    raise ValueError(f"token ids differ from the library's: {text[:200]!r}")
                yield ids

    return tx.binary_array(rows())


def joined(column: pa.Array, model: PieceModel) -> pa.Array:
    """The texts of ids, in parts, so that no list of all ids is held."""
    rows = (None if x is None else model.library.decode(np.frombuffer(x, "<u4").tolist()).encode()
            for x in (row.as_py() for row in column))
    return tx.binary_array(rows).cast(pa.string())


def round_trip(text: Column | str, proto: bytes, spark: SparkSession) -> Column:
    """A struct of ``ids``, as from ``encode``, and ``text``, as ``decode`` gives it for them, from one pass."""
    shared = spark.sparkContext.broadcast(proto)

    def both(column: pa.Array) -> pa.Array:
        ids = checked(column, loaded(shared.value))
        return pa.StructArray.from_arrays([ids, joined(ids, loaded(shared.value))], ["ids", "text"])

    return F.arrow_udf(both, "ids binary, text string").asNondeterministic()(tx.whole(text))


def decode(ids: Column | str, proto: bytes, spark: SparkSession) -> Column:
    """The text that token ids stand for; null ids stay null."""
    shared = spark.sparkContext.broadcast(proto)
    return F.arrow_udf(lambda column: joined(column, loaded(shared.value)), "string")(ids)
