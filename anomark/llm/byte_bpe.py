"""Byte-level BPE over whole texts: encoding in overlapping chunks, and decoding.

Each match of the split pattern is a piece that is encoded by itself. The
pattern looks at nothing before a piece, so two readings of a text that have
one boundary in common agree from there on. A long text is cut into overlapping
chunks, which different tasks split into pieces at the same time; where the
boundaries of two neighbours meet in their overlap, the later chunk takes over.
If they never meet there (a piece longer than the overlap), the rest of the
text stays one segment. A text of one chunk needs no stitching. The pieces are then
encoded one by one, and those that a worker remembers are not encoded again.
"""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.llm import text as tx

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
# Pieces whose ids a Python worker remembers, of up to so many characters.
REMEMBERED, LONGEST = 1 << 18, 64
# A boundary this near to the end of a chunk may depend on text that the chunk lacks.
UNSURE = 4


PIECES = regex.compile(PATTERN)


class Vocabulary:
    """Token bytes and their ranks, with what encoding and decoding derive from them."""

    def __init__(self, ranks: dict[bytes, int] | None = None, shared: Broadcast | None = None):
        self.own, self.shared = ranks, shared

    def __getstate__(self) -> dict:
        return {"own": self.own, "shared": self.shared}

    @property
    def ranks(self) -> dict[bytes, int]:
        return self.shared.value if self.shared else self.own

    def on_executors(self, spark: SparkSession) -> Vocabulary:
        """The same vocabulary, sent to each executor once instead of with every task."""
        return self if self.shared else Vocabulary(shared=spark.sparkContext.broadcast(self.ranks))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file of the driver: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def encode_piece(self, piece: str) -> bytes:
        return np.array(self.encoding._encode_single_piece(piece), "<u4").tobytes()

    @cached_property
    def remembered(self):
        return lru_cache(REMEMBERED)(self.encode_piece)

    def encode(self, text: str) -> bytes:
        known = self.remembered
        return b"".join([known(piece) if len(piece) <= LONGEST else self.encode_piece(piece) for piece in PIECES.findall(text)])


def boundaries(chunk: str) -> np.ndarray:
    """Ends of the pieces of a chunk that do not depend on what follows the chunk."""
    ends = np.fromiter((m.end() for m in PIECES.finditer(chunk)), np.int64)
    return ends[ends <= len(chunk) - UNSURE]


def segments(chunks: list[str], ends: list[np.ndarray], size: int) -> list[str]:
    """The text of overlapping ``chunks`` that start ``size`` apart, cut where
    the piece boundaries of neighbours first meet."""
    cuts = [0]
    for i in range(1, len(chunks)):
        common = np.intersect1d(ends[i - 1] - size, ends[i])
        if not len(common):
            break
        cuts.append(int(common[0]))
    parts = [chunks[i][cuts[i]:size + cuts[i + 1]] for i in range(len(cuts) - 1)]
    last = len(cuts) - 1
    rest = "".join([chunk[:size] for chunk in chunks[last:-1]] + [chunks[-1]])
    return [*parts, rest[cuts[last]:]]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the token ids of each whole text, as little-endian 32-bit integers.

    Null counts as empty and has no ids. ``overlap`` is smaller than ``chunk``. A
    column that is already named like ``ids`` is replaced.
    """
    docs = docs.drop(ids)
    vocabulary = vocabulary.on_executors(docs.sparkSession)

    def whole_texts(column: pa.Array) -> pa.Array:
        return tx.binary_array(vocabulary.encode(x.as_py()) for x in column)

    def piece_ends(column: pa.Array) -> pa.Array:
        return tx.binary_array(boundaries(x.as_py()).tobytes() for x in column)

    def stitched(column: pa.Array) -> pa.Array:
        def ids_of(parts: list[dict]) -> bytes:
            ends = [np.frombuffer(part["ends"], np.int64) for part in parts]
            return b"".join(map(vocabulary.encode, segments([part["chunk"] for part in parts], ends, chunk)))

        return tx.binary_array(ids_of(row.as_py()) for row in column)

    whole, many = tx.whole(text), F.length(tx.whole(text)) > chunk
    # Encoding is dear: as "nondeterministic", Spark runs it once however often the ids are used.
    direct = F.arrow_udf(whole_texts, "binary").asNondeterministic()
    short = docs.where(~many).withColumn(ids, direct(whole))

    digest = F.sha2(whole, 256)
    pieces = (
        docs.where(many)
        .select(digest.alias("digest"), whole.alias("whole"), F.explode(F.sequence(F.lit(0), F.length(whole) - 1, F.lit(chunk))).alias("start"))
        .select("digest", "start", F.substring("whole", F.col("start") + 1, F.lit(chunk + overlap)).alias("chunk"))
        .dropDuplicates(["digest", "start"]))
    read = pieces.withColumn("ends", F.arrow_udf(piece_ends, "binary")("chunk"))
    joined = (read.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "chunk", "ends"))).alias("parts"))
              .select(F.col("digest").alias("_digest"), F.arrow_udf(stitched, "binary").asNondeterministic()("parts").alias(ids)))
    rest = docs.where(many)
    long = rest.join(joined, F.sha2(tx.whole(rest[text]), 256) == joined["_digest"])
    return short.unionByName(long.select(*[rest[name] for name in docs.columns], joined[ids]))


def decode(ids: Column | str, vocabulary: Vocabulary, spark: SparkSession) -> Column:
    """The bytes that token ids stand for, joined; null ids stay null."""
    vocabulary = vocabulary.on_executors(spark)

    def joined(column: pa.Array) -> pa.Array:
        token = vocabulary.tokens.__getitem__
        return tx.binary_array(None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist()))
                               for x in (row.as_py() for row in column))

    return F.arrow_udf(joined, "binary")(ids)
