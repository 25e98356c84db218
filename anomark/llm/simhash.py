"""Near duplicates by SimHash fingerprints and an index over their byte positions.

Two 64-bit fingerprints that differ in at most ``k`` bits differ in at most
``k`` bytes, so they share at least ``8 - k`` bytes position by position. An
index entry names that many positions and their bytes; its posting list holds
exactly the fingerprints whose tally of shared positional bytes reaches the
guaranteed minimum. Lists keyed by one byte would each hold a 256th of all
documents and are never formed. The members of a list differ in ``k`` bytes
only, so a list has at most ``256 ** k`` fingerprints however large the corpus
is, and its links are found by looking up neighbours, not by comparing pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.llm.components import connected_components
from anomark.llm.xxh import xxh64
from anomark.session import cut_lineage

SHINGLE_WORDS = 3
MOST_BITS = 2
BYTES = 8
# Text bytes and hashes worked on together: larger parts take more memory and are no faster.
PART, HASHES = 1 << 19, 1 << 14


def majority(hashes: np.ndarray) -> int:
    """The integer whose bits are set in over half of the hashes."""
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES):
        bits = np.unpackbits(hashes[i:i + HASHES].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of the whole text as a long; zero without words (null, empty, blank)."""

    def signs(column: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.int64)]
        for part in tx.row_slices(column, PART):
            # Bytes: lower() and split() know ASCII letters and white space only.
            texts = [x.as_py().lower().split() for x in part.cast(pa.large_binary())]
            sizes = np.fromiter((len(w) for words in texts for w in words), np.int64)
            data = np.frombuffer(b" ".join([w for words in texts for w in words]) + b"\0" * tx.PAD, np.uint8)
            ends = np.cumsum(sizes + 1) - 1
            counts = np.array([len(words) for words in texts])
            first = np.cumsum(counts) - counts
            span = np.minimum(counts, shingle_words)
            shingles = np.where(counts > 0, counts - span + 1, 0)
            begin = np.cumsum(shingles) - shingles
            word = np.arange(shingles.sum()) + np.repeat(first - begin, shingles)
            hashes = xxh64(data, (ends - sizes)[word], ends[word + np.repeat(span, shingles) - 1])
            out.append(np.array([majority(hashes[a:a + n]) if n else 0 for a, n in zip(begin.tolist(), shingles.tolist())],
                                np.int64))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(signs, "long")(tx.whole(text))


def list_links(prints: np.ndarray, free: np.ndarray, most_bits: int) -> np.ndarray:
    """For each distinct fingerprint of a posting list, the place of the smallest one
    that it reaches inside the list over steps of at most ``most_bits`` bits.

    ``free`` holds the bit numbers in which the members may differ.
    """
    order = np.argsort(prints)
    known, root = prints[order], np.arange(len(prints))
    flips = [np.uint64(sum(1 << int(b) for b in bits)) for n in range(1, most_bits + 1)
             for bits in combinations(free, n)]
    near = []
    for flip in flips:
        at = np.minimum(np.searchsorted(known, known ^ flip), len(known) - 1)
        hit = np.flatnonzero(known[at] == known ^ flip)
        if len(hit):
            near.append((hit, at[hit]))
    changed = True
    while changed:
        before = root.copy()
        for a, b in near:
            np.minimum.at(root, a, root[b])
        root = root[root]
        changed = bool((before != root).any())
    out = np.empty(len(prints), np.int64)
    out[order] = order[root]
    return out


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``most_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``.
    A posting list of n members yields fewer than n links with the same
    reachability as all of its close pairs.
    """
    if not 1 <= most_bits <= 3:
        raise ValueError("most_bits is 1 to 3")
    entries = [F.struct(F.lit(i).alias("entry"), F.col("fingerprint").bitwiseAND(F.lit(keep)).alias("shared"))
               for i, keep in enumerate(_masks(most_bits))]
    lists = (prints.select("fingerprint", F.explode(F.array(*entries)).alias("key"))
             .groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1))

    def links(batches):
        positions = list(combinations(range(BYTES), BYTES - most_bits))
        for batch in batches:
            a, b = [], []
            for entry, members in zip(batch["entry"].to_pylist(), batch["members"]):
                prints = members.values.to_numpy()
                free = [8 * p + i for p in range(BYTES) if p not in positions[entry] for i in range(8)]
                root = list_links(prints.view(np.uint64), free, most_bits)
                moved = np.flatnonzero(root != np.arange(len(root)))
                a.append(prints[moved])
                b.append(prints[root[moved]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in (a, b)], ["a", "b"])

    return lists.select("key.entry", "members").mapInArrow(links, "a long, b long")


def _masks(most_bits: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``8 - most_bits`` byte positions."""
    masks = [sum(255 << 8 * p for p in kept) for kept in combinations(range(BYTES), BYTES - most_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, most_bits: int) -> DataFrame:
    """``id``, ``mark`` (a hash of the text), ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are linked, not keys, so rows that repeat a key with another text do not join groups.
    """
    prints = cut_lineage(docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(tx.whole(text)).alias("mark"),
                                     fingerprint(text, shingle_words).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    joined = connected_components(near_links(distinct, most_bits))
    rooted = cut_lineage(distinct.join(joined, F.col("fingerprint") == F.col("node"), "left")
                         .select(F.col("fingerprint").alias("shared"), "first", "n", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = cut_lineage(rooted.join(smallest, "root").where("n > 1 OR NOT component_id <=> first")
                         .select("shared", "component_id"))
    return (prints.join(groups, F.col("fingerprint") == F.col("shared"), "left")
            .select("id", "mark", "fingerprint", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest key that is reachable over fingerprints
    that differ in at most ``most_bits`` bits. Documents without words share
    the fingerprint zero and are linked like any other. Keys are integers; rows
    with equal keys keep one row each. A null key counts as larger than all
    others: ``component_id`` is null only where no member has a key.
    """
    return _grouped(docs, key, text, shingle_words, most_bits).select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with the smallest key of their group of near duplicates.

    All rows with that key stay, and all rows of a group without any key. The dropped
    rows grow with the corpus, so they are merged with the documents at every size.
    """
    found = _grouped(docs, key, text, shingle_words, most_bits)
    dropped = cut_lineage(found.where("NOT id <=> component_id").select("id", "mark").distinct())
    return docs.join(dropped.hint("merge"), docs[key].eqNullSafe(dropped["id"]) & (F.xxhash64(tx.whole(docs[text])) == dropped["mark"]), "left_anti")
