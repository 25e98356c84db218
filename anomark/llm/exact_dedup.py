"""Exact duplicates of whole texts, found with cuckoo-filter indexes of digests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.llm.cuckoo import CuckooIndex
from anomark.session import cut_lineage

# Digests a task holds before it hands them on and deletes them from its index.
TASK_DIGESTS = 1 << 20
GROUPS = "digest binary, first_key long, copies long"
# Stands for a missing key: larger than any other.
NO_KEY = (1 << 63) - 1


def normalised(text: Column | str) -> Column:
    """The text with every run of white space replaced by one space; null as empty."""
    return F.regexp_replace(tx.whole(text), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _count_copies(limit: int | None):
    """Merge rows with equal digests inside a task.

    With a ``limit``, the index never holds more than that many digests plus
    one batch: it passes them on, to be merged after the shuffle, and deletes
    them.
    """

    def rows(index: CuckooIndex) -> pa.RecordBatch:
        digests, keys, counts = index.live()
        raw = pa.py_buffer(np.ascontiguousarray(digests).tobytes())
        column = pa.Array.from_buffers(pa.binary(32), len(keys), [None, raw]).cast(pa.binary())
        return pa.RecordBatch.from_arrays([column, pa.array(keys), pa.array(counts)],
                                          ["digest", "first_key", "copies"])

    def merge(batches):
        index = CuckooIndex()
        for batch in batches:
            if not batch.num_rows:
                continue
            digests = np.frombuffer(b"".join(batch["digest"].to_pylist()), np.uint64).reshape(-1, 4)
            index.merge(digests, batch["first_key"].to_numpy(), batch["copies"].to_numpy())
            if limit and len(index) > limit:
                yield rows(index)
                index.delete(index.live()[0])
        if len(index):
            yield rows(index)

    return merge


def duplicate_groups(prints: DataFrame) -> DataFrame:
    """Distinct digests of ``prints`` (``digest``, ``first_key``, ``copies``) with the
    smallest key and the number of rows. Copies are merged before the shuffle, so
    a text that a third of all rows repeat sends one row per task."""
    merged = prints.mapInArrow(_count_copies(TASK_DIGESTS), GROUPS)
    return merged.repartition("digest").mapInArrow(_count_copies(None), GROUPS)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree after white space is normalised; the row
    with the smallest key stays. Null counts as empty. Rows that repeat a key
    with equal text count as copies, and all rows with the kept key stay. A null
    key counts as larger than all others: such a row stays only if no equal text has a key.
    """
    prints = cut_lineage(docs.select(F.col(key).cast("long").alias(key),
                                     F.unhex(F.sha2(normalised(text), 256)).alias("digest")))
    groups = duplicate_groups(prints.select("digest", F.coalesce(F.col(key), F.lit(NO_KEY)).alias("first_key"),
                                            F.lit(1).cast("long").alias("copies")))
    repeated = cut_lineage(groups.where("copies > 1").select(
        F.col("digest").alias("shared"), F.nullif("first_key", F.lit(NO_KEY)).alias("first_key"), "copies"))
    return (prints.join(repeated, F.col("digest") == F.col("shared"), "left")
            .select(key, F.coalesce("first_key", key).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("first_key", key).eqNullSafe(F.col(key)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    A row that repeats a dropped row's key with another text is judged by its own text.
    The dropped rows grow with the corpus, so they are merged with the documents at every size.
    """
    dropped = cut_lineage(exact_duplicates(docs, key, text).where("NOT kept")
                          .select(F.col(key).alias("id"), F.unhex("text_sha256").alias("digest")).distinct())
    same_text = F.unhex(F.sha2(normalised(docs[text]), 256)) == dropped["digest"]
    return docs.join(dropped.hint("merge"), docs[key].eqNullSafe(dropped["id"]) & same_text, "left_anti")
