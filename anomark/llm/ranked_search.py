"""Ranked lexical search: the best documents of a whole corpus for each item of a query set.

A document's length enters its scores only through the integer normaliser m, so
documents with equal m form a stratum. The index keeps the documents in the order
of m and, within a stratum, the postings of a term by their tf: an impact is worked
out once for each tf there, and the largest gives a bound for the stratum. An item
visits the strata with the highest bounds first and leaves out those that cannot
reach its present top documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.session import cut_lineage

TOP = 10
# Characters of items that are searched for together, in one pass over the documents.
BLOCK = 1 << 24
# Documents of an index part that an item's first visit takes at least.
FIRST_VISIT = 256
# Terms of documents whose part of the index one task searches, and postings that it holds at a time.
TASK_TERMS, PART = 1 << 24, 1 << 20
NO_KEY = (1 << 63) - 1
INDEX = "key long, n long, terms array<int>, tfs array<int>"

Ranking = tuple[np.ndarray, np.ndarray]  # keys and scores, best first

# Letters and digits, A-Z as a-z, and all bytes outside ASCII belong to terms.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; null has none."""
    return (text or "").encode().translate(FOLD).split()


def index_documents(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``key``, length ``n`` in terms, and the numbers and tfs of the wanted terms of each
    document that has any term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches):
        wanted = shared.value
        for batch in batches:
            for part in tx.row_slices(batch["text"]):
                words = [terms_of(row.as_py()) for row in part]
                found = [[(wanted[w], tf) for w, tf in Counter(ws).items() if w in wanted] for ws in words]
                yield [[len(ws) for ws in words], [[t for t, _ in f] for f in found], [[tf for _, tf in f] for f in found]]

    def rows(batches):
        for batch in batches:
            n, terms, tfs = ([x for part in column for x in part] for column in zip(*read([batch])))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))],
                ["key", "n", "terms", "tfs"]).filter(pa.array([x > 0 for x in n], pa.bool_()))

    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(lambda batches: rows(b for b in batches if b.num_rows), INDEX)


def spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``start`` to before ``end``, one after the other."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Strata:
    """Part of the index: cells of one term and one stratum, with postings by tf."""

    def __init__(self, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray):
        self.normalisers, self.stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((tf, self.stratum[doc], term))
        term, tf, self.doc = term[order], tf[order], doc[order]
        stratum = self.stratum[self.doc]
        # One impact for each run of equal term, stratum and tf.
        run = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(stratum, prepend=-1) | np.diff(tf, prepend=-1))
        impact = (1_000_000_000 * tf[run]) // (1000 * tf[run] + 8 * self.normalisers[stratum[run]])
        self.impact = np.repeat(impact, np.diff(run, append=len(tf)))
        self.cell = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(stratum, prepend=-1))
        self.cell_end = np.append(self.cell[1:], len(tf))
        self.cell_term, self.cell_stratum = term[self.cell], stratum[self.cell]
        self.highest = np.maximum.reduceat(self.impact, self.cell) if len(self.cell) else self.cell
        self.sizes = np.bincount(self.stratum, minlength=len(self.normalisers))

    def search(self, terms: np.ndarray, weights: np.ndarray, keys: np.ndarray, found: Ranking, top: int) -> Ranking:
        """``found``, an item's best documents so far, brought up to date with this part.

        Strata are visited by falling bound, until none can reach the last of the top documents.
        """
        start, end = np.searchsorted(self.cell_term, terms), np.searchsorted(self.cell_term, terms, "right")
        cells, weight = spans(start, end), np.repeat(weights, end - start)
        bound = np.zeros(len(self.sizes), np.int64)
        np.add.at(bound, self.cell_stratum[cells], weight * self.highest[cells])
        left, visit = np.argsort(-bound, kind="stable"), FIRST_VISIT
        while True:
            least = int(found[1][-1]) if len(found[1]) == top else 1
            left = left[bound[left] >= max(least, 1)]
            if not len(left):
                return found
            taken = np.searchsorted(np.cumsum(self.sizes[left]), visit) + 1
            chosen = np.zeros(len(bound), bool)
            chosen[left[:taken]] = True
            now = chosen[self.cell_stratum[cells]]
            a, b = self.cell[cells[now]], self.cell_end[cells[now]]
            posting = spans(a, b)
            scores = np.zeros(len(self.stratum), np.int64)
            np.add.at(scores, self.doc[posting], np.repeat(weight[now], b - a) * self.impact[posting])
            hit = np.flatnonzero(scores >= max(least, 1))
            docs, scores = np.append(found[0], keys[hit]), np.append(found[1], scores[hit])
            order = np.lexsort((docs, -scores))[:top]
            found = docs[order], scores[order]
            left, visit = left[taken:], 4 * visit


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``PART`` postings together; at least one row each."""
    ends, start = batch["terms"].offsets.to_numpy(), 0
    while start < batch.num_rows:
        end = max(int(np.searchsorted(ends, ends[start] + PART, "right")) - 1, start + 1)
        yield batch.slice(start, end - start)
        start = end


def ranked_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above zero for each item.

    Returns ``item``, ``rank`` (from 1), ``key`` and ``score``. Equal scores stand in
    ascending order of the key, a null key last. Documents that repeat a key count one by
    one. Items that repeat an id are read as one, equal rows only once. Null and empty
    texts have no terms: such documents are never found and such items find none.
    All documents are read once for every block of items.
    """
    items = (items.select(F.col(item).alias("item"), tx.whole(item_text).alias("text")).distinct()
             .groupBy("item").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text")))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        hits = _search(docs, part, key, text, top)
        found = hits if found is None else found.unionByName(hits)
    return found.select(F.col("item").alias(item), "rank", F.nullif("key", F.lit(NO_KEY)).alias(key), "score")


def _search(docs: DataFrame, items: DataFrame, key: str, text: str, top: int) -> DataFrame:
    """The best documents of each part of the index for a block of items."""
    spark = docs.sparkSession
    asked = [(row["item"], Counter(terms_of(row["text"]))) for row in items.collect()]
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in asked for t in terms}))}
    index = cut_lineage(index_documents(docs, key, text, numbers))
    count, total = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["df"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    queries = []
    for _, terms in asked:
        at = np.array(sorted(numbers[t] for t in terms), np.int64)
        times = {numbers[t]: n for t, n in terms.items()}
        queries.append((at, weight[at] * np.array([times[i] for i in at.tolist()], np.int64)))
    shared = spark.sparkContext.broadcast(queries)

    def search(batches):
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in shared.value]
        for batch in batches:
            for rows in parts(batch):
                terms, keys = rows["terms"], rows["key"].to_numpy()
                doc = np.repeat(np.arange(len(keys)), np.diff(terms.offsets.to_numpy()))
                part = Strata(rows["m"].to_numpy(), doc, terms.flatten().to_numpy().astype(np.int64),
                              rows["tfs"].flatten().to_numpy().astype(np.int64))
                tops = [part.search(*query, keys, found, top) for query, found in zip(shared.value, tops)]
        place = np.repeat(np.arange(len(tops)), [len(k) for k, _ in tops])
        if len(place):
            yield pa.RecordBatch.from_arrays([pa.array(place), *(pa.array(np.concatenate(x)) for x in zip(*tops))],
                                             ["place", "key", "score"])

    # Dealt out by key, since a stratum may hold any share of the documents and long ones have more postings.
    strata = (index.withColumn("m", F.expr(f"25 + (75 * n * {count}L) div {max(total, 1)}L"))
              .repartition(total // TASK_TERMS + 1, F.xxhash64("key", "n")).sortWithinPartitions("m"))
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)],
                                f"place long, item {items.schema['item'].dataType.simpleString()}")
    found = strata.select("key", "m", "terms", "tfs").mapInArrow(search, "place long, key long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "place").drop("place"))
