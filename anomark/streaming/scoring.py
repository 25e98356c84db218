"""Scoring network readings that arrive as a stream against a fixed word model.

The model (states and transition probabilities) is fitted in batch on the
train rows. The stream is standardized with each district's train statistics
(a stream-static join), then a per-district state turns every 4 consecutive
non-null readings into one segment letter and, once six letters are known,
emits one decision row (previous, current and next word). The state holds
only the unfinished segment and the last letters, so it stays small however
long the stream runs. Decisions are completed by stream-static joins with
the nearest-state table of every possible word and with the edges, and are
appended to a file sink whose commit log makes each decision appear once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from anomark.functions.sax import breakpoints
from anomark.operators import detect

STATE_SCHEMA = "psum double, pcnt int, segs long, letters string"
WORDS_SCHEMA = ("district string, step long, prev_pattern string, pattern string, "
                "next_pattern string")


def all_words(spark: SparkSession, w: int, a: int) -> DataFrame:
    """Every word of ``w`` letters over the first ``a`` letters (a^w rows)."""
    letters = [chr(97 + i) for i in range(a)]
    rows = [("".join(p),) for p in product(letters, repeat=w)]
    return spark.createDataFrame(rows, "pattern string")


def word_mapping(spark: SparkSession, states: DataFrame, w: int, a: int) -> DataFrame:
    """(pattern, mapped): a known word maps to itself, any other to its nearest
    state (least edit distance, then alphabetical). Bounded by a^w rows."""
    words = all_words(spark, w, a)
    st = states.select(F.col("state"))
    known = words.join(st.withColumnRenamed("state", "pattern"), "pattern", "left_semi")
    unseen = words.join(st.withColumnRenamed("state", "pattern"), "pattern", "left_anti")
    near = detect.nearest_states(unseen.withColumnRenamed("pattern", "unseen_pattern"), st, [], [w],
                                 pair_bound=a ** (2 * w))
    return known.select("pattern", F.col("pattern").alias("mapped")).unionByName(
        near.select(F.col("unseen_pattern").alias("pattern"), F.col("mapped_pattern").alias("mapped")))


def _letters_fn(w: int, a: int):
    bps = np.asarray(breakpoints(a))

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        district = key[0]
        psum, pcnt, segs, letters = state.get if state.exists else (0.0, 0, 0, "")
        parts = [p for p in pdfs]
        batch = pd.concat(parts).sort_values("row_id") if parts else pd.DataFrame({"z": []})
        z = batch["z"].to_numpy(dtype=np.float64)
        out = []
        if len(z):
            # Complete the open segment first, then whole segments of w rows.
            need = w - pcnt
            head, rest = z[:need], z[need:]
            psum += float(head.sum())
            pcnt += len(head)
            means = []
            if pcnt == w:
                means.append(psum / w)
                psum, pcnt = 0.0, 0
                full = len(rest) // w
                if full:
                    means.extend(rest[:full * w].reshape(full, w).mean(axis=1).tolist())
                tail = rest[full * w:]
                psum, pcnt = float(tail.sum()), len(tail)
            codes = np.searchsorted(bps, np.asarray(means), side="left")
            for code in codes:
                letters = (letters + chr(97 + int(code)))[-(w + 2):]
                j = segs
                segs += 1
                if j >= w + 1:
                    out.append((district, j - w, letters[0:w], letters[1:w + 1], letters[2:w + 2]))
        state.update((psum, int(pcnt), int(segs), letters))
        yield pd.DataFrame(out, columns=["district", "step", "prev_pattern", "pattern",
                                         "next_pattern"])

    return step


def decisions(stream: DataFrame, stats: DataFrame, mapping: DataFrame, edges: DataFrame,
              w: int = 4, a: int = 3, threshold: float = 0.10) -> DataFrame:
    """Streaming decisions from raw readings (district, row_id, level_t1).

    ``stats`` holds each district's train ``mean`` and ``std`` (0 counts as 1);
    ``mapping`` and ``edges`` are the bounded model tables.
    """
    s = stats.select("district", F.col("mean").alias("_m"),
                     F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("_s"))
    v = F.when(~F.isnan("level_t1"), F.col("level_t1"))
    rows = (stream.select("district", "row_id", v.alias("v")).where(F.col("v").isNotNull())
            .join(F.broadcast(s), "district")
            .select("district", "row_id", ((F.col("v") - F.col("_m")) / F.col("_s")).alias("z")))
    words = rows.groupBy("district").applyInPandasWithState(
        _letters_fn(w, a), WORDS_SCHEMA, STATE_SCHEMA, "Append", GroupStateTimeout.NoTimeout)
    m = F.broadcast(mapping)
    e = F.broadcast(edges.select("src", "dst", "probability"))
    x = (words.join(m.select(F.col("pattern").alias("prev_pattern"), F.col("mapped").alias("mp")),
                    "prev_pattern", "left")
         .join(m.select("pattern", F.col("mapped").alias("mc")), "pattern", "left")
         .join(m.select(F.col("pattern").alias("next_pattern"), F.col("mapped").alias("mn")),
               "next_pattern", "left"))
    x = (x.join(e.select(F.col("src").alias("mp"), F.col("dst").alias("mc"),
                         F.col("probability").alias("p1")), ["mp", "mc"], "left")
         .join(e.select(F.col("src").alias("mc"), F.col("dst").alias("mn"),
                        F.col("probability").alias("p2")), ["mc", "mn"], "left"))
    p = F.coalesce("p1", F.lit(0.0)) * F.coalesce("p2", F.lit(0.0))
    return x.select("district", "step", "pattern", p.alias("probability"),
                    (p < F.lit(threshold)).cast("int").alias("decision"))


def run_decisions(spark: SparkSession, source_dir: str, schema, stats: DataFrame,
                  mapping: DataFrame, edges: DataFrame, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int = 1, w: int = 4, a: int = 3,
                  threshold: float = 0.10) -> None:
    """Score every file now in ``source_dir`` and stop; resumes from the checkpoint."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    q = (decisions(stream, stats, mapping, edges, w, a, threshold).writeStream
         .outputMode("append").format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
