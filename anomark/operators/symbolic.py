"""Symbolic encoding: piecewise aggregate approximation (PAA), letters (SAX) and
sliding words.

Series are identified by ``series_cols`` and ordered by a dense ``pos``. The
window size ``w`` and alphabet size ``a`` are columns, so one plan can carry a
whole parameter grid: explode the sizes before PAA (``w``) and after it (``a``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.functions.sax import letter, letter_by_size
from anomark.operators.series import sliding_frames, with_series_length


def segment_of(pos: Column, n: Column, k: Column) -> Column:
    """Segment number of ``pos`` when ``n`` rows form ``k`` nearly equal segments.

    With q, r = divmod(n, k), the first r segments hold q+1 rows and the rest q.
    """
    q = F.floor(n / k)
    r = n - q * k
    head = r * (q + 1)
    return F.when(pos < head, F.floor(pos / (q + 1))).otherwise(
        r + F.floor((pos - head) / q)).cast("long")


def paa(df: DataFrame, series_cols: Sequence[str], value_col: str, pos_col: str = "pos",
        w_col: str = "w", label_col: str | None = None, n_col: str | None = None) -> DataFrame:
    """Means of k = floor(N / w) contiguous segments per series (and per ``w``).

    Returns (series..., w, segment, rows, first_pos, last_pos, value[, label]) with
    label the greatest label of the segment's rows. Series with k = 0 give no rows.
    """
    series_cols = list(series_cols)
    if n_col is None:
        df = with_series_length(df, series_cols, "_n")
        n_col = "_n"
    n = F.col(n_col)
    k = F.floor(n / F.col(w_col))
    seg = df.where(k >= 1).withColumn("segment", segment_of(F.col(pos_col), n, k))
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(pos_col).alias("first_pos"),
            F.max(pos_col).alias("last_pos"), F.avg(value_col).alias("value")]
    if label_col:
        aggs.append(F.max(label_col).alias("label"))
    return seg.groupBy(*series_cols, w_col, "segment").agg(*aggs)


def segment_sums(df: DataFrame, series_cols: Sequence[str], features: Sequence[str], ws: Sequence[int],
                 label_col: str, pos_col: str = "pos", n_col: str = "n") -> DataFrame:
    """What the segment means of any linear mix of ``features`` follow from, for every window size.

    Returns (series..., w, segment, rows, first_pos, last_pos, label) and each feature's
    sum ``s_*`` and count ``c_*`` of present values. The segments are those of ``paa``.
    """
    df = df.withColumn("w", F.explode(F.array(*[F.lit(w) for w in ws])))
    n = F.col(n_col)
    k = F.floor(n / F.col("w"))
    seg = df.where(k >= 1).withColumn("segment", segment_of(F.col(pos_col), n, k))
    return seg.groupBy(*series_cols, "w", "segment").agg(
        F.count(F.lit(1)).alias("rows"), F.min(pos_col).alias("first_pos"), F.max(pos_col).alias("last_pos"),
        F.max(label_col).alias("label"), *[f(c).alias(f"{p}_{c}") for c in features for p, f in (("s", F.sum), ("c", F.count))])


def sax(segments: DataFrame, a_col: str = "a", sizes: Iterable[int] = (3,),
        value_col: str = "value", symbol_col: str = "symbol") -> DataFrame:
    """Add the letter of each segment mean for the alphabet size in ``a_col``."""
    return segments.withColumn(
        symbol_col, letter_by_size(F.col(value_col), F.col(a_col), sizes))


def sliding_patterns(symbols: DataFrame, series_cols: Sequence[str], max_w: int,
                     w_col: str = "w", a_col: str = "a", with_label: bool = False) -> DataFrame:
    """All words of ``w`` consecutive letters, stride 1, of each symbol sequence.

    Returns (series..., w, a, step, pattern, first_pos, last_pos[, label]) where
    ``step`` is the first segment of the word, the positions are the raw rows the
    word spans and ``label`` is the greatest label under it.
    """
    keys = list(series_cols) + [w_col, a_col]
    fields = [F.col("symbol").alias("s"), F.col("first_pos").alias("f"),
              F.col("last_pos").alias("l")]
    if with_label:
        fields.append(F.col("label").alias("y"))
    # One frame of the largest w serves every smaller w (sliced below).
    framed = sliding_frames(symbols, keys, "segment", max_w, F.struct(*fields), "_fr",
                            min_width=1)
    w = F.col(w_col)
    fr = F.slice(F.col("_fr"), F.lit(1), w)
    out = framed.where(F.size("_fr") >= w).select(
        *keys, F.col("segment").alias("step"),
        F.array_join(F.transform(fr, lambda e: e["s"]), "").alias("pattern"),
        F.element_at(fr, 1)["f"].alias("first_pos"),
        F.element_at(fr, w.cast("int"))["l"].alias("last_pos"),
        *([F.array_max(F.transform(fr, lambda e: e["y"])).alias("label")] if with_label else []))
    return out


def letter_runs(segments: DataFrame, series_cols: Sequence[str], ws: Sequence[int], alphabets: Sequence[int],
                folds: Sequence[int], longer: int = 0) -> DataFrame:
    """Runs of ``w + longer`` letters from each segment on, for every fold and alphabet size.

    ``segments`` are labelled and hold in ``values`` one mean per fold. Returns (series..., w, fold, a,
    step, run, first_pos, last_pos, label, next_label): ``run`` is shorter at the end of a
    series, but has ``w`` letters at least. The positions and ``label`` are those of its first ``w``
    letters, ``next_label`` that of the word one step on. Segments are brought together
    once, with their letters for all folds and sizes in one text.
    """
    width, sizes = max(ws) + longer, len(alphabets)
    letters = F.concat(*[letter(F.col("values")[i], a) for i in range(len(folds)) for a in alphabets])
    item = F.struct(letters.alias("s"), F.col("first_pos").alias("f"), F.col("last_pos").alias("l"), F.col("label").alias("y"))
    w = F.col("w")
    framed = sliding_frames(segments, [*series_cols, "w"], "segment", width, item, "_fr", min_width=1).where(F.size("_fr") >= w)
    labels = F.transform("_fr", lambda e: e["y"])
    framed = framed.select(*series_cols, "w", F.col("segment").alias("step"), F.transform("_fr", lambda e: e["s"]).alias("_s"),
                           F.element_at("_fr", 1)["f"].alias("first_pos"), F.element_at("_fr", w.cast("int"))["l"].alias("last_pos"),
                           F.array_max(F.slice(labels, F.lit(1), w)).alias("label"), F.array_max(F.slice(labels, F.lit(2), w)).alias("next_label"))
    x = framed.withColumn("_at", F.explode(F.array(*[F.lit(i) for i in range(len(folds) * sizes)])))
    run = F.concat_ws("", *[F.substring(F.get("_s", F.lit(j)), F.col("_at") + 1, F.lit(1)) for j in range(width)])
    return x.select(*series_cols, "w", F.get(F.array(*map(F.lit, folds)), (F.col("_at") / sizes).cast("int")).alias("fold"),
                    F.get(F.array(*map(F.lit, alphabets)), F.col("_at") % sizes).alias("a"), "step",
                    F.substring(run, F.lit(1), w + longer).alias("run"), "first_pos", "last_pos", "label", "next_label")
