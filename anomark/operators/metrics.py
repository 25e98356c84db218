"""Grouped classification and ranking metrics.

Every function takes ``group_cols`` (run id, fold, parameters...) so one job
evaluates all runs. Curves first aggregate rows to one row per (group,
distinct score) and take running sums over that much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
                     y_pred: str = "y_pred", times: str | None = None) -> DataFrame:
    """Rows and cells of the confusion matrix. A row counts as often as ``times`` says, or once."""
    t, p = F.col(y_true), F.col(y_pred)
    n = F.col(times) if times else F.lit(1)

    def count(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return df.groupBy(*group_cols).agg(
        count(F.lit(True)).alias("rows"),
        count((t == 1) & (p == 1)).alias("tp"),
        count((t == 0) & (p == 1)).alias("fp"),
        count((t == 0) & (p == 0)).alias("tn"),
        count((t == 1) & (p == 0)).alias("fn"))


def confusion_matrix(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
                     y_pred: str = "y_pred") -> DataFrame:
    """One row per (group, true class, predicted class), all four cells present."""
    c = confusion_counts(df, group_cols, y_true, y_pred)
    cells = F.array(*[F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("y_pred"),
                               F.col(n).alias("rows"))
                      for t, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*group_cols, F.inline(cells))


def with_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; zero denominators give 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return (counts.withColumn("accuracy", safe_ratio(tp + tn, tp + fp + tn + fn))
            .withColumn("precision", safe_ratio(tp, tp + fp))
            .withColumn("recall", safe_ratio(tp, tp + fn))
            .withColumn("f1", safe_ratio(2 * tp, 2 * tp + fp + fn)))


def classification_metrics(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
                           y_pred: str = "y_pred", times: str | None = None) -> DataFrame:
    return with_rates(confusion_counts(df, group_cols, y_true, y_pred, times))


def score_steps(df: DataFrame, group_cols: Sequence[str], y_true: str, score: str) -> DataFrame:
    """Per (group, distinct score), in descending score order: positives and
    negatives at or above the score (``tp``, ``fp``), the previous point's
    counts, the group totals ``P`` and ``N`` and the 1-based ``point``."""
    group_cols = list(group_cols)
    per = df.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(y_true) == 1).alias("_pos"),
        F.count_if(F.col(y_true) != 1).alias("_neg"))
    order = Window.partitionBy(*group_cols).orderBy(F.col("threshold").desc())
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group_cols)
    out = (per.withColumn("tp", F.sum("_pos").over(run))
           .withColumn("fp", F.sum("_neg").over(run))
           .withColumn("P", F.sum("_pos").over(total))
           .withColumn("N", F.sum("_neg").over(total))
           .withColumn("point", F.row_number().over(order).cast("long")))
    return (out.withColumn("tp_prev", F.coalesce(F.lag("tp").over(order), F.lit(0)))
            .withColumn("fp_prev", F.coalesce(F.lag("fp").over(order), F.lit(0)))
            .drop("_pos", "_neg"))


def roc_curve(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
              score: str = "y_prob") -> DataFrame:
    """(0, 0) and one point per distinct score; null rates when a class is absent."""
    group_cols = list(group_cols)
    s = score_steps(df, group_cols, y_true, score)
    pts = s.select(*group_cols, "point", "threshold",
                   F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                   F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    first = s.where(F.col("point") == 1).select(
        *group_cols, F.lit(0).cast("long").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return first.unionByName(pts)


def roc_auc(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
            score: str = "y_prob") -> DataFrame:
    """Trapezoid area under the ROC points; null when only one class is present."""
    s = score_steps(df, group_cols, y_true, score)
    area = (F.col("fp") - F.col("fp_prev")) * (F.col("tp") + F.col("tp_prev")) / 2.0
    return s.groupBy(*group_cols).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0),
               F.try_divide(F.sum(area), F.first("P").cast("double") * F.first("N"))).alias("roc_auc"))


def pr_curve(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
             score: str = "y_prob") -> DataFrame:
    """Point 0 (recall 0, precision 1), then one point per distinct score when
    the group has positives."""
    group_cols = list(group_cols)
    s = score_steps(df, group_cols, y_true, score)
    pts = s.where(F.col("P") > 0).select(
        *group_cols, "point", "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"))
    first = s.where(F.col("point") == 1).select(
        *group_cols, F.lit(0).cast("long").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return first.unionByName(pts)


def average_precision(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
                      score: str = "y_prob") -> DataFrame:
    """Step sum of recall increments times precision; null with one class."""
    s = score_steps(df, group_cols, y_true, score)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    step = F.try_divide((F.col("tp") - F.col("tp_prev")).cast("double"), F.col("P")) * prec
    return s.groupBy(*group_cols).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.sum(step)).alias("average_precision"))


def pr_auc(df: DataFrame, group_cols: Sequence[str], y_true: str = "y_true",
           score: str = "y_prob") -> DataFrame:
    """Trapezoid area over recall, starting at (recall 0, precision 1); null with one class."""
    s = score_steps(df, group_cols, y_true, score)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_prec = F.when(F.col("point") == 1, F.lit(1.0)).otherwise(
        F.try_divide(F.col("tp_prev").cast("double"), F.col("tp_prev") + F.col("fp_prev")))
    area = (F.try_divide((F.col("tp") - F.col("tp_prev")).cast("double"), F.col("P"))
            * (prec + prev_prec) / 2.0)
    return s.groupBy(*group_cols).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.sum(area)).alias("pr_auc"))


def detector_metrics(decisions: DataFrame, group_cols: Sequence[str], label: str = "label",
                     decision: str = "decision", score: str = "score") -> DataFrame:
    """Decision count, class-1 rates, ROC-AUC and average precision per group."""
    group_cols = list(group_cols)
    d = decisions.withColumn("_y", F.col(label).cast("int"))
    m = classification_metrics(d, group_cols, "_y", decision).withColumnRenamed("rows", "decisions")
    auc = roc_auc(d, group_cols, "_y", score)
    ap = average_precision(d, group_cols, "_y", score)
    return m.join(auc, group_cols, "left").join(ap, group_cols, "left")
