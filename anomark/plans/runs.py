"""Jobs over saved neural runs: predictions, metrics, training history, weights.

Run dimensions come from the run id (``<dataset>_<model>_<scenario>_seed<n>_
fold<n or NA>[_wbce]``); every job groups by them, so one job covers all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomark.functions.runid import (MODELS, build_run_id, canonical_scenario, loss_name,
                                     run_id_parts, with_run_parts)
from anomark.operators import metrics, significance
from anomark.operators.series import series_position
from anomark.session import cut_lineage, job_folder
from anomark.sources import sinks
from anomark.sources.tables import table

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]

# Reference SQL (DuckDB) stating what several jobs return, used by the tests.
CONFUSION_MATRIX_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM run_predictions),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(y_true, y_pred))
SELECT r.run_id, c.y_true, c.y_pred, count(p.run_id) AS rows
FROM runs r CROSS JOIN cells c
LEFT JOIN run_predictions p
  ON p.run_id = r.run_id AND p.y_true = c.y_true AND p.y_pred = c.y_pred
GROUP BY r.run_id, c.y_true, c.y_pred
"""

CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT run_id, count(*) AS rows,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn
  FROM run_predictions GROUP BY run_id)
SELECT run_id, rows,
       (tp + tn)::DOUBLE / rows AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

WEIGHTED_BCE_SQL = """
SELECT p.run_id, count(*) AS rows,
       avg(-(coalesce(m.pos_weight, 1.0) * p.y_true * ln(least(greatest(p.y_prob, 1e-7), 1 - 1e-7))
             + (1 - p.y_true) * ln(1 - least(greatest(p.y_prob, 1e-7), 1 - 1e-7)))) AS loss,
       avg(CASE WHEN p.y_pred = p.y_true THEN 1.0 ELSE 0.0 END) AS accuracy
FROM run_predictions p LEFT JOIN run_metrics m ON m.run_id = p.run_id
GROUP BY p.run_id
"""

ROC_AUC_SQL = """
WITH pos AS (SELECT run_id, y_prob FROM run_predictions WHERE y_true = 1),
neg AS (SELECT run_id, y_prob FROM run_predictions WHERE y_true = 0),
cnt AS (SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS np,
               count(*) FILTER (WHERE y_true = 0) AS nn FROM run_predictions GROUP BY run_id),
wins AS (
  SELECT p.run_id, sum(CASE WHEN p.y_prob > n.y_prob THEN 1.0
                            WHEN p.y_prob = n.y_prob THEN 0.5 ELSE 0.0 END) AS w
  FROM pos p JOIN neg n ON p.run_id = n.run_id GROUP BY p.run_id)
SELECT c.run_id, CASE WHEN c.np > 0 AND c.nn > 0 THEN w.w / (c.np * c.nn) END AS roc_auc
FROM cnt c LEFT JOIN wins w ON w.run_id = c.run_id
"""

TRAINING_CURVE_SUMMARY_SQL = """
SELECT run_id, count(*) AS epochs,
       arg_max(train_loss, epoch) AS final_train_loss,
       arg_max(val_loss, epoch) AS final_val_loss,
       min(val_loss) AS best_val_loss,
       CAST(arg_min(epoch, (val_loss, epoch)) AS INTEGER) AS best_val_epoch,
       max(val_acc) AS best_val_acc,
       arg_max(val_loss, epoch) - arg_max(train_loss, epoch) AS gap
FROM run_history GROUP BY run_id
"""

RUN_ID_COLUMNS_SQL = r"""
WITH p AS (
  SELECT run_id,
         regexp_matches(run_id, '^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$') AS ok,
         regexp_extract(run_id, '^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$',
                        ['d', 'm', 's', 'seed', 'fold', 'w']) AS x
  FROM run_metrics)
SELECT run_id, coalesce(ok, false) AS valid,
       CASE WHEN ok THEN x.d END AS dataset, CASE WHEN ok THEN x.m END AS model,
       CASE WHEN ok THEN x.s END AS scenario, CASE WHEN ok THEN TRY_CAST(x.seed AS INTEGER) END AS seed,
       CASE WHEN ok AND x.fold <> 'NA' THEN TRY_CAST(x.fold AS INTEGER) END AS fold,
       CASE WHEN ok THEN x.w = '_wbce' END AS weighted,
       CASE WHEN ok THEN run_id END AS rebuilt
FROM p
"""

METRIC_MEAN_STD_SQL = r"""
WITH p AS (
  SELECT *, regexp_extract(run_id, '^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$',
                           ['d', 'm', 's', 'seed', 'fold', 'w']) AS x
  FROM run_metrics
  WHERE regexp_matches(run_id, '^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$'))
SELECT x.d AS dataset, x.m AS model, x.s AS scenario,
       CASE WHEN x.w = '_wbce' THEN 'weighted' ELSE 'plain' END AS loss, count(*) AS runs,
       avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
       avg(precision) AS precision_mean, stddev_samp(precision) AS precision_std,
       avg(recall) AS recall_mean, stddev_samp(recall) AS recall_std,
       avg(f1) AS f1_mean, stddev_samp(f1) AS f1_std,
       avg(roc_auc) AS roc_auc_mean, stddev_samp(roc_auc) AS roc_auc_std,
       avg(pr_auc) AS pr_auc_mean, stddev_samp(pr_auc) AS pr_auc_std
FROM p GROUP BY ALL
"""

COLLAPSE_RATE_SQL = r"""
WITH p AS (
  SELECT *, regexp_extract(run_id, '^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$',
                           ['d', 'm', 's', 'seed', 'fold', 'w']) AS x
  FROM run_metrics
  WHERE regexp_matches(run_id, '^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$')
    AND recall IS NOT NULL AND accuracy IS NOT NULL)
SELECT x.d AS dataset, CASE WHEN x.w = '_wbce' THEN 'weighted' ELSE 'plain' END AS loss,
       count(*) AS runs, count(*) FILTER (WHERE recall < 0.05 AND accuracy > 0.85) AS collapsed,
       (count(*) FILTER (WHERE recall < 0.05 AND accuracy > 0.85))::DOUBLE / count(*) AS collapse_rate
FROM p GROUP BY ALL
"""


_RUN_RX = "'^(.+)_(lstm|gru|cnn1d)_(original|noise|unseen)_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$'"
_PARSED = f"""p AS (
  SELECT *, regexp_extract(run_id, {_RUN_RX}, ['d', 'm', 's', 'seed', 'fold', 'w']) AS x
  FROM run_metrics WHERE regexp_matches(run_id, {_RUN_RX}))"""

RUN_RESULTS_COLLECT_SQL = f"""
WITH {_PARSED}
SELECT run_id, x.d AS dataset, x.m AS model, x.s AS scenario, CAST(x.seed AS INTEGER) AS seed,
       TRY_CAST(x.fold AS INTEGER) AS fold, x.w = '_wbce' AS weighted,
       accuracy, precision, recall, f1, roc_auc, pr_auc, pos_weight, coalesce(loss_type, '') AS loss_type
FROM p
"""

RESULT_SLICE_SQL = f"""
WITH {_PARSED}
SELECT run_id, x.m AS model, CAST(x.seed AS INTEGER) AS seed,
       TRY_CAST(x.fold AS INTEGER) AS fold, loss_type, f1 AS score
FROM p WHERE lower(trim(x.d)) = 'valves' AND x.s = 'original'
"""

NEURAL_RESULTS_AGGREGATION_SQL = f"""
WITH {_PARSED}
SELECT x.d AS dataset, x.m AS model, x.s AS scenario,
       CASE WHEN x.w = '_wbce' THEN 'weighted' ELSE 'plain' END AS loss, count(*) AS runs,
       avg(f1) AS f1_mean, stddev_samp(f1) AS f1_std, avg(roc_auc) AS roc_auc_mean,
       avg(pr_auc) AS pr_auc_mean, avg(pos_weight) AS pos_weight_mean
FROM p GROUP BY ALL
"""

MODEL_DATASET_TABLE_SQL = f"""
WITH {_PARSED},
a AS (SELECT x.m AS model, x.d AS dataset, avg(f1) AS mu, stddev_samp(f1) AS sd
      FROM p WHERE x.s = 'original' AND x.w = '' GROUP BY ALL),
models AS (SELECT * FROM (VALUES ('lstm'), ('gru'), ('cnn1d')) t(model))
SELECT models.model,
       CASE WHEN v.mu IS NULL THEN '-' WHEN v.sd IS NULL THEN printf('%.3f', round(v.mu, 3))
            ELSE printf('%.3f ± %.3f', round(v.mu, 3), round(v.sd, 3)) END AS valves,
       CASE WHEN n.mu IS NULL THEN '-' WHEN n.sd IS NULL THEN printf('%.3f', round(n.mu, 3))
            ELSE printf('%.3f ± %.3f', round(n.mu, 3), round(n.sd, 3)) END AS network
FROM models LEFT JOIN a v ON v.model = models.model AND v.dataset = 'valves'
LEFT JOIN a n ON n.model = models.model AND n.dataset = 'network'
"""

ROBUSTNESS_TABLE_SQL = f"""
WITH {_PARSED},
a AS (SELECT x.m AS model, x.d AS dataset,
             avg(f1) FILTER (WHERE x.s = 'original') AS original_f1,
             avg(f1) FILTER (WHERE x.s = 'noise') AS noise_f1,
             avg(f1) FILTER (WHERE x.s = 'unseen') AS drift_f1
      FROM p WHERE x.w = '' GROUP BY ALL)
SELECT *, CASE WHEN original_f1 <> 0 THEN (original_f1 - noise_f1) / original_f1 END AS noise_drop FROM a
"""

VARIANT_DELTAS_SQL = f"""
WITH {_PARSED},
a AS (SELECT x.m AS model, x.d AS dataset,
             avg(f1) FILTER (WHERE x.s = 'original' AND x.w = '') AS plain_original,
             avg(f1) FILTER (WHERE x.s = 'noise' AND x.w = '') AS plain_noise,
             avg(f1) FILTER (WHERE x.s = 'original' AND x.w = '_wbce') AS weighted_original
      FROM p GROUP BY ALL)
SELECT *, CASE WHEN plain_original <> 0 THEN (plain_original - plain_noise) / plain_original END AS noise_rel_loss,
       weighted_original - plain_original AS weighting_delta
FROM a
"""

RUN_STABILITY_SQL = f"""
WITH {_PARSED},
q AS (SELECT run_id, x.m AS model, x.d AS dataset, x.seed AS seed, f1 FROM p
      WHERE x.s = 'original' AND x.w = '' AND f1 IS NOT NULL),
sd AS (SELECT model, dataset, seed, avg(f1) AS mf FROM q GROUP BY ALL)
SELECT model, dataset, count(*) AS runs, first(run_id ORDER BY f1 DESC, run_id) AS best_run_id,
       max(f1) AS best_f1, first(run_id ORDER BY f1, run_id) AS worst_run_id, min(f1) AS worst_f1,
       median(f1) AS median_f1, count(DISTINCT seed) AS seeds,
       (SELECT count(*) FROM sd WHERE sd.model = q.model AND sd.dataset = q.dataset AND sd.mf > 0.05) AS good_seeds
FROM q GROUP BY model, dataset
"""

EARLY_STOPPING_EPOCH_SQL = """
WITH h AS (
  SELECT run_id, epoch, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn,
         min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM run_history),
i AS (SELECT *, (prev_best IS NULL OR val_loss < prev_best) AS imp FROM h),
j AS (SELECT *, max(CASE WHEN imp THEN rn END) OVER (PARTITION BY run_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_rn,
             max(CASE WHEN imp THEN epoch END) OVER (PARTITION BY run_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_epoch,
             min(val_loss) OVER (PARTITION BY run_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS best_so_far
      FROM i),
k AS (SELECT run_id, coalesce(min(rn) FILTER (WHERE rn - last_rn >= 5), max(rn)) AS stop_rn FROM j GROUP BY run_id)
SELECT j.run_id, CAST(j.epoch AS INTEGER) AS stop_epoch, CAST(j.last_epoch AS INTEGER) AS best_epoch,
       j.best_so_far AS best_val_loss
FROM j JOIN k ON k.run_id = j.run_id AND k.stop_rn = j.rn
"""

RUN_ARTIFACT_TABLES_SQL = """
WITH ids AS (SELECT run_id FROM run_history UNION SELECT run_id FROM run_metrics UNION SELECT run_id FROM model_weights),
h AS (SELECT run_id, count(*) AS epochs FROM run_history GROUP BY run_id),
w AS (SELECT run_id, count(*) AS tensors, sum(len("values")) AS weight_values,
             bool_and(list_reduce(shape, lambda a, b: a * b) = len("values")) AS shapes_ok
      FROM model_weights GROUP BY run_id)
SELECT ids.run_id, coalesce(h.epochs, 0) AS epochs, m.run_id IS NOT NULL AS has_metrics,
       coalesce(w.tensors, 0) AS tensors, CAST(coalesce(w.weight_values, 0) AS BIGINT) AS weight_values,
       coalesce(w.shapes_ok, true) AS shapes_ok, m.f1
FROM ids LEFT JOIN h ON h.run_id = ids.run_id LEFT JOIN run_metrics m ON m.run_id = ids.run_id
LEFT JOIN w ON w.run_id = ids.run_id
"""

_SCORE_STEPS = """
s AS (SELECT run_id, y_prob AS t, count(*) FILTER (WHERE y_true = 1) AS pos,
             count(*) FILTER (WHERE y_true <> 1) AS neg
      FROM run_predictions GROUP BY run_id, y_prob),
r AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER (PARTITION BY run_id) AS np_, sum(neg) OVER (PARTITION BY run_id) AS nn_,
             row_number() OVER (PARTITION BY run_id ORDER BY t DESC) AS pt
      FROM s),
q AS (SELECT *, coalesce(lag(tp) OVER (PARTITION BY run_id ORDER BY t DESC), 0) AS tp0,
             coalesce(lag(fp) OVER (PARTITION BY run_id ORDER BY t DESC), 0) AS fp0
      FROM r)"""

AVERAGE_PRECISION_SQL = """
WITH """ + _SCORE_STEPS + """
SELECT run_id, CASE WHEN max(np_) > 0 AND max(nn_) > 0
                    THEN sum((tp - tp0)::DOUBLE / np_ * tp / (tp + fp)) END AS average_precision
FROM q GROUP BY run_id
"""

PR_AUC_SQL = """
WITH """ + _SCORE_STEPS + """
SELECT run_id, CASE WHEN max(np_) > 0 AND max(nn_) > 0 THEN
         sum((tp - tp0)::DOUBLE / np_ * (tp::DOUBLE / (tp + fp)
             + CASE WHEN pt = 1 THEN 1.0 ELSE tp0::DOUBLE / (tp0 + fp0) END) / 2) END AS pr_auc
FROM q GROUP BY run_id
"""

ROC_CURVE_SQL = """
WITH """ + _SCORE_STEPS + """
SELECT run_id, 0::BIGINT AS point, NULL::DOUBLE AS threshold,
       CASE WHEN max(nn_) > 0 THEN 0.0 END AS fpr, CASE WHEN max(np_) > 0 THEN 0.0 END AS tpr
FROM q GROUP BY run_id
UNION ALL
SELECT run_id, pt, t, CASE WHEN nn_ > 0 THEN fp::DOUBLE / nn_ END, CASE WHEN np_ > 0 THEN tp::DOUBLE / np_ END
FROM q
"""

PR_CURVE_SQL = """
WITH """ + _SCORE_STEPS + """
SELECT run_id, 0::BIGINT AS point, NULL::DOUBLE AS threshold, 1.0 AS precision, 0.0 AS recall
FROM q GROUP BY run_id
UNION ALL
SELECT run_id, pt, t, tp::DOUBLE / (tp + fp), tp::DOUBLE / np_ FROM q WHERE np_ > 0
"""


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "run_metrics")


def run_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "run_predictions")


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "run_history")


def model_weights(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "model_weights")


def parsed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run metrics with parseable ids, their dimensions and ``loss``."""
    m = with_run_parts(run_metrics(spark, folder))
    return m.withColumn("loss", loss_name(F.col("weighted")))


# ---------------------------------------------------------------- per-run metrics

def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(run_predictions(spark, folder), ["run_id"])


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    m = metrics.classification_metrics(run_predictions(spark, folder), ["run_id"])
    return m.select("run_id", "rows", "accuracy", "precision", "recall", "f1")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(run_predictions(spark, folder), ["run_id"])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(run_predictions(spark, folder), ["run_id"])


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_curve(run_predictions(spark, folder), ["run_id"])


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_precision(run_predictions(spark, folder), ["run_id"])


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_auc(run_predictions(spark, folder), ["run_id"])


def weighted_bce(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weighted binary cross-entropy and accuracy of each run's predictions."""
    pred = run_predictions(spark, folder)
    pw = run_metrics(spark, folder).select("run_id", "pos_weight")
    x = pred.join(pw, "run_id", "left")
    w = F.coalesce(F.col("pos_weight"), F.lit(1.0))
    p = F.least(F.greatest(F.col("y_prob"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("y_true").cast("double")
    loss = -(w * y * F.log(p) + (1 - y) * F.log(1 - p))
    return x.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"),
        F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("accuracy"))


# ---------------------------------------------------------------- training history

def early_stopping(history: DataFrame, monitor: str = "val_loss", patience: int = 5,
                   mode: str = "min") -> DataFrame:
    """Stop epoch and best epoch of each run under early stopping.

    An epoch improves when strictly better than every earlier epoch; a run stops
    at the epoch that completes ``patience`` consecutive misses, else at its last.
    """
    sign = 1.0 if mode == "min" else -1.0
    v = F.col(monitor) * F.lit(sign)
    order = Window.partitionBy("run_id").orderBy("epoch")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    h = (history.withColumn("_v", v)
         .withColumn("_rn", F.row_number().over(order))
         .withColumn("_best_before", F.min("_v").over(earlier))
         .withColumn("_imp", F.col("_best_before").isNull() | (F.col("_v") < F.col("_best_before"))))
    h = (h.withColumn("_last_imp_rn", F.max(F.when(F.col("_imp"), F.col("_rn"))).over(upto))
         .withColumn("_last_imp_epoch", F.max_by(F.when(F.col("_imp"), F.col("epoch")),
                                                 F.when(F.col("_imp"), F.col("_rn"))).over(upto))
         .withColumn("_stops", (F.col("_rn") - F.col("_last_imp_rn")) >= patience))
    per = h.groupBy("run_id").agg(
        F.min(F.when(F.col("_stops"), F.col("_rn"))).alias("_stop_rn"),
        F.max("_rn").alias("_last_rn"))
    h = h.join(per, "run_id").where(
        F.col("_rn") == F.coalesce(F.col("_stop_rn"), F.col("_last_rn")))
    best_loss = F.least(F.coalesce(F.col("_best_before"), F.col("_v")), F.col("_v")) * F.lit(sign)
    return h.select("run_id", F.col("epoch").cast("int").alias("stop_epoch"),
                    F.col("_last_imp_epoch").cast("int").alias("best_epoch"),
                    best_loss.alias("best_" + monitor))


def early_stopping_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return early_stopping(run_history(spark, folder), "val_loss", 5, "min")


def training_curve_summary(spark: SparkSession, folder: str) -> DataFrame:
    h = run_history(spark, folder)
    return h.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max_by("train_loss", "epoch").alias("final_train_loss"),
        F.max_by("val_loss", "epoch").alias("final_val_loss"),
        F.min("val_loss").alias("best_val_loss"),
        F.min_by("epoch", F.struct("val_loss", "epoch")).cast("int").alias("best_val_epoch"),
        F.max("val_acc").alias("best_val_acc"),
    ).withColumn("gap", F.col("final_val_loss") - F.col("final_train_loss"))


# ---------------------------------------------------------------- artefact tables

def artifact_summary(history: DataFrame, metric_rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Per run id in any table: epochs, saved metrics, tensor count and shape check."""
    h = history.groupBy("run_id").agg(F.count(F.lit(1)).alias("epochs"))
    m = metric_rows.groupBy("run_id").agg(F.first("f1").alias("f1"), F.lit(True).alias("has_metrics"))
    numel = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x)
    w = weights.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tensors"),
        F.sum(F.size("values")).cast("long").alias("weight_values"),
        F.bool_and(numel == F.size("values")).alias("shapes_ok"))
    ids = (history.select("run_id").unionByName(metric_rows.select("run_id"))
           .unionByName(weights.select("run_id")).distinct())
    out = ids.join(h, "run_id", "left").join(m, "run_id", "left").join(w, "run_id", "left")
    return out.select(
        "run_id", F.coalesce("epochs", F.lit(0)).cast("long").alias("epochs"),
        F.coalesce("has_metrics", F.lit(False)).alias("has_metrics"),
        F.coalesce("tensors", F.lit(0)).cast("long").alias("tensors"),
        F.coalesce("weight_values", F.lit(0)).cast("long").alias("weight_values"),
        F.coalesce("shapes_ok", F.lit(True)).alias("shapes_ok"), "f1")


def run_artifact_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Summary of each run's artefacts. The three tables are first written into ``out_dir`` (a new folder by default),
    keyed by run id, and the summary is taken from the reloaded copies."""
    h, m, w = run_history(spark, folder), run_metrics(spark, folder), model_weights(spark, folder)
    out_dir = out_dir or job_folder(spark, "run_artifact_tables")
    for name, df in (("history", h), ("metrics", m), ("weights", w)):
        sinks.write_parquet(df, f"{out_dir}/{name}")
    h = spark.read.parquet(f"{out_dir}/history")
    m = spark.read.parquet(f"{out_dir}/metrics")
    w = spark.read.parquet(f"{out_dir}/weights")
    return artifact_summary(h, m, w)


# ---------------------------------------------------------------- run ids and results

def run_id_columns(spark: SparkSession, folder: str) -> DataFrame:
    m = run_metrics(spark, folder).select("run_id")
    p = run_id_parts(F.col("run_id"))
    rebuilt = F.when(p["valid"], build_run_id(p["dataset"], p["model"], p["scenario"],
                                              p["seed"], p["fold"], p["weighted"]))
    return m.select("run_id", p["valid"].alias("valid"), p["dataset"].alias("dataset"),
                    p["model"].alias("model"), p["scenario"].alias("scenario"),
                    p["seed"].alias("seed"), p["fold"].alias("fold"),
                    p["weighted"].alias("weighted"), rebuilt.alias("rebuilt"))


def run_results(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder)
    return m.select("run_id", "dataset", "model", "scenario", "seed", "fold", "weighted",
                    *METRICS, "pos_weight",
                    F.coalesce(F.col("loss_type"), F.lit("")).alias("loss_type"))


def set_aside_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Run ids that do not parse, with the reason."""
    m = run_metrics(spark, folder).select("run_id")
    return (m.withColumns(run_id_parts(F.col("run_id"))).where(~F.col("valid"))
            .select("run_id", F.when(F.col("run_id").isNull(), "missing id")
                    .otherwise("does not match <dataset>_<model>_<scenario>_seed<n>_fold<n|NA>[_wbce]")
                    .alias("reason")))


def run_results_collect(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The results of all runs, written with the set-aside ids."""
    out_dir = out_dir or job_folder(spark, "run_results_collect")
    res = run_results(spark, folder)
    sinks.write_parquet(res, f"{out_dir}/raw_results")
    sinks.write_parquet(set_aside_run_ids(spark, folder), f"{out_dir}/set_aside")
    return spark.read.parquet(f"{out_dir}/raw_results")


def result_slice(spark: SparkSession, folder: str, dataset: str = "valves",
                 scenario: str = "original") -> DataFrame:
    m = parsed_metrics(spark, folder)
    want_ds = F.lower(F.trim(F.lit(dataset)))
    want_sc = canonical_scenario(F.lit(scenario))
    return (m.where((F.lower(F.trim("dataset")) == want_ds) & (F.col("scenario") == want_sc))
            .select("run_id", "model", "seed", "fold", "loss_type", F.col("f1").alias("score")))


def metric_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder)
    aggs = [F.count(F.lit(1)).alias("runs")]
    for c in METRICS:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return m.groupBy("dataset", "model", "scenario", "loss").agg(*aggs)


def results_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder)
    return m.groupBy("dataset", "model", "scenario", "loss").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("f1").alias("f1_mean"),
        F.stddev_samp("f1").alias("f1_std"), F.avg("roc_auc").alias("roc_auc_mean"),
        F.avg("pr_auc").alias("pr_auc_mean"), F.avg("pos_weight").alias("pos_weight_mean"))


def neural_results_aggregation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole reporting job: raw results, set-aside ids, summary and both tables are written."""
    out_dir = out_dir or job_folder(spark, "neural_results_aggregation")
    sinks.write_parquet(run_results(spark, folder), f"{out_dir}/raw_results")
    sinks.write_parquet(set_aside_run_ids(spark, folder), f"{out_dir}/set_aside")
    sinks.write_csv(model_dataset_table(spark, folder), f"{out_dir}/model_dataset_f1")
    sinks.write_csv(robustness_table(spark, folder), f"{out_dir}/robustness")
    summary = results_summary(spark, folder)
    sinks.write_parquet(summary, f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def _fmt3(x):
    return F.format_string("%.3f", F.round(x, 3))


def model_dataset_table(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder).where(~F.col("weighted") & (F.col("scenario") == "original"))
    agg = m.groupBy("model", "dataset").agg(F.avg("f1").alias("m"), F.stddev_samp("f1").alias("s"))
    txt = (F.when(F.col("m").isNull(), F.lit("-"))
           .when(F.col("s").isNull(), _fmt3(F.col("m")))
           .otherwise(F.concat(_fmt3(F.col("m")), F.lit(" ± "), _fmt3(F.col("s")))))
    cells = agg.select("model", "dataset", txt.alias("cell"))
    models = spark.createDataFrame([(i, m) for i, m in enumerate(MODELS)], "ord int, model string")
    cols = []
    for ds in ("valves", "network"):
        c = cells.where(F.col("dataset") == ds).select("model", F.col("cell").alias(ds))
        cols.append(c)
    out = models
    for c in cols:
        out = out.join(c, "model", "left")
    return out.select("model", *[F.coalesce(F.col(ds), F.lit("-")).alias(ds)
                                 for ds in ("valves", "network")], "ord").orderBy("ord").drop("ord")


def robustness_table(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder).where(~F.col("weighted"))

    def mean_of(sc):
        return F.avg(F.when(F.col("scenario") == sc, F.col("f1")))
    out = m.groupBy("model", "dataset").agg(mean_of("original").alias("original_f1"),
                                            mean_of("noise").alias("noise_f1"),
                                            mean_of("unseen").alias("drift_f1"))
    o = F.col("original_f1")
    return out.withColumn("noise_drop", F.when(o != 0, (o - F.col("noise_f1")) / o))


def collapse_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder).where(F.col("recall").isNotNull() & F.col("accuracy").isNotNull())
    out = m.groupBy("dataset", "loss").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if((F.col("recall") < 0.05) & (F.col("accuracy") > 0.85)).alias("collapsed"))
    return out.withColumn("collapse_rate", F.try_divide(F.col("collapsed").cast("double"), F.col("runs")))


def variant_deltas(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder)

    def mean_of(weighted: bool, sc: str):
        return F.avg(F.when((F.col("weighted") == F.lit(weighted)) & (F.col("scenario") == sc), F.col("f1")))
    out = m.groupBy("model", "dataset").agg(mean_of(False, "original").alias("plain_original"),
                                            mean_of(False, "noise").alias("plain_noise"),
                                            mean_of(True, "original").alias("weighted_original"))
    o = F.col("plain_original")
    return (out.withColumn("noise_rel_loss", F.when(o != 0, (o - F.col("plain_noise")) / o))
            .withColumn("weighting_delta", F.col("weighted_original") - o))


def run_stability(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder).where(
        (F.col("scenario") == "original") & ~F.col("weighted") & F.col("f1").isNotNull())
    keys = ["model", "dataset"]
    per = m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by("run_id", F.struct(-F.col("f1"), F.col("run_id"))).alias("best_run_id"),
        F.max("f1").alias("best_f1"),
        F.min_by("run_id", F.struct(F.col("f1"), F.col("run_id"))).alias("worst_run_id"),
        F.min("f1").alias("worst_f1"),
        F.median("f1").alias("median_f1"),
        F.count_distinct("seed").alias("seeds"))
    seeds = (m.groupBy(*keys, "seed").agg(F.avg("f1").alias("_mf"))
             .groupBy(*keys).agg(F.count_if(F.col("_mf") > 0.05).alias("good_seeds")))
    return per.join(seeds, keys, "left")


# ---------------------------------------------------------------- significance

def wilcoxon_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    m = parsed_metrics(spark, folder)
    out = significance.wilcoxon_pairwise(m, ["dataset", "scenario", "loss"], ["seed", "fold"])
    return out


def significance_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Signed-rank tests on F1 of plain-loss runs for every dataset and scenario."""
    m = parsed_metrics(spark, folder).where(F.col("loss") == "plain")
    m = (m.withColumn("scenario", canonical_scenario(F.col("scenario")))
         .withColumn("dataset", F.lower(F.trim(F.col("dataset")))))
    out = significance.wilcoxon_pairwise(m, ["dataset", "scenario"], ["seed", "fold"])
    out_dir = out_dir or job_folder(spark, "significance_report")
    sinks.write_csv(out, f"{out_dir}/wilcoxon_csv")
    sinks.write_json_lines(out, f"{out_dir}/wilcoxon_json")
    sinks.write_parquet(set_aside_run_ids(spark, folder), f"{out_dir}/skipped_run_ids")
    return out


def decision_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that fail only because of the threshold 0.5: each run's best threshold on the first
    half of its windows, and F1 at both thresholds on the other half.

    The threshold is the score with the highest F1 there, the highest of equal ones, or 0.5 if
    the first half has no positive window. A run is rescued if only the new threshold lifts its F1 above 0.05.
    """
    p = series_position(run_predictions(spark, folder), ["run_id"], ["row_pos"], "_pos", span=F.col("row_pos"), n_col="_n")
    p = cut_lineage(p.select("run_id", "y_true", "y_prob", (F.col("_pos") < F.floor(F.col("_n") / 2)).alias("tuning")))
    steps = metrics.score_steps(p.where("tuning"), ["run_id"], "y_true", "y_prob").where("P > 0")
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P"))
    best = steps.groupBy("run_id").agg(F.max_by("threshold", F.struct(f1, "threshold")).alias("threshold"))
    test = (p.select("run_id").distinct().join(best, "run_id", "left").select("run_id", F.coalesce("threshold", F.lit(0.5)).alias("threshold"))
            .join(p.where("NOT tuning"), "run_id", "left"))

    def f1_at(threshold: F.Column) -> F.Column:
        hit, true = F.col("y_prob") >= threshold, F.col("y_true") == 1
        return metrics.safe_ratio(2 * F.count_if(hit & true), F.count_if(hit) + F.count_if(true))

    out = test.groupBy("run_id").agg(
        F.first("threshold").alias("threshold"), F.count("y_true").alias("test_rows"), F.count_if(F.col("y_true") == 1).alias("test_positives"),
        f1_at(F.lit(0.5)).alias("default_f1"), f1_at(F.col("threshold")).alias("tuned_f1"))
    area = metrics.roc_auc(p.where("NOT tuning"), ["run_id"])
    return out.join(area, "run_id", "left").withColumn("rescued", (F.col("default_f1") <= 0.05) & (F.col("tuned_f1") > 0.05))


def mcnemar(spark: SparkSession, folder: str) -> DataFrame:
    p = with_run_parts(run_predictions(spark, folder)).withColumn("loss", loss_name(F.col("weighted")))
    out = significance.mcnemar(p, ["dataset", "scenario", "seed", "fold", "loss"])
    return out.select("dataset", "scenario", "seed", "fold", "loss", "model_a", "model_b",
                      "b", "c", "statistic", "p_value", "exact_p", "significant")
