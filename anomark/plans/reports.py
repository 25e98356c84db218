"""Reports over the detector's experiment log.

The log is append-only: a result may be logged again later, and two layouts
of metric columns coexist (plain and ``test_``-prefixed). Every report first
takes the current row per result key (latest ``logged_at``, then
``entry_id``) with an aggregation, not a sort of the whole log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomark.plans.runs import parsed_metrics
from anomark.session import job_folder
from anomark.sources import sinks
from anomark.sources.contents import LOG_TYPES
from anomark.sources.tables import table

RESULT_KEY = ["dataset", "experiment", "window_size", "alphabet_size", "fold", "seed"]
METRICS = ["accuracy", "precision", "recall", "f1"]

# Reference SQL (DuckDB) for the latest holdout result, used by the tests.
LATEST_RESULT_SQL = """
SELECT lower(dataset) AS dataset,
       arg_max(logged_at, (logged_at, entry_id)) AS logged_at,
       arg_max(window_size, (logged_at, entry_id)) AS window_size,
       arg_max(alphabet_size, (logged_at, entry_id)) AS alphabet_size,
       arg_max(state_count, (logged_at, entry_id)) AS state_count,
       arg_max(coalesce(accuracy, test_accuracy), (logged_at, entry_id)) AS accuracy,
       arg_max(coalesce(precision, test_precision), (logged_at, entry_id)) AS precision,
       arg_max(coalesce(recall, test_recall), (logged_at, entry_id)) AS recall,
       arg_max(coalesce(f1_score, test_f1_score), (logged_at, entry_id)) AS f1
FROM experiment_log WHERE experiment = 'holdout' GROUP BY lower(dataset)
"""


_CURRENT_SQL = """
l AS (SELECT *, lower(dataset) AS ds, coalesce(accuracy, test_accuracy) AS acc,
             coalesce(precision, test_precision) AS prec, coalesce(recall, test_recall) AS rec,
             coalesce(f1_score, test_f1_score) AS f1
      FROM experiment_log),
c AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ds, experiment, window_size, alphabet_size, fold, seed
                                     ORDER BY logged_at DESC, entry_id DESC) AS rn FROM l)
      WHERE rn = 1)"""

BEST_PARAMETERS_SQL = """
WITH """ + _CURRENT_SQL + """,
src AS (SELECT ds, CASE WHEN bool_or(experiment = 'grid_cv') THEN 'grid_cv' ELSE 'grid' END AS source
        FROM c WHERE experiment IN ('grid', 'grid_cv') GROUP BY ds),
g AS (SELECT c.ds, s.source, window_size, alphabet_size, count(*) AS folds, avg(f1) AS mean_f1,
             CASE WHEN s.source = 'grid' OR count(*) = 1 THEN 0.0 ELSE stddev_samp(f1) END AS std_f1,
             avg(state_count) AS mean_state_count
      FROM c JOIN src s ON s.ds = c.ds AND c.experiment = s.source
      WHERE f1 IS NOT NULL GROUP BY c.ds, s.source, window_size, alphabet_size)
SELECT ds AS dataset, source, window_size, alphabet_size, folds, mean_f1, std_f1, mean_state_count
FROM (SELECT *, row_number() OVER (PARTITION BY ds ORDER BY mean_f1 DESC, window_size, alphabet_size) AS r
      FROM g) WHERE r = 1
"""

SCENARIO_COMPARISON_SQL = """
WITH """ + _CURRENT_SQL + """,
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds ORDER BY logged_at DESC, entry_id DESC) AS r
                     FROM l WHERE experiment = 'holdout') WHERE r = 1)
SELECT ds AS dataset, 'original' AS scenario, window_size, alphabet_size, 1 AS runs,
       acc AS accuracy_mean, 0.0 AS accuracy_std, prec AS precision_mean, 0.0 AS precision_std,
       rec AS recall_mean, 0.0 AS recall_std, f1 AS f1_mean, 0.0 AS f1_std
FROM h
UNION ALL
SELECT ds, experiment, window_size, alphabet_size, count(*),
       avg(acc), coalesce(stddev_samp(acc), 0.0), avg(prec), coalesce(stddev_samp(prec), 0.0),
       avg(rec), coalesce(stddev_samp(rec), 0.0), avg(f1), coalesce(stddev_samp(f1), 0.0)
FROM c WHERE experiment IN ('noise', 'mutation') AND window_size = 4 AND alphabet_size = 3
GROUP BY ds, experiment, window_size, alphabet_size
"""

PARAMETER_MARGINALS_SQL = """
WITH l AS (SELECT *, lower(dataset) AS ds, coalesce(f1_score, test_f1_score) AS f1
           FROM experiment_log WHERE experiment IN ('grid', 'grid_cv')),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, experiment, window_size, alphabet_size, fold
                                                 ORDER BY logged_at DESC, entry_id DESC) AS rn FROM l)
      WHERE rn = 1 AND f1 IS NOT NULL)
SELECT ds AS dataset, window_size, alphabet_size, count(*) AS rows, avg(f1) AS mean_f1
FROM c GROUP BY GROUPING SETS ((ds, window_size, alphabet_size), (ds, window_size), (ds, alphabet_size))
"""

PARAMETER_SENSITIVITY_SQL = """
WITH l AS (SELECT *, lower(dataset) AS ds, coalesce(f1_score, test_f1_score) AS f1,
                  coalesce(recall, test_recall) AS rec
           FROM experiment_log WHERE experiment = 'grid_cv'),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, window_size, alphabet_size, fold
                                                 ORDER BY logged_at DESC, entry_id DESC) AS rn FROM l)
      WHERE rn = 1),
v AS (SELECT ds, 'f1' AS metric, window_size, alphabet_size, f1 AS x FROM c
      UNION ALL SELECT ds, 'recall', window_size, alphabet_size, rec FROM c
      UNION ALL SELECT ds, 'state_count', window_size, alphabet_size, CAST(state_count AS DOUBLE) FROM c
      UNION ALL SELECT ds, 'transition_density', window_size, alphabet_size, transition_density FROM c)
SELECT ds AS dataset, metric, window_size, alphabet_size, avg(x) AS mean, stddev_samp(x) AS std,
       avg(x) - stddev_samp(x) AS lower, avg(x) + stddev_samp(x) AS upper
FROM v GROUP BY ds, metric, window_size, alphabet_size
"""

DETECTOR_SUMMARY_REPORT_SQL = """
WITH b AS (""" + BEST_PARAMETERS_SQL + """),
""" + _CURRENT_SQL + """,
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds ORDER BY logged_at DESC, entry_id DESC) AS r
                     FROM l WHERE experiment = 'holdout') WHERE r = 1),
d AS (SELECT DISTINCT ds FROM l)
SELECT d.ds AS dataset, b.window_size, b.alphabet_size, b.mean_f1 AS best_mean_f1, h.f1 AS original_f1,
       (SELECT avg(f1) FROM c WHERE c.ds = d.ds AND experiment = 'noise' AND window_size = 4
               AND alphabet_size = 3) AS noise_f1_mean,
       (SELECT avg(f1) FROM c WHERE c.ds = d.ds AND experiment = 'mutation' AND window_size = 4
               AND alphabet_size = 3) AS mutation_f1_mean
FROM d LEFT JOIN b ON b.dataset = d.ds LEFT JOIN h ON h.ds = d.ds
"""


def log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return readable(table(spark, folder, "experiment_log"))


def readable(log: DataFrame) -> DataFrame:
    """The log with lower-case datasets and metrics read from either layout."""
    return log.withColumns({
        "dataset": F.lower(F.col("dataset")),
        "accuracy": F.coalesce("accuracy", "test_accuracy"),
        "precision": F.coalesce("precision", "test_precision"),
        "recall": F.coalesce("recall", "test_recall"),
        "f1": F.coalesce("f1_score", "test_f1_score"),
    })


def current_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """The latest row (by logged_at, then entry_id) of each result key."""
    cols = [c for c in log.columns if c not in key]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", "entry_id")).alias("_r"))
    return latest.select(*key, *[F.col("_r")[c].alias(c) for c in cols])


def _grid_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per (dataset, w, a): mean and std of F1 over 'grid_cv' rows, or 'grid'
    rows for datasets without any cross-validated grid."""
    cur = current_rows(log_rows(spark, folder), RESULT_KEY)
    grid = cur.where(F.col("experiment").isin("grid", "grid_cv"))
    has_cv = grid.groupBy("dataset").agg(F.max((F.col("experiment") == "grid_cv").cast("int")).alias("_cv"))
    use = grid.join(has_cv, "dataset").where(
        F.col("experiment") == F.when(F.col("_cv") == 1, "grid_cv").otherwise("grid"))
    use = use.where(F.col("f1").isNotNull())
    agg = use.groupBy("dataset", "window_size", "alphabet_size").agg(
        F.first("experiment").alias("source"),
        F.count(F.lit(1)).alias("folds"), F.avg("f1").alias("mean_f1"),
        F.stddev_samp("f1").alias("_std"), F.avg("state_count").alias("mean_state_count"))
    std = F.when(F.col("source") == "grid", F.lit(0.0)).otherwise(F.coalesce("_std", F.lit(0.0)))
    return agg.withColumn("std_f1", std).drop("_std")


def best_parameters(spark: SparkSession, folder: str) -> DataFrame:
    g = _grid_results(spark, folder)
    best = g.groupBy("dataset").agg(F.min_by(
        F.struct("source", "window_size", "alphabet_size", "folds", "mean_f1", "std_f1",
                 "mean_state_count"),
        F.struct(-F.col("mean_f1"), F.col("window_size"), F.col("alphabet_size"))).alias("_b"))
    return best.select("dataset", *[F.col("_b")[c].alias(c) for c in
                                    ("source", "window_size", "alphabet_size", "folds",
                                     "mean_f1", "std_f1", "mean_state_count")])


def _latest_holdout(log: DataFrame) -> DataFrame:
    log = log.where(F.col("experiment") == "holdout")
    cols = [c for c in log.columns if c != "dataset"]
    latest = log.groupBy("dataset").agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", "entry_id")).alias("_r"))
    return latest.select("dataset", *[F.col("_r")[c].alias(c) for c in cols])


def latest_result(spark: SparkSession, folder: str) -> DataFrame:
    return latest_of(log_rows(spark, folder))


def latest_of(log: DataFrame) -> DataFrame:
    """The last holdout result of each dataset in a ``readable`` log."""
    h = _latest_holdout(log)
    return h.select("dataset", "logged_at", "window_size", "alphabet_size", "state_count", *METRICS)


def scenario_comparison(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_rows(log_rows(spark, folder), RESULT_KEY)
    runs = cur.where(F.col("experiment").isin("noise", "mutation")
                     & (F.col("window_size") == 4) & (F.col("alphabet_size") == 3))
    aggs = [F.count(F.lit(1)).alias("runs")]
    for m in METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"),
                 F.coalesce(F.stddev_samp(m), F.lit(0.0)).alias(f"{m}_std")]
    per = runs.groupBy("dataset", F.col("experiment").alias("scenario"),
                       "window_size", "alphabet_size").agg(*aggs)
    h = _latest_holdout(log_rows(spark, folder))
    orig = h.select("dataset", F.lit("original").alias("scenario"), "window_size", "alphabet_size",
                    F.lit(1).cast("long").alias("runs"),
                    *[x for m in METRICS for x in (F.col(m).alias(f"{m}_mean"),
                                                   F.lit(0.0).alias(f"{m}_std"))])
    return orig.unionByName(per)


def parameter_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    log = log_rows(spark, folder).where(F.col("experiment") == "grid_cv")
    cur = current_rows(log, ["dataset", "window_size", "alphabet_size", "fold"])
    long = cur.select("dataset", "window_size", "alphabet_size", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
          for m in ("f1", "recall", "state_count", "transition_density")])).alias("_x"))
    long = long.select("dataset", F.col("_x.metric").alias("metric"), "window_size",
                       "alphabet_size", F.col("_x.v").alias("v"))
    out = long.groupBy("dataset", "metric", "window_size", "alphabet_size").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    return (out.withColumn("lower", F.col("mean") - F.col("std"))
            .withColumn("upper", F.col("mean") + F.col("std")))


def parameter_marginals(spark: SparkSession, folder: str) -> DataFrame:
    log = log_rows(spark, folder).where(F.col("experiment").isin("grid", "grid_cv"))
    cur = current_rows(log, ["dataset", "experiment", "window_size", "alphabet_size", "fold"])
    cur = cur.where(F.col("f1").isNotNull())
    return cur.groupingSets(
        [["dataset", "window_size", "alphabet_size"], ["dataset", "window_size"],
         ["dataset", "alphabet_size"]],
        "dataset", "window_size", "alphabet_size",
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg("f1").alias("mean_f1"))


FAMILIES = ["automaton", "lstm", "gru", "cnn1d"]
DATASETS = ["valves", "network"]


def model_family_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The symbolic detector beside the neural classifiers: F1 and its spread, F1 under noise, and
    recall and F1 on unseen data. One row for every model and dataset, also without results.

    Neural results are the plain-loss runs. The detector's are the current log entries with
    four-letter windows of three letters; its original scenario is cross-validated on the valves.
    """
    neural = parsed_metrics(spark, folder).where("loss = 'plain'").select(
        "model", F.lower("dataset").alias("dataset"), "scenario", "f1", "recall")
    log = current_rows(log_rows(spark, folder).where("window_size = 4 AND alphabet_size = 3"), RESULT_KEY)
    scenario = (F.when(F.col("experiment") == F.when(F.col("dataset") == "valves", "group_cv").otherwise("holdout"), "original")
                .when(F.col("experiment") == "noise", "noise").when(F.col("experiment") == "mutation", "unseen"))
    rows = neural.unionByName(log.select(F.lit("automaton").alias("model"), "dataset", scenario.alias("scenario"), "f1", "recall"))
    # The last holdout result stands alone and has no spread.
    single = (F.col("model") == "automaton") & (F.col("dataset") == "network")

    def of(scenario: str, metric: str) -> F.Column:
        return F.when(F.col("scenario") == scenario, F.col(metric))

    found = rows.groupBy("model", "dataset").agg(
        F.avg(of("original", "f1")).alias("f1_mean"), F.stddev_samp(of("original", "f1")).alias("_std"),
        F.avg(of("noise", "f1")).alias("noise_f1"), F.avg(of("unseen", "recall")).alias("unseen_recall"), F.avg(of("unseen", "f1")).alias("unseen_f1"))
    std = F.when(single, F.when(F.col("f1_mean").isNotNull(), F.lit(0.0))).otherwise(F.col("_std"))
    wanted = spark.createDataFrame([(m, d) for m in FAMILIES for d in DATASETS], "model string, dataset string")
    return wanted.join(found, ["model", "dataset"], "left").select(
        "model", "dataset", "f1_mean", std.alias("f1_std"), "noise_f1", "unseen_recall", "unseen_f1")


def detector_summary_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    best = best_parameters(spark, folder)
    scen = scenario_comparison(spark, folder)
    pick = {s: scen.where(F.col("scenario") == s).select("dataset", F.col("f1_mean").alias(c))
            for s, c in (("original", "original_f1"), ("noise", "noise_f1_mean"),
                         ("mutation", "mutation_f1_mean"))}
    datasets = log_rows(spark, folder).select("dataset").distinct()
    out = datasets.join(best.select("dataset", "window_size", "alphabet_size",
                                    F.col("mean_f1").alias("best_mean_f1")), "dataset", "left")
    for df in pick.values():
        out = out.join(df, "dataset", "left")
    out_dir = out_dir or job_folder(spark, "detector_summary_report")
    sinks.write_csv(best, f"{out_dir}/best_parameters")
    sinks.write_csv(scen, f"{out_dir}/scenario_comparison")
    return out.select("dataset", "window_size", "alphabet_size", "best_mean_f1", "original_f1",
                      "noise_f1_mean", "mutation_f1_mean")


def append_batch(existing: DataFrame, batch: DataFrame, clock=None) -> DataFrame:
    """New log rows: entry ids after every existing one, in an order that all columns
    decide, and ``logged_at`` from the injected clock. Without a clock it is the present
    time, or a second after the last entry if that is later. The batch is a handful of result rows."""
    top = existing.agg(F.coalesce(F.max("entry_id"), F.lit(-1)).alias("_top"), F.max("logged_at").alias("_last"))
    first = ["dataset", "experiment", "window_size", "alphabet_size"]
    order = Window.orderBy(*first, *[c for c in batch.columns if c not in first])
    stamped = sinks.stamp(batch, clock).crossJoin(F.broadcast(top))
    if clock is None:
        stamped = stamped.withColumn("logged_at", F.greatest("logged_at", F.col("_last") + F.expr("INTERVAL 1 SECOND")))
    return (stamped.withColumn("entry_id", F.col("_top") + F.row_number().over(order))
            .drop("_top", "_last"))


def holdout_copies(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of the latest holdout row per dataset, as stored (original case)."""
    log = table(spark, folder, "experiment_log").where(F.col("experiment") == "holdout")
    cols = [c for c in log.columns if c not in ("entry_id", "logged_at")]
    latest = log.groupBy(F.lower("dataset").alias("_d")).agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", "entry_id")).alias("_r"))
    return latest.select(*[F.col("_r")[c].alias(c) for c in cols])


def experiment_log_append(spark: SparkSession, folder: str, clock=None, log_path: str | None = None) -> DataFrame:
    """The log after a batch of results (each dataset's latest holdout row again) was appended.

    The log lies at ``log_path``; by default a new one is started with the entries of the table.
    """
    log_path = log_path or started_log(spark, folder)
    append_to_log(holdout_copies(spark, folder), log_path, clock)
    return spark.read.parquet(log_path).select(
        "entry_id", "logged_at", "dataset", "experiment", "window_size", "alphabet_size", "f1_score")


def started_log(spark: SparkSession, folder: str) -> str:
    """A new log that holds the entries of the table ``experiment_log``."""
    path = f"{job_folder(spark, 'experiment_log')}/log"
    sinks.write_parquet(_in_log_layout(table(spark, folder, "experiment_log")), path)
    return path


def _in_log_layout(rows: DataFrame) -> DataFrame:
    """All columns of the log in its order and types; those that ``rows`` lacks are null."""
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
                         for c, t in ({"entry_id": "long"} | LOG_TYPES).items()])


def append_to_log(batch: DataFrame, log_path: str, clock=None) -> None:
    """Append result rows to the log at ``log_path``; an absent log is created with all its columns first."""
    spark = batch.sparkSession
    try:
        existing = spark.read.parquet(log_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        sinks.write_parquet(_in_log_layout(batch.limit(0)), log_path)
        existing = spark.read.parquet(log_path)
    sinks.append_rows(_in_log_layout(append_batch(existing, batch, clock)), log_path)
