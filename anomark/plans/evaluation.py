"""Experiments with the symbolic detector: holdout evaluation, parameter grid,
robustness under noise and word mutation, and transfer between datasets.

Each experiment is one plan. Splits, seeds, window and alphabet sizes and
dataset pairs are key columns, so adding a seed or a grid point adds rows,
not jobs. Models are fitted once on clean training words and reused by every
scenario that only changes test data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.operators import detect, markov, perturb, symbolic
from anomark.operators.metrics import classification_metrics, detector_metrics
from anomark.plans import detector, network, reports, valves
from anomark.session import cut_lineage, job_folder
from anomark.sources import sinks

W, A = 4, 3
GRID = (3, 4, 5, 6)
THRESHOLD = detector.DEFAULT_THRESHOLD
NOISE_SIGMA = 0.05
MUTATION_RATIO = 0.10
MUTATION_ATTEMPTS = 20
NET_SERIES = ["district", "split"]
METRIC_COLS = ["accuracy", "precision", "recall", "f1"]


def network_pc1_words(spark: SparkSession, folder: str, ws=(W,), alphabets=(A,)) -> DataFrame:
    """Words of every (district, split) of the first-component timeline, span-labelled."""
    return timeline_words(network.prepared_timeline(spark, folder)[0], ws, alphabets)


def timeline_words(rows: DataFrame, ws=(W,), alphabets=(A,)) -> DataFrame:
    """Words of a prepared timeline (see ``network.prepared_timeline``)."""
    series = rows.select(*NET_SERIES, "spos", "pc1", "anomaly")
    return detector.encode(series, NET_SERIES, "pc1", ws, alphabets, pos_col="spos",
                           label_col="anomaly")


def holdout_decisions(rows: DataFrame) -> tuple[detector.Model, DataFrame]:
    """The model of the train split of a prepared timeline, and its decisions on the others."""
    words = timeline_words(rows)
    model = _fit_train(words, NET_SERIES, ["w", "a"], [W], [A])
    return model, cut_lineage(detector.score(words.where(F.col("split") != "train"), model, NET_SERIES, [W], THRESHOLD))


def holdout_metrics(model: detector.Model, scored: DataFrame) -> DataFrame:
    """Model size, and classification and ranking metrics of each held-out split."""
    m = detector_metrics(scored, ["split"], "label", "decision", "score")
    size = markov.transition_density(model.states, model.edges, ["w", "a"])
    return m.crossJoin(F.broadcast(size.select("state_count", "transition_density"))).select(
        "split", "state_count", "transition_density", F.col("decisions").cast("long"),
        *METRIC_COLS, "roc_auc", "average_precision")


def log_entry(result: DataFrame, dataset: str, experiment: Column | None = None) -> DataFrame:
    """A metrics row as an entry of the experiment log; it lacks only its id and time."""
    ranking = [c for c in ("roc_auc", "average_precision") if c in result.columns]
    return result.select(
        F.lit(dataset).alias("dataset"), (F.lit("holdout") if experiment is None else experiment).alias("experiment"), F.lit("automaton").alias("model"),
        F.lit(W).alias("window_size"), F.lit(A).alias("alphabet_size"), F.lit(THRESHOLD).alias("threshold"),
        F.col("state_count").cast("int").alias("state_count"), "transition_density",
        "accuracy", "precision", "recall", F.col("f1").alias("f1_score"), *ranking)


def _fit_train(words: DataFrame, series_cols, model_cols, ws, alphabets) -> detector.Model:
    return detector.fit(words.where(F.col("split") == "train"), series_cols, model_cols,
                        ws, alphabets)


def _with_summary(per: DataFrame, key: str, cols: Sequence[str], f1: str = "f1") -> DataFrame:
    """Per-key rows plus one row with the key null holding means and the
    sample std of f1 (``std_f1``, null on the per-key rows)."""
    summary = per.agg(*[F.avg(c).alias(c) for c in cols], F.stddev_samp(f1).alias("std_f1"))
    summary = summary.withColumn(key, F.lit(None).cast(dict(per.dtypes)[key]))
    rows = per.withColumn("std_f1", F.lit(None).cast("double"))
    return rows.unionByName(summary.select(*rows.columns))


# ---------------------------------------------------------------- holdout

def holdout_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None,
                       clock=None, log_path: str | None = None) -> DataFrame:
    """Fit on the train split of every district and evaluate validation and test.

    Writes the decision explanations as JSON lines and the unseen-word mappings into
    ``out_dir`` (a new folder by default), and appends one row per split to the log at
    ``log_path`` (``out_dir``/experiment_log by default). The test result is logged as
    'holdout', so that the latest holdout result is never one of the validation split.
    """
    out_dir = out_dir or job_folder(spark, "holdout_evaluation")
    model, scored = holdout_decisions(network.prepared_timeline(spark, folder)[0])
    out = cut_lineage(holdout_metrics(model, scored))
    flat = detect.explanations(scored, NET_SERIES, THRESHOLD)
    sinks.write_json_lines(detect.nested_explanations(flat, NET_SERIES), f"{out_dir}/explanations")
    sinks.write_parquet(scored.where(F.col("current_unseen")).select(
        *NET_SERIES, "step", "pattern", F.col("mapped_current").alias("mapped_pattern"),
        "distance"), f"{out_dir}/unseen_mappings")
    experiment = F.when(F.col("split") == "test", "holdout").otherwise("validation")
    reports.append_to_log(log_entry(out, "network", experiment), log_path or f"{out_dir}/experiment_log", clock)
    return out


def logged_evaluation(spark: SparkSession, folder: str, log_path: str | None = None, clock=None) -> DataFrame:
    """Evaluate the detector on both datasets, log the results and report the latest ones from the log.

    The log lies at ``log_path``; an absent one is created. By default a new log is started
    with the entries of the table ``experiment_log``. Without ``clock`` the entries get the
    present time, or that of the last entry and a second if that is later.
    """
    log_path = log_path or reports.started_log(spark, folder)
    model, scored = holdout_decisions(network.prepared_timeline(spark, folder)[0])
    network_result = holdout_metrics(model, scored.where("split = 'test'"))
    runs = valves.runs_in_folds(valves.detector_readings(spark, folder), only_fold=0)
    results = log_entry(network_result, "network").unionByName(
        log_entry(valves.fold_metrics(runs), "valves"), allowMissingColumns=True)
    reports.append_to_log(results, log_path, clock)
    log = reports.readable(spark.read.parquet(log_path))
    counts = log.groupBy("dataset").agg(F.count("*").alias("log_rows"))
    return reports.latest_of(log).drop("logged_at").join(counts, "dataset")


# ---------------------------------------------------------------- parameter grid

def parameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All 16 (w, a) pairs in one plan: ``w`` is a key before PAA, ``a`` after it."""
    words = network_pc1_words(spark, folder, GRID, GRID)
    model = _fit_train(words, NET_SERIES, ["w", "a"], GRID, GRID)
    scored = detector.score(words.where(F.col("split") == "test"), model, NET_SERIES,
                            list(GRID), THRESHOLD)
    d = scored.withColumn("_y", F.col("label").cast("int"))
    m = classification_metrics(d, ["w", "a"], "_y", "decision")
    grid = spark.createDataFrame([(w, a) for w in GRID for a in GRID], "w int, a int")
    size = markov.transition_density(model.states, model.edges, ["w", "a"], grid)
    out = size.join(m, ["w", "a"], "left")
    return out.select(F.col("w").cast("int").alias("window_size"),
                      F.col("a").cast("int").alias("alphabet_size"), "state_count",
                      "transition_density",
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall")],
                      F.coalesce("f1", F.lit(0.0)).alias("f1_score"))


# ---------------------------------------------------------------- noise

def noise_robustness(spark: SparkSession, folder: str, seeds=perturb.SEEDS,
                     sigma: float = NOISE_SIGMA, out_dir: str | None = None) -> DataFrame:
    """Clean model; per seed, noisy test first component re-encoded and scored."""
    rows, _ = network.prepared_timeline(spark, folder)
    clean = rows.select(*NET_SERIES, "spos", "pc1", "anomaly")
    train_words = detector.encode(clean.where(F.col("split") == "train"), NET_SERIES, "pc1",
                                  [W], [A], pos_col="spos", label_col="anomaly")
    model = detector.fit(train_words, NET_SERIES, ["w", "a"], [W], [A])
    test = rows.where(F.col("split") == "test").select(*NET_SERIES, "row_id", "spos", "pc1",
                                                       "anomaly")
    noisy = perturb.gaussian_noise(test, "pc1", "noisy_pc1", ["row_id"], sigma, seeds)
    series = ["seed"] + NET_SERIES
    words = detector.encode(noisy.drop("pc1"), series, "noisy_pc1", [W], [A], pos_col="spos",
                            label_col="anomaly")
    unseen = (detect.unseen_words(words, model.states, ["w", "a"])
              .groupBy("seed").agg(F.count(F.lit(1)).alias("unseen_count")))
    scored = detector.score(words, model, series, [W], THRESHOLD)
    d = scored.withColumn("_y", F.col("label").cast("int"))
    m = classification_metrics(d, ["seed"], "_y", "decision")
    seed_rows = spark.createDataFrame([(int(s),) for s in seeds], "seed int")
    per = (seed_rows.join(m, "seed", "left").join(unseen, "seed", "left")
           .select(F.col("seed").cast("int"),
                   F.coalesce("unseen_count", F.lit(0)).cast("double").alias("unseen_count"),
                   *[F.coalesce(c, F.lit(0.0)).alias(c) for c in METRIC_COLS]))
    out = _with_summary(per, "seed", ["unseen_count"] + METRIC_COLS)
    out_dir = out_dir or job_folder(spark, "noise_robustness")
    out = cut_lineage(out)
    sinks.write_parquet(out.where(F.col("seed").isNotNull()), f"{out_dir}/per_seed")
    sinks.write_parquet(out.where(F.col("seed").isNull()), f"{out_dir}/summary")
    return out


# ---------------------------------------------------------------- word mutation

def _mutated_level_words(spark: SparkSession, folder: str, seeds):
    words = network.level_words(spark, folder)
    model = network.level_model(words)
    test = words.where(F.col("split") == "test")
    x = perturb.with_seeds(test, seeds)
    x = perturb.exact_sample(x, ["seed"], ["district", "step"], MUTATION_RATIO)
    x = perturb.mutate_last_letter(x, model.states, ["w", "a"], ["district", "step"], "a",
                                   MUTATION_ATTEMPTS)
    return x, model


def pattern_mutation(spark: SparkSession, folder: str, seeds=perturb.SEEDS) -> DataFrame:
    x, _ = _mutated_level_words(spark, folder, seeds)
    return x.select(F.col("seed").cast("int"), "district", "step", "original", "pattern", "mutated")


def unseen_robustness(spark: SparkSession, folder: str, seeds=perturb.SEEDS,
                      out_dir: str | None = None) -> DataFrame:
    """Per seed, 10% of test words mutated, then mapped and scored by the clean model."""
    x, model = _mutated_level_words(spark, folder, seeds)
    x = cut_lineage(x)
    series = ["seed", "district", "split"]
    unseen = detect.unseen_words(x, model.states, ["w", "a"])
    counts = x.groupBy("seed").agg(F.count_if("mutated").alias("mutated"))
    un = unseen.groupBy("seed").agg(F.count(F.lit(1)).alias("unseen_count"))
    scored = detector.score(x, model, series, [W], THRESHOLD)
    d = scored.withColumn("_y", F.col("label").cast("int"))
    m = classification_metrics(d, ["seed"], "_y", "decision")
    out = (counts.join(un, "seed", "left").join(m, "seed", "left")
           .select(F.col("seed").cast("int"), F.col("mutated").cast("long"),
                   F.coalesce("unseen_count", F.lit(0)).cast("long").alias("unseen_count"),
                   *[F.coalesce(c, F.lit(0.0)).alias(c) for c in METRIC_COLS]))
    out_dir = out_dir or job_folder(spark, "unseen_robustness")
    out = cut_lineage(out)
    near = detect.nearest_states(
        unseen.select("seed", "w", "a", F.col("pattern").alias("unseen_pattern")).distinct()
        .drop("seed"), model.states, ["w", "a"], [W])
    maps = (unseen.select("seed", "w", "a", F.col("pattern").alias("unseen_pattern")).distinct()
            .join(near, ["w", "a", "unseen_pattern"], "left")
            .select("seed", "unseen_pattern", "mapped_pattern", "distance"))
    sinks.write_parquet(maps, f"{out_dir}/unseen_mappings")
    summary = out.agg(*[F.avg(c).alias(f"{c}_mean") for c in ["unseen_count"] + METRIC_COLS],
                      *[F.stddev_samp(c).alias(f"{c}_std") for c in ["unseen_count"] + METRIC_COLS])
    sinks.write_parquet(summary, f"{out_dir}/summary")
    return out


# ---------------------------------------------------------------- transfer

def timeline_runs(rows: DataFrame) -> DataFrame:
    """How often each three consecutive words occur in the splits of a prepared timeline (see ``valves.runs_in_folds``)."""
    segments = symbolic.paa(rows.withColumn("w", F.lit(W)), NET_SERIES, "pc1", "spos", "w", "anomaly")
    runs = symbolic.letter_runs(segments.withColumn("values", F.array("value")), NET_SERIES, [W], [A], [0], longer=2)
    of_test = F.when(F.col("split") == "test", F.col("next_label")).alias("label")
    return runs.groupBy("split", "w", "a", "run", of_test).agg(F.count(F.lit(1)).alias("times"))


def _dataset_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Counted runs of the valve recordings in fold 0 and of the network, keyed by dataset and split."""
    v = valves.runs_in_folds(valves.detector_readings(spark, folder), only_fold=0).drop("fold")
    n = timeline_runs(network.prepared_timeline(spark, folder)[0].where(F.col("split") != "val"))
    return (v.withColumn("dataset", F.lit("valves")).unionByName(n.withColumn("dataset", F.lit("network")))
            .withColumn("label", F.col("label").cast("double")))


def cross_dataset_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered (train, test) dataset pair, same-dataset pairs included."""
    runs = cut_lineage(_dataset_runs(spark, folder))
    model = detector.fit_runs(runs.where(F.col("split") == "train"), ["dataset", "w", "a"], [W], [A], models=2)
    names = F.array(F.lit("valves"), F.lit("network"))
    test = (runs.where(F.col("split") == "test").withColumnRenamed("dataset", "test_dataset")
            .withColumn("train_dataset", F.explode(names)))
    keys = ["train_dataset", "w", "a"]
    pair_model = replace(model, states=model.states.withColumnRenamed("dataset", "train_dataset"),
                         edges=model.edges.withColumnRenamed("dataset", "train_dataset"), model_cols=keys)
    scored = detector.score_runs(test, pair_model, [W], THRESHOLD, ["test_dataset"])
    d = scored.withColumn("_y", F.col("label").cast("int"))
    m = classification_metrics(d, ["train_dataset", "test_dataset"], "_y", "decision", "times")
    words = test.withColumn("pattern", *detector.words_in(test, 1))
    unseen = detect.unseen_words(words, pair_model.states, keys)
    un = unseen.groupBy("train_dataset", "test_dataset").agg(F.sum("times").alias("_unseen"))
    tot = words.groupBy("train_dataset", "test_dataset").agg(F.sum("times").alias("_words"))
    out = (tot.join(un, ["train_dataset", "test_dataset"], "left")
           .join(m, ["train_dataset", "test_dataset"], "left"))
    return out.select("train_dataset", "test_dataset",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("decisions"),
                      (F.coalesce("_unseen", F.lit(0)) / F.col("_words")).alias("unseen_ratio"),
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])
