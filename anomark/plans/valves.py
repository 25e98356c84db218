"""Jobs over the valve test-rig recordings.

A recording is ``source_group || '_' || file_name``; repeated deliveries of a
reading are exact copies and count once. Rows of a recording are ordered by
the ``recorded_at`` text, then ``reading_id``. One recording may hold a large
share of all rows, so positions come from ``series_position`` (blocked by
recording time) and no step collects a recording into one task.

Grouped cross-validation assigns whole recordings to five folds; in each fold
imputation, scaling and the first principal component are fitted on the
training recordings only and applied to every row of the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomark.functions.numbers import nan_to_null
from anomark.operators import detect, folds, markov, prepare, symbolic
from anomark.operators.metrics import classification_metrics
from anomark.operators.series import series_position
from anomark.plans import detector
from anomark.session import cut_lineage, job_folder, tasks_for
from anomark.sources import sinks
from anomark.sources.tables import (VALVE_DOUBLES, VALVE_FEATURES, VALVE_META, recorded_seconds,
                                    source_file_col, table, typed_columns, typed_valve_readings)

K = 5
W, A = 4, 3
GRID = (3, 4, 5, 6)
SERIES = ["fold", "split", "source_file"]

# Columns that are not sensor features.
EXCLUDED = ["reading_id", "source_group", "file_name", "recorded_at", "anomaly", "changepoint"]


_DOUBLE_TYPES = set(VALVE_DOUBLES + ["anomaly", "changepoint"])
_RAW_COLUMNS = ["reading_id", "source_group", "file_name", "recorded_at", *VALVE_DOUBLES[:6],
                "voltage", "flow_rate", "anomaly", "changepoint"]
_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLE_TYPES else ''}) AS missing "
    f"FROM valve_readings" for c in _RAW_COLUMNS)

SERIES_POSITION_SQL = """
WITH d AS (SELECT DISTINCT reading_id, source_group || '_' || file_name AS source_file, recorded_at
           FROM valve_readings)
SELECT reading_id, source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY recorded_at, reading_id) - 1 AS pos
FROM d
"""

NUMERIC_COERCE_SQL = f"""
WITH d AS (SELECT DISTINCT reading_id, voltage FROM valve_readings),
t AS (SELECT reading_id, voltage, regexp_replace(voltage, '^\\s+|\\s+$', '', 'g') AS v FROM d)
SELECT reading_id, voltage AS voltage_raw,
       CASE WHEN regexp_full_match(v, '{_PLAIN}') THEN CAST(v AS DOUBLE) END AS voltage
FROM t
"""

MEAN_IMPUTE_SQL = """
WITH d AS (SELECT DISTINCT reading_id, """ + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in VALVE_DOUBLES) + """
           FROM valve_readings),
m AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}" for c in VALVE_DOUBLES) + """ FROM d)
SELECT reading_id, """ + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in VALVE_DOUBLES) + """
FROM d CROSS JOIN m
"""

VALUE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM valve_readings)
SELECT 'anomaly' AS dimension, CAST(anomaly AS VARCHAR) AS value, count(*) AS rows FROM d GROUP BY anomaly
UNION ALL
SELECT 'source_group', source_group, count(*) FROM d GROUP BY source_group
UNION ALL
SELECT 'source_file', source_group || '_' || file_name, count(*) FROM d GROUP BY source_group || '_' || file_name
UNION ALL
SELECT 'distinct_source_files', NULL, count(DISTINCT source_group || '_' || file_name) FROM d
"""


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "valve_readings")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed readings with their position in the recording."""
    return number_readings(typed_columns(raw_readings(spark, folder)), "reading_id", copies="reading_id")


def number_readings(typed: DataFrame, unique: str, copies: str | None = None) -> DataFrame:
    """Readings with ``pos`` in their recording and its row count ``n``; ``unique`` orders equal times.
    Of readings that are equal in the column ``copies`` one stays. The more readings, the more tasks number them."""
    return series_position(typed, ["source_file"], ["recorded_at", unique], span=recorded_seconds(), n_col="n", copies=copies,
                           tasks=tasks_for(typed.sparkSession, typed.count()))


# ---------------------------------------------------------------- ingest and profiles

def valve_recordings_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The combined table, written with a profile of its rows, recordings and missing values."""
    out_dir = out_dir or job_folder(spark, "valve_recordings_ingest")
    sinks.write_parquet(readings(spark, folder).select(
        "reading_id", "source_group", "source_file", "pos", "recorded_at", *VALVE_FEATURES, "anomaly", "changepoint"),
        f"{out_dir}/readings")
    combined = spark.read.parquet(f"{out_dir}/readings")
    recordings = combined.agg(F.count_distinct("source_file").alias("recordings"))
    sinks.write_parquet(column_profile(combined).crossJoin(F.broadcast(recordings)), f"{out_dir}/profile")
    return combined


def column_profile(df: DataFrame) -> DataFrame:
    """Rows and missing values per column in one pass (NaN counts as missing in doubles)."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        miss = F.col(c).isNull()
        if types[c] in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"_m_{c}"))
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `_m_{c}`" for c in df.columns)
    return one.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, missing)",
                          "_rows AS rows").select("column_name", "rows", "missing")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(raw_readings(spark, folder))


def series_position_query(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).select("reading_id", "source_file", "pos")


def numeric_coerce(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_readings(spark, folder).select("reading_id", "voltage").distinct()
    from anomark.functions.numbers import plain_decimal
    return raw.select("reading_id", F.col("voltage").alias("voltage_raw"),
                      plain_decimal(F.col("voltage")).alias("voltage"))


def mean_impute(spark: SparkSession, folder: str, fit_on=None) -> DataFrame:
    """Missing features filled with their mean over the fitting rows: every
    distinct reading by default, or those matching the ``fit_on`` condition
    (for example the training recordings of a split)."""
    typed = typed_valve_readings(raw_readings(spark, folder))
    r = typed.select("reading_id", *VALVE_DOUBLES)
    fit_rows = r if fit_on is None else typed.where(fit_on).select("reading_id", *VALVE_DOUBLES)
    means = prepare.fit_means(fit_rows, [], VALVE_DOUBLES)
    return prepare.impute(r, means, [], VALVE_DOUBLES).select("reading_id", *VALVE_DOUBLES)


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    r = typed_valve_readings(raw_readings(spark, folder))
    dims = F.array(
        F.struct(F.lit("anomaly").alias("dimension"), F.col("anomaly").cast("string").alias("value")),
        F.struct(F.lit("source_group").alias("dimension"), F.col("source_group").alias("value")),
        F.struct(F.lit("source_file").alias("dimension"), F.col("source_file").alias("value")))
    counts = (r.select(F.inline(dims)).groupBy("dimension", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    distinct = r.agg(F.count_distinct("source_file").alias("rows")).select(
        F.lit("distinct_source_files").alias("dimension"), F.lit(None).cast("string").alias("value"),
        "rows")
    return counts.unionByName(distinct)


def feature_select(spark: SparkSession, folder: str, excluded=tuple(EXCLUDED)) -> DataFrame:
    """Feature columns of the table (not on the exclusion list), in table order."""
    cols = [c for c in raw_readings(spark, folder).columns if c not in set(excluded)]
    return spark.createDataFrame(list(enumerate(cols)), "ordinal int, feature string")


def approx_feature_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile per recording and feature.

    ``percentile_approx`` keeps a mergeable sketch per recording and feature.
    Numbered readings lie together by recording and block, so a short recording
    has one sketch and a long one has one for each task that holds a part of it;
    ``accuracy`` 1000 bounds the rank error by n / 1000.
    """
    r = readings(spark, folder)
    sketches = [f(c).alias(f"{p}_{c}") for c in VALVE_DOUBLES
                for p, f in (("n", F.count), ("q", lambda v: F.percentile_approx(v, [0.5, 0.95], accuracy)))]
    pairs = ", ".join(f"'{c}', `n_{c}`, `q_{c}`" for c in VALVE_DOUBLES)
    out = r.groupBy("source_file").agg(*sketches).selectExpr(
        "source_file", f"stack({len(VALVE_DOUBLES)}, {pairs}) AS (feature, n, _q)")
    return out.select("source_file", "feature", "n",
                      F.when(F.col("n") > 0, F.col("_q")[0]).alias("p50"),
                      F.when(F.col("n") > 0, F.col("_q")[1]).alias("p95"))


# ---------------------------------------------------------------- folds

def recording_folds(r: DataFrame) -> DataFrame:
    return folds.group_kfold(r, "source_file", K)


def group_kfold(spark: SparkSession, folder: str) -> DataFrame:
    return recording_folds(typed_valve_readings(raw_readings(spark, folder)))


def fold_rows(spark: SparkSession, folder: str, materialize: bool = False) -> DataFrame:
    """Every distinct reading once per fold, with its split in that fold.

    With ``materialize`` the distinct, positioned readings are written once, so
    the several per-fold fits that follow re-read them instead of repeating
    the deduplication and numbering.
    """
    r = readings(spark, folder).drop("n")
    if materialize:
        r = cut_lineage(r)
    return folds.expand_folds(r, recording_folds(r), "source_file", K)


def group_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    return fold_leakage(group_kfold(spark, folder))


def fold_leakage(fmap: DataFrame) -> DataFrame:
    """Per fold: recordings in train, in test and in both, from the fold of each recording."""
    x = folds.expand_folds(fmap.select("source_file").distinct(), fmap, "source_file", K)
    train = x.where(F.col("split") == "train").select("fold", "source_file")
    test = x.where(F.col("split") == "test").select("fold", "source_file")
    shared = train.intersect(test).groupBy("fold").agg(F.count(F.lit(1)).alias("shared_groups"))
    tr = train.groupBy("fold").agg(F.count(F.lit(1)).alias("train_groups"))
    te = test.groupBy("fold").agg(F.count(F.lit(1)).alias("test_groups"))
    all_folds = x.sparkSession.range(K).select(F.col("id").cast("int").alias("fold"))
    out = all_folds.join(tr, "fold", "left").join(te, "fold", "left").join(shared, "fold", "left")
    return out.select("fold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("train_groups", "test_groups", "shared_groups")])


def validation_tail_split(spark: SparkSession, folder: str) -> DataFrame:
    """In each fold the last floor(0.2 n) non-test rows (by recording name, time,
    id) become 'val'. Where they begin follows from the rows of each recording."""
    return tail_split(readings(spark, folder), group_kfold(spark, folder))


def tail_split(r: DataFrame, fmap: DataFrame) -> DataFrame:
    """``validation_tail_split`` of numbered readings, given the fold and rows of each recording."""
    sizes = folds.expand_folds(fmap.select("source_file", F.col("rows").alias("_n")), fmap, "source_file", K)
    along = Window.partitionBy("fold").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("_n").over(Window.partitionBy("fold"))
    v = F.when(n > 1, F.greatest(F.lit(1), F.floor(F.lit(0.2) * n.cast("double")))).otherwise(F.lit(0))
    sizes = sizes.where(F.col("split") == "train").withColumns({"_end": F.sum("_n").over(along), "_cut": n - v})
    # Each fold's validation part begins inside one recording and holds all later ones.
    begin = F.struct("source_file", (F.col("_cut") - F.col("_end") + F.col("_n")).alias("pos"))
    begins = sizes.where(F.col("_end") > F.col("_cut")).groupBy("fold").agg(F.min(begin).alias("_begin"))
    x = folds.expand_folds(r.select("reading_id", "source_file", "pos"), fmap, "source_file", K)
    t = x.join(F.broadcast(begins), "fold", "left")
    split = (F.when(F.col("split") == "test", "test")
             .when(F.struct("source_file", "pos") >= F.col("_begin"), "val").otherwise("train"))
    return t.select("fold", "reading_id", split.alias("split"))


def fit_folds(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fold of each recording, and the parameters fitted in each fold.

    One pass over the distinct readings collects moment sums per recording
    fold; each fold's train statistics combine the sums of the other folds,
    so fitting never scans the fold-expanded rows.
    """
    fmap = cut_lineage(recording_folds(r))
    own = r.join(F.broadcast(fmap.select("source_file", F.col("fold").alias("_own"))), "source_file")
    sums = prepare.moment_sums(own, "_own", VALVE_FEATURES)
    return fmap, cut_lineage(prepare.fit_fold_components(sums, VALVE_FEATURES, range(K)))


def prepared_folds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Per fold: train-fitted imputation, scaling and first component.

    Returns the rows (fold, split, reading_id, source_file, pos, scaled features, pc1, anomaly) and the
    per-fold parameters (means, stds, loadings, explained-variance ratio).
    """
    r = cut_lineage(readings(spark, folder).drop("n"))
    fmap, comp = fit_folds(r)
    return scaled_folds(r, fmap, comp), comp


def scaled_folds(r: DataFrame, fmap: DataFrame, comp: DataFrame, only: list[int] | None = None) -> DataFrame:
    """Readings scaled and projected in every fold, or in those listed."""
    x = folds.expand_folds(r, fmap, "source_file", K, only)
    return prepare.apply_fold_components(x, comp, VALVE_FEATURES, ["fold"], "pc1")


def valve_fold_preparation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per (fold, reading): split and first-component value. The scaled
    and pc1 tables are written into ``out_dir`` (a new folder by default),
    partitioned by fold and split, with a report of each fold's explained-variance ratio and leakage check."""
    out_dir = out_dir or job_folder(spark, "valve_fold_preparation")
    sinks.write_parquet(fold_preparation_job(spark, folder, out_dir), f"{out_dir}/report")
    back = spark.read.parquet(f"{out_dir}/pc1")
    return back.select("fold", "split", "reading_id", "source_file", "pos", "pc1", "anomaly")


def fold_preparation_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write scaled and pc1 tables partitioned by fold and split; return the
    per-fold explained-variance ratio and leakage check.

    Each part is written by itself: a writer that deals rows out to parts first sorts
    them, on disk when there are many.
    """
    r = cut_lineage(readings(spark, folder).drop("n"))
    fmap, comp = fit_folds(r)
    kept = ["reading_id", "source_file", "pos"]
    for fold in range(K):
        rows = scaled_folds(r, fmap, comp, [fold])
        for split in ("train", "test"):
            part = rows.where(F.col("split") == split)
            at = f"fold={fold}/split={split}"
            sinks.write_parquet(part.select(*kept, *VALVE_FEATURES, "anomaly"), f"{out_dir}/scaled/{at}")
            sinks.write_parquet(part.select(*kept, "pc1", "anomaly"), f"{out_dir}/pc1/{at}")
    return comp.select("fold", "explained_variance_ratio").join(fold_leakage(fmap), "fold")


# ---------------------------------------------------------------- symbolic detector

def detector_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered readings with what words are made from, written once. Columns that
    no word depends on are left out before readings move to their recording."""
    return cut_lineage(readings(spark, folder).select("source_file", "pos", "n", *VALVE_FEATURES, "anomaly"))


def fold_words(spark: SparkSession, folder: str, ws=(W,), alphabets=(A,)) -> DataFrame:
    """Words of every recording's first component in every fold."""
    return words_in_folds(detector_readings(spark, folder), ws, alphabets)


def words_in_folds(r: DataFrame, ws=(W,), alphabets=(A,), only_fold: int | None = None) -> DataFrame:
    """Words of numbered readings (see ``number_readings``) in every fold, or in one, written once."""
    return cut_lineage(_letter_runs(r, ws, alphabets, only_fold).withColumnRenamed("run", "pattern")
                       .select(*SERIES, "w", "a", "step", "pattern", "first_pos", "last_pos", "label"), rows=r.count())


def runs_in_folds(r: DataFrame, ws=(W,), alphabets=(A,), only_fold: int | None = None, recordings: bool = False,
                  longer: int = 2) -> DataFrame:
    """How often each three consecutive words (``longer`` + 1 of them) occur in a fold's train and test readings.

    Model and metrics follow from these counts. There are at most a^(w+2) different runs
    of letters for each fold, split and label, however many readings there are. With
    ``recordings`` those of test readings are counted by ``source_file``.
    """
    runs = _letter_runs(r, ws, alphabets, only_fold, longer)
    tested = ["next_label", "source_file"] if recordings else ["next_label"]
    of_test = [F.when(F.col("split") == "test", F.col(c)).alias(c.removeprefix("next_")) for c in tested]
    return cut_lineage(runs.groupBy("fold", "split", "w", "a", "run", *of_test).agg(F.count(F.lit(1)).alias("times")),
                       rows=r.count())


def _letter_runs(r: DataFrame, ws, alphabets, only_fold: int | None, longer: int = 0) -> DataFrame:
    """Readings are summed up by segment, and segments brought together, before they are
    repeated for the folds; each fold's imputation, scaling and projection are applied to the sums."""
    fmap, comp = fit_folds(r)
    chosen = range(K) if only_fold is None else [only_fold]
    segments = symbolic.segment_sums(r, ["source_file"], VALVE_FEATURES, ws, "anomaly")
    means = prepare.mean_components(segments, comp, VALVE_FEATURES, chosen)
    runs = symbolic.letter_runs(means, ["source_file"], ws, alphabets, chosen, longer)
    own = F.broadcast(fmap.select("source_file", F.col("fold").alias("_own")))
    return runs.join(own, "source_file").withColumn("split", F.when(F.col("fold") == F.col("_own"), "test").otherwise("train"))


def symbolize_series(spark: SparkSession, folder: str) -> DataFrame:
    words = fold_words(spark, folder)
    return words.select("fold", "split", "source_file", "step", "pattern", "first_pos",
                        "last_pos", "label")


def _fold_model(words: DataFrame, ws, alphabets) -> detector.Model:
    return detector.fit(words.where(F.col("split") == "train"), SERIES, ["fold", "w", "a"],
                        ws, alphabets, models=K)


def fold_decisions(words: DataFrame, ws=(W,), alphabets=(A,)) -> DataFrame:
    """Decisions on every recording by the model of the fold that holds it out."""
    return _score_test(words, _fold_model(words, ws, alphabets), ws)


def _score_test(words: DataFrame, model: detector.Model, ws) -> DataFrame:
    return detector.score(words.where(F.col("split") == "test"), model, SERIES, list(ws))


def run_decisions(runs: DataFrame, ws=(W,), alphabets=(A,)) -> DataFrame:
    """The counted test runs (see ``runs_in_folds``), each with the decision on its middle word.

    Every different run is scored once; there are at most a^(w+2) for each fold.
    """
    keys = ["fold", "w", "a"]
    model = detector.fit_runs(runs.where(F.col("split") == "train"), keys, ws, alphabets, models=K)
    test = runs.where(F.col("split") == "test")
    different = test.select(*keys, "run").distinct().withColumns({"label": F.lit(None).cast("double"), "times": F.lit(1)})
    scored = detector.score_runs(different, model, list(ws)).select(
        *keys, "run", "mapped_prev", "mapped_current", "mapped_next", "any_unseen", "decision")
    return test.join(detect.broadcast_if_bounded(scored, detect.state_bound([w + 2 for w in ws], alphabets, K)), [*keys, "run"])


def fold_metrics(runs: DataFrame, ws=(W,), alphabets=(A,)) -> DataFrame:
    """Model size and class-1 metrics of each fold and parameter pair in ``runs`` (see ``runs_in_folds``)."""
    keys = ["fold", "w", "a"]
    model = detector.fit_runs(runs.where(F.col("split") == "train"), keys, ws, alphabets, models=K)
    d = detector.score_runs(runs.where(F.col("split") == "test"), model, list(ws))
    d = d.withColumn("_label", F.col("label").cast("int"))
    m = classification_metrics(d, keys, "_label", "decision", "times")
    size = markov.transition_density(model.states, model.edges, keys, runs.select(*keys).distinct())
    return size.join(m, ["fold", "w", "a"], "left").select(
        "fold", "w", "a", F.col("state_count").cast("double"), "transition_density",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1")])


def _with_summary(per_fold: DataFrame, keys: list[str], f1: str) -> DataFrame:
    cols = ["state_count", "transition_density", "accuracy", "precision", "recall", f1]
    summary = per_fold.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols],
                                          F.stddev_samp(f1).alias("std_f1"))
    summary = summary.withColumn("fold", F.lit(None).cast("int"))
    rows = per_fold.withColumn("std_f1", F.lit(None).cast("double"))
    return rows.unionByName(summary)


def grouped_cross_validation(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """Per-fold detector metrics and their mean (fold null) with the sample std
    of F1. The fold rows and the summary are written into ``out_dir`` (a new folder by default)."""
    per = fold_metrics(runs_in_folds(detector_readings(spark, folder)))
    out = _with_summary(per.drop("w", "a"), [], "f1")
    out = out.select(F.col("fold").cast("int"), "state_count", "transition_density", "accuracy",
                     "precision", "recall", "f1", "std_f1")
    out_dir = out_dir or job_folder(spark, "grouped_cross_validation")
    out = cut_lineage(out)
    sinks.write_csv(out.where(F.col("fold").isNotNull()), f"{out_dir}/fold_results")
    sinks.write_csv(out.where(F.col("fold").isNull()), f"{out_dir}/summary")
    return out


def cross_validated_grid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 16-pair grid in every fold, plus per-pair means (fold null). The fold rows, the
    summary and the best pair are written into ``out_dir`` (a new folder by default)."""
    per = fold_metrics(runs_in_folds(detector_readings(spark, folder), GRID, GRID), GRID, GRID)
    per = per.withColumnRenamed("f1", "f1_score")
    out = _with_summary(per, ["w", "a"], "f1_score")
    out = out.select(F.col("fold").cast("int"), F.col("w").cast("int").alias("window_size"),
                     F.col("a").cast("int").alias("alphabet_size"), "state_count",
                     "transition_density", "accuracy", "precision", "recall", "f1_score", "std_f1")
    out_dir = out_dir or job_folder(spark, "cross_validated_grid")
    out = cut_lineage(out)
    sinks.write_csv(out.where(F.col("fold").isNotNull()), f"{out_dir}/fold_results")
    sinks.write_csv(out.where(F.col("fold").isNull()), f"{out_dir}/summary")
    sinks.write_csv(best_grid_pair(out), f"{out_dir}/best_pair")
    return out


def best_grid_pair(grid: DataFrame) -> DataFrame:
    """The (w, a) pair with the highest mean F1 over folds; ties to smaller w, then a."""
    s = grid.where(F.col("fold").isNull())
    return s.agg(F.min_by(F.struct("window_size", "alphabet_size", "f1_score"),
                          F.struct(-F.col("f1_score"), "window_size", "alphabet_size")).alias("b")
                 ).select("b.*")


# ---------------------------------------------------------------- unseen words

def _unseen(spark: SparkSession, folder: str, w: int = 6, a: int = 6):
    """Test words and the model of each fold. Words are written with the letter after
    them, so that transitions are counted without bringing neighbours together again."""
    r = detector_readings(spark, folder)
    runs = cut_lineage(_letter_runs(r, [w], [a], None, longer=1).select(*SERIES, "w", "a", "step", "run"), rows=r.count())
    train = runs.where(F.col("split") == "train").withColumn("times", F.lit(1))
    model = detector.fit_runs(train, ["fold", "w", "a"], [w], [a], models=K)
    test = runs.where(F.col("split") == "test")
    return test.withColumn("pattern", *detector.words_in(test, 1)), model


def unseen_patterns(spark: SparkSession, folder: str, w: int = 6, a: int = 6) -> DataFrame:
    """Words are counted where they are made, each with the letter after it; what follows
    reads at most a^(w+1) of them for each fold, split and label."""
    keys = ["fold", "w", "a"]
    runs = runs_in_folds(detector_readings(spark, folder), [w], [a], longer=1)
    model = detector.fit_runs(runs.where(F.col("split") == "train"), keys, [w], [a], models=K)
    test = runs.where(F.col("split") == "test")
    test = test.groupBy(*keys, *[c.alias("pattern") for c in detector.words_in(test, 1)]).agg(F.sum("times").alias("occurrences"))
    unseen = detect.unseen_words(test, model.states, keys).withColumnRenamed("pattern", "unseen_pattern")
    tot = test.groupBy("fold").agg(F.sum("occurrences").alias("fold_test_words"))
    un = unseen.groupBy("fold").agg(F.sum("occurrences").alias("fold_unseen"))
    out = unseen.join(un, "fold").join(tot, "fold")
    return out.select(F.col("fold").cast("int"), "unseen_pattern", "occurrences", "fold_unseen",
                      "fold_test_words",
                      (F.col("fold_unseen") / F.col("fold_test_words")).alias("unseen_ratio"))


def unseen_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every unseen test occurrence with its nearest state and distance."""
    test, model = _unseen(spark, folder)
    keys = ["fold", "w", "a"]
    unseen = detect.unseen_words(test, model.states, keys)
    near = detect.nearest_states(unseen.select(*keys, F.col("pattern").alias("unseen_pattern")),
                                 model.states, keys, [6])
    return unseen.join(near.withColumnRenamed("unseen_pattern", "pattern"), keys + ["pattern"], "left")


def unseen_pattern_analysis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distance histogram of unseen test words per fold at w = a = 6. Every unseen
    occurrence is written with its nearest state into ``out_dir`` (a new folder by default)."""
    occ = unseen_occurrences(spark, folder)
    out_dir = out_dir or job_folder(spark, "unseen_pattern_analysis")
    occ = cut_lineage(occ)
    sinks.write_parquet(occ.select(F.col("fold").cast("int"), "source_file", "step", "pattern",
                                   "mapped_pattern", "distance"), f"{out_dir}/unseen_occurrences")
    return occ.groupBy(F.col("fold").cast("int").alias("fold"), "distance").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("pattern").alias("distinct_words"))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Words per recording at w = a = 6 in fold 0, and a HyperLogLog estimate of
    the distinct words (never above the exact occurrence count). Words are summed up
    where they are made."""
    r = detector_readings(spark, folder)
    words = _letter_runs(r, [6], [6], only_fold=0)
    out = cut_lineage(words.groupBy("source_file").agg(F.count(F.lit(1)).alias("words"),
                                                       F.approx_count_distinct("run", rsd).alias("_d")), rows=r.count())
    recordings = r.select("source_file").distinct()  # those too short for a word have none
    return recordings.join(out, "source_file", "left").select(
        "source_file", F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.least("_d", "words"), F.lit(0)).cast("long").alias("distinct_words"))


# ---------------------------------------------------------------- sequence windows

def train_window_counts(spark: SparkSession, folder: str, length: int = 30) -> DataFrame:
    """Per fold: training windows of ``length`` rows within a recording and the
    positive ones (labelled by their last row). A window ends at every row with
    pos >= length - 1, so both are row counts; no window is materialized."""
    x = fold_rows(spark, folder).where(F.col("split") == "train")
    ends = F.col("pos") >= length - 1
    return x.groupBy("fold").agg(F.count_if(ends).alias("windows"),
                                 F.count_if(ends & (F.col("anomaly") == 1)).alias("positives"))


__all__ = ["VALVE_META", "nan_to_null", "source_file_col"]
