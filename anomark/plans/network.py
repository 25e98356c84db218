"""Jobs over the hourly water-network timelines (one series per district).

The univariate detector jobs use tank level ``level_t1``: the non-null readings
of a district ordered by ``row_id``, with the first floor(0.6 N) as training
rows and the rest as the test path, each standardized with the district's
training mean and population std.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.functions.sax import breakpoints
from anomark.operators import detect, markov, perturb, prepare, symbolic
from anomark.operators.series import chronological_split, series_position, with_series_length
from anomark.plans import detector
from anomark.sources import sinks
from anomark.session import cut_lineage, job_folder
from anomark.sources.tables import NETWORK_FEATURES, attack_label, table, typed_network_readings

W, A = 4, 3
GRID = (3, 4, 5, 6)

# Reference SQL (DuckDB) for the preparation jobs, used by the tests.
LABEL_RECODE_SQL = """
SELECT row_id, CAST(CASE WHEN att_flag = -999 THEN 0 ELSE att_flag END AS INTEGER) AS anomaly
FROM network_readings
"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH p AS (
  SELECT row_id, district,
         row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos,
         count(*) OVER (PARTITION BY district) AS n
  FROM network_readings)
SELECT row_id, district, pos,
       CASE WHEN pos < floor(0.6::DOUBLE * n) THEN 'train'
            WHEN pos < floor(0.8::DOUBLE * n) THEN 'val' ELSE 'test' END AS split
FROM p
"""

SPLIT_SUMMARY_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos,
         count(*) OVER (PARTITION BY district) AS n
  FROM network_readings),
s AS (
  SELECT *, CASE WHEN pos < floor(0.6::DOUBLE * n) THEN 'train'
                 WHEN pos < floor(0.8::DOUBLE * n) THEN 'val' ELSE 'test' END AS split,
         CASE WHEN att_flag = -999 THEN 0 ELSE att_flag END AS anomaly
  FROM p)
SELECT split, count(*) AS rows, count(DISTINCT district) AS districts,
       count(*) FILTER (WHERE anomaly = 1) AS positives,
       count(*) FILTER (WHERE anomaly = 0) AS negatives,
       arg_min(datetime, row_id) AS first_datetime, arg_max(datetime, row_id) AS last_datetime
FROM s GROUP BY split
"""


_FEATURE_LIST = ", ".join(NETWORK_FEATURES)

STANDARD_SCALE_SQL = """
WITH t AS (
  SELECT row_id, """ + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                                  for c in NETWORK_FEATURES) + """,
         row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos,
         count(*) OVER (PARTITION BY district) AS n
  FROM network_readings),
s AS (
  SELECT """ + ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 "
                         f"ELSE stddev_pop({c}) END AS s_{c}" for c in NETWORK_FEATURES) + """
  FROM t WHERE pos < floor(0.6::DOUBLE * n))
SELECT row_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in NETWORK_FEATURES) + """
FROM t CROSS JOIN s
"""

AFFINE_DRIFT_SQL = """
WITH z AS (""" + STANDARD_SCALE_SQL + """),
p AS (
  SELECT row_id, row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos,
         count(*) OVER (PARTITION BY district) AS n
  FROM network_readings)
SELECT z.row_id, """ + ", ".join(f"1.15 * z.{c} + 0.3 AS {c}" for c in NETWORK_FEATURES) + """
FROM z JOIN p ON p.row_id = z.row_id
WHERE p.pos >= floor(0.8::DOUBLE * p.n)
"""

NETWORK_TIMELINE_INGEST_SQL = """
SELECT row_id, district,
       row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos, datetime,
       """ + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in NETWORK_FEATURES) + """,
       CAST(CASE WHEN att_flag = -999 THEN 0 ELSE att_flag END AS INTEGER) AS anomaly
FROM network_readings
"""


def _letter_sql(value: str, a: int = A) -> str:
    """SQL letter of ``value``: one step past 'a' per breakpoint strictly below it."""
    steps = " + ".join(f"CASE WHEN {b!r} < {value} THEN 1 ELSE 0 END" for b in breakpoints(a))
    return f"chr(97 + {steps})"


def _segment_sql(pos: str, n: str, w: int = W) -> str:
    k = f"({n} // {w})"
    q = f"({n} // {k})"
    r = f"({n} % {k})"
    return (f"CASE WHEN {pos} < {r} * ({q} + 1) THEN {pos} // ({q} + 1) "
            f"ELSE {r} + ({pos} - {r} * ({q} + 1)) // {q} END")


# Level series of each district: non-null level_t1 by row_id, with the train
# cut at floor(0.6 N); train and test parts standardized with the train
# statistics, segmented and lettered separately.
_LEVEL_SQL = f"""
lv AS (SELECT district, row_id, level_t1 AS v,
              CASE WHEN att_flag = -999 THEN 0 ELSE att_flag END AS anomaly
       FROM network_readings WHERE level_t1 IS NOT NULL AND NOT isnan(level_t1)),
ps AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos,
              count(*) OVER (PARTITION BY district) AS n FROM lv),
sp AS (SELECT *, CASE WHEN pos < floor(0.6::DOUBLE * n) THEN 'train' ELSE 'test' END AS split,
              CAST(floor(0.6::DOUBLE * n) AS BIGINT) AS cut FROM ps),
st AS (SELECT district, avg(v) AS m, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS s
       FROM sp WHERE split = 'train' GROUP BY district),
pt AS (SELECT sp.district, split, (v - m) / s AS z,
              CASE WHEN split = 'train' THEN pos ELSE pos - cut END AS spos,
              count(*) OVER (PARTITION BY sp.district, split) AS sn
       FROM sp JOIN st ON st.district = sp.district),
sg AS (SELECT district, split, {_segment_sql('spos', 'sn')} AS segment, avg(z) AS value
       FROM pt WHERE sn // {W} >= 1 GROUP BY ALL),
sy AS (SELECT *, {_letter_sql('value')} AS symbol FROM sg),
wd AS (SELECT district, split, segment AS step,
              array_to_string(list(symbol) OVER (PARTITION BY district, split ORDER BY segment
                                                 ROWS BETWEEN CURRENT ROW AND {W - 1} FOLLOWING), '') AS pattern,
              count(*) OVER (PARTITION BY district, split ORDER BY segment
                             ROWS BETWEEN CURRENT ROW AND {W - 1} FOLLOWING) AS c
       FROM sy),
words AS (SELECT district, split, step, pattern FROM wd WHERE c = {W}),
pairs AS (SELECT district, pattern AS src,
                 lead(pattern) OVER (PARTITION BY district, split ORDER BY step) AS dst
          FROM words WHERE split = 'train'),
edges AS (SELECT src, dst, count(*) AS n FROM pairs WHERE dst IS NOT NULL GROUP BY src, dst),
probs AS (SELECT src, dst, n, n::DOUBLE / sum(n) OVER (PARTITION BY src) AS probability FROM edges)"""

PAA_SQL = f"""
WITH lv AS (SELECT district, row_id, level_t1 AS v FROM network_readings
            WHERE level_t1 IS NOT NULL AND NOT isnan(level_t1)),
ps AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY row_id) - 1 AS pos,
              count(*) OVER (PARTITION BY district) AS n FROM lv)
SELECT district, {_segment_sql('pos', 'n')} AS segment, count(*) AS rows, min(pos) AS first_pos,
       max(pos) AS last_pos, avg(v) AS value
FROM ps WHERE n // {W} >= 1 GROUP BY ALL
"""

SAX_SQL = f"""
WITH lv AS (SELECT district, row_id, level_t1 AS v FROM network_readings
            WHERE level_t1 IS NOT NULL AND NOT isnan(level_t1)),
st AS (SELECT district, avg(v) AS m, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS s
       FROM lv GROUP BY district),
ps AS (SELECT lv.district, (v - m) / s AS z,
              row_number() OVER (PARTITION BY lv.district ORDER BY row_id) - 1 AS pos,
              count(*) OVER (PARTITION BY lv.district) AS n
       FROM lv JOIN st ON st.district = lv.district),
sg AS (SELECT district, {_segment_sql('pos', 'n')} AS segment, avg(z) AS value
       FROM ps WHERE n // {W} >= 1 GROUP BY ALL)
SELECT district, segment, value, {_letter_sql('value')} AS symbol FROM sg
"""

STATE_VOCABULARY_SQL = f"""
WITH {_LEVEL_SQL}
SELECT pattern AS state, count(*) AS occurrences FROM words WHERE split = 'train' GROUP BY pattern
"""

TRANSITION_COUNTS_SQL = f"""
WITH {_LEVEL_SQL}
SELECT src, dst, n FROM edges
"""

TRANSITION_PROBABILITIES_SQL = f"""
WITH {_LEVEL_SQL}
SELECT src, dst, n, probability FROM probs
"""

STRONG_TRANSITIONS_SQL = f"""
WITH {_LEVEL_SQL}
SELECT src, dst, round(probability, 2) AS weight FROM probs WHERE probability >= 0.3
"""

TRANSITION_MATRIX_SQL = f"""
WITH {_LEVEL_SQL},
cur AS (SELECT DISTINCT src AS current_state FROM probs),
nxt AS (SELECT DISTINCT dst AS next_state FROM probs)
SELECT current_state, next_state, coalesce(p.probability, 0.0) AS probability
FROM cur CROSS JOIN nxt LEFT JOIN probs p ON p.src = current_state AND p.dst = next_state
"""

PATH_PROBABILITY_SQL = f"""
WITH {_LEVEL_SQL},
tp AS (SELECT district, pattern AS src,
              lead(pattern) OVER (PARTITION BY district ORDER BY step) AS dst
       FROM words WHERE split = 'test'),
sc AS (SELECT tp.district, coalesce(p.probability, 0.0) AS p
       FROM tp LEFT JOIN probs p ON p.src = tp.src AND p.dst = tp.dst WHERE tp.dst IS NOT NULL),
agg AS (SELECT district, product(p) AS prob, sum(ln(p)) FILTER (WHERE p > 0) AS lp,
               count(*) FILTER (WHERE p = 0) AS zeros FROM sc GROUP BY district),
cnt AS (SELECT district, count(*) AS words FROM words WHERE split = 'test' GROUP BY district)
SELECT cnt.district, cnt.words, coalesce(agg.prob, 1.0) AS probability,
       CASE WHEN agg.district IS NULL THEN 0.0 WHEN agg.zeros > 0 OR agg.prob = 0 THEN NULL
            ELSE agg.lp END AS log_probability
FROM cnt LEFT JOIN agg ON agg.district = cnt.district
"""


_MAPPED_SQL = _LEVEL_SQL + """,
states AS (SELECT DISTINCT pattern AS state FROM words WHERE split = 'train'),
tw AS (SELECT DISTINCT pattern FROM words WHERE split = 'test'),
near AS (SELECT pattern, arg_min(state, (levenshtein(pattern, state), state)) AS mapped,
                CAST(min(levenshtein(pattern, state)) AS INTEGER) AS distance
         FROM tw CROSS JOIN states WHERE pattern NOT IN (SELECT state FROM states) GROUP BY pattern),
mp AS (SELECT tw.pattern, coalesce(near.mapped, tw.pattern) AS mapped, near.distance,
              near.pattern IS NULL AS known
       FROM tw LEFT JOIN near ON near.pattern = tw.pattern),
tri AS (SELECT district, step, pattern,
               lag(pattern) OVER (PARTITION BY district ORDER BY step) AS prev,
               lead(pattern) OVER (PARTITION BY district ORDER BY step) AS nxt
        FROM words WHERE split = 'test'),
dec AS (SELECT tri.district, tri.step, tri.prev, tri.pattern, a.mapped AS mapped_prev,
               b.mapped AS mapped_current, c.mapped AS mapped_next,
               NOT (a.known AND b.known AND c.known) AS any_unseen, b.known AS cur_known, b.distance,
               coalesce(e1.probability, 0.0) AS p1, coalesce(e2.probability, 0.0) AS p2
        FROM tri JOIN mp a ON a.pattern = tri.prev JOIN mp b ON b.pattern = tri.pattern
        JOIN mp c ON c.pattern = tri.nxt
        LEFT JOIN probs e1 ON e1.src = a.mapped AND e1.dst = b.mapped
        LEFT JOIN probs e2 ON e2.src = b.mapped AND e2.dst = c.mapped
        WHERE tri.prev IS NOT NULL AND tri.nxt IS NOT NULL)"""

NEAREST_STATE_JOIN_SQL = f"""
WITH {_MAPPED_SQL}
SELECT n.pattern AS unseen_pattern, n.mapped AS mapped_pattern, n.distance,
       (SELECT count(*) FROM words w WHERE w.split = 'test' AND w.pattern = n.pattern) AS occurrences
FROM near n
"""

PATH_ANOMALY_SCORE_SQL = f"""
WITH {_MAPPED_SQL}
SELECT district, step, p1 * p2 AS probability, 1.0 - p1 * p2 AS score,
       CAST(p1 * p2 < 0.1 AS INTEGER) AS decision
FROM dec
"""

DECISION_EXPLANATIONS_SQL = f"""
WITH {_MAPPED_SQL}
SELECT district, step AS time_step, prev AS state, pattern, mapped_prev, mapped_current, mapped_next,
       CASE WHEN any_unseen THEN 'unseen' ELSE 'known' END AS status,
       CASE WHEN any_unseen THEN mapped_current END AS mapped_to,
       CASE WHEN NOT cur_known THEN distance END AS levenshtein_distance,
       mapped_prev || ' -> ' || mapped_current AS transition_prev_cur, p1 AS prob_prev_cur,
       mapped_current || ' -> ' || mapped_next AS transition_cur_next, p2 AS prob_cur_next,
       p1 * p2 AS probability, p1 * p2 AS confidence_score,
       CASE WHEN p1 * p2 < 0.1 THEN 'ANOMALY' ELSE 'NORMAL' END AS decision
FROM dec
"""


SLIDING_PATTERNS_SQL = f"""
WITH lv AS (SELECT district, row_id, level_t1 AS v FROM network_readings
            WHERE level_t1 IS NOT NULL AND NOT isnan(level_t1)),
st AS (SELECT district, avg(v) AS m, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS s
       FROM lv GROUP BY district),
ps AS (SELECT lv.district, (v - m) / s AS z,
              row_number() OVER (PARTITION BY lv.district ORDER BY row_id) - 1 AS pos,
              count(*) OVER (PARTITION BY lv.district) AS n
       FROM lv JOIN st ON st.district = lv.district),
sg AS (SELECT district, {_segment_sql('pos', 'n')} AS segment, avg(z) AS value, min(pos) AS f,
              max(pos) AS l
       FROM ps WHERE n // {W} >= 1 GROUP BY ALL),
sy AS (SELECT *, {_letter_sql('value')} AS symbol FROM sg),
wd AS (SELECT district, segment AS step, array_to_string(list(symbol) OVER fr, '') AS pattern,
              f AS first_pos, max(l) OVER fr AS last_pos, count(*) OVER fr AS c
       FROM sy WINDOW fr AS (PARTITION BY district ORDER BY segment
                             ROWS BETWEEN CURRENT ROW AND {W - 1} FOLLOWING))
SELECT district, step, pattern, first_pos, last_pos FROM wd WHERE c = {W}
"""

LABEL_ALIGNMENT_SQL = f"""
WITH {_MAPPED_SQL},
rows_t AS (SELECT sp.district, sp.pos - sp.cut AS spos, sp.anomaly FROM sp WHERE split = 'test'),
segs AS (SELECT district, {_segment_sql('spos', 'sn')} AS segment, min(spos) AS f, max(spos) AS l
         FROM (SELECT *, count(*) OVER (PARTITION BY district) AS sn FROM rows_t)
         WHERE sn // {W} >= 1 GROUP BY ALL),
span AS (SELECT district, segment AS step, f,
                max(l) OVER (PARTITION BY district ORDER BY segment
                             ROWS BETWEEN CURRENT ROW AND {W - 1} FOLLOWING) AS l
         FROM segs)
SELECT dec.district, dec.step,
       (SELECT CAST(max(anomaly) AS INTEGER) FROM rows_t r
        WHERE r.district = dec.district AND r.spos BETWEEN span.f AND span.l) AS span_label,
       (SELECT CAST(any_value(anomaly) AS INTEGER) FROM rows_t r
        WHERE r.district = dec.district AND r.spos = dec.step) AS positional_label
FROM dec JOIN span ON span.district = dec.district AND span.step = dec.step
"""

EXPLANATION_JSON_EXPORT_SQL = f"""
WITH e AS ({DECISION_EXPLANATIONS_SQL})
SELECT district, time_step, state, pattern, status, mapped_to, levenshtein_distance AS nearest_distance,
       [{{'transition': transition_prev_cur, 'probability': round(prob_prev_cur, 6)}},
        {{'transition': transition_cur_next, 'probability': round(prob_cur_next, 6)}}] AS transitions,
       round(probability, 6) AS probability, round(confidence_score, 6) AS confidence_score, decision
FROM e
"""


def network(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "network_readings")


# ---------------------------------------------------------------- ingest and splits

def timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Typed timeline: NaN as null, 0/1 anomaly label, pos per district by row_id."""
    typed = typed_network_readings(network(spark, folder))
    return series_position(typed, ["district"], ["row_id"], span=F.col("row_id"))


def network_timeline_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed timeline, written with its label counts into ``out_dir`` (a new folder by default)."""
    t = timeline(spark, folder)
    out = t.select("row_id", "district", "pos", "datetime", *NETWORK_FEATURES, "anomaly")
    out_dir = out_dir or job_folder(spark, "network_timeline_ingest")
    sinks.write_parquet(out, f"{out_dir}/timeline")
    out = spark.read.parquet(f"{out_dir}/timeline")
    sinks.write_parquet(out.groupBy("anomaly").agg(F.count(F.lit(1)).alias("rows")),
                        f"{out_dir}/label_counts")
    return out


def label_recode(spark: SparkSession, folder: str) -> DataFrame:
    return network(spark, folder).select("row_id", attack_label(F.col("att_flag")).alias("anomaly"))


def split_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline with ``n`` (district rows) and the 60/20/20 ``split``."""
    t = with_series_length(timeline(spark, folder), ["district"], "n")
    return t.withColumn("split", chronological_split(F.col("pos"), F.col("n")))


def chronological_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return split_timeline(spark, folder).select("row_id", "district", "pos", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = split_timeline(spark, folder)
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("district").alias("districts"),
        F.count_if(F.col("anomaly") == 1).alias("positives"),
        F.count_if(F.col("anomaly") == 0).alias("negatives"),
        F.min_by("datetime", "row_id").alias("first_datetime"),
        F.max_by("datetime", "row_id").alias("last_datetime"))


def _split_start(n):
    """First position of the row's split: 0, floor(0.6 N) or floor(0.8 N)."""
    return (F.when(F.col("split") == "train", F.lit(0))
            .when(F.col("split") == "val", F.floor(F.lit(0.6) * n.cast("double")))
            .otherwise(F.floor(F.lit(0.8) * n.cast("double"))))


def prepared_timeline(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split timeline with train-fitted imputation, scaling and first component.

    Imputation means, scaler and component are fitted on the train rows of all
    districts from one pass of moment sums and an eigenproblem on a 10 x 10
    matrix, and applied to every row through a broadcast of that single row.
    Returns the rows (row_id, district, pos, spos, n, split, datetime, scaled
    features, pc1, anomaly) and the fitted component.
    """
    t = cut_lineage(split_timeline(spark, folder))
    sums = prepare.moment_sums(t.where(F.col("split") == "train"), None, NETWORK_FEATURES)
    comp = cut_lineage(prepare.fit_fold_components(sums, NETWORK_FEATURES))
    rows = prepare.apply_fold_components(t, comp, NETWORK_FEATURES, [], "pc1")
    rows = rows.withColumn("spos", (F.col("pos") - _split_start(F.col("n"))).cast("long"))
    return rows, comp


def network_split_preparation(spark: SparkSession, folder: str,
                              out_dir: str | None = None) -> DataFrame:
    """Per-row split and first-component value. Writes, into ``out_dir`` (a new folder by default), the
    scaled and pc1 tables partitioned by split and a per-split summary."""
    rows, _ = prepared_timeline(spark, folder)
    out = rows.select("row_id", "district", "pos", "split", "pc1", "anomaly")
    out_dir = out_dir or job_folder(spark, "network_split_preparation")
    rows = cut_lineage(rows)
    sinks.write_parquet(rows.select("row_id", "district", "pos", "split", *NETWORK_FEATURES,
                                    "anomaly"), f"{out_dir}/scaled", ["split"])
    sinks.write_parquet(rows.select("row_id", "district", "pos", "split", "pc1", "anomaly"),
                        f"{out_dir}/pc1", ["split"])
    sinks.write_parquet(split_summary(spark, folder), f"{out_dir}/split_summary")
    out = rows.select("row_id", "district", "pos", "split", "pc1", "anomaly")
    return out


def scaled_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Features scaled by the train mean and population std over non-null
    train values of all districts (std 0 counts as 1); nulls stay null."""
    t = split_timeline(spark, folder)
    scaler = prepare.fit_scaler(t.where(F.col("split") == "train"), [], NETWORK_FEATURES)
    return prepare.scale(t, scaler, [], NETWORK_FEATURES)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return scaled_timeline(spark, folder).select("row_id", *NETWORK_FEATURES)


def pca_first_component(spark: SparkSession, folder: str) -> DataFrame:
    """Leading component of the unscaled features over rows with no missing value."""
    t = typed_network_readings(network(spark, folder)).dropna(subset=NETWORK_FEATURES)
    comp = prepare.fit_first_component(t, [], NETWORK_FEATURES)
    per = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("feature"),
                             F.col(f"m_{c}").alias("mean"), F.col(f"l_{c}").alias("loading"))
                    for i, c in enumerate(NETWORK_FEATURES)])
    return comp.select(F.inline(per), "explained_variance_ratio")


def scaled_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the test split (pos >= floor(0.8 N)) with standard-scaled features."""
    return scaled_timeline(spark, folder).where(F.col("split") == "test")


def affine_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = scaled_test_rows(spark, folder)
    return perturb.affine_drift(t, NETWORK_FEATURES).select("row_id", *NETWORK_FEATURES)


def scenario_expand(spark: SparkSession, folder: str,
                    scenarios=("original", "noise", "drift"), seeds=perturb.SEEDS) -> DataFrame:
    t = scaled_test_rows(spark, folder).select("row_id", *NETWORK_FEATURES)
    out = perturb.scenario_expand(t, NETWORK_FEATURES, ["row_id"], scenarios, seeds)
    return out.select("scenario", "seed", "row_id", *NETWORK_FEATURES)


def gaussian_noise(spark: SparkSession, folder: str, sigma: float = 0.05,
                   seeds=perturb.SEEDS) -> DataFrame:
    rows, _ = prepared_timeline(spark, folder)
    test = rows.where(F.col("split") == "test").select("row_id", "pc1")
    out = perturb.gaussian_noise(test, "pc1", "noisy_pc1", ["row_id"], sigma, seeds)
    return out.select("seed", "row_id", "pc1", "noisy_pc1")


# ---------------------------------------------------------------- level_t1 series

def level_series(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null level_t1 readings per district: (district, row_id, pos, n, value, anomaly)."""
    raw = network(spark, folder)
    v = F.when(~F.isnan("level_t1"), F.col("level_t1"))
    rows = (raw.select("district", "row_id", v.alias("value"),
                       attack_label(F.col("att_flag")).alias("anomaly"))
            .where(F.col("value").isNotNull()))
    pos = series_position(rows, ["district"], ["row_id"], span=F.col("row_id"))
    return with_series_length(pos, ["district"], "n")


def level_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test halves of each level series, standardized on the district's train rows.

    ``split`` is 'train' for pos < floor(0.6 N), else 'test'; ``spos`` is the
    position within the split, ``z`` the standardized value.
    """
    s = level_series(spark, folder)
    cut = F.floor(F.lit(0.6) * F.col("n").cast("double"))
    s = (s.withColumn("split", F.when(F.col("pos") < cut, "train").otherwise("test"))
         .withColumn("spos", F.when(F.col("pos") < cut, F.col("pos")).otherwise(F.col("pos") - cut)))
    s = cut_lineage(s)
    stats = detector.mean_std(s.where(F.col("split") == "train"), ["district"], "value")
    return detector.scale_with(s, stats, ["district"], "value", "z")


def level_train_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population std of each district's train level_t1 readings."""
    s = level_split(spark, folder)
    return detector.mean_std(s.where(F.col("split") == "train"), ["district"], "value")


def level_words(spark: SparkSession, folder: str, ws=(W,), alphabets=(A,)) -> DataFrame:
    """Words of every (district, split), with span labels."""
    s = level_split(spark, folder)
    return detector.encode(s, ["district", "split"], "z", ws, alphabets, pos_col="spos",
                           label_col="anomaly")


def level_model(words: DataFrame, ws=(W,), alphabets=(A,)) -> detector.Model:
    train = words.where(F.col("split") == "train")
    return detector.fit(train, ["district", "split"], ["w", "a"], ws, alphabets)


def paa(spark: SparkSession, folder: str) -> DataFrame:
    s = level_series(spark, folder).withColumn("w", F.lit(W))
    segs = symbolic.paa(s, ["district"], "value", "pos", "w", n_col="n")
    return segs.select("district", "segment", "rows", "first_pos", "last_pos", "value")


def _whole_symbols(spark: SparkSession, folder: str) -> DataFrame:
    s = level_series(spark, folder)
    stats = detector.mean_std(s, ["district"], "value")
    z = detector.scale_with(s, stats, ["district"], "value", "z").withColumn("w", F.lit(W))
    segs = symbolic.paa(z, ["district"], "z", "pos", "w", n_col="n").withColumn("a", F.lit(A))
    return symbolic.sax(segs, "a", [A])


def sax(spark: SparkSession, folder: str) -> DataFrame:
    return _whole_symbols(spark, folder).select("district", "segment", "value", "symbol")


def sliding_patterns(spark: SparkSession, folder: str) -> DataFrame:
    words = symbolic.sliding_patterns(_whole_symbols(spark, folder), ["district"], W)
    return words.select("district", "step", "pattern", "first_pos", "last_pos")


def state_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    m = level_model(level_words(spark, folder))
    return m.states.select("state", "occurrences")


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    words = level_words(spark, folder).where(F.col("split") == "train")
    return markov.transition_counts(words, ["district", "split"], ["w", "a"]).select("src", "dst", "n")


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    m = level_model(level_words(spark, folder))
    return m.edges.select("src", "dst", "n", "probability")


def transition_density(spark: SparkSession, folder: str) -> DataFrame:
    words = level_words(spark, folder, GRID, GRID)
    m = level_model(words, GRID, GRID)
    grid = _grid_keys(spark)
    d = markov.transition_density(m.states, m.edges, ["w", "a"], grid)
    return d.select(F.col("w").cast("int").alias("window_size"),
                    F.col("a").cast("int").alias("alphabet_size"),
                    "state_count", "edge_count", "transition_density")


def _grid_keys(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(w, a) for w in GRID for a in GRID], "w int, a int")


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = level_model(level_words(spark, folder))
    return markov.transition_matrix(m.edges, ["w", "a"]).select(
        "current_state", "next_state", "probability")


def strong_transitions(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    m = level_model(level_words(spark, folder))
    return markov.strong_transitions(m.edges, threshold).select("src", "dst", "weight")


def path_probability(spark: SparkSession, folder: str) -> DataFrame:
    words = level_words(spark, folder)
    m = level_model(words)
    test = words.where(F.col("split") == "test")
    p = markov.path_probability(test, m.edges, ["district", "split"], ["w", "a"])
    # A district too short for a test word still has its (empty) path.
    p = p.select("district", "words", "probability", "log_probability", F.lit(True).alias("_scored"))
    districts = table(spark, folder, "network_readings").select("district").distinct()
    return districts.join(p, "district", "left").select(
        "district", F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.when(F.col("_scored"), F.col("probability")).otherwise(1.0).alias("probability"),
        F.when(F.col("_scored"), F.col("log_probability")).otherwise(0.0).alias("log_probability"))


def _test_decisions(spark: SparkSession, folder: str, threshold: float = detector.DEFAULT_THRESHOLD):
    words = level_words(spark, folder)
    m = level_model(words)
    test = words.where(F.col("split") == "test")
    return detector.score(test, m, ["district", "split"], [W], threshold), test, m


def nearest_state_join(spark: SparkSession, folder: str) -> DataFrame:
    words = level_words(spark, folder)
    m = level_model(words)
    test = words.where(F.col("split") == "test")
    unseen = detect.unseen_words(test, m.states, ["w", "a"])
    occ = unseen.groupBy("w", "a", F.col("pattern").alias("unseen_pattern")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    near = detect.nearest_states(occ, m.states, ["w", "a"], [W], pair_bound=m.pair_bound)
    return occ.join(near, ["w", "a", "unseen_pattern"], "left").select(
        "unseen_pattern", "mapped_pattern", "distance", "occurrences")


def path_anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    d, _, _ = _test_decisions(spark, folder)
    return d.select("district", "step", "probability", "score", "decision")


def decision_explanations(spark: SparkSession, folder: str) -> DataFrame:
    d, _, _ = _test_decisions(spark, folder)
    return detect.explanations(d, ["district"])


def label_alignment(spark: SparkSession, folder: str) -> DataFrame:
    d, _, _ = _test_decisions(spark, folder)
    rows = level_split(spark, folder).where(F.col("split") == "test")
    out = detect.positional_labels(d, rows, ["district"], "spos", "anomaly")
    return out.select("district", "step", F.col("label").cast("int").alias("span_label"),
                      F.col("positional_label").cast("int"))


def explanation_json_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nested explanations, written as JSON lines into ``out_dir`` (a new folder by default)."""
    nested = detect.nested_explanations(decision_explanations(spark, folder), ["district"])
    out_dir = out_dir or job_folder(spark, "explanation_json_export")
    sinks.write_json_lines(nested, out_dir)
    return nested


__all__ = ["breakpoints"]
