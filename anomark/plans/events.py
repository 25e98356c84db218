"""Unlikely stretches in users' event value series.

Each user's ``value`` readings, ordered by (ts, event_id), form one series.
Users with ``user_id % 5 = 0`` are held out; the symbolic Markov model is fit
on the other users and every held-out word with a neighbour on both sides is
scored and explained. A raw reading above 200 marks its words as true
anomalies, so detection can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.functions.sax import breakpoints
from anomark.operators.series import series_position
from anomark.plans import detector
from anomark.sources.tables import table

W, A = 4, 3
HOLDOUT_MODULUS = 5
LABEL_THRESHOLD = 200.0


def _segment_sql(pos: str, n: str, w: int = W) -> str:
    k = f"({n} // {w})"
    q = f"({n} // {k})"
    r = f"({n} % {k})"
    return (f"CASE WHEN {pos} < {r} * ({q} + 1) THEN {pos} // ({q} + 1) "
            f"ELSE {r} + ({pos} - {r} * ({q} + 1)) // {q} END")


_LETTER = "chr(97 + " + " + ".join(f"CASE WHEN {b!r} < value THEN 1 ELSE 0 END"
                                   for b in breakpoints(A)) + ")"

EVENT_SERIES_ANOMALIES_SQL = f"""
WITH e AS (SELECT user_id, value, (user_id % {HOLDOUT_MODULUS} = 0) AS held_out,
                  CAST(value > {LABEL_THRESHOLD} AS INTEGER) AS label,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST) - 1 AS pos,
                  count(*) OVER (PARTITION BY user_id) AS n
           FROM events),
st AS (SELECT avg(value) AS m, stddev_pop(value) AS s FROM e WHERE NOT held_out),
z AS (SELECT e.*, (value - m) / s AS z FROM e CROSS JOIN st),
sg AS (SELECT user_id, held_out, {_segment_sql('pos', 'n')} AS segment, avg(z) AS value,
              min(pos) AS f, max(pos) AS l, max(label) AS y
       FROM z WHERE n // {W} >= 1 GROUP BY ALL),
sy AS (SELECT *, {_LETTER} AS symbol FROM sg),
wd AS (SELECT user_id, held_out, segment AS step,
              array_to_string(list(symbol) OVER fr, '') AS pattern, count(*) OVER fr AS c,
              max(y) OVER fr AS label
       FROM sy WINDOW fr AS (PARTITION BY user_id ORDER BY segment ROWS BETWEEN CURRENT ROW AND {W - 1} FOLLOWING)),
words AS (SELECT * FROM wd WHERE c = {W}),
pairs AS (SELECT pattern AS src, lead(pattern) OVER (PARTITION BY user_id ORDER BY step) AS dst
          FROM words WHERE NOT held_out),
edges AS (SELECT src, dst, count(*) AS n FROM pairs WHERE dst IS NOT NULL GROUP BY src, dst),
probs AS (SELECT src, dst, n::DOUBLE / sum(n) OVER (PARTITION BY src) AS probability FROM edges),
states AS (SELECT DISTINCT pattern AS state FROM words WHERE NOT held_out),
tw AS (SELECT DISTINCT pattern FROM words WHERE held_out),
near AS (SELECT pattern, arg_min(state, (levenshtein(pattern, state), state)) AS mapped
         FROM tw CROSS JOIN states WHERE pattern NOT IN (SELECT state FROM states) GROUP BY pattern),
mp AS (SELECT tw.pattern, coalesce(near.mapped, tw.pattern) AS mapped FROM tw LEFT JOIN near USING (pattern)),
tri AS (SELECT user_id, step, pattern, label,
               lag(pattern) OVER (PARTITION BY user_id ORDER BY step) AS prev,
               lead(pattern) OVER (PARTITION BY user_id ORDER BY step) AS nxt
        FROM words WHERE held_out),
dec AS (SELECT tri.*, coalesce(e1.probability, 0.0) * coalesce(e2.probability, 0.0) AS p
        FROM tri JOIN mp a ON a.pattern = tri.prev JOIN mp b ON b.pattern = tri.pattern
        JOIN mp c ON c.pattern = tri.nxt
        LEFT JOIN probs e1 ON e1.src = a.mapped AND e1.dst = b.mapped
        LEFT JOIN probs e2 ON e2.src = b.mapped AND e2.dst = c.mapped)
SELECT user_id, step, pattern, p AS probability, CAST(p < 0.1 AS INTEGER) AS decision, label FROM dec
"""


def event_series(events: DataFrame) -> DataFrame:
    """(user_id, held_out, pos, value, label, z) with value scaled on the training users."""
    x = events.select(
        "user_id", "event_id", "ts", "value",
        ((F.col("user_id") % HOLDOUT_MODULUS) == 0).alias("held_out"),
        (F.col("value") > LABEL_THRESHOLD).cast("int").alias("label"))
    span = F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(1e6)
    x = series_position(x, ["user_id"], ["ts", "event_id"], span=span)
    stats = detector.mean_std(x.where(~F.col("held_out")), [], "value")
    return detector.scale_with(x, stats, [], "value", "z")


def event_series_anomalies(spark: SparkSession, folder: str,
                           threshold: float = detector.DEFAULT_THRESHOLD) -> DataFrame:
    s = event_series(table(spark, folder, "events"))
    words = detector.encode(s.select("user_id", "held_out", "pos", "z", "label"),
                            ["user_id", "held_out"], "z", [W], [A], label_col="label")
    model = detector.fit(words.where(~F.col("held_out")), ["user_id", "held_out"], ["w", "a"],
                         [W], [A])
    d = detector.score(words.where(F.col("held_out")), model, ["user_id", "held_out"], [W], threshold)
    return d.select(F.col("user_id").cast("long"), "step", "pattern", "probability", "decision",
                    F.col("label").cast("int").alias("label"))
