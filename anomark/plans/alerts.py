"""From single decisions to what people act on: alerts, their causes, and attacks that were missed.

An alert is a longest run of consecutive decisions "anomaly" of one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.operators import detect
from anomark.operators.series import consecutive_runs, overlapping
from anomark.plans import evaluation, network, raw_files, valves
from anomark.session import cut_lineage, job_folder
from anomark.sources import sinks
from anomark.sources.tables import NETWORK_FEATURES

SERIES = ["district", "split"]


def alerts_of(decisions: DataFrame, series_cols: list[str]) -> DataFrame:
    """Alerts with their first and last step, the rows under their current words
    (``first_pos`` to ``last_pos``), the least path probability and the greatest label."""
    return consecutive_runs(decisions.where("decision = 1"), series_cols, "step", {
        "first_pos": (F.min, F.col("first_pos")), "last_pos": (F.max, F.col("last_pos")),
        "min_probability": (F.min, F.col("probability")), "label": (F.max, F.col("label"))})


# ---------------------------------------------------------------- water network

def attack_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Every attack in the held-out splits: whether an alarm covered it, and after how many readings."""
    rows, _ = network.prepared_timeline(spark, folder)
    attacks = consecutive_runs(rows.where("split <> 'train' AND anomaly <> 0"), SERIES, "spos", {
        "first_row_id": (F.min, F.col("row_id")), "last_row_id": (F.max, F.col("row_id")), "rows": (F.sum, F.lit(1).cast("long"))})
    attacks = cut_lineage(attacks)
    alarms = evaluation.holdout_decisions(rows)[1].where("decision = 1").select(*SERIES, "first_pos", "last_pos")
    noticed = (overlapping(attacks, alarms, SERIES, ("first", "last"), ("first_pos", "last_pos"))
               .groupBy("first_row_id").agg(F.min("last_pos").alias("noticed")))
    return attacks.join(noticed, "first_row_id", "left").select(
        *SERIES, "first_row_id", "last_row_id", "rows", F.col("noticed").isNotNull().alias("detected"),
        (F.col("noticed") - F.col("first")).alias("delay"))


def alert_sensor_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """How much each sensor adds to the first component under every alert, the largest share first."""
    rows, component = network.prepared_timeline(spark, folder)
    alerts = cut_lineage(alerts_of(evaluation.holdout_decisions(rows)[1], SERIES).withColumnsRenamed(
        {"first_pos": "from_pos", "last_pos": "to_pos"}))
    covered = overlapping(alerts.select(*SERIES, "first", "from_pos", "to_pos"), rows.select(*SERIES, "spos", "row_id", *NETWORK_FEATURES),
                          SERIES, ("from_pos", "to_pos"), ("spos", "spos"))
    means = covered.groupBy(*SERIES, "first").agg(
        F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"), *[F.avg(f).alias(f) for f in NETWORK_FEATURES])
    loadings = component.select(*[f"l_{f}" for f in NETWORK_FEATURES])
    shares = F.array_sort(F.array(*[F.struct((-F.abs(F.col(f) * F.col(f"l_{f}"))).alias("size"), F.lit(f).alias("feature"),
                                             (F.col(f) * F.col(f"l_{f}")).alias("contribution")) for f in NETWORK_FEATURES]))
    ranked = means.crossJoin(F.broadcast(loadings)).select(*SERIES, "first_row_id", "last_row_id", F.posexplode(shares).alias("place", "share"))
    return ranked.select(*SERIES, "first_row_id", "last_row_id", "share.feature", "share.contribution",
                         (F.col("place") + 1).cast("int").alias("rank"))


# ---------------------------------------------------------------- valve recordings

def recording_file_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Alerts of all recordings that were delivered as raw files.

    Each recording is scored by a model of the folds that do not hold it. Written into
    ``out_dir`` (a new folder by default): the combined ``readings``, and an explanation of
    every decision as JSON lines in ``explanations``.
    """
    out_dir = out_dir or job_folder(spark, "recording_file_alerts")
    sinks.write_parquet(valves.number_readings(raw_files.recordings(spark, folder), "line_no"), f"{out_dir}/readings")
    readings = spark.read.parquet(f"{out_dir}/readings")
    decisions = cut_lineage(valves.fold_decisions(valves.words_in_folds(readings)))
    keys = ["source_file", "fold"]
    sinks.write_json_lines(detect.nested_explanations(detect.explanations(decisions, keys), keys), f"{out_dir}/explanations")
    alerts = cut_lineage(alerts_of(decisions, keys))
    ends = alerts.select("source_file", "first", F.explode(F.array("first_pos", "last_pos")).alias("pos"))
    times = (ends.join(readings.select("source_file", "pos", "recorded_at"), ["source_file", "pos"])
             .groupBy("source_file", "first").agg(F.min_by("recorded_at", "pos").alias("started_at"),
                                                  F.max_by("recorded_at", "pos").alias("ended_at")))
    return alerts.join(times, ["source_file", "first"]).select(
        "source_file", "fold", F.col("first").alias("first_step"), F.col("last").alias("last_step"), "started_at", "ended_at",
        "min_probability", F.coalesce(F.col("label") == 1, F.lit(False)).alias("confirmed"))


def alarm_reason_review(spark: SparkSession, folder: str) -> DataFrame:
    """The word transitions that raise alarms on valves, how often each is right and in how many recordings."""
    runs = valves.runs_in_folds(cut_lineage(valves.readings(spark, folder)), recordings=True)
    alarms = valves.run_decisions(runs).where("decision = 1")
    reason = F.concat_ws(" -> ", "mapped_prev", "mapped_current", "mapped_next")
    times = F.col("times")
    confirmed, unseen = (F.sum(F.when(is_so, times).otherwise(0)) for is_so in (F.col("label") == 1, F.col("any_unseen")))
    # A recording is held out in one fold only, so it is counted once for each reason.
    return alarms.groupBy(reason.alias("reason"), "source_file").agg(
        F.sum(times).alias("alarms"), confirmed.alias("confirmed"), unseen.alias("unseen_alarms")).groupBy("reason").agg(
        F.sum("alarms").alias("alarms"), F.sum("confirmed").alias("confirmed"), (F.sum("confirmed") / F.sum("alarms")).alias("precision"),
        F.count("source_file").alias("recordings"), F.sum("unseen_alarms").alias("unseen_alarms"))
