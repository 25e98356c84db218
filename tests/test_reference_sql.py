"""Each job that has reference SQL returns what DuckDB returns on the same tables."""

from __future__ import annotations

import pytest

from anomark.plans import events, network, reports, runs, valves
from conftest import duck, same_rows

CASES = [
    (network.label_recode, network.LABEL_RECODE_SQL, ["network_readings"]),
    (network.chronological_split_query, network.CHRONOLOGICAL_SPLIT_SQL, ["network_readings"]),
    (network.split_summary, network.SPLIT_SUMMARY_SQL, ["network_readings"]),
    (network.standard_scale, network.STANDARD_SCALE_SQL, ["network_readings"]),
    (network.paa, network.PAA_SQL, ["network_readings"]),
    (network.sax, network.SAX_SQL, ["network_readings"]),
    (network.state_vocabulary, network.STATE_VOCABULARY_SQL, ["network_readings"]),
    (network.transition_counts, network.TRANSITION_COUNTS_SQL, ["network_readings"]),
    (network.transition_probabilities, network.TRANSITION_PROBABILITIES_SQL, ["network_readings"]),
    (network.strong_transitions, network.STRONG_TRANSITIONS_SQL, ["network_readings"]),
    (network.transition_matrix, network.TRANSITION_MATRIX_SQL, ["network_readings"]),
    (network.path_probability, network.PATH_PROBABILITY_SQL, ["network_readings"]),
    (network.nearest_state_join, network.NEAREST_STATE_JOIN_SQL, ["network_readings"]),
    (network.path_anomaly_score, network.PATH_ANOMALY_SCORE_SQL, ["network_readings"]),
    (network.decision_explanations, network.DECISION_EXPLANATIONS_SQL, ["network_readings"]),
    (network.sliding_patterns, network.SLIDING_PATTERNS_SQL, ["network_readings"]),
    (network.label_alignment, network.LABEL_ALIGNMENT_SQL, ["network_readings"]),
    (network.explanation_json_export, network.EXPLANATION_JSON_EXPORT_SQL, ["network_readings"]),
    (events.event_series_anomalies, events.EVENT_SERIES_ANOMALIES_SQL, ["events"]),
    (network.affine_drift, network.AFFINE_DRIFT_SQL, ["network_readings"]),
    (network.network_timeline_ingest, network.NETWORK_TIMELINE_INGEST_SQL, ["network_readings"]),
    (valves.null_profile, valves.NULL_PROFILE_SQL, ["valve_readings"]),
    (valves.series_position_query, valves.SERIES_POSITION_SQL, ["valve_readings"]),
    (valves.numeric_coerce, valves.NUMERIC_COERCE_SQL, ["valve_readings"]),
    (valves.mean_impute, valves.MEAN_IMPUTE_SQL, ["valve_readings"]),
    (valves.value_distribution, valves.VALUE_DISTRIBUTION_SQL, ["valve_readings"]),
    (runs.confusion_matrix, runs.CONFUSION_MATRIX_SQL, ["run_predictions"]),
    (runs.classification_metrics, runs.CLASSIFICATION_METRICS_SQL, ["run_predictions"]),
    (runs.weighted_bce, runs.WEIGHTED_BCE_SQL, ["run_predictions", "run_metrics"]),
    (runs.roc_auc, runs.ROC_AUC_SQL, ["run_predictions"]),
    (runs.training_curve_summary, runs.TRAINING_CURVE_SUMMARY_SQL, ["run_history"]),
    (runs.run_id_columns, runs.RUN_ID_COLUMNS_SQL, ["run_metrics"]),
    (runs.metric_mean_std, runs.METRIC_MEAN_STD_SQL, ["run_metrics"]),
    (runs.collapse_rate, runs.COLLAPSE_RATE_SQL, ["run_metrics"]),
    (reports.latest_result, reports.LATEST_RESULT_SQL, ["experiment_log"]),
    (reports.best_parameters, reports.BEST_PARAMETERS_SQL, ["experiment_log"]),
    (reports.scenario_comparison, reports.SCENARIO_COMPARISON_SQL, ["experiment_log"]),
    (reports.parameter_marginals, reports.PARAMETER_MARGINALS_SQL, ["experiment_log"]),
    (reports.parameter_sensitivity, reports.PARAMETER_SENSITIVITY_SQL, ["experiment_log"]),
    (reports.detector_summary_report, reports.DETECTOR_SUMMARY_REPORT_SQL, ["experiment_log"]),
    (runs.run_results_collect, runs.RUN_RESULTS_COLLECT_SQL, ["run_metrics"]),
    (runs.result_slice, runs.RESULT_SLICE_SQL, ["run_metrics"]),
    (runs.neural_results_aggregation, runs.NEURAL_RESULTS_AGGREGATION_SQL, ["run_metrics"]),
    (runs.model_dataset_table, runs.MODEL_DATASET_TABLE_SQL, ["run_metrics"]),
    (runs.robustness_table, runs.ROBUSTNESS_TABLE_SQL, ["run_metrics"]),
    (runs.variant_deltas, runs.VARIANT_DELTAS_SQL, ["run_metrics"]),
    (runs.run_stability, runs.RUN_STABILITY_SQL, ["run_metrics"]),
    (runs.early_stopping_epoch, runs.EARLY_STOPPING_EPOCH_SQL, ["run_history"]),
    (runs.run_artifact_tables, runs.RUN_ARTIFACT_TABLES_SQL, ["run_history", "run_metrics", "model_weights"]),
    (runs.average_precision, runs.AVERAGE_PRECISION_SQL, ["run_predictions"]),
    (runs.pr_auc, runs.PR_AUC_SQL, ["run_predictions"]),
    (runs.roc_curve, runs.ROC_CURVE_SQL, ["run_predictions"]),
    (runs.pr_curve, runs.PR_CURVE_SQL, ["run_predictions"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, sql, tables, which):
    folder = f"{data_root}/{which}"
    cols, expected = duck(folder, sql, tables)
    got = job(spark, folder).select(*cols).collect()
    same_rows(got, expected, cols)
