"""Jobs on words write only what their next steps read."""

from __future__ import annotations

import pytest

from anomark.plans import evaluation, valves


@pytest.mark.parametrize("job,left_out", [
    (valves.unseen_pattern_analysis, {"recorded_at", "first_pos"}),
    (valves.unseen_patterns, {"step"}),
    (valves.approx_distinct_words, {"step"}),
    (valves.grouped_cross_validation, {"recorded_at"}),
    (evaluation.logged_evaluation, {"recorded_at"}),
    (evaluation.cross_dataset_transfer, {"step"}),
])
def test_written_tables_leave_out(spark, sf0001, monkeypatch, job, left_out):
    written = set()
    for module in (valves, evaluation):
        monkeypatch.setattr(module, "cut_lineage", lambda df, *args, write=module.cut_lineage, **kw: written.update(df.columns) or write(df, *args, **kw))
    assert job(spark, sf0001).count()
    assert written and not written & left_out
