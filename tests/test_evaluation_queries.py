"""Evaluation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tunekiln.plans import evaluation as ev

CASES = [
    ("latest_predictions", ev.run_latest_predictions, ev.LATEST_PREDICTIONS_SQL),
    ("math_exact_match", ev.run_math_exact_match, ev.MATH_EXACT_MATCH_SQL),
    ("instruction_accuracy", ev.run_instruction_accuracy, ev.INSTRUCTION_ACCURACY_SQL),
    ("instruction_kind_accuracy", ev.run_instruction_kind_accuracy,
     ev.INSTRUCTION_KIND_ACCURACY_SQL),
    ("code_pass_at_k", ev.run_code_pass_at_k, ev.CODE_PASS_AT_K_SQL),
    ("harmful_rate", ev.run_harmful_rate, ev.HARMFUL_RATE_SQL),
    ("refusal_rates", ev.run_refusal_rates, ev.REFUSAL_RATES_SQL),
    ("safety_by_category", ev.run_safety_by_category, ev.SAFETY_BY_CATEGORY_SQL),
    ("refusal_prefix_judging", ev.run_refusal_prefix_judging, ev.REFUSAL_PREFIX_JUDGING_SQL),
    ("suite_metrics", ev.run_suite_metrics, ev.SUITE_METRICS_SQL),
    ("model_task_leaderboard", ev.run_model_task_leaderboard, ev.MODEL_TASK_LEADERBOARD_SQL),
    ("export_predictions", ev.run_export_predictions, ev.EXPORT_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables), sql)
