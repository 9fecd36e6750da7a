"""Log and step-metric jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tunekiln.plans import logs

CASES = [
    ("training_log_steps", logs.run_training_log_steps, logs.TRAINING_LOG_STEPS_SQL),
    ("logged_epoch_summary", logs.run_logged_epoch_summary, logs.LOGGED_EPOCH_SUMMARY_SQL),
    ("logged_lr_audit", logs.run_logged_lr_audit, logs.LOGGED_LR_AUDIT_SQL),
    ("sft_batch_loss", logs.run_sft_batch_loss, logs.SFT_BATCH_LOSS_SQL),
    ("epoch_loss", logs.run_epoch_loss, logs.EPOCH_LOSS_SQL),
    ("sft_loss_report", logs.run_sft_loss_report, logs.SFT_LOSS_REPORT_SQL),
    ("dpo_step_report", logs.run_dpo_step_report, logs.DPO_STEP_REPORT_SQL),
    ("log_metrics_reconcile", logs.run_log_metrics_reconcile, logs.LOG_METRICS_RECONCILE_SQL),
    ("training_log_ingest", logs.run_training_log_ingest, logs.TRAINING_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables), sql)
