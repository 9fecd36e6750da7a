"""Preference-pair jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tunekiln.plans import dpo

CASES = [
    ("clean_pairs", dpo.run_clean_pairs, dpo.CLEAN_PAIRS_SQL),
    ("pair_layout_audit", dpo.run_pair_layout_audit, dpo.PAIR_LAYOUT_AUDIT_SQL),
    ("annotator_flip_rate", dpo.run_annotator_flip_rate, dpo.ANNOTATOR_FLIP_RATE_SQL),
    ("pair_split", dpo.run_pair_split, dpo.PAIR_SPLIT_SQL),
    ("update_plan", dpo.run_update_plan, dpo.UPDATE_PLAN_SQL),
    ("dpo_truncation_report", dpo.run_dpo_truncation_report, dpo.DPO_TRUNCATION_REPORT_SQL),
    ("pair_records", dpo.run_pair_records, dpo.PAIR_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables), sql)
