"""Supervised jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tunekiln.plans import sft

CASES = [
    ("minimum_slice_split_stats", sft.run_minimum_slice_split_stats, sft.MINIMUM_SLICE_SPLIT_STATS_SQL),
    ("filter_max_tokens", sft.run_filter_max_tokens, sft.FILTER_MAX_TOKENS_SQL),
    ("train_val_split", sft.run_train_val_split, sft.TRAIN_VAL_SPLIT_SQL),
    ("take_prefix", sft.run_take_prefix, sft.TAKE_PREFIX_SQL),
    ("render_chat", sft.run_render_chat, sft.RENDER_CHAT_SQL),
    ("supervision_by_source", sft.run_supervision_by_source, sft.SUPERVISION_BY_SOURCE_SQL),
    ("role_vocabulary_audit", sft.run_role_vocabulary_audit, sft.ROLE_VOCABULARY_AUDIT_SQL),
    ("chat_revision_audit", sft.run_chat_revision_audit, sft.CHAT_REVISION_AUDIT_SQL),
    ("distinct_authors_estimate", sft.run_distinct_authors_estimate,
     sft.DISTINCT_AUTHORS_ESTIMATE_SQL),
    ("author_contribution", sft.run_author_contribution, sft.AUTHOR_CONTRIBUTION_SQL),
    ("assign_batches", sft.run_assign_batches, sft.ASSIGN_BATCHES_SQL),
    ("accumulation_groups", sft.run_accumulation_groups, sft.ACCUMULATION_GROUPS_SQL),
    ("chat_turns_to_conversations", sft.run_chat_turns_to_conversations,
     sft.CHAT_TURNS_TO_CONVERSATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables), sql)
