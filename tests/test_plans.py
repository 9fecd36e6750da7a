"""Plan shapes that keep the jobs cheap at scale: the corpus is tokenized
once per job, current-row selection shuffles once, summaries do not union
branches that recompute their input, and all SQL scorers share one read."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tunekiln.operators import batching
from tunekiln.operators.dedup import latest_by_key
from tunekiln.plans import sft


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"(?m)^[\s:+\-]*(?:\*\(\d+\)\s*)?{name}\b", plan))


def test_split_summary_runs_the_pipeline_once(spark, sf0001):
    plan = _plan(sft.run_minimum_slice_split_stats(spark, sf0001))
    assert _nodes(plan, "Union") == 0
    assert plan.count("regexp_extract_all") == 1
    assert _nodes(plan, "Window") == 0


def test_latest_by_key_shuffles_once(spark):
    rows = [(1, dt.datetime(2026, 1, 1), "a"), (1, dt.datetime(2026, 1, 2), "b")]
    df = spark.createDataFrame(rows, "key bigint, ts timestamp, text string")
    plan = _plan(latest_by_key(df, ["key"], "ts"))
    assert _nodes(plan, "Exchange") == 1


def _shuffles_of_arrays(df) -> int:
    def count(node) -> int:
        below = [node.children().apply(i) for i in range(node.children().size())]
        here = node.nodeName() == "Exchange" and "ARRAY<DOUBLE>" in node.schema().toDDL()
        return here + sum(map(count, below))

    return count(df._jdf.queryExecution().executedPlan().initialPlan())


def test_batches_of_wide_rows_shuffle_them_once(spark):
    """Made-up rows; positions equal ranks, also with more stretches than one."""
    rows = [(k * 7 % 1009, [k] * (k % 13)) for k in range(1009)]
    wide = spark.createDataFrame(rows, "chat_id long, ids array<int>").withColumn("labels", F.col("ids"))
    padded = batching.pad_batches(batching.batch_by_id(wide, 5, "chat_id"), 2, batch_keys=("stretch", "step"))
    assert _nodes(_plan(padded), "Exchange") == 1
    collated = batching.batch_by_id(wide, 5, "chat_id").groupBy("stretch", "step").agg(F.collect_list("ids"))
    assert _nodes(_plan(collated), "Exchange") == 1
    found = padded.collect()
    assert {r.chat_id: 5 * r.step + r.slot for r in found} == {k: k for k in range(1009)}
    longest = {}
    for chat, ids in rows:
        longest[chat // 5] = max(longest.get(chat // 5, 0), len(ids))
    assert all(len(r.ids) == len(r.labels) == longest[r.step] for r in found)
    assert batching.batch_by_id(wide.limit(0), 5, "chat_id").count() == 0
