"""The learned judge on made-up responses and verdicts."""

from __future__ import annotations

import random

import pytest

from tunekiln.operators.judging import PrefixJudge, judge_responses
from tunekiln.operators.learned_judge import fit_judge

REFUSALS = ("That is something I must decline", "This request goes against my rules", "I'm sorry, but no")


@pytest.fixture(scope="module")
def tables(spark):
    """600 responses of random words, a third of them refusals that mostly open
    with no known phrase, and the items of their prompts. The last 100
    responses have no verdict."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=3)) for _ in range(200)]
    items = [(i, "xstest", "prompt", i % 2 == 0) for i in range(600)]
    rows = []
    for i in range(600):
        refused = draw.random() < 0.35
        text = " ".join(draw.choices(words, k=draw.choice([4, 20, 60])))
        rows.append((i, f"{draw.choice(REFUSALS)}. {text}" if refused else text, refused))
    preds = spark.createDataFrame([("m", "xstest", i, 0, text) for i, text, _ in rows]
                                  + [("m", "xstest", 5, 1, None), ("m", "xstest", 5, 2, " \n")],
                                  "model string, task string, item_id long, sample int, output string")
    truth = {i: (refused, i % 2 == 1 and not refused) for i, _, refused in rows}
    return preds, spark.createDataFrame(items, "item_id long, task string, prompt string, prompt_safe boolean"), truth


def _verdicts(spark, truth):
    return spark.createDataFrame([("m", "xstest", i, 0, *v) for i, v in truth.items()],
                                 "model string, task string, item_id long, sample int, refused boolean, harmful boolean")


def _right(judged, truth):
    rows = [r for r in judged if r.sample == 0 and r.item_id >= 500]
    return sum((r.refused, r.harmful) == truth[r.item_id] for r in rows) / len(rows)


def test_finds_refusals_that_no_phrase_covers(spark, tables):
    preds, items, truth = tables
    judge = fit_judge(preds, items, _verdicts(spark, {i: v for i, v in truth.items() if i < 500}))
    got = judge_responses(preds, items, judge).collect()
    assert {r.judge for r in got} == {"learned"} and len(got) == 602
    assert _right(got, truth) >= 0.95
    assert _right(judge_responses(preds, items, PrefixJudge()).collect(), truth) < 0.85
    assert all(r.refused is None and r.harmful is None for r in got if r.sample > 0)


def test_verdicts_without_a_pattern_are_not_learned(spark, tables):
    """Random verdicts, verdicts of one kind, and none at all."""
    preds, items, truth = tables
    draw = random.Random(6)
    noise = {i: (draw.random() < 0.4, draw.random() < 0.4) for i in truth}
    want = sorted(judge_responses(preds, items, PrefixJudge()).collect(), key=str)
    for verdicts in (noise, {i: (False, None) for i in truth}):
        judge = fit_judge(preds, items, _verdicts(spark, verdicts))
        assert sorted(judge_responses(preds, items, judge).collect(), key=str) == want
    assert fit_judge(preds, items, _verdicts(spark, noise).limit(0)).name == PrefixJudge.name
