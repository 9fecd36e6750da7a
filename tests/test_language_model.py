"""The bigram frozen model against a plain Python count-and-divide, on token
sequences made up for the test (empty, one id, no weighted position, ids and
contexts never seen in fitting)."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tunekiln.operators.language_model import bigram_logprobs, fit_bigram_model

FIT = [  # (key, ids, weights): sides whose weighted positions are counted
    (1, [1, 5, 6, 7], [0.0, 0.0, 1.0, 1.0]),
    (2, [1, 5, 6, 6], [0.0, 1.0, 1.0, 1.0]),
    (3, [1], [0.0]),
    (4, [], []),
    (5, [1, 9, 9, 9], [0.0, 0.0, 0.0, 0.0]),
    (6, [1, 6, 6, 7, 6], [0.0, 1.0, 1.0, 1.0, 1.0]),
]
SCORE = FIT + [
    (7, [1, 5, 8], [0.0, 1.0, 1.0]),
    (8, [1, 42, 6, 42], [0.0, 0.0, 1.0, 1.0]),
]
MIX = 0.75


def brute_force(fit, score, mix):
    pairs = Counter()
    for _, ids, w in fit:
        for i in range(1, len(ids)):
            if w[i] > 0:
                pairs[(ids[i - 1], ids[i])] += 1
    ctx, uni = Counter(), Counter()
    for (v, w), n in pairs.items():
        ctx[v] += n
        uni[w] += n
    total, types = sum(pairs.values()), len(uni)

    def p(v, w):
        p_w = (uni[w] + 1) / (total + types + 1)
        if ctx[v] == 0:
            return p_w
        return mix * pairs[(v, w)] / ctx[v] + (1 - mix) * p_w

    out = {}
    for key, ids, _ in score:
        out[key] = ([] if not ids else
                    [None] + [math.log(p(ids[i - 1], ids[i])) for i in range(1, len(ids))])
    return out, p, uni


@pytest.fixture(scope="module")
def frames(spark):
    schema = "key bigint, input_ids array<int>, weights array<float>"
    return spark.createDataFrame(FIT, schema), spark.createDataFrame(SCORE, schema)


def test_logprobs_match_brute_force(frames):
    fit, score = frames
    model = fit_bigram_model(fit, mix=MIX)
    got = {r.key: r.logprobs
           for r in bigram_logprobs(model, score.repartition(3), ("key",)).collect()}
    want, _, _ = brute_force(FIT, SCORE, MIX)
    assert set(got) == set(want)
    for key, lps in want.items():
        assert len(got[key]) == len(lps), key
        for a, b in zip(got[key], lps):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-12), key


def test_totals_and_kept_columns(frames):
    fit, score = frames
    model = fit_bigram_model(fit, mix=MIX)
    _, _, uni = brute_force(FIT, SCORE, MIX)
    assert (model.n_transitions, model.n_types) == (sum(uni.values()), len(uni))
    rows = bigram_logprobs(model, score, ("key",), keep=("weights",)).collect()
    assert all(len(r.logprobs) == len(r.weights) for r in rows)


def test_each_context_is_a_distribution():
    _, p, uni = brute_force(FIT, SCORE, MIX)
    for v in (1, 5, 6, 42):
        unseen = p(v, -1)
        assert sum(p(v, w) for w in uni) + unseen == pytest.approx(1.0, abs=1e-12)


def test_no_table_goes_through_the_driver(frames):
    """The transitions grow with the corpus, so none of the joins may broadcast."""
    fit, score = frames
    scored = bigram_logprobs(fit_bigram_model(fit, mix=MIX), score, ("key",))
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
