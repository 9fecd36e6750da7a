"""The neural language model: gradients, learning, files, and its loss next to
a bigram model's."""

from __future__ import annotations

import numpy as np

from tunekiln.operators import neural_model


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    model = neural_model.LanguageModel.untrained(np.arange(11), draw.integers(1, 9, 11), 2, size=3)
    model.weights = {k: draw.normal(0, 0.5, w.shape) for k, w in model.weights.items()}
    sequences = [draw.integers(0, 12, n) for n in (7, 2, 15)]
    _, gradient = model.evaluate(sequences, learn=True)
    for name, w in model.weights.items():
        for at in [tuple(draw.integers(0, n) for n in w.shape) for _ in range(6)]:
            loss = []
            for step in (1e-3, -1e-3):
                w[at] += step
                loss.append(-model.evaluate(sequences)[0].mean())
                w[at] -= step
            assert abs((loss[0] - loss[1]) / 2e-3 - gradient[name][at]) < 2e-3


def test_probabilities_add_up():
    draw = np.random.default_rng(2)
    model = neural_model.LanguageModel.untrained(np.array([50, 7, 900]), np.array([5, 3, 2]), 1, size=4)
    model.weights["class_out"] += draw.normal(0, 1, model.weights["class_out"].shape)
    scores = [model.score([[7, 50, x]])[0] for x in (50, 7, 900, 12345)]
    assert abs(sum(np.exp(s[2]) for s in scores) - 1) < 1e-5
    assert model.score([[], [7]]) == [[], [None]]


def test_no_sequences(spark):
    model = neural_model.fit_language_model(spark.createDataFrame([], "input_ids array<int>"))
    assert model.score([[1, 2]]) == [[None, 0.0]]


def test_sequences_are_scored_together(monkeypatch):
    draw = np.random.default_rng(3)
    model = neural_model.LanguageModel.untrained(np.arange(30), np.arange(30, 0, -1), 2, size=4)
    for name in ("class_out", "id_out"):
        model.weights[name] += draw.normal(0, 1, model.weights[name].shape)
    ids = [draw.integers(0, 40, n).tolist() for n in (9, 1, 30, 0, 2, 17, 1)]
    alone = [model.score([s])[0] for s in ids]
    calls, evaluate = [], model.evaluate
    monkeypatch.setattr(model, "evaluate", lambda *a: calls.append(a) or evaluate(*a))
    together = model.score(ids)
    assert len(calls) == 1 and [len(s) for s in together] == [len(s) for s in ids]
    for a, b in zip(alone, together):
        assert a[:1] == b[:1] and np.allclose(a[1:], b[1:], atol=1e-5)
