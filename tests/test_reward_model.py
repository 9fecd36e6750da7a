"""The reward model on made-up pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel

from tunekiln.operators import reward_model

SCHEMA = ("pair_id long, split string, chosen_full array<struct<role:string,content:string>>, "
          "rejected_full array<struct<role:string,content:string>>")


@pytest.fixture(scope="module")
def pairs(spark):
    """1,000 made-up pairs of random words; only chosen replies hold 'verily'.
    One pair is a tie, one has an empty reply."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=3)) for _ in range(400)]

    def text(n):
        return draw.choices(words, k=n)

    rows = []
    for k in range(1000):
        prompt = [("user", " ".join(text(9)))]
        good, bad = text(draw.choice([3, 30, 90])), text(draw.choice([3, 30, 90]))
        good.insert(draw.randrange(len(good)), draw.choice(["verily", "verily,"]))
        rows.append((k, "val" if k % 10 == 0 else "train", [*prompt, ("assistant", " ".join(good))],
                     [*prompt, ("assistant", " ".join(bad))]))
    rows.append((1000, "val", rows[0][2], rows[0][2]))
    rows.append((1001, "val", rows[0][2], [("user", "x"), ("assistant", "")]))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_reward_model(spark, pairs, scratch_dir):
    model = reward_model.fit_reward_model(pairs.where("split = 'train'"))
    scored = {r.pair_id: r for r in reward_model.reward_pairs(model, pairs).collect()}
    val = [r for r in scored.values() if r.split == "val"]
    assert sum(r.correct for r in val) >= 0.95 * len(val)
    train = [r.loss for r in scored.values() if r.split == "train"]
    assert sum(train) / len(train) < math.log(2)
    tie = scored[1000]
    assert tie.chosen_reward == tie.rejected_reward == scored[0].chosen_reward and not tie.correct
    assert abs(tie.loss - math.log(2)) < 1e-12
    model.write().overwrite().save(f"{scratch_dir}/reward")
    again = reward_model.score_conversations(PipelineModel.load(f"{scratch_dir}/reward"),
                                             pairs.where("pair_id = 5"), "chosen_full").first()
    assert abs(again.reward - scored[5].chosen_reward) < 1e-12


def test_nothing_to_learn_from(pairs):
    model = reward_model.fit_reward_model(pairs.limit(0))
    row = reward_model.reward_pairs(model, pairs.limit(1)).first()
    assert row.chosen_reward == row.rejected_reward == 0 and not row.correct
    assert reward_model.reward_report(reward_model.reward_pairs(model, pairs.limit(0))).count() == 0


def test_fits_share_features(pairs):
    """Features are computed once, and a fit on them gives the same rewards."""
    train, val = pairs.where("split = 'train'"), pairs.where("split = 'val'")
    counted = reward_model.with_features(train)
    assert counted.columns == ["pair_id", "split", "first_counts", "second_counts"]
    assert "regexp" not in counted._jdf.queryExecution().executedPlan().toString()
    a, b = ({r.pair_id: r.chosen_reward for r in reward_model.reward_pairs(
        reward_model.fit_reward_model(rows), val).collect()} for rows in (train, counted))
    assert a == pytest.approx(b, abs=1e-6)
