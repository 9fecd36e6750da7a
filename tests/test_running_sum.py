"""The blocked running sum against a plain running window, on made-up rows
with gaps in the keys, nulls, NaN and groups smaller and larger than a
block."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunekiln.operators.metrics import running_sum


def _rows():
    rnd = random.Random(7)
    rows = []
    for run in ("a", "b", "c"):
        for epoch in range(2):
            steps = sorted(rnd.sample(range(40), 25 if run != "c" else 2))
            for s in steps:
                v = rnd.choice([None, float("nan")]) if rnd.random() < 0.08 else rnd.random()
                rows.append((run, epoch, s, v))
    rows.append(("d", 0, 5, None))
    return rows


@pytest.mark.parametrize("block", [1, 3, 7, 1024])
def test_blocked_running_sum_equals_window(spark, block):
    df = spark.createDataFrame(_rows(), "run_id string, epoch int, step bigint, loss double")
    got = running_sum(df, ["run_id", "epoch"], "step", "loss", "running", block=block)
    upto = Window.partitionBy("run_id", "epoch").orderBy("step").rowsBetween(
        Window.unboundedPreceding, 0)
    want = df.withColumn("running", F.sum("loss").over(upto))
    g = {(r.run_id, r.epoch, r.step): r.running for r in got.collect()}
    w = {(r.run_id, r.epoch, r.step): r.running for r in want.collect()}
    assert g.keys() == w.keys()
    for k, v in w.items():
        if v is None:
            assert g[k] is None, k
        elif math.isnan(v):
            assert math.isnan(g[k]), k
        else:
            assert g[k] == pytest.approx(v, abs=1e-9), k
