"""Stream state as parts: stopped writes, replays, late conflicts and growth.
All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tunekiln.schemas import EVAL_PREDICTIONS
from tunekiln.streaming import jobs
from tunekiln.streaming.parts import Part, add_part, committed_parts, covering, read_parts


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def _values(spark, path):
    return sorted(r.v for r in read_parts(spark, path).collect())


def test_largest_committed_parts_cover_each_batch_once():
    parts = [Part(0, 0, "a"), Part(1, 1, "b"), Part(0, 1, "ab"), Part(2, 2, "c")]
    assert [p.folder for p in covering(parts)] == ["ab", "c"]


def test_parts_merge_and_replays_change_nothing(spark, tmp_path):
    path = f"{tmp_path}/state"
    for k in range(5):
        for _ in range(2):  # the second write is a replay
            add_part(_rows(spark, k), path, k, lambda df: df, fan=2)
    assert _values(spark, path) == [0, 1, 2, 3, 4]
    ranges = sorted((p.first, p.last) for p in committed_parts(spark, path))
    assert ranges == [(0, 0), (0, 1), (0, 3), (1, 1), (2, 2), (2, 3), (3, 3), (4, 4)]


def test_a_stopped_merge_loses_nothing_and_is_made_up_for(spark, tmp_path):
    path = f"{tmp_path}/state"
    add_part(_rows(spark, 0), path, 0, lambda df: df, fan=2)

    def stop(df):
        df.write.parquet(f"{path}/0-1-stopped")
        (tmp_path / "state" / "0-1-stopped" / "_SUCCESS").unlink()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        add_part(_rows(spark, 1), path, 1, stop, fan=2)
    assert _values(spark, path) == [0, 1]
    add_part(_rows(spark, 1), path, 1, lambda df: df, fan=2)
    assert _values(spark, path) == [0, 1]
    assert len(covering(committed_parts(spark, path))) == 1


def test_a_late_conflict_removes_a_grade(spark, tmp_path):
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    items = spark.createDataFrame([(1, "gsm8k", "4"), (2, "gsm8k", "5")],
                                  "item_id bigint, task string, answer string")
    at = dt.datetime(2026, 1, 1)

    def arrive(*outputs):
        spark.createDataFrame([("m", "gsm8k", item, 0, text, at) for item, text in outputs],
                              EVAL_PREDICTIONS).write.mode("append").parquet(source)
        jobs.start_math_grades(spark, source, out).awaitTermination()
        return [tuple(r) for r in jobs.read_math_grades(spark, out, items).collect()]

    assert arrive((1, "it is 4"), (2, "it is 6")) == [("m", 2, 0.5)]
    assert arrive((2, "it is 5")) == [("m", 1, 1.0)]


def test_reading_before_the_first_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    jobs.start_step_loss(spark, f"{tmp_path}/in", f"{tmp_path}/loss").awaitTermination()
    assert jobs.read_step_loss(spark, f"{tmp_path}/loss").count() == 0
    jobs.start_log_steps(spark, f"{tmp_path}/in", f"{tmp_path}/log").awaitTermination()
    assert jobs.read_log_steps(spark, f"{tmp_path}/log").count() == 0
