"""Current-row selection tells rows apart that differ only in where a null stands."""

from __future__ import annotations

import datetime as dt

from tunekiln.operators.dedup import latest_by_key


def test_rows_with_nulls_in_different_places_conflict(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, at, None, "x"), (1, at, "x", None), (2, at, None, "x"), (2, at, None, "x"),
            (3, at, None, None), (3, at, "null", None)]
    df = spark.createDataFrame(rows, "key bigint, ts timestamp, a string, b string")
    found = {r.key: r.conflict for r in latest_by_key(df, ["key"], "ts").collect()}
    assert found == {1: True, 2: False, 3: True}


def test_the_aggregation_holds_one_whole_row(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "x")], "key bigint, ts timestamp, a string")
    plan = latest_by_key(df, ["key"], "ts")._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert aggregate.count("_row#") == 1
