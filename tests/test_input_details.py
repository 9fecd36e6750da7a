"""Details of inputs that are easy to get wrong: number formats, model names,
complete scores of unknown pairs, and tables that change in place."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tunekiln.operators import ranking
from tunekiln.operators.evaluation import last_number
from tunekiln.session import table_version
from tunekiln.sources.eval_outputs import scan_eval_outputs


def test_only_groups_of_three_digits_belong_together(spark):
    df = spark.createDataFrame([("10,20",), ("so 1,234,567.5",), ("1,2345",), ("-7",)], "t string")
    assert [float(r[0]) for r in df.select(last_number(F.col("t"))).collect()] == [20, 1234567.5, 2345, -7]


def test_model_names_keep_organisation_and_plus(spark):
    root = tempfile.mkdtemp(prefix="tunekiln-evals-", dir="/tmp")
    folder = os.path.join(root, "allenai", "a+b-eval-xstest::default")
    os.makedirs(folder)
    with open(os.path.join(folder, "predictions.jsonl"), "w", encoding="utf-8") as f:
        f.write(json.dumps({"item_id": 1, "sample": 0, "output": "x"}) + "\n")
    row = scan_eval_outputs(spark, root).first()
    assert (row.model, row.task) == ("allenai/a+b", "xstest::default")


def test_no_prefix_keeps_the_whole_table(spark):
    assert ranking.take_prefix(spark.range(50), None, "id").count() == 50


def test_version_follows_the_table(spark):
    path = tempfile.mkdtemp(prefix="tunekiln-version-", dir="/tmp") + "/t.parquet"
    spark.range(3).write.parquet(path)
    first = table_version(spark, path)
    assert table_version(spark, path) == first
    spark.range(3).write.mode("append").parquet(path)
    assert table_version(spark, path) != first
