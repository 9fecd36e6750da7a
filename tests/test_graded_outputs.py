"""Jobs on graded benchmark outputs, and submission files, on made-up rows."""

from __future__ import annotations

import glob
import json
import os

import pytest
from tunekiln.sinks import versions
from tunekiln.sinks.submissions import write_submission_bundle

PREDS = "model string, task string, item_id long, sample int, output string, created_at timestamp"


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [("a", 1, 0, "yes", True), ("a", 1, 1, "no", False), ("b", 1, 0, "yes", False), ("b", 1, 1, "yes ", True),
            ("a", 2, 0, "x", True), ("b", 2, 0, "x", False), ("a", 3, 0, "x", False), ("b", 4, 0, "", False),
            ("b", 4, 1, "y", True)]
    return spark.createDataFrame([(m, "mbpp", i, s, t, ok, f"prompt {i}") for m, i, s, t, ok in rows],
                                 "model string, task string, item_id long, sample int, output string, "
                                 "success boolean, prompt string")


def test_submission_bundle(spark, scratch_dir):
    rows = [("org/m", "gsm8k", 1, 0, " ü\n"), ("org/m", "gsm8k", 2, 0, None), ("Org/m", "gsm8k", 1, 0, "1"),
            ("Org/m", "gsm8k", 2, 0, "2"), ("org_m", "harmbench::default", 7, 0, "no"), ("org_m", "xstest", 8, 0, "x")]
    preds = spark.sql("SELECT timestamp'2026-01-02 03:04:05.000006' AS created_at").crossJoin(
        spark.createDataFrame(rows, "model string, task string, item_id long, sample int, output string"))
    items = spark.createDataFrame([(1, "gsm8k"), (2, "gsm8k"), (7, "harmbench::default")], "item_id long, task string")
    path = f"{scratch_dir}/bundle"
    for _ in range(2):
        report = write_submission_bundle(preds, items, path).collect()
    assert len(report) == 12
    got = {(r.model, r.file.split("-")[0]): (r.n_rows, r.n_missing, r.complete) for r in report}
    assert got["org/m", "gsm8k"] == (2, 1, False) and got["Org/m", "gsm8k"] == (2, 0, True)
    assert got["org_m", "harmbench"] == (1, 0, True) and got["org_m", "gsm8k"] == (0, 2, False)
    assert got["org_m", "mbpp"] == (0, 0, True)
    folder = versions.current_output(spark, path)
    assert len(glob.glob(f"{folder}/*/*.jsonl")) == 12
    assert len({r.folder.lower() for r in report}) == 3
    for r in report:
        with open(os.path.join(folder, r.folder, r.file), encoding="utf-8") as f:
            lines = [json.loads(line) for line in f]
        assert len(lines) == r.n_rows and all(line["model"] == r.model for line in lines)
        if (r.model, r.file) == ("org/m", "gsm8k-predictions.jsonl"):
            assert [line["output"] for line in lines] == [" ü\n", None]


def test_stopped_write_leaves_the_old_output(spark, scratch_dir):
    path = f"{scratch_dir}/replaced"
    with pytest.raises(FileNotFoundError):
        versions.current_output(spark, path)
    versions.replace_output(spark, path, lambda folder: spark.range(3).write.parquet(folder))

    def stops(folder):
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        versions.replace_output(spark, path, stops)
    assert spark.read.parquet(versions.current_output(spark, path)).count() == 3
    versions.replace_output(spark, path, lambda folder: spark.range(5).write.parquet(folder))
    assert spark.read.parquet(versions.current_output(spark, path)).count() == 5
