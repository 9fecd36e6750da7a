"""Raw-file readers and the Python scoring path."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from tunekiln.operators.sft import truncate_tokens
from tunekiln.sources.logs import read_console_logs, scan_training_log, training_log_steps


def test_console_logs_round_trip(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"logs-{uuid.uuid4().hex}")
    os.makedirs(root)
    # Made-up console output of two runs.
    runs = {"sft-a": ["--- Starting Epoch 1/1 ---", "Step 0 | Loss: 1.0000 | LR: 2.00e-05",
                      "", "[Checkpoint] Saving", "Step 1 | Loss: 0.5000 | LR: 2.00e-05"],
            "dpo-b": ["--- Starting Epoch 1/1 ---",
                      "Step 0 | Loss: 0.6931 | Margin: 0.0000 | Acc: 0.50 | LR: 5.00e-07"]}
    for run, lines in runs.items():
        with open(os.path.join(root, f"{run}.log"), "w") as fh:
            fh.write("\n".join(lines))
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not a log")
    lines = read_console_logs(spark, root)
    got = sorted((r.run_id, r.line_no, r.line) for r in lines.collect())
    want = sorted((run, i + 1, line) for run, ls in runs.items() for i, line in enumerate(ls))
    assert got == want
    steps = training_log_steps(lines.withColumn("written_at", F.current_timestamp()))
    assert steps.count() == 3
    scanned = scan_training_log(spark, root)
    assert sorted(scanned.collect()) == sorted(steps.collect())


def test_one_log_is_read_by_several_tasks(spark, scratch_dir):
    """Made-up logs with blank lines, carriage returns and lines of very
    different length, split every 2,000 bytes."""
    root = os.path.join(scratch_dir, f"logs-{uuid.uuid4().hex}")
    os.makedirs(root)
    runs = {"long": ["x" * (k * 37 % 301) + ("\r" if k % 5 == 0 else "") for k in range(900)],
            "huge line": ["a", "b" * 9000, "", "c"], "short": ["only"], "empty": []}
    for run, lines in runs.items():
        with open(os.path.join(root, f"{run}.log"), "w", newline="") as fh:
            fh.writelines(line + "\n" for line in lines)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2000")
    try:
        lines = read_console_logs(spark, root)
        tasks = {r.task for r in lines.where("run_id = 'long'").select(F.spark_partition_id().alias("task")).collect()}
        got = sorted((r.run_id, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set(setting, before)
    assert len(tasks) > 10
    assert got == sorted((run, i + 1, line) for run, ls in runs.items() for i, line in enumerate(ls))


def test_truncate_tokens(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],)], "ids array<int>")
    assert truncate_tokens(df, ("ids",), 2).first().ids == [1, 2]
