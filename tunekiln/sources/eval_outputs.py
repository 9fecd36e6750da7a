"""Benchmark outputs: the current prediction per (model, task, item, sample),
scans of prediction files left by evaluation runs, and their verdicts."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.operators.dedup import latest_by_key
from tunekiln.schemas import EVAL_PREDICTIONS
from tunekiln.session import checkpoint_root

PREDICTION_KEY = ("model", "task", "item_id", "sample")
FOLDER_SEPARATOR = "-eval-"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Latest(NamedTuple):
    rows: DataFrame
    conflicts: DataFrame


def latest_predictions(predictions: DataFrame, materialize: bool = False) -> Latest:
    """One row per (model, task, item_id, sample): the latest ``created_at``
    wins; exact repeats count once; a key whose latest time is shared by
    different outputs is dropped and reported. Output text is unchanged and
    task names are kept whole, '::' suffix included.

    With ``materialize`` the current rows are checkpointed once, for jobs that
    read both results."""
    cur = latest_by_key(predictions.select(*EVAL_PREDICTIONS.fieldNames()),
                        list(PREDICTION_KEY), "created_at", ["output"])
    if materialize:
        checkpoint_root(predictions.sparkSession)
        cur = cur.checkpoint(eager=True)
    rows = cur.where(~F.col("conflict")).select(*EVAL_PREDICTIONS.fieldNames())
    conflicts = cur.where(F.col("conflict")).select(*PREDICTION_KEY, "created_at")
    return Latest(rows, conflicts)


PREDICTION_FILE_SCHEMA = T.StructType([
    f for f in EVAL_PREDICTIONS.fields if f.name not in ("model", "task")])


METRIC_FILE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

#: What a run folder holds: per-instance predictions and per-task metrics.
OUTPUT_KINDS = {
    "predictions": ("*predictions*.jsonl", PREDICTION_FILE_SCHEMA),
    "metrics": ("*metrics*.json", METRIC_FILE_SCHEMA),
}


def scan_eval_kind(spark: SparkSession, root: str, kind: str = "predictions") -> DataFrame:
    """``scan_eval_outputs`` with the file pattern and schema of one kind of
    output file ('predictions' or 'metrics')."""
    file_glob, schema = OUTPUT_KINDS[kind]
    return scan_eval_outputs(spark, root, file_glob, schema)


def scan_eval_outputs(spark: SparkSession, root: str, file_glob: str = "*.jsonl",
                      schema: T.StructType = PREDICTION_FILE_SCHEMA) -> DataFrame:
    """Read every prediction file below ``root`` whose name matches
    ``file_glob``, tagging rows with model and task from the folder that holds
    the file, named ``<model>-eval-<task>`` (the task is everything after the
    last '-eval-', '::' included). The model is all of the folder's path below
    ``root``, so a name such as ``organisation/model`` is kept whole.

    Folder names may contain ':' which breaks path globbing, so the scan uses
    ``recursiveFileLookup`` with a file-name filter instead of a glob.
    """
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", file_glob)
          .option("timestampFormat", TIMESTAMP_FORMAT)
          .json(root)
          .withColumn("_path", F.col("_metadata.file_path")))
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    top = re.escape(urlsplit(root).path.strip("/"))
    folder = F.regexp_extract(path, f"(?s){top}/+(.*)/[^/]*$", 1)
    # Greedy first group: the split is at the last separator.
    pattern = "(?s)^(.*)" + FOLDER_SEPARATOR + "([^/]*)$"
    model = F.regexp_extract(folder, pattern, 1)
    task = F.regexp_extract(folder, pattern, 2)
    names = [f.name for f in schema.fields]
    return df.where(folder.rlike(pattern)).select(
        model.alias("model"), task.alias("task"), *names)
