"""Streaming versions of the chat-record, step-loss, math-grading and
log-parsing jobs. Each ``start_*`` returns a running StreamingQuery that
writes below ``out_dir`` (its stream checkpoint included); each ``read_*``
returns the job's current result from what has been committed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.operators import evaluation, metrics, sft
from tunekiln.operators.dedup import (latest_by_key, merge_summaries, revision_summary,
                                      row_digest, unpack_summary)
from tunekiln.schemas import EVAL_PREDICTIONS, RUN_LOG_LINES, SFT_CHATS, STEP_METRICS
from tunekiln.sources.chats import validate_current
from tunekiln.sources.logs import EPOCH_START_PATTERN, STEP_PATTERN, training_log_steps
from tunekiln.sinks.files import is_committed
from tunekiln.streaming.parts import add_part, committed_parts, read_parts, run_stream


def _start(spark: SparkSession, schema, source_dir: str, out_dir: str, max_files: int | None,
           available_now: bool, summarize: Callable[[DataFrame], DataFrame],
           merge: Callable[[DataFrame], DataFrame]):
    """Summarize every micro-batch into a part of the job's state. A table
    without rows is written first, for readers that come before any batch."""
    if not is_committed(spark, f"{out_dir}/empty"):
        summarize(spark.createDataFrame([], schema)).write.mode("overwrite").parquet(f"{out_dir}/empty")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_part(summarize(batch), f"{out_dir}/state", batch_id, merge)

    return run_stream(reader.parquet(source_dir), on_batch, f"{out_dir}/_checkpoint", available_now)


def _state(spark: SparkSession, out_dir: str) -> DataFrame:
    if committed_parts(spark, f"{out_dir}/state"):
        return read_parts(spark, f"{out_dir}/state")
    return spark.read.parquet(f"{out_dir}/empty")


# Chats -> supervised records, upserted by chat_id.

RECORD_COLUMNS = ["input_ids", "target_tokens", "weights", "n_tokens"]


def _chat_versions(batch: DataFrame) -> DataFrame:
    """Per chat, its latest revision in the batch as a digest and its record
    (null when the revision is invalid). Only the batch's chats are tokenized.
    The empty digest, below all others, marks a conflict for good."""
    current = latest_by_key(batch.select(*SFT_CHATS.fieldNames()), ["chat_id"], "ingested_at")
    labelled = sft.supervised_tokens(validate_current(current).rows)
    records = sft.sft_records(labelled).join(labelled.select("chat_id", "n_tokens"), "chat_id").select(
        "chat_id", F.struct(*RECORD_COLUMNS).alias("record"))
    payload = [c for c in SFT_CHATS.fieldNames() if c not in ("chat_id", "ingested_at")]
    rows = current.withColumn("version", row_digest(F.struct(*payload))).join(records, "chat_id", "left")
    version = F.struct("version", "record")
    clash = F.struct(F.lit("").alias("version"), F.col("record"))
    return rows.select("chat_id", "ingested_at", F.when(F.col("conflict"), clash).otherwise(version)
                       .alias("_lo"), version.alias("_hi"))


def _merge_chats(parts: DataFrame) -> DataFrame:
    return merge_summaries(parts, ["chat_id"], "ingested_at")


def start_chat_records(spark: SparkSession, source_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    return _start(spark, SFT_CHATS, source_dir, out_dir, max_files_per_trigger, available_now,
                  _chat_versions, _merge_chats)


def read_chat_records(spark: SparkSession, out_dir: str) -> DataFrame:
    chats = _merge_chats(_state(spark, out_dir))
    return chats.where("_lo.version = _hi.version and _lo.record is not null").select(
        "chat_id", "_lo.record.*")


# Step metrics -> per-epoch loss totals of supervised runs.

STEP_KEYS = ["run_id", "epoch", "step"]


def _merge_steps(parts: DataFrame) -> DataFrame:
    return merge_summaries(parts, STEP_KEYS, "logged_at")


def start_step_loss(spark: SparkSession, source_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    def summarize(batch: DataFrame) -> DataFrame:
        return revision_summary(batch.where(F.col("run_id").startswith("sft-")), STEP_KEYS,
                                "logged_at", ["n_rows", "n_tokens", "metrics"])

    return _start(spark, STEP_METRICS, source_dir, out_dir, max_files_per_trigger, available_now,
                  summarize, _merge_steps)


def read_step_loss(spark: SparkSession, out_dir: str) -> DataFrame:
    current = unpack_summary(_merge_steps(_state(spark, out_dir)), STEP_KEYS, "logged_at", STEP_METRICS)
    return metrics.epoch_loss_summary(metrics.loss_from_current(current))


# Math predictions -> per-model accuracy.

PREDICTION_KEYS = ["model", "task", "item_id", "sample"]


def _merge_predictions(parts: DataFrame) -> DataFrame:
    return merge_summaries(parts, PREDICTION_KEYS, "created_at")


def start_math_grades(spark: SparkSession, source_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    def summarize(batch: DataFrame) -> DataFrame:
        return revision_summary(batch.where(F.col("task") == "gsm8k"), PREDICTION_KEYS,
                                "created_at", ["output"])

    return _start(spark, EVAL_PREDICTIONS, source_dir, out_dir, max_files_per_trigger, available_now,
                  summarize, _merge_predictions)


def read_math_grades(spark: SparkSession, out_dir: str, items: DataFrame) -> DataFrame:
    """Per model, the graded outputs and the share that is correct. Outputs
    are graded here, so one that later conflicts is no longer counted."""
    current = unpack_summary(_merge_predictions(_state(spark, out_dir)), PREDICTION_KEYS,
                             "created_at", EVAL_PREDICTIONS)
    graded = evaluation.math_exact_match(current.where(~F.col("conflict")), items)
    return graded.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_graded"),
        (F.count_if("correct") / F.count(F.lit(1))).alias("accuracy"))


# Console lines -> per-step rows.

def start_log_steps(spark: SparkSession, source_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Only epoch-start and step lines are kept. They are parsed on reading,
    so a late epoch line still re-assigns the steps after it."""
    def summarize(batch: DataFrame) -> DataFrame:
        wanted = F.col("line").rlike(STEP_PATTERN) | F.col("line").rlike(EPOCH_START_PATTERN)
        return batch.where(wanted).select("run_id", "line_no", "line").distinct()

    return _start(spark, RUN_LOG_LINES, source_dir, out_dir, max_files_per_trigger, available_now,
                  summarize, DataFrame.distinct)


def read_log_steps(spark: SparkSession, out_dir: str) -> DataFrame:
    return training_log_steps(_state(spark, out_dir))
