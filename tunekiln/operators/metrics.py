"""Preference-loss metrics from sequence scores, and supervised batch losses
and epoch totals from the trainer's step metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekiln.functions.masks import neg_log_sigmoid, strictly_greater
from tunekiln.operators.dedup import latest_by_key

NAN = float("nan")


def _scores_wide(seq_scores: DataFrame) -> DataFrame:
    """One row per pair with the four sequence scores; pairs missing one are
    dropped."""
    aggs = []
    for side in ("chosen", "rejected"):
        for model in ("policy", "frozen"):
            here = (F.col("side") == side) & (F.col("model") == model)
            aggs.append(F.first(F.when(here, F.col("score")), ignorenulls=True)
                        .alias(f"{model}_{side}"))
            aggs.append(F.max(here.cast("int")).alias(f"_has_{model}_{side}"))
            if "active" in seq_scores.columns:
                aggs.append(F.first(F.when(here, F.col("active")), ignorenulls=True)
                            .alias(f"{model}_{side}_active"))
    wide = seq_scores.groupBy("pair_id").agg(*aggs)
    complete = F.lit(True)
    for side in ("chosen", "rejected"):
        for model in ("policy", "frozen"):
            complete = complete & (F.col(f"_has_{model}_{side}") == 1)
    return wide.where(complete)


def dpo_pair_metrics(seq_scores: DataFrame, beta: float = 0.1) -> DataFrame:
    """Per pair: ``chosen_ratio`` and ``rejected_ratio`` (policy minus frozen
    score), ``margin`` = beta * (chosen - rejected), ``loss`` =
    -log(sigmoid(margin)) without overflow, and ``correct`` (chosen ratio
    strictly greater; false on a tie or NaN). NaN gives NaN margin and loss."""
    wide = _scores_wide(seq_scores)
    c = F.col("policy_chosen") - F.col("frozen_chosen")
    r = F.col("policy_rejected") - F.col("frozen_rejected")
    out = wide.select("pair_id", *[x for x in wide.columns if x.endswith("_active")],
                      c.alias("chosen_ratio"), r.alias("rejected_ratio"))
    margin = F.lit(beta) * (F.col("chosen_ratio") - F.col("rejected_ratio"))
    out = out.withColumn("margin", margin)
    return out.withColumn("loss", neg_log_sigmoid(F.col("margin"))).withColumn(
        "correct", strictly_greater(F.col("chosen_ratio"), F.col("rejected_ratio")))


def dpo_group_metrics(pair_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Means over any grouping: ``n_pairs``, ``mean_loss``, ``accuracy``,
    ``mean_margin``, and ``mean_active`` (mean of the chosen and rejected
    active tokens under the policy). NaN rows propagate into the means."""
    return pair_metrics.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("loss").alias("mean_loss"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("margin").alias("mean_margin"),
        F.avg((F.col("policy_chosen_active") + F.col("policy_rejected_active")) / 2)
         .alias("mean_active"))


def dpo_metrics(seq_scores: DataFrame, beta: float = 0.1,
                by: Sequence[str] | None = None) -> DataFrame:
    """Preference metrics per pair (``by`` None) or averaged over the
    ``by`` columns, which ``seq_scores`` must carry per pair."""
    if by is None:
        return dpo_pair_metrics(seq_scores, beta)
    keys = seq_scores.select("pair_id", *by).dropDuplicates(["pair_id"])
    per_pair = dpo_pair_metrics(seq_scores.select("pair_id", "side", "model", "score", "active"),
                                beta)
    return dpo_group_metrics(per_pair.join(keys, "pair_id"), by)


def dpo_batch_metrics(pair_metrics: DataFrame) -> DataFrame:
    """Per (epoch, step): ``n_pairs``, mean ``loss``, ``accuracy``, mean
    ``margin`` and ``running_loss`` (sum of batch losses up to this step).
    The running sum is a window over batch rows, one row per 64 pairs."""
    per_batch = pair_metrics.groupBy("epoch", "step").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("loss").alias("loss"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("margin").alias("margin"))
    return running_sum(per_batch, ["epoch"], "step", "loss", "running_loss")


RUNNING_BLOCK = 1024


def running_sum(df: DataFrame, partition_by: Sequence[str], order_by: str, value: str,
                out: str, block: int = RUNNING_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same
    ``partition_by`` group up to this row in ``order_by`` (an integer key,
    unique within the group); nulls are skipped, NaN carries forward.

    A window over a whole group would put the group in one task. Instead rows
    are cut into blocks of ``block`` consecutive keys: each block gets its own
    running window, and block totals get a running sum over a table
    ``block`` times smaller, joined back on (group, block).
    """
    part = list(partition_by)
    blk = F.floor(F.col(order_by) / F.lit(block)).alias("_blk")
    keyed = df.withColumn("_blk", blk)
    totals = keyed.groupBy(*part, "_blk").agg(F.sum(value).alias("_blk_sum"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_blk", F.sum("_blk_sum").over(before).alias("_offset"))
    inside = Window.partitionBy(*part, "_blk").orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, 0)
    local = keyed.withColumn("_local", F.sum(value).over(inside))
    joined = local.join(offsets, [*part, "_blk"], "left")
    total = F.when(F.col("_offset").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_offset"), F.lit(0.0)) + F.coalesce(F.col("_local"), F.lit(0.0)))
    return joined.select(*df.columns, total.cast("double").alias(out))


def current_step_metrics(metrics: DataFrame, run_prefix: str) -> DataFrame:
    """Step metrics of runs starting with ``run_prefix``: exact repeats once,
    and the latest ``logged_at`` per (run_id, epoch, step)."""
    rows = metrics.where(F.col("run_id").startswith(run_prefix))
    return latest_by_key(rows.select("run_id", "epoch", "step", "n_rows", "n_tokens",
                                     "metrics", "logged_at"),
                         ["run_id", "epoch", "step"], "logged_at")


def sft_batch_loss(metrics: DataFrame, run_prefix: str = "sft-") -> DataFrame:
    """Loss per supervised token: ``loss:sum`` / n_tokens when tokens were
    counted and the key exists; otherwise the sum of all metric values over
    the batch's rows (``used_fallback``). NaN propagates."""
    return loss_from_current(current_step_metrics(metrics, run_prefix))


def loss_from_current(cur: DataFrame) -> DataFrame:
    """The per-token batch loss of current step-metric rows."""
    direct = (F.col("n_tokens") > 0) & F.map_contains_key("metrics", "loss:sum")
    direct = F.coalesce(direct, F.lit(False))
    total = F.aggregate(F.map_values("metrics"), F.lit(0.0), lambda s, x: s + x)
    loss = F.when(direct, F.col("metrics")["loss:sum"] / F.col("n_tokens")).otherwise(
        F.try_divide(total, F.col("n_rows")))
    return cur.select("run_id", "epoch", "step", loss.alias("loss"), (~direct).alias("used_fallback"))


def dpo_batch_loss(metrics: DataFrame, run_prefix: str = "dpo-") -> DataFrame:
    """The trainer's reported preference loss per batch (``loss:sum``, which
    is a mean); null when the key is missing."""
    cur = current_step_metrics(metrics, run_prefix)
    return cur.select("run_id", "epoch", "step",
                      F.try_element_at("metrics", F.lit("loss:sum")).alias("loss"))


def epoch_loss(batch_loss: DataFrame) -> DataFrame:
    """``running_loss``: the sum of batch losses up to each step within its
    (run, epoch), nulls ignored, NaN carried forward."""
    return running_sum(batch_loss.select("run_id", "epoch", "step", "loss"),
                       ["run_id", "epoch"], "step", "loss", "running_loss")


def epoch_loss_summary(batch_loss: DataFrame) -> DataFrame:
    """Per (run, epoch): ``n_batches``, ``total_loss`` and the unweighted
    ``mean_loss`` = total_loss / n_batches."""
    return batch_loss.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("loss").alias("total_loss")).withColumn(
        "mean_loss", F.col("total_loss") / F.col("n_batches"))


def dpo_step_report(metrics: DataFrame, run_prefix: str = "dpo-") -> DataFrame:
    """Per (run, epoch): ``n_steps`` and unweighted means of the trainer's
    loss, accuracy and margin; a step without a key is left out of that
    mean."""
    cur = current_step_metrics(metrics, run_prefix)
    def key(name: str):
        return F.try_element_at("metrics", F.lit(name))
    return cur.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(key("loss:sum")).alias("mean_loss"),
        F.avg(key("accuracy")).alias("mean_accuracy"),
        F.avg(key("margin")).alias("mean_margin"))
