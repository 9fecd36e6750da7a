"""Analyses of parsed training logs against themselves and against the
trainer's step metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekiln.sources.logs import logged_epoch_averages


def _nan_equal(a, b):
    return (F.isnan(a) & F.isnan(b)) | (~F.isnan(a) & ~F.isnan(b) & (a == b))


def logged_epoch_summary(lines: DataFrame, steps: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Per (run, epoch) with a summary line: the logged average, the mean of
    the logged step losses, the step count, and ``differs`` (beyond
    ``tolerance``; two NaNs agree, one NaN differs)."""
    means = steps.groupBy("run_id", "epoch").agg(
        F.avg("loss").alias("step_mean"), F.count(F.lit(1)).alias("n_steps"))
    joined = logged_epoch_averages(lines).join(means, ["run_id", "epoch"], "left")
    a, b = F.col("logged_avg"), F.col("step_mean")
    differs = (F.when(F.isnan(a) & F.isnan(b), F.lit(False))
                .when(F.isnan(a) | F.isnan(b), F.lit(True))
                .otherwise(F.abs(a - b) > tolerance))
    return joined.select("run_id", F.col("epoch").cast("int"), "logged_avg", "step_mean",
                         F.coalesce("n_steps", F.lit(0)).cast("bigint").alias("n_steps"),
                         differs.alias("differs"))


def logged_lr_audit(steps: DataFrame) -> DataFrame:
    """Per run: steps, steps logged at the base rate (the rate of the first
    step row), the first step of epoch 0 with another rate, and the range of
    logged rates."""
    base = steps.groupBy("run_id").agg(F.min_by("lr", F.struct("epoch", "step")).alias("_base"))
    joined = steps.join(base, "run_id")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count_if(F.col("lr") == F.col("_base")).alias("at_base"),
        F.min(F.when((F.col("epoch") == 0) & (F.col("lr") != F.col("_base")), F.col("step")))
         .alias("first_change_step"),
        F.max("lr").alias("max_lr"),
        F.min("lr").alias("min_lr"))


def log_metrics_reconcile(steps: DataFrame, batch_loss: DataFrame, decimals: int = 4) -> DataFrame:
    """Per run: steps found in both the console log and the trainer metrics,
    in only one of them, and steps whose logged loss differs from the
    computed loss rounded to ``decimals`` (NaN equals NaN)."""
    key = ["run_id", "epoch", "step"]
    log = steps.select(*key, F.col("loss").alias("_logged"), F.lit(True).alias("_in_log"))
    met = batch_loss.select(*key, F.col("loss").alias("_computed"), F.lit(True).alias("_in_met"))
    both = log.join(met, key, "full_outer")
    in_both = F.col("_in_log").isNotNull() & F.col("_in_met").isNotNull()
    logged, computed = F.col("_logged"), F.round(F.col("_computed"), decimals)
    same = F.coalesce(_nan_equal(logged, computed)
                      | (F.abs(logged - computed) < F.lit(10.0 ** -(decimals + 4))),
                      logged.isNull() & computed.isNull())
    return both.groupBy("run_id").agg(
        F.count_if(in_both).alias("both"),
        F.count_if(F.col("_in_log").isNotNull() & F.col("_in_met").isNull()).alias("log_only"),
        F.count_if(F.col("_in_log").isNull() & F.col("_in_met").isNotNull()).alias("metrics_only"),
        F.count_if(in_both & ~same).alias("mismatched"))
