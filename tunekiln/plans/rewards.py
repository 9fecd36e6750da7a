"""Reward-model jobs over ``pref_pairs``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.operators import pairs, ranking, reward_model
from tunekiln.plans.dpo import clean_pair_rows
from tunekiln.session import checkpoint_root, table_version, work_dir
from tunekiln.sources.tables import table_path


def split_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean pair: ``pair_id``, ``source``, ``split`` and both whole
    conversations. Computed once, since fits read it many times."""
    checkpoint_root(spark)
    clean = clean_pair_rows(spark, tables_dir).rows.checkpoint(eager=True)
    split = ranking.train_val_split(clean.select("pair_id", "source"), "pair_id")
    return (pairs.normalize_pairs(clean).drop("prompt").join(split, "pair_id")
            .select("pair_id", "source", "split", "chosen_full", "rejected_full").checkpoint(eager=True))


def run_reward_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a reward model on the training pairs and rate both sides of every
    pair. The model (``PipelineModel``), the rated pairs and a report per split
    are saved below the checkpoint folder."""
    rows = split_conversations(spark, tables_dir)
    model = reward_model.fit_reward_model(rows.where("split = 'train'"))
    out = work_dir(spark, "reward_model", table_version(spark, table_path(tables_dir, "pref_pairs")))
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    reward_model.reward_pairs(model, rows).select(
        "pair_id", "split", "chosen_reward", "rejected_reward", "loss", "correct") \
        .write.mode("overwrite").parquet(f"{out}/pairs")
    scored = spark.read.parquet(f"{out}/pairs")
    reward_model.reward_report(scored).write.mode("overwrite").parquet(f"{out}/report")
    return scored


def run_preference_source_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How validation pairs of each source fare under a reward model of all
    sources and under one that never saw ``left_out``. One fit per source; all
    fits share the features of the training pairs."""
    rows = split_conversations(spark, tables_dir)
    train, val = reward_model.with_features(rows.where("split = 'train'")), rows.where("split = 'val'")

    def results(model, suffix: str) -> DataFrame:
        return reward_model.reward_pairs(model, val).groupBy(F.col("source").alias("tested")).agg(
            F.count("*").alias("n_pairs"), F.avg(F.col("correct").cast("double")).alias(f"accuracy_{suffix}"),
            F.avg("loss").alias(f"loss_{suffix}"))

    base = results(reward_model.fit_reward_model(train), "with").checkpoint(eager=True)
    parts = []
    for row in rows.select("source").distinct().orderBy("source").collect():
        left_out = F.lit(row["source"]).cast("string")
        model = reward_model.fit_reward_model(train.where(~F.col("source").eqNullSafe(left_out)))
        without = results(model, "without").drop("n_pairs").withColumnRenamed("tested", "_tested")
        part = base.join(without, F.col("tested").eqNullSafe(F.col("_tested"))).drop("_tested")
        if model is None:
            part = part.withColumns({c: F.lit(None).cast("double") for c in ("accuracy_without", "loss_without")})
        parts.append(part.select(left_out.alias("left_out"), "*").checkpoint(eager=True))
    if not parts:
        return base.select(F.lit(None).cast("string").alias("left_out"), "*", *[
            F.lit(None).cast("double").alias(c) for c in ("accuracy_without", "loss_without")])
    return reduce(DataFrame.unionByName, parts)
