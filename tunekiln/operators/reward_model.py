"""A reward model over hashed conversation features, fitted on preference pairs.

A reward is a weighted sum of features, and a pair is won with probability
sigmoid(chosen reward - rejected reward) (Bradley and Terry, 1952). Each pair is
shown to a logistic regression in both orders, with the two sides' features next
to each other. By symmetry the weights of the second half are then those of the
first with the opposite sign, so the first half alone rates one conversation.
Everything runs in Spark's own operators; the model has a fixed number of
weights, whatever the number of pairs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekiln.functions.masks import neg_log_sigmoid
from tunekiln.session import checkpoint_root

BUCKETS = 1 << 14
PENALTY = 0.02
STEPS = 25
#: Letters and digits in a row; Han characters count one by one.
WORD = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"


def _words(text: Column) -> Column:
    """Distinct words, both as split at white space and without punctuation."""
    text = F.coalesce(text, F.lit(""))
    return F.array_union(F.split(text, r"\s+"), F.regexp_extract_all(text, F.lit(WORD), 0))


def conversation_features(conversation: Column) -> Column:
    """What the model knows of a conversation: the words of its last message
    (the reply) and that message's length, the words before it, and the
    conversation as a whole, by which the model can tell any two apart."""
    reply = F.try_element_at(conversation, F.lit(-1))["content"]
    before = F.array_join(F.transform(F.slice(conversation, 1, F.greatest(
        F.size(conversation) - 1, F.lit(0))), lambda m: m["content"]), "\n")
    length = F.floor(F.log2(F.char_length(F.coalesce(reply, F.lit(""))) + 1)).cast("string")
    return F.concat(F.transform(_words(reply), lambda w: F.concat(F.lit("reply "), w)),
                    F.transform(_words(before), lambda w: F.concat(F.lit("before "), w)),
                    F.array(F.concat(F.lit("length "), length),
                            F.concat(F.lit("whole "), F.sha2(F.to_json(conversation), 256))))


def _hashers() -> list[HashingTF]:
    return [HashingTF(inputCol=side, outputCol=f"{side}_counts", numFeatures=BUCKETS, binary=True)
            for side in ("first", "second")]


def with_features(pairs: DataFrame) -> DataFrame:
    """The pairs with hashed features in place of both conversations.
    Splitting texts into words costs more than a fit's own work, and a fit reads
    its input several times, so features are computed once and checkpointed."""
    checkpoint_root(pairs.sparkSession)
    sides = pairs.withColumns({"first": conversation_features(F.col("chosen_full")),
                               "second": conversation_features(F.col("rejected_full"))})
    for hasher in _hashers():
        sides = hasher.transform(sides)
    return sides.drop("chosen_full", "rejected_full", "first", "second").checkpoint(eager=True)


def fit_reward_model(pairs: DataFrame, penalty: float = PENALTY) -> PipelineModel | None:
    """Fit on ``chosen_full`` and ``rejected_full``, or on pairs that already
    went through ``with_features``; None without pairs."""
    sides = pairs if "first_counts" in pairs.columns else with_features(pairs.select("chosen_full", "rejected_full"))
    if sides.isEmpty():
        return None
    c, r = F.col("first_counts"), F.col("second_counts")
    shown = sides.select(F.inline(F.array(
        F.struct(c.alias("first_counts"), r.alias("second_counts"), F.lit(1.0).alias("label")),
        F.struct(r.alias("first_counts"), c.alias("second_counts"), F.lit(0.0).alias("label")))))
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=["first_counts", "second_counts"], outputCol="features"),
        LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty, maxIter=STEPS,
                           tol=1e-4, rawPredictionCol="raw")]).fit(shown)
    return PipelineModel([*_hashers(), *fitted.stages])


def score_conversations(model: PipelineModel | None, rows: DataFrame, conversation_col: str,
                        reward_col: str = "reward") -> DataFrame:
    """Add the reward of a conversation (array of role and content). Equal
    conversations get equal rewards. Without a model all rewards are 0."""
    if model is None:
        return rows.withColumn(reward_col, F.lit(0.0))
    shown = rows.select(F.struct(*rows.columns).alias("row"),
                        conversation_features(F.col(conversation_col)).alias("first"),
                        F.array().cast("array<string>").alias("second"))
    return model.transform(shown).select("row.*", vector_to_array("raw")[1].alias(reward_col))


def reward_pairs(model: PipelineModel | None, pairs: DataFrame) -> DataFrame:
    """Add both rewards, the pair's ``loss`` and whether the chosen side has
    the higher reward (``correct``; a tie is not), and drop the conversations.
    Rewards are computed once and checkpointed."""
    scored = score_conversations(model, pairs, "chosen_full", "chosen_reward").drop("chosen_full")
    scored = score_conversations(model, scored, "rejected_full", "rejected_reward").drop("rejected_full")
    checkpoint_root(pairs.sparkSession)
    scored = scored.checkpoint(eager=True)
    gap = F.col("chosen_reward") - F.col("rejected_reward")
    return scored.withColumns({"loss": neg_log_sigmoid(gap), "correct": gap > 0})


def reward_report(scored: DataFrame) -> DataFrame:
    """Pairs, mean loss and accuracy per split."""
    return scored.groupBy("split").agg(F.count("*").alias("n_pairs"), F.avg("loss").alias("mean_loss"),
                                       F.avg(F.col("correct").cast("double")).alias("accuracy"))
