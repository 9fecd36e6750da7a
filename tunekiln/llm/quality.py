"""Document quality from two classifiers that teach each other.

One classifier sees what the text looks like (symbols, capitals, digits, word
length, repetition); the other sees only facts about the page (source, language,
length, line structure). In every round each one labels documents that it is
sure of, and the other learns from them too (co-training, Blum and Mitchell,
1998). At the end a third regression, fitted on labelled documents that neither
has seen, calibrates both views and combines them into one score.

Fitting uses at most ``MAX_ROWS`` labelled documents, chosen by hash, and all
unlabelled ones, so that rare sources and languages are learned too. Every
document is scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.llm.tables import WHITE_SPACE, read, save, text_or_empty

MAX_ROWS = 20_000
ROUNDS = 2
SURE = 0.95
CONTENT = ["symbols", "capitals", "digits", "word_length", "distinct_words"]
PAGE = ["source", "lang", "log_chars", "line_chars"]


def view_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the features of both views. Null texts count as empty,
    null sources and languages as a value of their own."""
    text = text_or_empty(text_col)
    size = F.greatest(F.char_length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.char_length(F.regexp_replace("text", pattern, "")) / F.col("size")

    words = F.split(F.trim(F.translate(F.col("text"), WHITE_SPACE, " " * len(WHITE_SPACE))), " +")
    label = [F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in ("source", "lang")]
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), size.alias("size"), *label)
            .withColumn("words", words)
            .select("id", "source", "lang", share(r"[\p{L}\p{N}\s]+").alias("symbols"),
                    share(r"[^\p{Lu}]+").alias("capitals"), share(r"[^\p{N}]+").alias("digits"),
                    (F.least(F.col("size") / F.size("words"), F.lit(50)) / 10).alias("word_length"),
                    (F.size(F.array_distinct("words")) / F.size("words")).alias("distinct_words"),
                    (F.log("size") / 10).alias("log_chars"),
                    (F.log(F.col("size") / F.size(F.split("text", "\n"))) / 10).alias("line_chars")))


def _fit(rows: DataFrame, columns: list[str], prefix: str) -> PipelineModel:
    hashed = FeatureHasher(inputCols=columns, outputCol=f"{prefix}_features", numFeatures=256)
    model = LogisticRegression(featuresCol=f"{prefix}_features", labelCol="label", maxIter=30,
                               regParam=0.001, probabilityCol=prefix, rawPredictionCol=f"{prefix}_raw",
                               predictionCol=f"{prefix}_class")
    return Pipeline(stages=[hashed, model]).fit(rows)


def _sure(model: PipelineModel, pool: DataFrame, prefix: str) -> DataFrame:
    """Rows of the pool that the model is sure of, labelled by it."""
    p = vector_to_array(prefix)[1]
    return (model.transform(pool).where((p >= SURE) | (p <= 1 - SURE))
            .select(*pool.columns, (p >= SURE).cast("double").alias("label")))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(id, ``score``, ``predicted``) for every row of ``docs``, which also
    has ``source`` and ``lang``.

    ``score`` is the probability of label 1. Null labels are ignored; an id
    with several labels counts as 1 only if all say so. Without labels of both
    classes the score is null. Other columns are left out.
    """
    rows = save(view_features(docs, id_col, text_col), "quality-features")
    known = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).cast("double").alias("label")))
    turn = F.xxhash64("id")
    taught = save(rows.join(known.orderBy(turn, "id").limit(MAX_ROWS), "id"), "labelled")
    ready = taught.select("label").distinct().count() == 2
    if not ready:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("score"),
                           F.lit(None).cast("int").alias("predicted"))
    seen, kept = taught.where(turn % 4 != 0), taught.where(turn % 4 == 0)
    if seen.select("label").distinct().count() < 2:  # few labels: learn from all of them
        seen = taught
    pool = save(rows.join(known, "id", "left_anti").where(F.col("id").isNotNull()), "unlabelled")
    for_content, for_page = [seen], [seen]
    for _ in range(ROUNDS):
        content = _fit(reduce(DataFrame.unionByName, for_content), CONTENT, "content")
        page = _fit(reduce(DataFrame.unionByName, for_page), PAGE, "page")
        for_content = [seen, save(_sure(page, pool, "page"), "sure-by-page")]
        for_page = [seen, save(_sure(content, pool, "content"), "sure-by-content")]
    content = _fit(reduce(DataFrame.unionByName, for_content), CONTENT, "content")
    page = _fit(reduce(DataFrame.unionByName, for_page), PAGE, "page")

    def both(table: DataFrame) -> DataFrame:
        return page.transform(content.transform(table)).withColumns({
            "content_odds": vector_to_array("content_raw")[1], "page_odds": vector_to_array("page_raw")[1]})

    joint = Pipeline(stages=[
        VectorAssembler(inputCols=["content_odds", "page_odds"], outputCol="odds"),
        LogisticRegression(featuresCol="odds", labelCol="label", regParam=0.001)])
    held = both(kept if kept.select("label").distinct().count() == 2 else taught)
    scored = joint.fit(held.select("content_odds", "page_odds", "label")).transform(
        both(rows).select("id", "content_odds", "page_odds"))
    score = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_col), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
