"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the tables folder, and returns a DataFrame. All stages but the last return
documents with their columns unchanged. A stage's result must be written before
the next stage starts, which deletes the work tables of the one before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps
from threading import local

from pyspark.sql import DataFrame, SparkSession

from tunekiln.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from tunekiln.llm.tables import collect_saved, read, remove_saved
from tunekiln.llm.tokens import tokenizer_file
from tunekiln.session import work_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_run = local()  # work tables of this thread's last stage


def stage(work: Stage) -> Stage:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_saved(spark, getattr(_run, "tables", []))
        with collect_saved() as _run.tables:
            return work(spark, docs, sf_dir)

    return run_stage


@stage
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores as toxic."""
    weights = toxicity.fit_weights(toxicity.labelled_sample(docs, read(spark, sf_dir, "labels")))
    return toxicity.drop_toxic(docs, weights)


@stage
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return exact_dedup.drop_copies(docs)


@stage
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


@stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and place its pieces in 2,048-token sequences."""
    return packing.best_fit_pack(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near-copy dedup", remove_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Every stage's result is
    written to the shared work area and read back by the next."""
    docs = read(spark, sf_dir, "documents")
    folder = work_dir(spark, "llm", f"corpus-{uuid.uuid4().hex}")
    for k, (_, work) in enumerate(STAGES):
        work(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
