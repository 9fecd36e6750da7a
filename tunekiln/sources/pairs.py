"""Preference pairs: scan with layout detection, keep the current annotation,
quarantine pairs that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.operators.dedup import latest_by_key
from tunekiln.schemas import PREF_PAIRS, check_schema
from tunekiln.sources.chats import Cleaned, message_problem, normalize_messages
from tunekiln.session import checkpoint_root
from tunekiln.sources.tables import read_json_strictly, read_table


def scan_pairs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw pairs in either layout. ``prompt`` must be a message list (or
    null, the implicit layout): a string prompt is an error, not a layout."""
    if fmt == "json":
        return read_json_strictly(spark, path, PREF_PAIRS)
    return read_table(spark, path, PREF_PAIRS, fmt, what="pref_pairs")


def clean_pairs(raw: DataFrame, materialize: bool = False) -> Cleaned:
    """One row per pair_id: its current annotation (latest ``created_at``),
    with ``layout`` 'explicit' when a prompt is present and 'implicit'
    otherwise, roles trimmed and lower-cased, content exactly as stored.

    Quarantined with a reason: different rows sharing the latest
    ``created_at``; a null or empty side; a null message, role or content on
    any side or in the prompt. Ties (identical sides) are valid.

    With ``materialize`` the current annotations are checkpointed once, for
    jobs that read the clean pairs and the quarantine several times.
    """
    check_schema(raw.schema, PREF_PAIRS, "pref_pairs")
    cur = latest_by_key(raw.select(*PREF_PAIRS.fieldNames()), ["pair_id"], "created_at")
    if materialize:
        checkpoint_root(raw.sparkSession)
        cur = cur.checkpoint(eager=True)
    reason = (F.when(F.col("conflict"), F.lit("conflicting_annotation"))
               .when(F.col("chosen").isNull(), F.lit("null_chosen"))
               .when(F.col("rejected").isNull(), F.lit("null_rejected"))
               .otherwise(F.coalesce(
                   F.concat(F.lit("chosen_"), message_problem(F.col("chosen"))),
                   F.concat(F.lit("rejected_"), message_problem(F.col("rejected"))),
                   F.concat(F.lit("prompt_"), message_problem(F.col("prompt"), allow_null_list=True,
                                                               allow_empty=True)))))
    tagged = cur.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "pair_id",
        F.when(F.col("prompt").isNotNull(), "explicit").otherwise("implicit").alias("layout"),
        normalize_messages(F.col("prompt")).alias("prompt"),
        normalize_messages(F.col("chosen")).alias("chosen"),
        normalize_messages(F.col("rejected")).alias("rejected"),
        "annotator_id", "source", "created_at")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("pair_id", "reason")
    return Cleaned(rows, quarantine)
