"""Chat corpora: scan, keep the current revision, quarantine what cannot be
rendered; and assembly of one-row-per-turn data into message lists."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.operators.dedup import latest_by_key
from tunekiln.schemas import CHAT_TURNS, SFT_CHATS
from tunekiln.session import checkpoint_root
from tunekiln.sources.tables import read_table


class Cleaned(NamedTuple):
    """Valid current rows, and the rejected keys with a reason."""
    rows: DataFrame
    quarantine: DataFrame


def normalize_role(role: Column) -> Column:
    """Roles are trimmed and lower-cased, nothing else: 'human', 'gpt' and
    'tool' stay as they are."""
    return F.lower(F.trim(role))


def normalize_messages(messages: Column) -> Column:
    return F.transform(messages, lambda m: F.when(m.isNull(), F.lit(None)).otherwise(
        F.struct(normalize_role(m["role"]).alias("role"), m["content"].alias("content"))))


def message_problem(messages: Column, allow_null_list: bool = False,
                    allow_empty: bool = False) -> Column:
    """Why a message list cannot be rendered, or null when it can."""
    checks = [] if allow_null_list else [(messages.isNull(), "null_messages")]
    checks += [] if allow_empty else [(F.size(messages) == 0, "empty_messages")]
    checks += [
        (F.exists(messages, lambda m: m.isNull()), "null_message"),
        (F.exists(messages, lambda m: m["role"].isNull()), "null_role"),
        (F.exists(messages, lambda m: m["content"].isNull()), "null_content"),
    ]
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    if allow_null_list:
        expr = F.when(messages.isNull(), F.lit(None).cast("string")).otherwise(expr)
    return expr


def scan_chats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw chats, checked against the declared schema before rows are read."""
    return read_table(spark, path, SFT_CHATS, fmt, what="sft_chats")


def clean_chats(raw: DataFrame, materialize: bool = False) -> Cleaned:
    """One row per chat_id: its current revision (latest ``ingested_at``),
    roles and ``lang`` trimmed and lower-cased, content exactly as stored.

    A chat whose current revision is shared by different rows, or whose
    messages are null, empty, or hold a null message, role or content, goes to
    the quarantine with its reason. Older revisions appear nowhere.

    With ``materialize`` the current revisions are checkpointed once, so a
    job that reads the clean rows several times (and the quarantine) does
    not repeat the de-duplication, a shuffle of the whole corpus.
    """
    cur = latest_by_key(raw.select(*SFT_CHATS.fieldNames()), ["chat_id"], "ingested_at")
    if materialize:
        checkpoint_root(raw.sparkSession)
        cur = cur.checkpoint(eager=True)
    return validate_current(cur)


def validate_current(cur: DataFrame) -> Cleaned:
    """Split current revisions (with a ``conflict`` flag) into normalized
    valid chats and a quarantine with reasons."""
    reason = F.when(F.col("conflict"), F.lit("conflicting_revision")).otherwise(
        message_problem(F.col("messages")))
    tagged = cur.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "chat_id",
        normalize_messages(F.col("messages")).alias("messages"),
        "source", "user_id",
        F.lower(F.trim(F.col("lang"))).alias("lang"),
        "ingested_at")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("chat_id", "reason")
    return Cleaned(rows, quarantine)


def chat_turns_to_conversations(turns: DataFrame) -> Cleaned:
    """One ordered message list per ``conv_id`` from one row per turn.

    Exact repeated rows count once. A conversation with a null turn, two
    different rows for one turn, or a null role or text is quarantined with a
    reason. Turn gaps are allowed; messages follow ascending turn order.
    """
    rec = F.struct("role", "text")
    per_turn = turns.select(*CHAT_TURNS.fieldNames()).groupBy("conv_id", "turn").agg(
        F.min(rec).alias("_lo"), F.max(rec).alias("_hi"))
    convs = per_turn.groupBy("conv_id").agg(
        F.max(F.col("turn").isNull().cast("int")).alias("_null_turn"),
        F.max((~F.col("_lo").eqNullSafe(F.col("_hi"))).cast("int")).alias("_dup_turn"),
        F.max((F.col("_lo.role").isNull() | F.col("_lo.text").isNull()
               | F.col("_hi.role").isNull() | F.col("_hi.text").isNull()).cast("int")
              ).alias("_null_field"),
        F.array_sort(F.collect_list(F.struct(
            F.col("turn"),
            F.struct(normalize_role(F.col("_lo.role")).alias("role"),
                     F.col("_lo.text").alias("content")).alias("m")))).alias("_turns"))
    reason = (F.when(F.col("_null_turn") == 1, "null_turn")
               .when(F.col("_dup_turn") == 1, "conflicting_turn")
               .when(F.col("_null_field") == 1, "null_role_or_text"))
    tagged = convs.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "conv_id",
        F.transform("_turns", lambda t: t["m"]).alias("messages"),
        F.size("_turns").cast("int").alias("n_messages"))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("conv_id", "reason")
    return Cleaned(rows, quarantine)
