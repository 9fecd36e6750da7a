"""Supervised pipeline: render, tokenize, length-filter, mask and build
training records. Every step is a narrow projection: rows never leave their
partition, and the label logic is plain array SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekiln.functions.masks import (completion_labels as _labels, count_supervised,
                                      response_start, targets_from_labels,
                                      weights_from_labels)
from tunekiln.functions.template import LLAMA3, ChatTemplate
from tunekiln.functions.tokenizer import HashTokenizer, tokenize


def render_chat(chats: DataFrame, template: ChatTemplate = LLAMA3,
                add_generation_prompt: bool = False, id_col: str = "chat_id",
                messages_col: str = "messages", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``text`` (rendered conversation), ``n_messages`` and any
    ``keep`` columns."""
    return chats.select(
        id_col, *keep,
        template.render(F.col(messages_col), add_generation_prompt).alias("text"),
        F.size(messages_col).cast("int").alias("n_messages"))


def tokenize_chats(rendered: DataFrame, tokenizer=None, id_col: str = "chat_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``ids`` and ``n_tokens`` (special tokens included), plus
    any ``keep`` columns."""
    tokenizer = tokenizer or HashTokenizer()
    out = tokenize(rendered.select(id_col, *keep, "text"), "text", tokenizer)
    return out.withColumn("n_tokens", F.size("ids").cast("int"))


def filter_max_tokens(tokens: DataFrame, max_length: int = 4096) -> DataFrame:
    """Rows with at most ``max_length`` tokens; longer rows are dropped, not
    truncated."""
    return tokens.where(F.col("n_tokens") <= max_length)


def truncate_tokens(df: DataFrame, cols: tuple[str, ...], max_length: int = 1024) -> DataFrame:
    """Keep the first ``max_length`` ids of each listed array column."""
    for col in cols:
        df = df.withColumn(col, F.slice(col, 1, max_length))
    return df


def response_marker_ids(tokenizer=None, template: ChatTemplate = LLAMA3) -> list[int]:
    tokenizer = tokenizer or HashTokenizer()
    return tokenizer.token_ids(list(template.response_marker))


NO_PAD = -1  # not a token id, so every token keeps its label


def completion_labels(tokens: DataFrame, marker_ids: list[int] | None = None,
                      pad_id: int | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``labels`` (only tokens after the last response marker are
    supervised; pad ids never are), ``n_supervised`` and ``fully_masked``.
    A row without a marker is kept, fully masked."""
    marker_ids = marker_ids or response_marker_ids()
    pad_id = HashTokenizer.pad_id if pad_id is None else pad_id
    with_start = tokens.withColumn("_start", response_start(F.col(ids_col), marker_ids))
    labelled = with_start.withColumn(
        "labels", _labels(F.col(ids_col), F.col("_start"), pad_id)).drop("_start")
    return (labelled.withColumn("n_supervised", count_supervised(F.col("labels")).cast("int"))
                    .withColumn("fully_masked", F.col("n_supervised") == 0))


def sft_records(labelled: DataFrame, id_col: str = "chat_id", ids_col: str = "ids") -> DataFrame:
    """Unshifted training records: weight 0 and target 0 where the label is
    ignored, weight 1 and target = label elsewhere."""
    return labelled.select(
        id_col,
        F.col(ids_col).alias("input_ids"),
        targets_from_labels(F.col("labels")).alias("target_tokens"),
        weights_from_labels(F.col("labels")).alias("weights"))


def shift_records(records: DataFrame, id_col: str = "chat_id") -> DataFrame:
    """Next-token form for export: inputs without the last id, targets and
    weights without the first element. Rows with no ids are dropped."""
    n = F.size("input_ids")
    return records.where(n >= 1).select(
        id_col,
        F.slice("input_ids", 1, n - 1).alias("input_ids"),
        F.slice("target_tokens", 2, n - 1).alias("target_tokens"),
        F.slice("weights", 2, n - 1).alias("weights"))


def supervised_tokens(chats: DataFrame, tokenizer=None, template: ChatTemplate = LLAMA3,
                      id_col: str = "chat_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """render -> tokenize -> label, in one pass: ``id_col``, ``keep``
    columns, ``ids``, ``n_tokens``, ``labels``, ``n_supervised``,
    ``fully_masked``."""
    tokenizer = tokenizer or HashTokenizer()
    rendered = render_chat(chats, template, id_col=id_col, keep=keep)
    tokens = tokenize_chats(rendered, tokenizer, id_col=id_col, keep=keep)
    return completion_labels(tokens, response_marker_ids(tokenizer, template),
                             NO_PAD if tokenizer.pad_id is None else tokenizer.pad_id)
