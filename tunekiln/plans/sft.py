"""Supervised-data jobs over the ``sft_chats`` table (and the one-row-per-turn
``conversations`` layout)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.functions.masks import targets_from_labels, weights_from_labels
from tunekiln.functions.template import CHATML, LLAMA3, ChatTemplate
from tunekiln.functions.tokenizer import HashTokenizer
from tunekiln.operators import audits, batching, ranking, sft
from tunekiln.sinks.files import (is_committed, read_split_shards, read_training_shards, shard_summary,
                                  write_split_shards, write_training_shards)
from tunekiln.session import fingerprint, table_version, work_dir
from tunekiln.sources import chats
from tunekiln.sources.tables import load, table_path

SFT_PREFIX = 43_000
SFT_MAX_LENGTH = 4096


def clean_chat_rows(spark: SparkSession, tables_dir: str,
                    materialize: bool = False) -> chats.Cleaned:
    return chats.clean_chats(load(spark, tables_dir, "sft_chats"), materialize)


def run_clean_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean chats written as a table (with its quarantine beside it) and read
    back."""
    cleaned = clean_chat_rows(spark, tables_dir)
    out = work_dir(spark, "clean_chats",
                   fingerprint(table_path(tables_dir, "sft_chats")))
    cleaned.rows.write.mode("overwrite").parquet(f"{out}/chats")
    cleaned.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/chats")


def run_chat_turns_to_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations written as a table, with the invalid ones and their
    reasons beside it, and read back."""
    cleaned = chats.chat_turns_to_conversations(load(spark, tables_dir, "conversations"))
    out = work_dir(spark, "conversations",
                   table_version(spark, table_path(tables_dir, "conversations")))
    cleaned.rows.write.mode("overwrite").parquet(f"{out}/conversations")
    cleaned.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/conversations")


def run_take_prefix(spark: SparkSession, tables_dir: str, n: int | None = SFT_PREFIX) -> DataFrame:
    clean = clean_chat_rows(spark, tables_dir).rows
    return ranking.take_prefix(clean.select("chat_id"), n, "chat_id")


def run_train_val_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_chat_rows(spark, tables_dir).rows.select("chat_id")
    return ranking.train_val_split(clean, "chat_id")


def run_render_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sft.render_chat(clean_chat_rows(spark, tables_dir).rows)


def run_tokenize_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sft.tokenize_chats(sft.render_chat(clean_chat_rows(spark, tables_dir).rows))


def run_filter_max_tokens(spark: SparkSession, tables_dir: str,
                          max_length: int = SFT_MAX_LENGTH) -> DataFrame:
    """Token counts of the chats within the limit. The counts of all chats are
    written once, with the numbers of kept and removed chats beside them."""
    tokens = sft.tokenize_chats(sft.render_chat(clean_chat_rows(spark, tables_dir).rows))
    out = work_dir(spark, "token_counts", fingerprint(
        table_version(spark, table_path(tables_dir, "sft_chats")), max_length))
    tokens.select("chat_id", "n_tokens").write.mode("overwrite").parquet(f"{out}/chats")
    counts = spark.read.parquet(f"{out}/chats")
    fits = F.col("n_tokens") <= max_length
    counts.agg(F.count_if(fits).alias("kept"), F.count_if(~fits).alias("removed")) \
        .write.mode("overwrite").parquet(f"{out}/report")
    return sft.filter_max_tokens(counts, max_length)


def labelled_chats(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return sft.supervised_tokens(clean_chat_rows(spark, tables_dir).rows, keep=keep)


def run_completion_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_chats(spark, tables_dir).select(
        "chat_id", "labels", "n_supervised", "fully_masked")


def run_sft_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sft.sft_records(labelled_chats(spark, tables_dir))


def run_shifted_records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sft.shift_records(sft.sft_records(labelled_chats(spark, tables_dir)))


def split_stats(labelled: DataFrame, max_length: int) -> DataFrame:
    """Per split ('train', 'val' and 'all'): chats before the length filter,
    chats kept, and tokens, supervised tokens and fully masked chats among
    the kept ones. One global aggregation; every split has its row."""
    kept = F.col("n_tokens") <= max_length
    aggs = []
    for name in ("train", "val"):
        in_split = F.col("split") == name
        aggs += [
            F.count_if(in_split).alias(f"{name}_before"),
            F.count_if(in_split & kept).alias(f"{name}_kept"),
            F.sum(F.when(in_split & kept, F.col("n_tokens")).otherwise(0)).alias(f"{name}_tokens"),
            F.sum(F.when(in_split & kept, F.col("n_supervised")).otherwise(0)).alias(f"{name}_sup"),
            F.count_if(in_split & kept & F.col("fully_masked")).alias(f"{name}_masked"),
        ]
    totals = labelled.agg(*aggs)
    cols = ("before", "kept", "tokens", "sup", "masked")
    names = ("before_filter", "kept", "tokens", "supervised", "fully_masked")

    def row(split: str, parts: tuple[str, ...]) -> Column:
        return F.struct(F.lit(split).alias("split"), *[
            sum((F.coalesce(F.col(f"{p}_{c}"), F.lit(0)) for p in parts), F.lit(0))
            .cast("bigint").alias(n) for c, n in zip(cols, names)])

    # The three rows come from the one aggregate row: a union of three
    # projections would let each branch recompute the whole pipeline.
    rows = F.array(row("train", ("train",)), row("val", ("val",)),
                   row("all", ("train", "val")))
    return totals.select(F.inline(rows))


def run_minimum_slice_split_stats(spark: SparkSession, tables_dir: str,
                                  max_length: int = SFT_MAX_LENGTH) -> DataFrame:
    """clean -> split (5 %) -> render -> tokenize -> label -> length filter,
    summarized per split."""
    clean = clean_chat_rows(spark, tables_dir).rows
    split = ranking.train_val_split(clean, "chat_id")
    labelled = sft.supervised_tokens(split, keep=("split",))
    return split_stats(labelled, max_length)


SFT_BATCH = 64
SFT_ACCUM = 16


def run_shuffle_epochs(spark: SparkSession, tables_dir: str, num_epochs: int = 1) -> DataFrame:
    split = run_train_val_split(spark, tables_dir)
    return ranking.shuffle_epochs(split, "chat_id", num_epochs)


def run_assign_batches(spark: SparkSession, tables_dir: str,
                       batch_size: int = SFT_BATCH) -> DataFrame:
    clean = clean_chat_rows(spark, tables_dir).rows.select("chat_id")
    return batching.assign_batches(clean, batch_size, order_by=["chat_id"])


def run_pad_batches(spark: SparkSession, tables_dir: str,
                    batch_size: int = SFT_BATCH) -> DataFrame:
    labelled = labelled_chats(spark, tables_dir)
    batched = batching.batch_by_id(labelled, batch_size, "chat_id")
    padded = batching.pad_batches(batched, HashTokenizer.pad_id, batch_keys=("stretch", "step"))
    return padded.select("chat_id", "step", "slot", F.col("ids").alias("input_ids"),
                         "labels", "n_active")


def run_accumulation_groups(spark: SparkSession, tables_dir: str,
                            accum_steps: int = SFT_ACCUM) -> DataFrame:
    batches = run_assign_batches(spark, tables_dir).withColumn("epoch", F.lit(0))
    per_batch = batches.groupBy("epoch", "step").agg(F.count(F.lit(1)).alias("n_rows"))
    grouped = batching.accumulation_groups(per_batch, accum_steps)
    return grouped.select("epoch", "step", "update_id", "n_rows")


SHARD_COLUMNS = ("chat_id", "split", "epoch", "step", "slot", "update_id",
                 "input_ids", "target_tokens", "weights")


class ShardSettings(NamedTuple):
    """What a model family wants of its supervised shards. ``prefix`` None
    takes all chats; ``tokenizer`` None is the corpus tokenizer."""

    prefix: int | None = SFT_PREFIX
    test_size: float = 0.05
    seed: int = 42
    max_length: int = SFT_MAX_LENGTH
    num_epochs: int = 1
    batch_size: int = SFT_BATCH
    accum_steps: int = SFT_ACCUM
    template: ChatTemplate = LLAMA3
    tokenizer: object = None


def build_shards(clean: DataFrame, settings: ShardSettings) -> DataFrame:
    """prefix -> split -> render -> tokenize -> length filter -> labels ->
    shuffle -> batches -> padding -> records -> update groups. Returns
    ``SHARD_COLUMNS``, ``n_tokens`` (without padding) and ``n_active``.

    The split happens before the filter. Positions are ranked on narrow id
    columns and joined back to the token rows once; the batch window and the
    shard writer then share one range partitioning on the batch key.
    """
    tokenizer = settings.tokenizer or HashTokenizer()
    if tokenizer.pad_id is None:
        raise ValueError("the tokenizer needs a pad id or an end-of-sequence id to pad batches")
    kept = ranking.take_prefix(clean, settings.prefix, "chat_id")
    split = ranking.train_val_split(kept, "chat_id", settings.test_size, settings.seed)
    # Tokenized rows are read by the shuffle rank and by every shard write:
    # materialize them once instead of re-tokenizing per action.
    labelled = sft.filter_max_tokens(
        sft.supervised_tokens(split, tokenizer, settings.template, keep=("split",)),
        settings.max_length).checkpoint(eager=True)
    order = ranking.shuffle_epochs(labelled.select("chat_id", "split"), "chat_id",
                                   settings.num_epochs, settings.seed)
    placed = labelled.drop("split").join(order, "chat_id")
    batched = batching.assign_batches(placed, settings.batch_size, position_col="position")
    padded = batching.pad_batches(batched, tokenizer.pad_id, batch_keys=("split", "epoch", "step"))
    records = padded.select(
        "chat_id", "split", "epoch", "step", "slot", "n_tokens", "n_active",
        F.col("ids").alias("input_ids"),
        targets_from_labels(F.col("labels")).alias("target_tokens"),
        weights_from_labels(F.col("labels")).alias("weights"))
    # Update ids need only the batch count per (split, epoch); validation
    # batches are never part of an update.
    grouped = batching.accumulation_groups(records, settings.accum_steps, epoch_keys=("split", "epoch"))
    out = grouped.withColumn("update_id", F.when(F.col("split") == "train", F.col("update_id")))
    return out.select(*SHARD_COLUMNS, "n_tokens", "n_active")


def build_sft_shards(clean: DataFrame, prefix: int | None = SFT_PREFIX, **settings) -> DataFrame:
    """``build_shards`` with single settings by name; ``SHARD_COLUMNS`` only."""
    return build_shards(clean, ShardSettings(prefix=prefix, **settings)).select(*SHARD_COLUMNS)


def sft_shard_dir(spark: SparkSession, tables_dir: str, prefix: int | None) -> str:
    return work_dir(spark, "sft_shards", fingerprint(
        table_version(spark, table_path(tables_dir, "sft_chats")), prefix, SFT_MAX_LENGTH, SFT_BATCH,
        SFT_ACCUM))


def written_shards(spark: SparkSession, tables_dir: str, settings: ShardSettings) -> DataFrame:
    """Build the shards and read them back.

    Quarantine and per-split row counts are written beside one shard folder
    per split (sorted by epoch, step, slot). The output folder is named from
    the input files and settings; finished output is returned without
    computing it again."""
    tokenizer = settings.tokenizer or HashTokenizer()
    out = work_dir(spark, "sft_shards", fingerprint(
        table_version(spark, table_path(tables_dir, "sft_chats")), settings._replace(tokenizer=None),
        type(tokenizer).__name__, vars(tokenizer)))
    if not is_committed(spark, f"{out}/counts"):
        cleaned = clean_chat_rows(spark, tables_dir, materialize=True)
        write_split_shards(spark, build_shards(cleaned.rows, settings), out, order=("epoch", "step", "slot"))
        cleaned.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
        read_split_shards(spark, out).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows")) \
            .write.mode("overwrite").parquet(f"{out}/counts")
    return read_split_shards(spark, out)


def run_sft_shard_build(spark: SparkSession, tables_dir: str,
                        prefix: int | None = SFT_PREFIX) -> DataFrame:
    """The whole supervised job over the first ``prefix`` chats (None: all)."""
    return written_shards(spark, tables_dir, ShardSettings(prefix=prefix)).select(*SHARD_COLUMNS)


def run_write_training_shards(spark: SparkSession, tables_dir: str,
                              prefix: int | None = SFT_PREFIX) -> DataFrame:
    """Write the supervised shard rows to one folder, replacing what it held,
    read it back and summarize per batch."""
    path = sft_shard_dir(spark, tables_dir, prefix) + "-single"
    write_training_shards(build_sft_shards(clean_chat_rows(spark, tables_dir).rows, prefix), path)
    return shard_summary(read_training_shards(spark, path))


SECOND_FAMILY = ShardSettings(
    prefix=None, max_length=1024, num_epochs=3, batch_size=4, accum_steps=16, template=CHATML,
    tokenizer=HashTokenizer(pad_token="<|im_end|>"))


def run_second_family_shard_build(spark: SparkSession, tables_dir: str,
                                  settings: ShardSettings = SECOND_FAMILY) -> DataFrame:
    """The supervised job for models with the ChatML template, over all clean
    chats. Their tokenizer has no pad token, so the end of a message pads."""
    return written_shards(spark, tables_dir, settings).select(*SHARD_COLUMNS[:6], "n_tokens", "n_active",
                                                              *SHARD_COLUMNS[6:])


def tokens_with_chat_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_chat_rows(spark, tables_dir).rows
    return sft.supervised_tokens(clean, keep=("source", "lang", "user_id", "messages"))


def run_token_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.token_length_quantiles(tokens_with_chat_columns(spark, tables_dir))


def run_distinct_authors_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.distinct_authors_estimate(clean_chat_rows(spark, tables_dir).rows)


def run_supervision_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.supervision_by_source(tokens_with_chat_columns(spark, tables_dir))


def run_role_vocabulary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.role_vocabulary_audit(load(spark, tables_dir, "sft_chats"))


def run_author_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.author_contribution(tokens_with_chat_columns(spark, tables_dir))


def run_chat_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.chat_revision_audit(load(spark, tables_dir, "sft_chats"))


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) stating what some of the jobs above return.

#: Clean chats: the current revision per chat_id, valid and normalized.
CLEAN_CHATS_CTE = r"""
raw_chats AS (SELECT DISTINCT * FROM sft_chats),
latest_chat AS (SELECT chat_id, max(ingested_at) AS ts FROM raw_chats GROUP BY chat_id),
current_chat AS (
  SELECT r.* FROM raw_chats r JOIN latest_chat l ON r.chat_id = l.chat_id AND r.ingested_at = l.ts),
single_chat AS (SELECT chat_id FROM current_chat GROUP BY chat_id HAVING count(*) = 1),
clean AS (
  SELECT c.chat_id,
         [{'role': lower(trim(m.role)), 'content': m.content} FOR m IN c.messages] AS messages,
         c.source, c.user_id, lower(trim(c.lang)) AS lang, c.ingested_at
  FROM current_chat c JOIN single_chat USING (chat_id)
  WHERE c.messages IS NOT NULL AND len(c.messages) > 0
    AND NOT list_bool_or([m IS NULL OR m.role IS NULL OR m.content IS NULL FOR m IN c.messages]))
"""

#: Rendered, tokenized and labelled clean chats: n_tokens and n_supervised.
LABELLED_CHATS_CTE = CLEAN_CHATS_CTE + r""",
rendered AS (
  SELECT *, list_aggr(['<|start_header_id|>' || m.role || '<|end_header_id|>' || chr(10) || chr(10)
                       || m.content || '<|eot_id|>' FOR m IN messages], 'string_agg', '') AS text
  FROM clean),
tokenized AS (
  SELECT *, list_concat([1], [('0x' || substr(md5(t), 1, 7))::INTEGER + 3
            FOR t IN regexp_extract_all(text, '<\|[a-z_]+\|>|\n+|[^ \t\r\n<]+|<')]) AS ids
  FROM rendered),
marker AS (
  SELECT ('0x' || substr(md5('<|start_header_id|>'), 1, 7))::INTEGER + 3 AS m1,
         ('0x' || substr(md5('assistant'), 1, 7))::INTEGER + 3 AS m2,
         ('0x' || substr(md5('<|end_header_id|>'), 1, 7))::INTEGER + 3 AS m3),
response_start AS (
  SELECT t.*, coalesce(list_max([i + 2 FOR i IN range(1, len(ids) - 1)
                  IF ids[i] = m1 AND ids[i + 1] = m2 AND ids[i + 2] = m3]), len(ids)) AS e
  FROM tokenized t, marker),
labelled AS (
  SELECT *, len(ids) AS n_tokens, len([x FOR x IN ids[e + 1:] IF x <> 2]) AS n_supervised
  FROM response_start)
"""

#: Split sizes and kept-row totals after the 4,096-token filter.
MINIMUM_SLICE_SPLIT_STATS_SQL = "WITH " + LABELLED_CHATS_CTE + r""",
ordered AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || chat_id::VARCHAR), chat_id) AS rn,
         count(*) OVER () AS n_all
  FROM labelled),
split AS (
  SELECT *, CASE WHEN rn <= ceil(0.05 * n_all) THEN 'val' ELSE 'train' END AS split FROM ordered),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('all')) v(split))
SELECT n.split,
       count(s.chat_id)::BIGINT AS before_filter,
       count(s.chat_id) FILTER (WHERE s.n_tokens <= 4096)::BIGINT AS kept,
       coalesce(sum(s.n_tokens) FILTER (WHERE s.n_tokens <= 4096), 0)::BIGINT AS tokens,
       coalesce(sum(s.n_supervised) FILTER (WHERE s.n_tokens <= 4096), 0)::BIGINT AS supervised,
       count(s.chat_id) FILTER (WHERE s.n_tokens <= 4096 AND s.n_supervised = 0)::BIGINT AS fully_masked
FROM names n LEFT JOIN split s ON n.split = 'all' OR n.split = s.split
GROUP BY n.split
"""

#: Token counts of chats within the 4,096-token limit.
FILTER_MAX_TOKENS_SQL = "WITH " + LABELLED_CHATS_CTE + r"""
SELECT chat_id, n_tokens::INTEGER AS n_tokens FROM labelled WHERE n_tokens <= 4096
"""

#: Seeded split of clean chats.
TRAIN_VAL_SPLIT_SQL = "WITH " + CLEAN_CHATS_CTE + r""",
ordered AS (
  SELECT chat_id, row_number() OVER (ORDER BY md5('42:' || chat_id::VARCHAR), chat_id) AS rn,
         count(*) OVER () AS n_all FROM clean)
SELECT chat_id, CASE WHEN rn <= ceil(0.05 * n_all) THEN 'val' ELSE 'train' END AS split FROM ordered
"""

#: The 43,000 clean chats with the smallest ids.
TAKE_PREFIX_SQL = "WITH " + CLEAN_CHATS_CTE + r"""
SELECT chat_id FROM clean ORDER BY chat_id LIMIT 43000
"""

#: Rendered text per clean chat.
RENDER_CHAT_SQL = "WITH " + LABELLED_CHATS_CTE + r"""
SELECT chat_id, text, len(messages)::INTEGER AS n_messages FROM rendered
"""

#: Supervision per source.
SUPERVISION_BY_SOURCE_SQL = "WITH " + LABELLED_CHATS_CTE + r"""
SELECT source, count(*)::BIGINT AS n_chats, sum(n_tokens)::BIGINT AS tokens,
       sum(n_supervised)::BIGINT AS supervised,
       count(*) FILTER (WHERE n_supervised = 0)::BIGINT AS fully_masked,
       count(*) FILTER (WHERE messages[-1].role = 'user')::BIGINT AS ends_on_user,
       count(*) FILTER (WHERE NOT list_bool_or([m.role = 'assistant' FOR m IN messages]))::BIGINT
         AS no_assistant
FROM labelled GROUP BY source
"""

#: Raw role spellings over every row.
ROLE_VOCABULARY_AUDIT_SQL = r"""
WITH msgs AS (SELECT chat_id, unnest(messages) AS m FROM sft_chats WHERE messages IS NOT NULL)
SELECT m.role AS raw_role, lower(trim(m.role)) AS normalized, count(*)::BIGINT AS n_messages,
       count(DISTINCT chat_id)::BIGINT AS n_chats
FROM msgs GROUP BY m.role
"""

#: Revisions per source of the current revision.
CHAT_REVISION_AUDIT_SQL = r"""
WITH d AS (SELECT chat_id, messages, source, user_id, lang, ingested_at, count(*) AS copies
           FROM sft_chats GROUP BY ALL),
per_chat AS (
  SELECT chat_id, count(*) AS n_rows, sum(copies - 1) AS repeats,
         arg_max(source, (ingested_at, source)) AS source,
         arg_max(coalesce(len(messages), 0), (ingested_at, source)) AS cur_n,
         arg_min(coalesce(len(messages), 0), (ingested_at, coalesce(len(messages), 0))) AS first_n
  FROM d GROUP BY chat_id)
SELECT source, count(*)::BIGINT AS n_chats, count(*) FILTER (WHERE n_rows >= 2)::BIGINT AS revised,
       count(*) FILTER (WHERE cur_n < first_n)::BIGINT AS shortened,
       sum(repeats)::BIGINT AS exact_repeats
FROM per_chat GROUP BY source
"""

#: Authors per source and the top author's share.
DISTINCT_AUTHORS_ESTIMATE_SQL = "WITH " + CLEAN_CHATS_CTE + r""",
per_author AS (SELECT source, user_id, count(*) AS n FROM clean GROUP BY ALL)
SELECT source, sum(n)::BIGINT AS n_chats, count(user_id)::BIGINT AS authors,
       coalesce(max(n) FILTER (WHERE user_id IS NOT NULL), 0) / sum(n) AS top_author_share
FROM per_author GROUP BY source
"""

#: Chats and tokens per author, with their rank.
AUTHOR_CONTRIBUTION_SQL = "WITH " + LABELLED_CHATS_CTE + r""",
per_author AS (SELECT user_id, count(*) AS n_chats, sum(n_tokens) AS tokens FROM labelled GROUP BY ALL)
SELECT user_id, n_chats::BIGINT AS n_chats, tokens::BIGINT AS tokens,
       n_chats / (SELECT count(*) FROM labelled) AS share_of_chats,
       rank() OVER (ORDER BY n_chats DESC)::BIGINT AS rank
FROM per_author
"""

#: Batches of 64 clean chats in chat_id order.
ASSIGN_BATCHES_SQL = "WITH " + CLEAN_CHATS_CTE + r""",
r AS (SELECT chat_id, row_number() OVER (ORDER BY chat_id) - 1 AS rn FROM clean)
SELECT chat_id, (rn // 64)::BIGINT AS step, (rn % 64)::INTEGER AS slot FROM r
"""

#: Update groups of 16 batches over the chat_id-ordered batches.
ACCUMULATION_GROUPS_SQL = "WITH " + CLEAN_CHATS_CTE + r""",
r AS (SELECT row_number() OVER (ORDER BY chat_id) - 1 AS rn FROM clean),
b AS (SELECT rn // 64 AS step, count(*) AS n_rows FROM r GROUP BY 1),
u AS (SELECT count(*) // 16 AS u FROM b)
SELECT 0 AS epoch, step::BIGINT AS step,
       CASE WHEN step < u * 16 THEN (step // 16)::BIGINT END AS update_id, n_rows::BIGINT AS n_rows
FROM b, u
"""

#: Chats assembled from one row per turn.
CHAT_TURNS_TO_CONVERSATIONS_SQL = r"""
WITH d AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
bad AS (
  SELECT conv_id FROM d GROUP BY conv_id
  HAVING bool_or(turn IS NULL) OR bool_or(role IS NULL OR text IS NULL)
      OR count(*) > count(DISTINCT turn))
SELECT conv_id,
       list({'role': lower(trim(role)), 'content': text} ORDER BY turn) AS messages,
       count(*)::INTEGER AS n_messages
FROM d WHERE conv_id NOT IN (SELECT conv_id FROM bad) GROUP BY conv_id
"""
