"""Preference pairs: one normalized form for both layouts, rendering, and
weighted pair records; plus audits of layout, ties and truncation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekiln.functions.masks import array_sum, prompt_weights
from tunekiln.functions.template import LLAMA3, ChatTemplate
from tunekiln.functions.tokenizer import HashTokenizer, tokenize

DPO_MAX_LENGTH = 1024


def _all_but_last(messages: Column) -> Column:
    return F.slice(messages, 1, F.greatest(F.size(messages) - 1, F.lit(0)))


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``chosen_full``, ``rejected_full``.

    Explicit: the prompt is prepended to each side. Implicit: the prompt is
    ``chosen`` without its last message (never compared with ``rejected``)
    and each side is already whole.
    """
    explicit = F.col("layout") == "explicit"
    return pairs.select(
        "pair_id",
        F.when(explicit, F.col("prompt")).otherwise(_all_but_last(F.col("chosen"))).alias("prompt"),
        F.when(explicit, F.concat("prompt", "chosen")).otherwise(F.col("chosen")).alias("chosen_full"),
        F.when(explicit, F.concat("prompt", "rejected")).otherwise(F.col("rejected"))
         .alias("rejected_full"))


def render_pairs(normalized: DataFrame, template: ChatTemplate = LLAMA3) -> DataFrame:
    """``prompt_text``, ``chosen_text``, ``rejected_text``. The prompt gets no
    generation prompt, so the assistant header counts as response."""
    return normalized.select(
        "pair_id",
        template.render(F.col("prompt")).alias("prompt_text"),
        template.render(F.col("chosen_full")).alias("chosen_text"),
        template.render(F.col("rejected_full")).alias("rejected_text"))


def pair_records(rendered: DataFrame, tokenizer=None, max_length: int | None = DPO_MAX_LENGTH,
                 keep_raw_lengths: bool = False) -> DataFrame:
    """Tokenize the three texts, truncate each on its own to ``max_length``
    (None: keep all tokens),
    and weight only response tokens: with p the truncated prompt length and n
    a side's truncated length, weights are min(p, n) zeros then max(n - p, 0)
    ones. Targets equal inputs (unshifted). A prompt that fills the limit
    leaves a side with no active token; the pair is kept.
    """
    tokenizer = tokenizer or HashTokenizer()
    max_length = max_length if max_length is not None else 2**31 - 1
    df = rendered
    for part in ("prompt", "chosen", "rejected"):
        df = tokenize(df, f"{part}_text", tokenizer, ids_col=f"_{part}_raw")
    p = F.size(F.slice("_prompt_raw", 1, max_length))
    out = df.withColumn("prompt_len", p.cast("int"))
    for side in ("chosen", "rejected"):
        ids = F.slice(f"_{side}_raw", 1, max_length)
        out = (out.withColumn(f"{side}_input_ids", ids)
                  .withColumn(f"{side}_target_tokens", F.col(f"{side}_input_ids"))
                  .withColumn(f"{side}_weights",
                              prompt_weights(F.col("prompt_len"), F.size(f"{side}_input_ids")))
                  .withColumn(f"{side}_active", array_sum(F.col(f"{side}_weights")))
                  .withColumn(f"{side}_raw_len", F.size(f"_{side}_raw").cast("int")))
    cols = ["pair_id",
            "chosen_input_ids", "chosen_target_tokens", "chosen_weights",
            "rejected_input_ids", "rejected_target_tokens", "rejected_weights",
            "prompt_len", "chosen_active", "rejected_active"]
    if keep_raw_lengths:
        cols += ["chosen_raw_len", "rejected_raw_len"]
    return out.select(*cols)


def pair_layout_audit(pairs: DataFrame) -> DataFrame:
    """Flagged pairs only: ``prompt_mismatch`` (implicit pairs whose sides,
    without their last message, differ) and ``tie`` (identical replies: the
    last messages for implicit pairs, the whole lists for explicit ones).
    Comparison is exact, including case, white space and Unicode form."""
    implicit = F.col("layout") == "implicit"
    mismatch = implicit & ~_all_but_last(F.col("chosen")).eqNullSafe(_all_but_last(F.col("rejected")))
    tie = F.when(implicit, F.element_at("chosen", -1).eqNullSafe(F.element_at("rejected", -1))
                 ).otherwise(F.col("chosen").eqNullSafe(F.col("rejected")))
    flagged = pairs.select("pair_id", "layout", mismatch.alias("prompt_mismatch"), tie.alias("tie"))
    return flagged.where(F.col("prompt_mismatch") | F.col("tie"))


def annotator_flip_rate(raw: DataFrame) -> DataFrame:
    """Per annotator of a pair's earliest row: ``n_pairs``,
    ``n_reannotated`` (pairs with two or more distinct rows) and
    ``n_flipped`` (pairs where some row swaps the previous row's sides, in
    ``created_at`` order).

    Exact repeats are collapsed by an aggregation first, so the per-pair
    window only ever sees a pair's distinct annotations.
    """
    cols = ["pair_id", "prompt", "chosen", "rejected", "annotator_id", "source", "created_at"]
    distinct = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy("pair_id").orderBy("created_at", "chosen", "rejected",
                                                  "annotator_id", "source", "prompt")
    flips = (distinct
             .withColumn("_prev_chosen", F.lag("chosen").over(order))
             .withColumn("_prev_rejected", F.lag("rejected").over(order)))
    flips = flips.withColumn("_flip", F.coalesce(
        F.when(F.lag("pair_id").over(order).isNotNull(),
               F.col("chosen").eqNullSafe(F.col("_prev_rejected"))
               & F.col("rejected").eqNullSafe(F.col("_prev_chosen"))), F.lit(False)))
    per_pair = flips.groupBy("pair_id").agg(
        F.min_by("annotator_id", F.struct("created_at", "chosen", "rejected", "annotator_id",
                                          "source", "prompt")).alias("annotator_id"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("_flip").cast("int")).alias("_flipped"))
    return per_pair.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("_rows") >= 2).alias("n_reannotated"),
        F.count_if(F.col("_flipped") == 1).alias("n_flipped"))


def dpo_truncation_report(records: DataFrame, max_length: int = DPO_MAX_LENGTH) -> DataFrame:
    """Per source: pairs, pairs whose prompt fills the limit, pairs with a
    side that has no active token, and pairs with a side longer than the
    limit before truncation. Needs ``pair_records(keep_raw_lengths=True)``
    joined with ``source``."""
    return records.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("prompt_len") == max_length).alias("prompt_fills_limit"),
        F.count_if((F.col("chosen_active") == 0) | (F.col("rejected_active") == 0))
         .alias("no_active_side"),
        F.count_if((F.col("chosen_raw_len") > max_length) | (F.col("rejected_raw_len") > max_length))
         .alias("side_truncated"))
