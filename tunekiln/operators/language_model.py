"""A frozen language model estimated and applied on the cluster.

When no supervised model is at hand, the DPO paper initialises the frozen
(reference) model by maximising the likelihood of the preferred completions.
``fit_bigram_model`` does that for an interpolated bigram model over token
ids: it counts each (previous id, id) transition at the response positions
(weight > 0) of the given sequences. ``bigram_logprobs`` then scores every
position of every sequence, giving rows of the same shape as a scoring
service returns (one log-probability per position, the first null).

Probabilities, with N counted transitions and V = distinct ids seen + 1 (one
class for every unseen id):

    p(w)     = (c(w) + 1) / (N + V)
    p(w | v) = lam * c(v, w) / c(v) + (1 - lam) * p(w)   when c(v) > 0
             = p(w)                                       otherwise

Both are proper distributions over the seen ids plus the unseen class.

Everything is counting and joining: transitions are counted with partial
aggregation (a hot transition is combined before the shuffle), the scored
side first reduces to its distinct transitions, and only the final lookup
joins token rows to probabilities. There may be as many transitions as tokens,
so all joins are merge joins: none sends a table through the driver, and AQE
splits skewed partitions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekiln.session import checkpoint_root

DEFAULT_MIX = 0.9


class BigramModel(NamedTuple):
    """Transition counts (``prev``, ``cur``, ``n``) and the two totals."""

    transitions: DataFrame
    n_transitions: int
    n_types: int
    mix: float = DEFAULT_MIX


def _steps(ids: Column, weights: Column | None = None) -> Column:
    """Array of (prev, cur[, w]) structs for positions 1 .. size - 1, built
    with slices (no lambda, so an upstream tokenizer is not re-evaluated per
    element)."""
    m = F.greatest(F.size(ids) - 1, F.lit(0))
    parts = [F.slice(ids, 1, m).alias("prev"), F.slice(ids, 2, m).alias("cur")]
    if weights is not None:
        parts.append(F.slice(weights, 2, m).alias("w"))
    return F.arrays_zip(*parts)


def transitions(sequences: DataFrame, ids_col: str = "input_ids",
                weights_col: str | None = "weights") -> DataFrame:
    """(``prev``, ``cur``) for every position after the first whose weight is
    positive (every position when ``weights_col`` is None)."""
    w = F.col(weights_col) if weights_col else None
    steps = sequences.select(F.explode(_steps(F.col(ids_col), w)).alias("_s"))
    if weights_col:
        steps = steps.where(F.col("_s.w") > 0)
    return steps.select(F.col("_s.prev").alias("prev"), F.col("_s.cur").alias("cur"))


def fit_bigram_model(sequences: DataFrame, ids_col: str = "input_ids",
                     weights_col: str | None = "weights", mix: float = DEFAULT_MIX) -> BigramModel:
    """Count transitions and freeze them: the count table is checkpointed
    into the shared folder, so scoring reads it instead of re-tokenizing."""
    if not 0.0 <= mix < 1.0:
        raise ValueError("mix must be in [0, 1)")
    checkpoint_root(sequences.sparkSession)
    counts = (transitions(sequences, ids_col, weights_col)
              .groupBy("prev", "cur").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint(eager=True))
    totals = counts.agg(F.sum("n").alias("n"),
                        F.count_distinct("cur").alias("types")).first()
    return BigramModel(counts, int(totals["n"] or 0), int(totals["types"] or 0), mix)


def transition_logprobs(model: BigramModel, needed: DataFrame) -> DataFrame:
    """``ln p(cur | prev)`` for each distinct (``prev``, ``cur``) of
    ``needed``. Joins run on distinct keys, so none is skewed."""
    denom = float(model.n_transitions + model.n_types + 1)
    pair_counts = model.transitions.select("prev", "cur", F.col("n").alias("_n_vw"))
    ctx = model.transitions.groupBy("prev").agg(F.sum("n").alias("_n_v"))
    uni = model.transitions.groupBy("cur").agg(F.sum("n").alias("_n_w"))
    keyed = (needed.join(pair_counts.hint("merge"), ["prev", "cur"], "left")
                   .join(ctx.hint("merge"), "prev", "left")
                   .join(uni.hint("merge"), "cur", "left"))
    p_w = (F.coalesce(F.col("_n_w"), F.lit(0)) + 1) / F.lit(denom)
    p = F.when(F.col("_n_v").isNull(), p_w).otherwise(
        F.lit(model.mix) * F.coalesce(F.col("_n_vw"), F.lit(0)) / F.col("_n_v")
        + F.lit(1.0 - model.mix) * p_w)
    return keyed.select("prev", "cur", F.ln(p).alias("lp"))


def bigram_logprobs(model: BigramModel, sequences: DataFrame, keys: tuple[str, ...],
                    ids_col: str = "input_ids", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sequence: ``keys``, ``logprobs`` (one per position of
    ``ids_col``; position 0 has no previous id and is null) and ``keep``.

    Token rows are regrouped per sequence; a group holds one sequence, so
    its size is bounded by the sequence length.
    """
    key_cols = list(keys)
    steps = sequences.select(*key_cols, F.posexplode(_steps(F.col(ids_col))).alias("_pos", "_s"))
    tokens = steps.select(*key_cols, (F.col("_pos") + 1).alias("_pos"),
                          F.col("_s.prev").alias("prev"), F.col("_s.cur").alias("cur"))
    needed = tokens.select("prev", "cur").distinct()
    probs = transition_logprobs(model, needed)
    scored = tokens.join(probs.hint("merge"), ["prev", "cur"], "inner")
    per_seq = scored.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "lp"))).alias("_lps"))
    base = sequences.select(*key_cols, F.size(ids_col).alias("_len"), *keep)
    joined = base.join(per_seq.hint("merge"), key_cols, "left")
    tail = F.coalesce(F.transform(F.col("_lps"), lambda s: s["lp"]),
                      F.array().cast("array<double>"))
    logprobs = F.when(F.col("_len") == 0, F.array().cast("array<double>")).otherwise(
        F.concat(F.array(F.lit(None).cast("double")), tail))
    return joined.select(*key_cols, logprobs.alias("logprobs"), *keep)
