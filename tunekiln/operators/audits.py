"""Corpus audits of the supervised chats: role spellings, revisions, token
lengths, authors and supervision per source.

Groupings by source or author are hash aggregations with map-side partial
aggregation, so a source or an author that holds a large share of all rows
is combined on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


QUANTILE_ACCURACY = 10_000


def role_vocabulary_audit(raw: DataFrame) -> DataFrame:
    """Every raw role spelling over all rows (revisions and repeats
    included): its normalized form, messages and distinct chats using it."""
    msgs = raw.where(F.col("messages").isNotNull()).select(
        "chat_id", F.explode("messages").alias("m"))
    return msgs.groupBy(F.col("m.role").alias("raw_role")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("chat_id").alias("n_chats")).select(
        "raw_role", F.lower(F.trim("raw_role")).alias("normalized"), "n_messages", "n_chats")


def chat_revision_audit(raw: DataFrame) -> DataFrame:
    """Per source of the current revision: chats, chats revised after first
    ingestion (two or more distinct rows), chats whose current list is
    shorter than the first one, and exact repeated rows removed."""
    cols = ["chat_id", "messages", "source", "user_id", "lang", "ingested_at"]
    distinct = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    size = F.coalesce(F.size("messages"), F.lit(0))
    per_chat = distinct.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.max_by(F.struct("source", size.alias("n")), F.struct("ingested_at", "source")).alias("_cur"),
        F.min_by(size, F.struct("ingested_at", size)).alias("_first_n"))
    return per_chat.groupBy(F.col("_cur.source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.count_if(F.col("_rows") >= 2).alias("revised"),
        F.count_if(F.col("_cur.n") < F.col("_first_n")).alias("shortened"),
        F.sum("_repeats").cast("bigint").alias("exact_repeats"))


def token_length_quantiles(tokens: DataFrame, limit: int = 4096) -> DataFrame:
    """Per (source, lang): chats, approximate p50/p90/p99 token counts
    (rank error at most n / 10000), the exact maximum and the chats over
    ``limit``."""
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = tokens.groupBy("source", "lang").agg(
        F.count(F.lit(1)).alias("n_chats"), q.alias("_q"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.count_if(F.col("n_tokens") > limit).alias("over_limit"))
    return out.select("source", "lang", "n_chats",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in
                        enumerate(("p50", "p90", "p99"))],
                      "max_tokens", "over_limit")


def distinct_authors_estimate(chats: DataFrame) -> DataFrame:
    """Per source: chats, the number of distinct non-null authors, and the
    share of the most frequent author. Counting per (source, author) is
    needed for the share anyway (a partial aggregation, so a dominant author
    is combined map-side), and that table makes the author count exact,
    which is within any error bound an approximate count would allow."""
    per_author = chats.groupBy("source", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_author.groupBy("source").agg(
        F.sum("_n").alias("n_chats"),
        F.count("user_id").alias("authors"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("_n"))).alias("_top")).select(
        "source", "n_chats", "authors",
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("n_chats")).alias("top_author_share"))


def author_contribution(tokens: DataFrame) -> DataFrame:
    """Per author (null is its own group): chats, tokens, share of all
    chats, and rank by chats (ties share the lowest rank).

    The rank is 1 + the number of authors with more chats, and the total is
    the sum over the same histogram of chat counts (one row per distinct
    count, far smaller than the author table), joined back by broadcast
    by broadcast; its size is bounded by construction. No window runs over
    author rows, and the corpus is read once.
    """
    per_author = tokens.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_chats"), F.sum("n_tokens").cast("bigint").alias("tokens"))
    hist = per_author.groupBy("n_chats").agg(F.count(F.lit(1)).alias("_k"))
    # Both windows run over the histogram (one row per distinct chat count).
    above = Window.orderBy(F.desc("n_chats")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranks = hist.select(
        "n_chats",
        (F.coalesce(F.sum("_k").over(above), F.lit(0)) + 1).cast("bigint").alias("rank"),
        F.sum(F.col("n_chats") * F.col("_k")).over(everything).alias("_total"))
    # Authors with k distinct chat counts own at least 1 + 2 + ... + k chats,
    # so the histogram has at most sqrt(2 * chats) rows: broadcast it as is.
    out = per_author.join(F.broadcast(ranks), "n_chats")
    return out.select("user_id", "n_chats", "tokens",
                      (F.col("n_chats") / F.col("_total")).alias("share_of_chats"), "rank")


def supervision_by_source(labelled: DataFrame) -> DataFrame:
    """Per source, before any length filter: chats, tokens, supervised
    tokens, fully masked chats, chats ending on a user turn and chats with
    no assistant turn. Needs ``messages`` next to the labels."""
    last_role = F.element_at("messages", -1)["role"]
    return labelled.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.sum("n_tokens").cast("bigint").alias("tokens"),
        F.sum("n_supervised").cast("bigint").alias("supervised"),
        F.count_if("fully_masked").alias("fully_masked"),
        F.count_if(last_role == "user").alias("ends_on_user"),
        F.count_if(~F.exists("messages", lambda m: m["role"] == "assistant")).alias("no_assistant"))
