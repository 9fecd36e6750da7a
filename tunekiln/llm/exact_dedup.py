"""Exact de-duplication of whole texts, ignoring white space.

A text that occurs once needs no comparison with any other row. A first pass
counts how often each position of a Bloom filter is hit and keeps the
positions hit more than once. A second pass tests every row against them: rows
that miss a position are unique for certain and pass straight through; only
the others, the possibly repeated ones, are shuffled and grouped by SHA-256.

The filter is sized to the table up to ``MAX_FILTER_BITS`` (16 MB), so its
broadcast is bounded. Beyond that more unique rows take the shuffled path; the
result stays exact. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.llm.tables import WHITE_SPACE, read, save, text_or_empty, whole_row

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 27
RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def _positions(fingerprint: Column, bits: int) -> list[Column]:
    """Two filter positions, from 1 on, for a 64-bit fingerprint."""
    return [F.pmod(fingerprint, F.lit(bits)) + 1,
            F.pmod(F.xxhash64(fingerprint, F.lit(1)), F.lit(bits)) + 1]


def _has_bit(bitmap: Column, position: Column) -> Column:
    """Whether a bitmap made by ``bitmap_construct_agg`` holds the position."""
    bit = F.bitmap_bit_position(position)
    byte = F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def repeated_positions(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the filter positions that two or more rows hit: one row per
    32,768 positions. Counts are combined before the shuffle, so thousands of
    copies cost no more than one."""
    hits = fingerprints.select(F.explode(F.array(*_positions(F.col("fingerprint"), bits)))
                               .alias("position"))
    return (hits.groupBy("position").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: Sequence[str] | None = None) -> DataFrame:
    """Add to every row the group of equal texts that it belongs to.

    Texts are equal when they are identical without white space; null counts
    as empty. Of a group, the row with the most code points in its original
    text stays, then that with the smallest id; a null id comes last, and of
    rows that agree in all this exactly one stays.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``; input columns of these names are replaced. ``carry``
    names the input columns to return (all by default).
    """
    text = text_or_empty(text_col)
    bare = F.translate(text, WHITE_SPACE, "")
    carried = docs.select(*carry) if carry is not None else docs
    carried = carried.drop(*RESULTS)
    rows = save(docs.select(
        whole_row(carried).alias("row"), F.col(id_col).alias("id"),
        F.char_length(text).alias("n_chars"), F.sha2(bare, 256).alias("text_sha256"))
        .withColumn("fingerprint", F.xxhash64("text_sha256"))
        .withColumn("nth", F.monotonically_increasing_id()), "text-digests")

    wanted = max(1, rows.count()) * BITS_PER_ROW
    bits = min(MAX_FILTER_BITS, 1 << max(15, (wanted - 1).bit_length()))
    repeated = F.broadcast(save(repeated_positions(rows, bits), "repeated-positions"))
    tested = rows
    for k, position in enumerate(_positions(F.col("fingerprint"), bits)):
        part = repeated.select(F.col("bucket").alias(f"bucket{k}"), F.col("bitmap").alias(f"map{k}"))
        tested = (tested.withColumn(f"at{k}", position)
                  .join(part, F.bitmap_bucket_number(F.col(f"at{k}")) == F.col(f"bucket{k}"), "left")
                  .withColumn(f"hit{k}", F.coalesce(_has_bit(F.col(f"map{k}"), F.col(f"at{k}")),
                                                    F.lit(False))))
    possible = F.col("hit0") & F.col("hit1")

    unique = tested.where(~possible).select(
        "row.*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    best = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "nth")
    groups = save(tested.where(possible).groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.min(best).alias("best")), "text-groups")
    shuffled = tested.where(possible).join(groups, "text_sha256").select(
        "row.*", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("nth") == F.col("best.nth")).alias("kept"), "text_sha256")
    return unique.unionByName(shuffled)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text, with the columns of ``docs``."""
    marked = mark_copies(docs.select(whole_row(docs).alias("doc"), F.col(id_col).alias("id"),
                                     F.col(text_col).alias("text")),
                         "id", "text", carry=["doc"])
    return marked.where("kept").select("doc.*")


def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return mark_copies(read(spark, tables_dir, "documents"), carry=["doc_id"])
