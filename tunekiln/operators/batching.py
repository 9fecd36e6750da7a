"""Batches, padding, gradient-accumulation groups, and the two batch layouts
of preference pairs (collated ragged lists, interleaved sequences).

Positions come from ``ranking``; a batch is then plain arithmetic on the
position (``step = position div batch_size``), so cutting batches needs no
shuffle at all. Per-batch work (longest row, collation) groups by
(epoch, step): groups hold at most ``batch_size`` rows by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekiln.functions.tokenizer import IGNORE
from tunekiln.operators.ranking import global_rank, ranked_with_total

RECORD_ARRAYS = ("input_ids", "target_tokens", "weights")
PAIR_ARRAYS = tuple(f"{side}_{a}" for side in ("chosen", "rejected") for a in RECORD_ARRAYS)


def assign_batches(df: DataFrame, batch_size: int, position_col: str | None = None,
                   order_by: Sequence[str] = (), group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``step`` (bigint) and ``slot`` (int): consecutive batches of
    ``batch_size`` in position order; the last batch of a group may be short.

    Uses ``position_col`` when given (a zero-based position per group, as
    ``shuffle_epochs`` makes); otherwise ranks rows by ``order_by`` within
    ``group_by`` first.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    if position_col is None:
        if not order_by:
            raise ValueError("give position_col or order_by")
        df = global_rank(df, order_by, group_by, rank_col="_batch_pos")
        position_col = "_batch_pos"
    pos = F.col(position_col)
    out = (df.withColumn("step", F.floor(pos / F.lit(batch_size)).cast("bigint"))
             .withColumn("slot", (pos % F.lit(batch_size)).cast("int")))
    return out.drop("_batch_pos")


def batch_by_id(df: DataFrame, batch_size: int, id_col: str) -> DataFrame:
    """As ``assign_batches`` in ascending ``id_col`` order, for wide rows.

    Only the ids are ranked. The id at the start of every so many batches then
    cuts the rows into stretches, about one per shuffle partition, and rows are
    numbered within their stretch. Also adds ``stretch``: work per batch that
    groups by (``stretch``, ``step``) needs no further shuffle, so the wide
    columns are moved once."""
    ranked, total = ranked_with_total(df.select(id_col), [id_col], rank_col="_rank")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = batch_size * max(1, -(-total // (batch_size * partitions)))
    starts = sorted(r[0] for r in ranked.where((F.col("_rank") % size == 0) & (F.col("_rank") > 0))
                    .select(id_col).collect())
    earlier = F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col(id_col)) if starts else F.array()
    numbered = df.withColumn("stretch", F.size(earlier)).withColumn(
        "_place", F.row_number().over(Window.partitionBy("stretch").orderBy(id_col)) - 1)
    position = F.col("stretch").cast("bigint") * size + F.col("_place")
    return assign_batches(numbered.withColumn("_place", position), batch_size, "_place").drop("_place")


def pad_batches(df: DataFrame, pad_id: int, batch_keys: Sequence[str] = ("step",),
                ids_col: str = "ids", labels_col: str = "labels",
                extra: Sequence[tuple[str, object]] = ()) -> DataFrame:
    """Right-pad every row to the longest ``ids_col`` of its batch: ids with
    ``pad_id``, labels with -100, and each ``(column, fill)`` in ``extra``
    with its fill value. Adds ``n_active`` (labels that are not -100).

    The longest length is a window aggregate over the batch keys, computed
    before padding so the padded arrays are never shuffled.
    """
    batch = Window.partitionBy(*batch_keys)
    longest = F.max(F.size(ids_col)).over(batch)
    out = df.withColumn("_pad", longest - F.size(ids_col))

    def padded(col: str, fill) -> F.Column:
        return F.concat(F.col(col), F.array_repeat(F.lit(fill), F.col("_pad")))

    out = out.withColumn(ids_col, padded(ids_col, pad_id))
    if labels_col:
        out = out.withColumn(labels_col, padded(labels_col, IGNORE))
        out = out.withColumn("n_active", F.size(F.filter(labels_col, lambda x: x != F.lit(IGNORE)))
                             .cast("int"))
    for col, fill in extra:
        fill_col = F.lit(fill).cast(df.schema[col].dataType.elementType)
        out = out.withColumn(col, F.concat(F.col(col), F.array_repeat(fill_col, F.col("_pad"))))
    return out.drop("_pad")


def accumulation_groups(batches: DataFrame, accum_steps: int = 16,
                        epoch_keys: Sequence[str] = ("epoch",)) -> DataFrame:
    """Add ``update_id`` (bigint): with B batches per epoch and
    u = B div accum_steps, the update closing a batch's group is
    epoch * u + step div accum_steps; an epoch's leftover batches
    (step >= u * accum_steps) get null."""
    per_epoch = batches.groupBy(*epoch_keys).agg((F.max("step") + 1).alias("_n_batches"))
    u = F.floor(F.col("_n_batches") / F.lit(accum_steps))
    # One row per epoch (per epoch key): small by construction, broadcast
    # without a counting job.
    per_epoch = F.broadcast(per_epoch.withColumn("_u", u).drop("_n_batches"))
    joined = batches.join(per_epoch, list(epoch_keys), "left")
    update = F.when(F.col("step") < F.col("_u") * accum_steps,
                    F.col("epoch").cast("bigint") * F.col("_u")
                    + F.floor(F.col("step") / F.lit(accum_steps)))
    return joined.withColumn("update_id", update.cast("bigint")).drop("_u")


def collate_pairs(records: DataFrame, batch_keys: Sequence[str] = ("step",),
                  arrays: Sequence[str] = PAIR_ARRAYS) -> DataFrame:
    """One row per batch: ``pair_ids`` and, per array column, the list of
    that array per pair, all in slot order and unpadded. Groups hold at most
    one batch of rows."""
    grouped = records.groupBy(*batch_keys).agg(F.array_sort(F.collect_list(F.struct(
        "slot", "pair_id", *arrays))).alias("_rows"))
    def field(name: str):
        return F.transform("_rows", lambda r: r[name]).alias(name)

    return grouped.select(*batch_keys, field("pair_id").alias("pair_ids"),
                          *[field(a) for a in arrays])


def interleave_pairs(records: DataFrame, keep: Sequence[str] = ("step",)) -> DataFrame:
    """Two rows per pair for scoring: 'chosen' at seq_index 2 * slot and
    'rejected' at 2 * slot + 1, each with that side's three arrays."""
    sides = F.array(*[F.struct(
        F.lit(side).alias("side"),
        (F.col("slot") * 2 + F.lit(offset)).cast("int").alias("seq_index"),
        *[F.col(f"{side}_{a}").alias(a) for a in RECORD_ARRAYS])
        for offset, side in enumerate(("chosen", "rejected"))])
    return records.select("pair_id", *keep, F.explode(sides).alias("_s")).select(
        "pair_id", F.col("_s.side").alias("side"), *keep,
        F.col("_s.seq_index").alias("seq_index"),
        *[F.col(f"_s.{a}").alias(a) for a in RECORD_ARRAYS])
