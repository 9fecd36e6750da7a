"""Exact global ranks without a single-partition window, and the ordering
operators built on them: prefix limits, seeded splits and epoch shuffles.

Spark rows have no order, so every positional step of a training loader (take
the first n, split off 5 %, shuffle, cut batches) is expressed as a rank over
an explicit, total sort key. ``global_rank`` computes that rank in parallel:

1. range-partition on the key and sort within partitions (one shuffle; the
   range partitioner samples boundaries, so partitions stay balanced whatever
   the key's distribution);
2. number rows with ``monotonically_increasing_id`` (partition index in the
   high bits, row index in the low bits) and checkpoint, which makes the
   numbering stable across recomputation and lost executors;
3. count rows per (partition, group): a table with at most
   partitions + groups rows, collected to the driver; its running offsets
   are broadcast back as a table of the same bounded size.

Only the narrow key columns should go through ``global_rank``; callers turn
the rank into a threshold or join it back to wide rows.

A prefix or a split needs one threshold, not every rank. ``nth_key`` finds
the key of the n-th row by an exact radix select on an integer that orders
like the key: each pass is a scan with a histogram of at most
``SELECT_BUCKETS`` buckets (partially aggregated, so the shuffle is tiny) and
narrows the range by that factor, until the bucket holding the n-th row is
small enough for a bounded top-k. No pass sorts or shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.session import checkpoint_root

_POS, _PART, _CNT, _FIRST, _BASE = "_rk_pos", "_rk_part", "_rk_cnt", "_rk_first", "_rk_base"
_LOW_BITS = (1 << 33) - 1


def ranked_with_total(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                      rank_col: str = "rank",
                      num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``global_rank`` plus the total row count, which the rank computes
    anyway."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [*group_by, *order_by]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *keys)
                 .sortWithinPartitions(*keys)
                 .withColumn(_POS, F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col(_POS), 33)
    local = F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))
    # At most (partitions + groups - 1) rows: every range partition holds
    # one contiguous run of the sort order, so it meets few groups.
    counts = ordered.groupBy(part.alias(_PART), *group_by).agg(
        F.count(F.lit(1)).alias(_CNT), F.min(local).alias(_FIRST)).collect()

    def order_key(row):
        return tuple((row[g] is None, row[g]) for g in group_by) + (row[_PART],)

    seen: dict[tuple, int] = {}
    offsets = []
    for row in sorted(counts, key=order_key):
        group = tuple(row[g] for g in group_by)
        before = seen.get(group, 0)
        offsets.append((row[_PART], *group, before - row[_FIRST]))
        seen[group] = before + row[_CNT]
    group_fields = [T.StructField(f"_rk_g{i}", ordered.schema[g].dataType)
                    for i, g in enumerate(group_by)]
    schema = T.StructType([T.StructField(_PART, T.LongType()), *group_fields,
                           T.StructField(_BASE, T.LongType())])
    table = F.broadcast(spark.createDataFrame(offsets, schema))
    left = ordered.withColumn(_PART, part)
    cond = [left[_PART] == table[_PART]] + [
        left[g].eqNullSafe(table[f"_rk_g{i}"]) for i, g in enumerate(group_by)]
    ranked = left.join(table, cond, "inner").select(
        *[left[c] for c in df.columns], (local + table[_BASE]).alias(rank_col))
    return ranked, sum(seen.values())


def global_rank(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the zero-based position of each row in ``order_by``
    order, restarting in every ``group_by`` group.

    ``order_by`` must be a total order (end it with a unique id) so that the
    result is a function of the rows only, independent of partitioning.
    """
    return ranked_with_total(df, order_by, group_by, rank_col, num_partitions)[0]


SELECT_BUCKETS = 4096
SELECT_FINAL_ROWS = 100_000


class Stats(NamedTuple):
    """Row count and the range of the ordering integer."""

    total: int
    nulls: int
    lo: int | None
    hi: int | None


def narrow_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` of ``df`` written once to the checkpoint folder, so that the
    passes of a selection scan a narrow copy instead of recomputing the
    input (a deduplication, say) each time."""
    checkpoint_root(df.sparkSession)
    return df.select(*keys).checkpoint(eager=True)


def key_stats(df: DataFrame, h: Column) -> Stats:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(h.isNull()).alias("nulls"),
                 F.min(h).alias("lo"), F.max(h).alias("hi")).first()
    return Stats(int(row["n"]), int(row["nulls"]), row["lo"], row["hi"])


def nth_key(df: DataFrame, h: Column, keys: Sequence[str], n: int, stats: Stats):
    """The ``keys`` of the n-th row (zero-based) in ``keys`` order, where
    ``h`` is a non-null integer that orders like ``keys`` (rows with a
    smaller ``h`` come first; rows with equal ``h`` are ordered by
    ``keys``). Exact; ``stats`` comes from ``key_stats``."""
    if not 0 <= n < stats.total or stats.nulls:
        raise ValueError("n out of range, or null ordering values")
    lo, hi, before, inside = stats.lo, stats.hi, 0, stats.total
    while inside > SELECT_FINAL_ROWS and lo < hi:
        width = -(-(hi - lo + 1) // SELECT_BUCKETS)
        # Exact integer division in decimal: h - lo may exceed a bigint.
        bucket = F.expr(f"(cast(_h AS decimal(20,0)) - ({lo}BD)) div ({width}BD)")
        hist = (df.select(h.alias("_h")).where(F.col("_h").between(lo, hi))
                  .groupBy(bucket.cast("bigint").alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_n")).collect())
        for row in sorted(hist, key=lambda r: r["_b"]):
            if before + row["_n"] > n:
                lo, hi = lo + row["_b"] * width, min(hi, lo + (row["_b"] + 1) * width - 1)
                inside = row["_n"]
                break
            before += row["_n"]
    # At most SELECT_FINAL_ROWS rows (or one ordering value) remain: a
    # bounded top-k of n - before + 1 rows.
    found = (df.where(h.between(lo, hi)).select(h.alias("_h"), *keys)
               .orderBy("_h", *keys).offset(n - before).limit(1).collect())
    return found[0]


def _cut_condition(keys: Sequence[str], cut_row) -> Column:
    """Rows whose key tuple is <= the key tuple of ``cut_row`` (lexicographic)."""
    cond = None
    for i in reversed(range(len(keys))):
        col, val = F.col(keys[i]), F.lit(cut_row[keys[i]])
        if cond is None:
            cond = col <= val
        else:
            cond = (col < val) | ((col == val) & cond)
    return cond


def first_n_cut(df: DataFrame, keys: Sequence[str], n: int, h: Column,
                stats: Stats | None = None) -> Column | None:
    """A predicate selecting the first ``n`` rows of ``df`` in ``keys`` order
    (a total order that ``h`` follows, see ``nth_key``), or None when ``df``
    has at most ``n`` rows. One key tuple comes back to the driver; the
    predicate is a narrow filter on the wide rows."""
    if n <= 0:
        return F.lit(False)
    narrow = df.select(*keys)
    stats = stats or key_stats(narrow, h)
    if stats.total <= n:
        return None
    return _cut_condition(keys, nth_key(narrow, h, keys, n - 1, stats))


def take_prefix(df: DataFrame, n: int | None, id_col: str) -> DataFrame:
    """The ``n`` rows with the smallest ``id_col`` (unique, integral), or all
    rows when fewer exist or ``n`` is None. Deterministic: not a sample, and independent of
    partitioning. The id column is materialized once; the row count and
    every selection pass read that narrow copy."""
    if n is None:
        return df
    if n <= 0:
        return df.where(F.lit(False))
    ids = narrow_keys(df, [id_col])
    cond = first_n_cut(ids, [id_col], n, F.col(id_col).cast("bigint"))
    return df if cond is None else df.where(cond)


def split_key(id_col: str, seed: int) -> Column:
    """The seeded sort key of the split: md5 of ``'<seed>:<id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def validation_size(n: int, test_size: float) -> int:
    """ceil(test_size * n), computed in decimal so 0.05 * 100 is exactly 5."""
    return int((Decimal(str(test_size)) * n).to_integral_value(rounding=ROUND_CEILING))


def train_val_split(df: DataFrame, id_col: str, test_size: float = 0.05,
                    seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split_col``: exactly ceil(test_size * N) rows are 'val', the rest
    'train'. Membership depends only on (seed, the set of ids): validation is
    the first rows in md5('<seed>:<id>'), id order."""
    keyed = df.withColumn("_split_key", split_key(id_col, seed))
    keys = ["_split_key", id_col]
    # The first 15 hex digits of the md5 as a number order like the hex text.
    h = F.conv(F.substring("_split_key", 1, 15), 16, 10).cast("bigint")
    narrow = narrow_keys(df, [id_col]).withColumn("_split_key", split_key(id_col, seed))
    stats = key_stats(narrow, h)
    cond = first_n_cut(narrow, keys, validation_size(stats.total, test_size), h, stats)
    is_val = F.lit(True) if cond is None else cond
    return keyed.withColumn(split_col, F.when(is_val, "val").otherwise("train")).drop("_split_key")


def shuffle_epochs(df: DataFrame, id_col: str, num_epochs: int = 1, seed: int = 42,
                   split_col: str = "split") -> DataFrame:
    """Positions per epoch: training rows get a fresh seeded permutation in
    each of ``num_epochs`` epochs (order of md5('<seed>:<epoch>:<id>'));
    validation rows appear once, in epoch 0, in id order.

    Returns ``id_col``, ``split_col``, ``epoch`` (int) and ``position``
    (bigint); join it back to wide rows on ``id_col``.
    """
    if num_epochs < 1:
        raise ValueError("num_epochs must be at least 1")
    ids = df.select(id_col, split_col)
    train = (ids.where(F.col(split_col) == "train")
                .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(num_epochs - 1))))
                .withColumn("_key", F.md5(F.concat_ws(":", F.lit(str(seed)),
                                                      F.col("epoch").cast("string"),
                                                      F.col(id_col).cast("string")))))
    val = (ids.where(F.col(split_col) != "train")
              .withColumn("epoch", F.lit(0))
              .withColumn("_key", F.lit("")))
    both = train.unionByName(val)
    ranked = global_rank(both, ["_key", id_col], group_by=[split_col, "epoch"],
                         rank_col="position")
    return ranked.select(id_col, split_col, F.col("epoch").cast("int"),
                         F.col("position").cast("bigint"))
