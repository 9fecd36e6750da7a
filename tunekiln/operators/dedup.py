"""Current-row selection.

Raw tables carry exact repeated rows and re-logged keys. ``latest_by_key``
keeps, per key, the row with the latest timestamp, and flags keys whose latest
timestamp is shared by different rows. It is one aggregation per key whose
buffers are one row and two digests, so map-side partial aggregation
collapses repeats before the one shuffle and a key that holds a large share of
all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(field: T.StructField) -> Column:
    """Maps are not orderable in Spark; compare them as sorted entry lists."""
    if isinstance(field.dataType, T.MapType):
        return F.array_sort(F.map_entries(F.col(field.name))).alias(field.name)
    return F.col(field.name)


def row_digest(row: Column) -> Column:
    """A short text that differs for different rows. Nulls count, wherever
    they stand, which plain hash functions skip."""
    text = F.to_json(row, {"ignoreNullFields": "false",
                           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.concat(F.hex(F.xxhash64(text)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), text)))


def revision_summary(df: DataFrame, keys: Sequence[str], ts: str,
                     payload: Sequence[str] | None = None) -> DataFrame:
    """Per key: the latest ``ts`` and the smallest and largest payload rows
    at that time (``_lo``, ``_hi``; equal unless different rows share it).

    Summaries merge: the summary of two inputs is the summary of the union
    of their summaries, which is what incremental and streaming jobs use.
    Maps in the payload are held as sorted entry lists.
    """
    payload = list(payload) if payload is not None else [
        c for c in df.columns if c not in set(keys) | {ts}]
    fields = {f.name: f for f in df.schema.fields}
    rec = F.struct(*[_orderable(fields[c]) for c in payload])
    return merge_summaries(df.select(*keys, ts, rec.alias("_lo"), rec.alias("_hi")), keys, ts)


def merge_summaries(summaries: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Combine revision summaries (``keys``, ``ts``, ``_lo``, ``_hi``)."""
    per_ts = summaries.groupBy(*keys, ts).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    per_key = per_ts.groupBy(*keys).agg(F.max_by(F.struct("_lo", "_hi", ts), ts).alias("_cur"))
    return per_key.select(*keys, F.col(f"_cur.{ts}").alias(ts), "_cur._lo", "_cur._hi")


def unpack_summary(summary: DataFrame, keys: Sequence[str], ts: str,
                   schema: T.StructType) -> DataFrame:
    """``keys``, payload columns (from ``_lo``), ``ts`` and ``conflict``;
    maps are rebuilt from their entry lists."""
    payload = [f for f in summary.schema["_lo"].dataType.fields]
    cols = []
    for f in payload:
        col = F.col(f"_lo.{f.name}")
        if isinstance(schema[f.name].dataType, T.MapType):
            col = F.map_from_entries(col)
        cols.append(col.alias(f.name))
    return summary.select(*keys, *cols, ts,
                          (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"))


def latest_by_key(df: DataFrame, keys: Sequence[str], ts: str,
                  payload: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the latest ``ts``.

    Exact repeated rows count once. Returns ``keys``, the payload columns,
    ``ts`` and ``conflict`` (different rows share the latest ``ts``).
    Conflicting keys keep one of their rows so callers can report them.

    One aggregation per key. Only one buffer holds a whole row: the smallest
    (-ts, row). Two more hold the smallest and the largest digest at the latest
    ``ts``; they differ exactly when rows conflict. All are partial
    aggregates, so repeats of a hot key are combined before the single shuffle.
    """
    payload = list(payload) if payload is not None else [
        c for c in df.columns if c not in set(keys) | {ts}]
    fields = {f.name: f for f in df.schema.fields}
    maps = [c for c in payload if isinstance(fields[c].dataType, T.MapType)]
    rows = df.select(
        *keys, ts, F.struct(*[_orderable(fields[c]) for c in payload]).alias("_row"))
    rows = rows.withColumn("_digest", row_digest(F.col("_row")))
    stamp = F.col(ts)
    present = stamp.isNotNull()
    before = (-F.unix_micros(stamp)).alias("t")
    per_key = rows.groupBy(*keys).agg(
        F.min(F.when(present, F.struct(before, F.col("_row").alias("r")))).alias("_cur"),
        F.min(F.when(present, F.struct(before, F.col("_digest").alias("d")))).alias("_lo"),
        F.max(F.when(present, F.struct(stamp.alias("t"), F.col("_digest").alias("d")))).alias("_hi"))
    out = per_key.select(
        *keys,
        *[F.col(f"_cur.r.{c}").alias(c) for c in payload],
        F.col("_hi.t").alias(ts),
        (~F.col("_lo.d").eqNullSafe(F.col("_hi.d"))).alias("conflict"))
    for c in maps:
        out = out.withColumn(c, F.map_from_entries(F.col(c)))
    return out
