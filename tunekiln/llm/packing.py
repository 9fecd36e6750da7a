"""Best-fit packing of token sequences into fixed-length training rows.

Best-fit decreasing takes the longest piece first and puts it into the open
bin with the least room that still holds it. Pieces of one length are
interchangeable, so the decisions depend only on how many pieces have each
length: a histogram of at most ``capacity`` rows. The driver packs that
histogram with a segment tree over remaining capacities; its work and memory
do not grow with the data. The plan is then applied to all pieces in parallel,
by each piece's rank among those of its length. The result is the packing that
best-fit decreasing gives over the whole corpus, not one per partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.tables import read, save, whole_row
from tunekiln.llm.tokens import ENCODED_AT_ONCE, encoder, ids_crc32, ship_tokenizer, slices, tokenizer_file

CAPACITY = 2048


class RoomTree:
    """Segment tree over remaining capacities. A leaf tells whether a bin
    with exactly that room is open; the tightest fit takes logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node >>= 1
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.open[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def plan_packing(pieces_by_length: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Bins with equal contents are handled as runs. Each row of the plan says:
    pieces of ``length`` from rank ``first`` on go ``each`` to a bin, into the
    bins from ``bin`` on, the first of them at ``offset``. Columns: length,
    first, each, bin, offset; sorted by length and first.
    """
    tree, runs = RoomTree(capacity), defaultdict(list)
    plan, bins = [], 0

    def leave(room: int, first_bin: int, count: int) -> None:
        if room and count:
            runs[room].append((first_bin, count))
            tree.set(room, True)

    for length in sorted(pieces_by_length, reverse=True):
        left, rank = pieces_by_length[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first_bin, count = bins, -(-left // (capacity // length))
                bins += count
            else:
                first_bin, count = runs[room].pop()
                tree.set(room, bool(runs[room]))
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            plan.append((length, rank, each, first_bin, capacity - room))
            leave(room - each * length, first_bin, full)
            if full < count:
                leave(room - rest * length, first_bin + full, 1)
                leave(room, first_bin + full + 1, count - full - 1)
            left -= full * each + rest
            rank += full * each + rest
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number and each row's rank among the task's rows of
    the same length."""
    task, seen = TaskContext.get().partitionId(), defaultdict(int)
    for batch in batches:
        length = batch["length"].to_numpy()
        order = np.argsort(length, kind="stable")
        values, first, counts = np.unique(length[order], return_index=True, return_counts=True)
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) + np.repeat(
            [seen[v] for v in values.tolist()] - first, counts)
        for v, n in zip(values.tolist(), counts.tolist()):
            seen[v] += n
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["length"], pa.array(np.full(len(length), task, np.int64)),
             pa.array(rank)], ["row", "length", "task", "nth"])


def best_fit_pack(pieces: DataFrame, capacity: int = CAPACITY,
                  length: str = "length") -> DataFrame:
    """Give every piece a place: ``sequence_id`` and ``offset`` (long).

    ``pieces`` may have any columns; columns named like the two results are
    replaced. Pieces in a sequence follow each other without gaps. A piece
    whose length is null, below 1 or above ``capacity`` fits nowhere: its
    place is null. Repeated rows are packed as often as they occur. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    size = F.col(length).cast("long")
    sized = pieces.select(whole_row(pieces).alias("row"),
                          F.when(size.between(1, capacity), size).otherwise(0).alias("length"))
    schema = T.StructType([*sized.schema.fields, T.StructField("task", T.LongType()),
                           T.StructField("nth", T.LongType())])
    numbered = save(sized.mapInArrow(_number, schema), "pieces")
    per_task = numbered.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in
                 per_task.groupBy("length").agg(F.sum("count").alias("n")).collect() if r["length"]}
    plan = spark.sparkContext.broadcast(plan_packing(histogram, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = save(per_task.select("length", "task", F.coalesce(
        F.sum("count").over(before), F.lit(0)).alias("base")), "piece-ranks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            fits = size > 0
            at = np.searchsorted(keys, size << 44 | rank, "right") - 1
            if len(rows):
                _, first, each, first_bin, offset = rows[at].T
                into, nth = np.divmod(rank - first, each)
                into, offset = first_bin + into, offset + nth * size
            else:
                into = offset = np.zeros(len(size), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(into, mask=~fits), pa.array(offset, mask=~fits)],
                ["row", "sequence_id", "offset"])

    placed = (numbered.join(bases, ["length", "task"])
              .select("row", "length", (F.col("base") + F.col("nth")).alias("rank"))
              .mapInArrow(place, T.StructType([
                  numbered.schema["row"], T.StructField("sequence_id", T.LongType()),
                  T.StructField("offset", T.LongType())])))
    return placed.select("row.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id``, and cut what is longer than
    ``capacity``.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start``
    (ids before it), ``length``, ``token_ids``. Null and empty texts give one
    piece with the end id alone. Other columns are left out; ids may be null
    or repeated.
    """
    definition = ship_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(definition) as words:
            for batch in slices(batches, *ENCODED_AT_ONCE):
                ids, bounds = words.encode(batch["text"], end_id)
                length = np.diff(bounds)
                pieces = -(-length // capacity)
                row = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                offsets = np.append(bounds[row] + start, bounds[-1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(np.diff(offsets), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    ["id", "piece", "start", "length", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([
        rows.schema["id"], T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def with_crc32(pieces: DataFrame, keep: Iterable[str]) -> DataFrame:
    """``keep`` columns and ``ids_crc32`` of each row's ``token_ids``."""
    keep = list(keep)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), ids_crc32(batch["token_ids"])], [*keep, "ids_crc32"])

    schema = T.StructType([*(pieces.schema[c] for c in keep),
                           T.StructField("ids_crc32", T.LongType())])
    return pieces.select(*keep, "token_ids").mapInArrow(digest, schema)


def run_document_packing(spark: SparkSession, tables_dir: str,
                         tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their place in 2,048-token sequences, and
    a checksum of each piece's ids."""
    pieces = token_pieces(read(spark, tables_dir, "documents"), tokenizer or tokenizer_file())
    return best_fit_pack(with_crc32(pieces, ["doc_id", "piece", "start", "length"]))
