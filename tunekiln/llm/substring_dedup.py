"""Removing passages that an earlier document already has.

A relative Lempel-Ziv parse writes a text as a chain of factors, each copied
from a reference. Here the reference is all documents with smaller ids, indexed
in blocks. Block borders depend only on the words around them, so a shared
passage is cut into the same blocks wherever it occurs. The index keeps the
first place of each distinct block. The parse is greedy: a factor starts at the
first block that an earlier document has, and grows as long as the next block
follows in that document too. Between factors, where only part of a block may be
shared, the single windows of ``WINDOW`` words are looked up, so the result is
exact, also for passages too short to hold a whole block.

Only blocks whose anchor occurs in several documents leave the first scan, and
their windows are compared once per distinct block, however many copies it has.
Codes of words, blocks and windows have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.sieve import build_sieve, may_hold
from tunekiln.llm.tables import read, save, text_or_empty, whole_row
from tunekiln.llm.tokens import slices
from tunekiln.llm.words import FACTOR, gram_codes, mix, word_codes

WINDOW = 50
ANCHOR = 20
NO_ID = (1 << 63) - 1


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def span_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of word spans of any length, from running sums."""
    powers = np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(len(codes), FACTOR))])
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    back = np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(len(codes), inverse))])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[:-1])])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def blocks_of(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the windows of every text into blocks of windows with the same
    anchor, the smallest code of ``ANCHOR`` words within the window.

    Returns per block: text number, position of its first window, number of
    windows, anchor."""
    if len(codes) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    anchors = sliding_min(gram_codes(codes, ANCHOR), WINDOW - ANCHOR + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchors)]
    at = np.flatnonzero(np.arange(len(anchors)) + WINDOW <= bounds[1:][row])
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    new = np.ones(len(at), bool)
    new[1:] = (row[at[1:]] != row[at[:-1]]) | (anchors[at[1:]] != anchors[at[:-1]])
    first = np.flatnonzero(new)
    return row[at[first]], at[first], np.diff(np.append(first, len(at))), anchors[at[first]].view(np.int64)


def repeated_anchors(rows: DataFrame) -> DataFrame:
    """Anchors that occur under more than one id."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, _, _, anchor = blocks_of(*word_codes(batch["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), batch["id"].take(pa.array(row))],
                                             ["anchor", "id"])

    return (rows.select("id", "text").mapInArrow(scan, "anchor long, id long").groupBy("anchor")
            .agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor"))


def shared_blocks(rows: DataFrame, anchors: Broadcast) -> DataFrame:
    """Blocks with a repeated anchor: id, text_code, ``start`` (word number),
    ``n`` windows, anchor, ``content`` and the codes of its windows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, bounds = word_codes(batch["text"])
            row, first, n, anchor = blocks_of(codes, bounds)
            keep = may_hold(anchors.value, anchor)
            row, first, n, anchor = row[keep], first[keep], n[keep], anchor[keep]
            content = span_codes(codes, first, first + n + WINDOW - 1).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(n)])
            window = np.arange(ends[-1]) + np.repeat(first - ends[:-1], n)
            windows = span_codes(codes, window, window + WINDOW).view(np.int64)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(take), batch["text_code"].take(take), pa.array(first - bounds[row]),
                 pa.array(n), pa.array(anchor), pa.array(content),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(windows))],
                ["id", "text_code", "start", "n", "anchor", "content", "windows"])

    return rows.mapInArrow(scan, "id long, text_code long, start long, n long, anchor long, "
                                 "content long, windows array<long>")


def greedy_factors(text: np.ndarray, start: np.ndarray, n: np.ndarray,
                   along: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join copied pieces into factors, each as long as possible.

    A piece is ``n`` windows from ``start`` on. ``along`` names the document it
    is copied from and the distance between both places, so neighbours with the
    same value are copied in one go. As the index has one place per block, no
    other choice gives a longer factor. Pieces of repeated rows count once.
    Returns per factor: text, first window, end of its windows."""
    order = np.lexsort((start, text))
    again = (np.diff(text[order]) == 0) & (np.diff(start[order]) == 0)
    order = np.delete(order, np.flatnonzero(again) + 1)
    text, start, end, along = text[order], start[order], (start + n)[order], along[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != end[:-1]) | (along[1:] != along[:-1])
    first = np.flatnonzero(new)
    return text[first], start[first], end[np.append(first[1:], len(text))[:len(first)] - 1]


def parsed(pieces: DataFrame) -> DataFrame:
    """(``id``, ``text_code``, ``spans``): the word ranges of each document's
    factors. ``pieces``: id, text_code and an array of ``start``, ``n``, ``along``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists = batch["pieces"]
            text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            text, a, b = greedy_factors(text, *(
                pc.struct_field(lists.flatten(), c).to_numpy(zero_copy_only=False)
                for c in ("start", "n", "along")))
            ranges = pa.StructArray.from_arrays([pa.array(a), pa.array(b + WINDOW - 1)], ["a", "b"])
            cuts = pa.array(np.searchsorted(text, np.arange(len(lists) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_code"], pa.ListArray.from_arrays(cuts, ranges)],
                ["id", "text_code", "spans"])

    return pieces.mapInArrow(parse, "id long, text_code long, spans array<struct<a: long, b: long>>")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """(``id``, ``text_code``, ``spans``): word ranges covered by windows
    that a smaller id has too. ``rows``: id, text_code, text."""
    blocks = save(shared_blocks(rows, build_sieve(repeated_anchors(rows))), "blocks")
    place = F.struct("id", "text_code", "start")
    reference = save(blocks.groupBy("anchor", "content").agg(F.min(place).alias("origin")), "references")
    contested = reference.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = save(blocks.join(reference.join(contested, "anchor"), ["anchor", "content"])
                 .where(place == F.col("origin"))
                 .select("id", "anchor", "content", F.posexplode("windows").alias("nth", "window")),
                 "edge-windows")
    first = save(edges.groupBy("window").agg(F.min("id").alias("first_id")), "first-windows")
    partly = save(edges.join(first, "window").where("first_id < id").groupBy("anchor", "content")
                  .agg(F.collect_list("nth").alias("repeated")), "partly-repeated")
    along = F.xxhash64("origin.id", "origin.text_code", F.col("start") - F.col("origin.start"))
    whole = F.array(F.struct("start", "n", along.alias("along")))
    part = F.transform("repeated", lambda k: F.struct(
        (F.col("start") + k).alias("start"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("along")))
    found = (blocks.drop("windows").join(reference, ["anchor", "content"])
             .join(partly, ["anchor", "content"], "left")
             .select("id", "text_code", F.when(F.col("origin.id") < F.col("id"), whole).otherwise(part)
                     .alias("pieces")).where("pieces is not null"))
    return parsed(found.groupBy("id", "text_code").agg(F.flatten(F.collect_list("pieces")).alias("pieces")))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           carry: Sequence[str] | None = None) -> DataFrame:
    """Remove every word covered by ``WINDOW`` consecutive words that also
    occur in a document with a smaller id.

    Words are runs of anything but ASCII white space. Returns the ``carry``
    columns (by default all but the text) with
    ``n_words``, ``n_removed`` and ``kept_text`` (the kept words, joined by one
    space); input columns of these names are replaced. Ids are whole numbers;
    a null id is larger than all others, and rows with equal ids do not affect
    each other. Null texts have no words.
    """
    names = carry if carry is not None else [c for c in docs.columns if c != text_col]
    carried = docs.select(*names).drop("n_words", "n_removed", "kept_text")
    text = text_or_empty(text_col)
    rows = docs.select(whole_row(carried).alias("row"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("text_code"), text.alias("text"))
    spans = save(repeated_spans(rows.drop("row")), "spans")
    joined = rows.join(spans, ["id", "text_code"], "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = text.encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    gone[span["a"]] += 1
                    gone[span["b"]] -= 1
                left = np.cumsum(gone)[:-1] == 0
                total.append(len(words))
                removed.append(len(words) - int(left.sum()))
                kept.append(b" ".join(w for w, k in zip(words, left.tolist()) if k).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(cut, T.StructType([
        joined.schema["row"], T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    ).select("row.*", "n_words", "n_removed", "kept_text")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones already say, and a checksum of
    the rest."""
    docs = read(spark, tables_dir, "documents")
    return drop_repeated_passages(docs, carry=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
