"""Tokenized corpora as Parquet files that can be read selectively.

Documents are written in ascending id order. ``token_ids`` is a list column
with dictionary encoding; the id and count columns use delta encoding. Row
groups and pages have set sizes, and the page index that Parquet writers add
lets a filter on ``doc_id`` skip pages, while a query on counts never touches
the token column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.packing import with_crc32
from tunekiln.llm.tables import read
from tunekiln.llm.tokens import ENCODED_AT_ONCE, encoder, ship_tokenizer, slices, tokenizer_file
from tunekiln.session import work_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text",
                      row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Write one row per document to ``path``: ``doc_id``, ``n_tokens``,
    ``token_ids`` (with ``end_id`` last), ``shard`` and ``shard_start`` (ids
    before it in its shard).

    Shards follow each other in ascending id order, null ids first; rows with
    equal ids keep some order. Null and empty texts have the end id alone.
    Other columns are left out. An existing ``path`` is an error.
    """
    definition = ship_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, total = TaskContext.get().partitionId(), 0
        with encoder(definition) as words:
            for batch in slices(batches, *ENCODED_AT_ONCE):
                ids, bounds = words.encode(batch["text"], end_id)
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(np.full(n, shard), pa.int32()), pa.array(total + bounds[:-1], pa.int64())],
                    ["doc_id", "n_tokens", "token_ids", "shard", "shard_start"])
                total += int(bounds[-1])

    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("shard", T.IntegerType()), T.StructField("shard_start", T.LongType())])
    (rows.mapInArrow(encode, schema).write
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .option("parquet.enable.dictionary#shard_start", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``token_ids``; unused columns are not read. Shard offsets, one row per
    file, are broadcast, so token lists are never shuffled."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids")


def run_token_files(spark: SparkSession, tables_dir: str,
                    tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return every
    document's position, token count and checksum."""
    path = work_dir(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(read(spark, tables_dir, "documents"), path, tokenizer or tokenizer_file())
    return with_crc32(read_token_files(spark, path), ["doc_id", "start", "n_tokens"])
