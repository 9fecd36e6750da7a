"""State tables made of parts that are written once and never changed.

A part covers a range of micro-batches and lies in a folder of its own, named
``<first>-<last>-<attempt>``. It counts only once its write has committed, so a
stopped write leaves nothing behind that a reader would see. Every ``FAN``
parts are merged into a larger one, again in a new folder: each row is rewritten
a logarithmic number of times, and readers open few folders. Readers prefer
the larger part and fall back to the ones it was made from. Parts that a
larger one covers may be deleted while no reader uses them; the jobs
leave them in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tunekiln.sinks.files import is_committed, path_exists

FAN = 8


class Part(NamedTuple):
    first: int
    last: int
    folder: str


def committed_parts(spark: SparkSession, path: str) -> list[Part]:
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [Part(int(first), int(last), f"{path}/{name}")
            for name in names for first, last, _ in [name.split("-")]
            if is_committed(spark, f"{path}/{name}")]


def covering(parts: list[Part]) -> list[Part]:
    """The fewest parts that together hold every micro-batch once."""
    chosen: list[Part] = []
    for part in sorted(parts, key=lambda p: (p.first, -p.last)):
        if not chosen or part.first > chosen[-1].last:
            chosen.append(part)
    return chosen


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows. Rows of one key can come from several parts, so
    callers merge them."""
    return spark.read.parquet(*[p.folder for p in covering(committed_parts(spark, path))])


def add_part(rows: DataFrame, path: str, batch_id: int,
             merge: Callable[[DataFrame], DataFrame], fan: int = FAN) -> None:
    """Write a micro-batch's rows as a part, then merge parts that are due.

    A replayed micro-batch finds what it has already committed and leaves it.
    ``merge`` combines the rows of several parts without changing the result."""
    spark = rows.sparkSession
    parts = committed_parts(spark, path)

    def write(df: DataFrame, first: int) -> None:
        part = Part(first, batch_id, f"{path}/{first}-{batch_id}-{uuid.uuid4().hex}")
        df.write.parquet(part.folder)
        parts.append(part)

    def holds(first: int) -> bool:
        return any(p.first <= first and batch_id <= p.last for p in parts)

    if not holds(batch_id):
        write(rows, batch_id)
    size = fan
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        if not holds(first):
            inner = covering([p for p in parts if first <= p.first and p.last <= batch_id])
            write(merge(spark.read.parquet(*[p.folder for p in inner])), first)
        size *= fan


def run_stream(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
               checkpoint_location: str, available_now: bool = True):
    """Start a foreachBatch query; with ``available_now`` it processes what
    has arrived and stops. Returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
