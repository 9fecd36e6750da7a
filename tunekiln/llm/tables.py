"""Table access shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.session import work_dir
from tunekiln.sources.tables import table_path

_collected: ContextVar[list[str] | None] = ContextVar("collected", default=None)
WHITE_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    This cuts lineage like a reliable checkpoint, but compressed and with
    column pruning, and survives lost executors. Values made by
    non-deterministic expressions are fixed from here on.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    if _collected.get() is not None:
        _collected.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def collect_saved() -> Iterator[list[str]]:
    """A list that gets the path of every table that ``save`` writes inside
    the block. Other threads' tables are not in it."""
    paths: list[str] = []
    token = _collected.set(paths)
    try:
        yield paths
    finally:
        _collected.reset(token)


def remove_saved(spark: SparkSession, paths: list[str]) -> None:
    """Delete work tables listed by ``collect_saved``. Results that still read
    them must have been written."""
    jvm = spark.sparkContext._jvm
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that helper columns of an operator
    never clash with the caller's."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))
