"""Outputs that are replaced in one step.

Every write goes to a new folder ``version-<number>`` below the output path. An
empty marker file, created last, publishes it, and readers take the published
folder with the highest number. A write that stops at any point leaves the
earlier output as it was. Earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

PREFIX = "version-"
MARKER = "_PUBLISHED"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and its ``Path`` class."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path(path)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path(path))]
    return sorted(int(n.removeprefix(PREFIX)) for n in names
                  if n.startswith(PREFIX) and n.removeprefix(PREFIX).isdecimal())


def current_output(spark: SparkSession, path: str) -> str:
    """The folder that holds the published output of ``path``."""
    fs, hadoop_path = file_system(spark, path)
    for number in reversed(_versions(spark, path)):
        folder = f"{path}/{PREFIX}{number}"
        if fs.exists(hadoop_path(f"{folder}/{MARKER}")):
            return folder
    raise FileNotFoundError(f"nothing was published in {path}")


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then publish it. Returns the folder."""
    folder = f"{path}/{PREFIX}{max(_versions(spark, path), default=0) + 1}"
    write(folder)
    fs, hadoop_path = file_system(spark, path)
    fs.create(hadoop_path(f"{folder}/{MARKER}"), False).close()
    return folder
