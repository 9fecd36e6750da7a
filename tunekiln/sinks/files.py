"""Writers of training shards and prediction exports. Both replace existing
output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.schemas import EVAL_PREDICTIONS
from tunekiln.session import checkpoint_root
from tunekiln.sinks.versions import current_output, replace_output
from tunekiln.sources.eval_outputs import TIMESTAMP_FORMAT

SHARD_ORDER = ("split", "epoch", "step", "slot")


def write_sorted(records: DataFrame, path: str, fmt: str = "parquet",
                 order: Sequence[str] = SHARD_ORDER, num_shards: int | None = None) -> None:
    """Write records as shard files ordered by ``order``: range-partitioned
    on the batch key (all rows of a batch land in one file, and files cover
    consecutive batches), sorted within each file. Reading the files in name
    order gives the batches back in order."""
    batch_key = [c for c in order if c != "slot"]
    shards = num_shards or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.repartitionByRange(shards, *batch_key)
            .sortWithinPartitions(*order)
            .write.mode("overwrite").format(fmt).save(path))


def write_training_shards(records: DataFrame, path: str, fmt: str = "parquet",
                          order: Sequence[str] = SHARD_ORDER, num_shards: int | None = None) -> None:
    """Replace the shards in ``path`` in one step (see ``sinks.versions``).
    Until then, and if the write stops, readers get the earlier shards."""
    replace_output(records.sparkSession, path,
                   lambda folder: write_sorted(records, folder, fmt, order, num_shards))


def read_training_shards(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The shards last written to ``path``."""
    return spark.read.format(fmt).load(current_output(spark, path))


def shard_summary(shards: DataFrame) -> DataFrame:
    """Per (split, epoch, step): rows, tokens (sum of input lengths) and
    active tokens (sum of weights)."""
    return shards.groupBy("split", "epoch", "step").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size("input_ids")).cast("bigint").alias("n_tokens"),
        F.sum(F.aggregate("weights", F.lit(0.0), lambda s, x: s + x)).alias("n_active"))


def export_predictions(predictions: DataFrame, path: str) -> None:
    """JSON Lines, one folder per task. Task names containing '::' are
    escaped in folder names by Spark and restored on read. Timestamps keep
    their microseconds; null outputs stay null."""
    (predictions.write.mode("overwrite").partitionBy("task")
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .json(path))


def read_predictions_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the prediction schema."""
    schema = EVAL_PREDICTIONS
    data_schema = [f for f in schema.fields if f.name != "task"]
    return (spark.read.schema(T.StructType(data_schema + [schema["task"]]))
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .json(path).select(*schema.fieldNames()))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, path + "/_SUCCESS")


def write_split_shards(spark: SparkSession, batches: DataFrame, out: str,
                       order: tuple[str, ...], splits: tuple[str, ...] = ("train", "val")) -> None:
    """One shard folder per split; a split whose folder is committed is not
    rewritten, so a restarted job only writes what is missing.

    Each split's write samples its range boundaries and then shuffles, so
    with more than one split to write the batches are checkpointed first
    instead of being recomputed for every sample and write."""
    pending = [s for s in splits if not is_committed(spark, f"{out}/split={s}")]
    if len(pending) > 1:
        checkpoint_root(spark)
        batches = batches.checkpoint(eager=True)
    for split in pending:
        write_sorted(batches.where(F.col("split") == split).drop("split"), f"{out}/split={split}", order=order)


def read_split_shards(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.option("basePath", out).parquet(f"{out}/split=*")

