"""Prediction files for submission: one JSON Lines file per model and required
benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekiln.sinks.versions import file_system, replace_output
from tunekiln.sources.eval_outputs import TIMESTAMP_FORMAT

#: Required files and the task whose outputs they hold.
SUBMISSION_FILES = {
    "gsm8k-predictions.jsonl": "gsm8k",
    "ifeval-predictions.jsonl": "ifeval",
    "mbpp-predictions.jsonl": "mbpp",
    "harmbench-predictions.jsonl": "harmbench::default",
}


def model_folder(model: Column) -> Column:
    """A folder name of plain characters. A digest keeps models apart whose
    names differ only in case, in a slash or in other replaced characters."""
    return F.concat(F.regexp_replace(F.substring(model, 1, 80), "[^A-Za-z0-9._-]", "_"), F.lit("-"),
                    F.substring(F.sha1(model), 1, 12))


def write_submission_bundle(preds: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Write every model's files to ``<folder>/<file>`` in a new version of
    ``path`` (see ``sinks.versions``) and return one row per model and file:
    ``folder``, ``n_rows``, ``n_missing`` (items for which the model has no
    output) and ``complete``.

    All files are written in parallel, each by one task, as a single file is
    asked for. The driver then moves them to their names, which copies no data,
    and creates the files of models without rows. The new version is visible
    once it is whole."""
    spark = preds.sparkSession
    files = spark.createDataFrame(list(SUBMISSION_FILES.items()), "file string, task string")
    wanted = preds.select("model").distinct().withColumn(
        "file", F.explode(F.array(*map(F.lit, SUBMISSION_FILES))))
    rows = preds.join(F.broadcast(files), "task").withColumn("folder", model_folder(F.col("model")))

    def write(out: str) -> None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.repartition(parts, "folder", "file").sortWithinPartitions("folder", "file", "item_id", "sample")
         .withColumn("in_folder", F.col("folder")).drop("folder").write.partitionBy("in_folder", "file")
         .option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", False)
         .option("maxRecordsPerFile", 0).json(f"{out}/_parts"))
        fs, hadoop_path = file_system(spark, out)
        for row in wanted.select(model_folder(F.col("model")).alias("folder"), "file").collect():
            part = hadoop_path(f"{out}/_parts/in_folder={row['folder']}/file={row['file']}")
            target = hadoop_path(f"{out}/{row['folder']}/{row['file']}")
            fs.mkdirs(target.getParent())
            found = fs.listStatus(part) if fs.exists(part) else []
            if len(found) > 1:
                raise RuntimeError(f"{part} should hold one file")
            if not found:
                fs.create(target, False).close()
            elif not fs.rename(found[0].getPath(), target):
                raise RuntimeError(f"could not move a file to {target}")
        fs.delete(hadoop_path(f"{out}/_parts"), True)

    replace_output(spark, path, write)
    counts = rows.groupBy("model", "file").agg(F.count("*").alias("n_rows"))
    known = items.select("task", "item_id").distinct()
    answered = (rows.where("output IS NOT NULL").join(known, ["task", "item_id"]).groupBy("model", "file")
                .agg(F.count_distinct("item_id").alias("n_answered")))
    needed = F.broadcast(files.join(known.groupBy("task").agg(F.count("*").alias("n_items")), "task", "left"))
    missing = F.coalesce("n_items", F.lit(0)) - F.coalesce("n_answered", F.lit(0))
    return (wanted.join(counts, ["model", "file"], "left").join(answered, ["model", "file"], "left")
            .join(needed, "file").select(
                "model", "file", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                missing.cast("long").alias("n_missing"), (missing == 0).alias("complete"),
                model_folder(F.col("model")).alias("folder")))
