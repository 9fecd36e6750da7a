"""Session helpers: building a session, and the shared folder for work tables.

Jobs that cut lineage (global ranks, merged stream state, written tables)
use the folder named by ``spark.checkpoint.dir``. On a cluster that folder must
be on shared storage; the library never picks a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tunekiln", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE coalesces small shuffle partitions and splits skewed join partitions;
    the session time zone is UTC because every timestamp in the inputs is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir``; the SparkContext's checkpoint folder is
    set from it when it is not set yet, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's written tables, below the checkpoint root."""
    return "/".join([checkpoint_root(spark), "tunekiln", *parts])


def fingerprint(*items: object) -> str:
    """A short stable digest of job inputs and parameters, used to name the
    output folder of a restartable job so that a rerun with other inputs never
    reuses finished output."""
    payload = json.dumps(items, sort_keys=True, default=str)
    return hashlib.sha1(payload.encode("utf-8")).hexdigest()[:16]


def table_version(spark: SparkSession, path: str) -> str:
    """A digest of a table's files: their names, sizes and modification
    times. It changes when the table does, and reads no data."""
    files = spark.read.format("binaryFile").load(path)
    version = files.agg(F.count("*"), F.sum(
        F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)"))).first()
    return fingerprint(path, *version)
