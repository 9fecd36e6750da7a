"""Training console logs: step lines to one row per (run, epoch, step).

Step lines do not carry their epoch; it comes from the latest
'--- Starting Epoch E/N ---' line before them in the same run. Epoch lines
are a tiny fraction of all lines, so they become a small table of line-number
intervals [start, next start), one row per epoch, that is broadcast; each step
line finds its interval with a hash join on run_id plus a range condition.
No window runs over a run's lines, so a run holding a large share of all
lines never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekiln.session import checkpoint_root

NUM = r"(\S+)"
STEP_PATTERN = (r"^\s*Step (\d+) \| Loss: (\S+)(?: \| Margin: (\S+) \| Acc: (\S+))?"
                r" \| LR: (\S+)\s*$")
EPOCH_START_PATTERN = r"^\s*--- Starting Epoch (\d+)/(\d+) ---\s*$"
EPOCH_END_PATTERN = r"^\s*Epoch (\d+) completed \| Avg Train Loss: (\S+)\s*$"
#: Other line forms a training run prints; anything else is counted as unknown.
KNOWN_PATTERNS = (
    r"^\s*--- Resuming from checkpoint ---\s*$",
    r"^\s*\[Checkpoint\] ",
    r"^\s*\[WARNING\] Training interrupted",
    r"^\s*Attempting to rescue",
    r"^\s*Rescue complete",
    r"^\s*Retrying request",
    r"^\s*Starting ",
    r"^\s*Success! ",
    r"^\s*Compiling and saving",
    r"^\s*Saving ",
    r"^\s*Requesting ",
    r"^\s*Authenticating",
    r"^\s*Loading ",
    r"^\s*Initializing ",
    r"^\s*Forking ",
    r"^\s*Downloading ",
    r"^\s*Applying ",
    r"^\s*Filtering ",
    r"^\s*Tokenizing ",
    r"^\s*Training complete",
    r"^\s*$",
)


def read_console_logs(spark, root: str, file_glob: str = "*.log") -> DataFrame:
    """Console log files (one per run, named ``<run_id>.log``) as rows of
    ``run_id``, ``line_no`` (from 1) and ``line``: the layout the parsers
    here take.

    Large files are split, and several tasks read one log. A task knows the
    order of its own lines; their place in the file follows from the number of
    lines in earlier splits, a table of one row per split. Lines are
    checkpointed first, so that a repeated scan cannot number them anew."""
    checkpoint_root(spark)
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
             .option("pathGlobFilter", file_glob).text(root)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("nth"), F.col("value").alias("line"))
             .checkpoint(eager=True))
    splits = lines.groupBy("file", "split").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1)
                           .alias("shift"))
    name = F.element_at(F.split(F.col("file"), "/"), -1)
    run_id = F.regexp_replace(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), r"\.[^.]*$", "")
    return lines.join(F.broadcast(splits), ["file", "split"]).select(
        run_id.alias("run_id"), (F.col("nth") + F.col("shift")).alias("line_no"), "line")


def scan_training_log(spark, root: str, file_glob: str = "*.log") -> DataFrame:
    """Console log files below ``root`` straight to step rows:
    ``read_console_logs`` then ``training_log_steps``."""
    return training_log_steps(read_console_logs(spark, root, file_glob))


def parse_number(text: Column) -> Column:
    """Decimal or exponent form; 'nan' is NaN; anything else null."""
    return text.try_cast("double")


def epoch_intervals(lines: DataFrame) -> DataFrame:
    """One row per epoch-start line: run_id, [start, end) line numbers and
    the zero-based epoch it opens. A window over epoch lines only."""
    starts = lines.where(F.col("line").rlike(EPOCH_START_PATTERN)).select(
        "run_id", F.col("line_no").alias("start"),
        (F.regexp_extract("line", EPOCH_START_PATTERN, 1).cast("int") - 1).alias("epoch"))
    nxt = Window.partitionBy("run_id").orderBy("start")
    return starts.withColumn("end", F.lead("start").over(nxt))


def step_lines(lines: DataFrame) -> DataFrame:
    """Every parsed step line with its epoch (null before any epoch line)."""
    steps = lines.where(F.col("line").rlike(STEP_PATTERN)).select(
        "run_id", "line_no",
        F.regexp_extract("line", STEP_PATTERN, 1).cast("bigint").alias("step"),
        parse_number(F.regexp_extract("line", STEP_PATTERN, 2)).alias("loss"),
        parse_number(F.nullif(F.regexp_extract("line", STEP_PATTERN, 3), F.lit(""))).alias("margin"),
        parse_number(F.nullif(F.regexp_extract("line", STEP_PATTERN, 4), F.lit(""))).alias("acc"),
        parse_number(F.regexp_extract("line", STEP_PATTERN, 5)).alias("lr"))
    intervals = epoch_intervals(lines)
    s, e = steps.alias("s"), intervals.alias("e")
    cond = ((F.col("s.run_id") == F.col("e.run_id")) & (F.col("s.line_no") > F.col("e.start"))
            & (F.col("e.end").isNull() | (F.col("s.line_no") < F.col("e.end"))))
    return s.join(e, cond, "left").select("s.*", F.col("e.epoch").alias("epoch"))


def training_log_steps(lines: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, step): loss, margin and acc (null for the
    short form), lr, and the line_no of the winning line (the latest, when a
    step was logged again after a restart). Steps before any epoch line are
    dropped."""
    dedup = lines.select("run_id", "line_no", "line").distinct()
    steps = step_lines(dedup).where(F.col("epoch").isNotNull())
    best = steps.groupBy("run_id", "epoch", "step").agg(
        F.max_by(F.struct("loss", "margin", "acc", "lr", "line_no"), "line_no").alias("_w"))
    return best.select("run_id", F.col("epoch").cast("int"), "step",
                       "_w.loss", "_w.margin", "_w.acc", "_w.lr", "_w.line_no")


def run_summary(lines: DataFrame, steps: DataFrame) -> DataFrame:
    """Per run: steps and epochs in the step table, whether training was
    interrupted, step lines that re-log an (epoch, step), and lines that
    match no known form."""
    dedup = lines.select("run_id", "line_no", "line").distinct()
    parsed = step_lines(dedup).where(F.col("epoch").isNotNull())
    relogged = parsed.groupBy("run_id").agg(F.count(F.lit(1)).alias("_lines")).join(
        steps.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_steps"),
                                    F.countDistinct("epoch").alias("n_epochs")), "run_id", "full")
    known = F.col("line").rlike(STEP_PATTERN) | F.col("line").rlike(EPOCH_START_PATTERN) \
        | F.col("line").rlike(EPOCH_END_PATTERN)
    for p in KNOWN_PATTERNS:
        known = known | F.col("line").rlike(p)
    flags = dedup.groupBy("run_id").agg(
        F.bool_or(F.col("line").contains("Training interrupted")).alias("interrupted"),
        F.count_if(~known).alias("unknown_lines"))
    out = flags.join(relogged, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("n_steps", F.lit(0)).cast("bigint").alias("n_steps"),
        F.coalesce("n_epochs", F.lit(0)).cast("bigint").alias("n_epochs"),
        "interrupted",
        (F.coalesce("_lines", F.lit(0)) - F.coalesce("n_steps", F.lit(0))).cast("bigint")
        .alias("relogged"),
        F.col("unknown_lines").cast("bigint"))


def logged_epoch_averages(lines: DataFrame) -> DataFrame:
    """'Epoch E completed | Avg Train Loss: X' lines: the logged average of
    zero-based epoch E - 1; the last such line per run and epoch wins."""
    ends = lines.where(F.col("line").rlike(EPOCH_END_PATTERN)).select(
        "run_id", "line_no",
        (F.regexp_extract("line", EPOCH_END_PATTERN, 1).cast("int") - 1).alias("epoch"),
        parse_number(F.regexp_extract("line", EPOCH_END_PATTERN, 2)).alias("logged_avg"))
    return ends.groupBy("run_id", "epoch").agg(
        F.max_by("logged_avg", "line_no").alias("logged_avg"))
