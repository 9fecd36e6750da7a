"""Jobs over training console logs and the trainer's step metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekiln.operators import logs, metrics
from tunekiln.session import fingerprint, work_dir
from tunekiln.sources import logs as log_source
from tunekiln.sources.tables import load, table_path


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "run_log_lines")


def run_training_log_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_source.training_log_steps(log_lines(spark, tables_dir))


def run_training_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-step table written below the checkpoint folder; per-run summary
    (with lines of unknown form counted) returned."""
    lines = log_lines(spark, tables_dir)
    out = work_dir(spark, "training_logs", fingerprint(table_path(tables_dir, "run_log_lines")))
    log_source.training_log_steps(lines).write.mode("overwrite").parquet(f"{out}/steps")
    steps = spark.read.parquet(f"{out}/steps")
    summary = log_source.run_summary(lines, steps)
    summary.write.mode("overwrite").parquet(f"{out}/runs")
    return spark.read.parquet(f"{out}/runs").drop("unknown_lines")


def run_logged_epoch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = log_lines(spark, tables_dir)
    return logs.logged_epoch_summary(lines, log_source.training_log_steps(lines))


def run_logged_lr_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.logged_lr_audit(run_training_log_steps(spark, tables_dir))


def step_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "step_metrics")


def run_sft_batch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sft_batch_loss(step_metrics(spark, tables_dir))


def all_batch_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised runs through the per-token loss, preference runs through
    the trainer's reported loss."""
    table = step_metrics(spark, tables_dir)
    return metrics.sft_batch_loss(table).drop("used_fallback").unionByName(
        metrics.dpo_batch_loss(table))


def run_epoch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.epoch_loss(all_batch_losses(spark, tables_dir))


def run_sft_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.epoch_loss_summary(run_sft_batch_loss(spark, tables_dir))


def run_dpo_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dpo_step_report(step_metrics(spark, tables_dir))


def run_log_metrics_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_metrics_reconcile(run_training_log_steps(spark, tables_dir),
                                      all_batch_losses(spark, tables_dir))


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) stating what the jobs above return.

#: Step lines with the epoch of the latest earlier epoch line; last relog wins.
LOG_STEPS_PART = r"""
lines AS (SELECT DISTINCT run_id, line_no, line FROM run_log_lines),
epoch_lines AS (
  SELECT run_id, line_no AS start,
         TRY_CAST(regexp_extract(line, '^\s*--- Starting Epoch (\d+)/(\d+) ---\s*$', 1) AS INTEGER) - 1
           AS epoch
  FROM lines WHERE regexp_matches(line, '^\s*--- Starting Epoch (\d+)/(\d+) ---\s*$')),
step_raw AS (
  SELECT run_id, line_no,
         regexp_extract(line, '^\s*Step (\d+) \| Loss: (\S+)(?: \| Margin: (\S+) \| Acc: (\S+))? \| LR: (\S+)\s*$',
                        ['s', 'l', 'm', 'a', 'r']) AS g
  FROM lines
  WHERE regexp_matches(line, '^\s*Step (\d+) \| Loss: (\S+)(?: \| Margin: (\S+) \| Acc: (\S+))? \| LR: (\S+)\s*$')),
step_lines AS (
  SELECT s.run_id, s.line_no, g.s::BIGINT AS step, TRY_CAST(g.l AS DOUBLE) AS loss,
         TRY_CAST(nullif(g.m, '') AS DOUBLE) AS margin, TRY_CAST(nullif(g.a, '') AS DOUBLE) AS acc,
         TRY_CAST(g.r AS DOUBLE) AS lr,
         (SELECT arg_max(e.epoch, e.start) FROM epoch_lines e
          WHERE e.run_id = s.run_id AND e.start < s.line_no) AS epoch
  FROM step_raw s),
log_steps AS (
  SELECT run_id, epoch::INTEGER AS epoch, step,
         arg_max(loss, line_no) AS loss, arg_max(margin, line_no) AS margin,
         arg_max(acc, line_no) AS acc, arg_max(lr, line_no) AS lr, max(line_no) AS line_no
  FROM step_lines WHERE epoch IS NOT NULL GROUP BY ALL)
"""

#: Current step metrics, and batch losses of supervised and preference runs.
BATCH_LOSS_PART = r"""
sm AS (SELECT DISTINCT run_id, epoch, step, n_rows, n_tokens, metrics, logged_at FROM step_metrics),
cur AS (SELECT run_id, epoch, step, arg_max(n_rows, logged_at) AS n_rows,
               arg_max(n_tokens, logged_at) AS n_tokens, arg_max(metrics, logged_at) AS metrics
        FROM sm GROUP BY ALL),
sft_loss AS (
  SELECT run_id, epoch, step,
         CASE WHEN coalesce(n_tokens > 0 AND map_contains(metrics, 'loss:sum'), false)
              THEN metrics['loss:sum'] / n_tokens
              ELSE list_sum(map_values(metrics))::DOUBLE / n_rows END AS loss,
         NOT coalesce(n_tokens > 0 AND map_contains(metrics, 'loss:sum'), false) AS used_fallback
  FROM cur WHERE starts_with(run_id, 'sft-')),
dpo_loss AS (
  SELECT run_id, epoch, step, metrics['loss:sum'] AS loss FROM cur WHERE starts_with(run_id, 'dpo-')),
batch_loss AS (SELECT run_id, epoch, step, loss FROM sft_loss UNION ALL SELECT * FROM dpo_loss)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


TRAINING_LOG_STEPS_SQL = _with(LOG_STEPS_PART) + "SELECT * FROM log_steps"

LOGGED_EPOCH_SUMMARY_SQL = _with(LOG_STEPS_PART) + r"""
, ends AS (
  SELECT run_id, TRY_CAST(regexp_extract(line, '^\s*Epoch (\d+) completed \| Avg Train Loss: (\S+)\s*$', 1)
                          AS INTEGER) - 1 AS epoch,
         arg_max(TRY_CAST(regexp_extract(line, '^\s*Epoch (\d+) completed \| Avg Train Loss: (\S+)\s*$', 2)
                          AS DOUBLE), line_no) AS logged_avg
  FROM lines WHERE regexp_matches(line, '^\s*Epoch (\d+) completed \| Avg Train Loss: (\S+)\s*$')
  GROUP BY ALL),
means AS (SELECT run_id, epoch, avg(loss) AS step_mean, count(*) AS n_steps FROM log_steps GROUP BY ALL)
SELECT e.run_id, e.epoch, e.logged_avg, m.step_mean, coalesce(m.n_steps, 0)::BIGINT AS n_steps,
       CASE WHEN isnan(e.logged_avg) AND isnan(m.step_mean) THEN false
            WHEN isnan(e.logged_avg) OR isnan(m.step_mean) THEN true
            ELSE abs(e.logged_avg - m.step_mean) > 0.0001 END AS differs
FROM ends e LEFT JOIN means m USING (run_id, epoch)
"""

LOGGED_LR_AUDIT_SQL = _with(LOG_STEPS_PART) + r"""
, base AS (SELECT run_id, arg_min(lr, (epoch, step)) AS base FROM log_steps GROUP BY run_id)
SELECT s.run_id, count(*)::BIGINT AS n_steps, count(*) FILTER (WHERE s.lr = b.base)::BIGINT AS at_base,
       min(s.step) FILTER (WHERE s.epoch = 0 AND s.lr <> b.base) AS first_change_step,
       max(s.lr) AS max_lr, min(s.lr) AS min_lr
FROM log_steps s JOIN base b USING (run_id) GROUP BY s.run_id
"""

SFT_BATCH_LOSS_SQL = _with(BATCH_LOSS_PART) + "SELECT * FROM sft_loss"

EPOCH_LOSS_SQL = _with(BATCH_LOSS_PART) + r"""
SELECT run_id, epoch, step, loss,
       sum(loss) OVER (PARTITION BY run_id, epoch ORDER BY step
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_loss
FROM batch_loss
"""

SFT_LOSS_REPORT_SQL = _with(BATCH_LOSS_PART) + r"""
SELECT run_id, epoch, count(*)::BIGINT AS n_batches, sum(loss) AS total_loss,
       sum(loss) / count(*) AS mean_loss
FROM sft_loss GROUP BY ALL
"""

DPO_STEP_REPORT_SQL = _with(BATCH_LOSS_PART) + r"""
SELECT run_id, epoch, count(*)::BIGINT AS n_steps, avg(metrics['loss:sum']) AS mean_loss,
       avg(metrics['accuracy']) AS mean_accuracy, avg(metrics['margin']) AS mean_margin
FROM cur WHERE starts_with(run_id, 'dpo-') GROUP BY ALL
"""

LOG_METRICS_RECONCILE_SQL = _with(LOG_STEPS_PART, BATCH_LOSS_PART) + r"""
, j AS (
  SELECT coalesce(l.run_id, b.run_id) AS run_id, l.run_id IS NOT NULL AS in_log,
         b.run_id IS NOT NULL AS in_met, l.loss AS logged, round(b.loss, 4) AS computed
  FROM log_steps l FULL OUTER JOIN batch_loss b USING (run_id, epoch, step))
SELECT run_id, count(*) FILTER (WHERE in_log AND in_met)::BIGINT AS both,
       count(*) FILTER (WHERE in_log AND NOT in_met)::BIGINT AS log_only,
       count(*) FILTER (WHERE in_met AND NOT in_log)::BIGINT AS metrics_only,
       count(*) FILTER (WHERE in_log AND in_met AND NOT coalesce(
         (isnan(logged) AND isnan(computed)) OR abs(logged - computed) < 1e-8,
         logged IS NULL AND computed IS NULL))::BIGINT AS mismatched
FROM j GROUP BY run_id
"""

TRAINING_LOG_INGEST_SQL = _with(LOG_STEPS_PART) + r"""
, parsed AS (SELECT run_id, count(*) AS n_lines FROM step_lines WHERE epoch IS NOT NULL GROUP BY run_id),
per_run AS (SELECT run_id, count(*) AS n_steps, count(DISTINCT epoch) AS n_epochs
            FROM log_steps GROUP BY run_id),
flags AS (SELECT run_id, bool_or(contains(line, 'Training interrupted')) AS interrupted
          FROM lines GROUP BY run_id)
SELECT f.run_id, coalesce(p.n_steps, 0)::BIGINT AS n_steps, coalesce(p.n_epochs, 0)::BIGINT AS n_epochs,
       f.interrupted, (coalesce(q.n_lines, 0) - coalesce(p.n_steps, 0))::BIGINT AS relogged
FROM flags f LEFT JOIN per_run p USING (run_id) LEFT JOIN parsed q USING (run_id)
"""
