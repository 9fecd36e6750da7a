"""Preference-data jobs over ``pref_pairs``: cleaning, records, batches,
shards and pair audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.operators import batching, pairs, ranking
from tunekiln.session import fingerprint, table_version, work_dir
from tunekiln.sinks.files import is_committed, read_split_shards, write_split_shards
from tunekiln.sources import pairs as pair_source
from tunekiln.sources.tables import load, table_path

DPO_PREFIX = 1000
DPO_BATCH = 64
DPO_ACCUM = 32
DPO_MAX_LENGTH = 1024


def clean_pair_rows(spark: SparkSession, tables_dir: str, materialize: bool = False):
    return pair_source.clean_pairs(load(spark, tables_dir, "pref_pairs"), materialize)


def run_clean_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs written as a table, with the quarantined pairs and their
    reasons beside it, and read back."""
    cleaned = clean_pair_rows(spark, tables_dir, materialize=True)
    out = work_dir(spark, "clean_pairs", table_version(spark, table_path(tables_dir, "pref_pairs")))
    cleaned.rows.write.mode("overwrite").parquet(f"{out}/pairs")
    cleaned.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/pairs")


def run_normalize_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.normalize_pairs(clean_pair_rows(spark, tables_dir).rows)


def run_render_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.render_pairs(run_normalize_pairs(spark, tables_dir))


def records_of(clean: DataFrame, max_length: int | None = DPO_MAX_LENGTH,
               keep_raw_lengths: bool = False) -> DataFrame:
    return pairs.pair_records(pairs.render_pairs(pairs.normalize_pairs(clean)),
                              max_length=max_length, keep_raw_lengths=keep_raw_lengths)


def run_pair_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_of(clean_pair_rows(spark, tables_dir).rows)


def prefix_pairs(spark: SparkSession, tables_dir: str, n: int | None = DPO_PREFIX) -> DataFrame:
    return ranking.take_prefix(clean_pair_rows(spark, tables_dir).rows, n, "pair_id")


def run_pair_split(spark: SparkSession, tables_dir: str,
                   prefix: int | None = DPO_PREFIX) -> DataFrame:
    kept = prefix_pairs(spark, tables_dir, prefix).select("pair_id")
    return ranking.train_val_split(kept, "pair_id")


def update_plan(split: DataFrame, batch_size: int = DPO_BATCH, accum_steps: int = DPO_ACCUM,
                num_epochs: int = 1) -> DataFrame:
    """Per split: pairs, batches per epoch, optimizer updates and leftover
    batches per epoch; a run with fewer batches than ``accum_steps`` never
    updates."""
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_pairs"))
    bpe = F.ceil(F.col("n_pairs") / F.lit(batch_size)).cast("bigint")
    return counts.select(
        "split", "n_pairs", bpe.alias("batches_per_epoch"),
        (F.lit(num_epochs) * F.floor(bpe / F.lit(accum_steps))).cast("bigint").alias("updates"),
        (bpe % F.lit(accum_steps)).cast("bigint").alias("leftover_batches"))


def run_update_plan(spark: SparkSession, tables_dir: str,
                    prefix: int | None = DPO_PREFIX) -> DataFrame:
    return update_plan(run_pair_split(spark, tables_dir, prefix))


def batched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair records of all clean pairs, batched by pair_id ascending."""
    records = run_pair_records(spark, tables_dir)
    return batching.batch_by_id(records, DPO_BATCH, "pair_id")


def run_collate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batching.collate_pairs(batched_records(spark, tables_dir), ("stretch", "step")).drop("stretch")


def run_interleave_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batching.interleave_pairs(batched_records(spark, tables_dir))


def run_pair_layout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_layout_audit(clean_pair_rows(spark, tables_dir).rows)


def run_annotator_flip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.annotator_flip_rate(load(spark, tables_dir, "pref_pairs"))


def run_dpo_truncation_report(spark: SparkSession, tables_dir: str,
                              max_length: int = DPO_MAX_LENGTH) -> DataFrame:
    clean = clean_pair_rows(spark, tables_dir).rows
    records = pairs.pair_records(
        pairs.render_pairs(pairs.normalize_pairs(clean)), max_length=max_length,
        keep_raw_lengths=True)
    with_source = records.join(clean.select("pair_id", "source"), "pair_id")
    return pairs.dpo_truncation_report(with_source, max_length)


def build_pair_batches(clean: DataFrame, prefix: int | None = DPO_PREFIX, test_size: float = 0.05,
                       seed: int = 42, num_epochs: int = 1, batch_size: int = DPO_BATCH,
                       max_length: int = DPO_MAX_LENGTH) -> DataFrame:
    """prefix -> normalize -> render -> records -> split -> shuffle ->
    batches -> collate: one row per (split, epoch, step)."""
    kept = ranking.take_prefix(clean, prefix, "pair_id")
    # Records are read by the split rank, the shuffle rank and every shard
    # write: materialize them once instead of re-tokenizing per action.
    records = records_of(kept, max_length).checkpoint(eager=True)
    split = ranking.train_val_split(records, "pair_id", test_size, seed)
    order = ranking.shuffle_epochs(split.select("pair_id", "split"), "pair_id", num_epochs, seed)
    placed = split.drop("split").join(order, "pair_id")
    batched = batching.assign_batches(placed, batch_size, position_col="position")
    return batching.collate_pairs(batched, batch_keys=("split", "epoch", "step"))


def run_dpo_shard_build(spark: SparkSession, tables_dir: str,
                        prefix: int | None = DPO_PREFIX) -> DataFrame:
    """The whole preference job over the first ``prefix`` pairs (None: all):
    quarantine written beside the shards, one shard folder per split, each
    sorted by (epoch, step). The output folder is named from the input files
    and parameters; finished output is returned without computing it again."""
    out = work_dir(spark, "dpo_shards", fingerprint(
        table_version(spark, table_path(tables_dir, "pref_pairs")), prefix, DPO_BATCH, DPO_MAX_LENGTH))
    if not is_committed(spark, f"{out}/quarantine"):
        cleaned = clean_pair_rows(spark, tables_dir, materialize=True)
        write_split_shards(spark, build_pair_batches(cleaned.rows, prefix), out, order=("epoch", "step"))
        cleaned.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    shards = read_split_shards(spark, out)
    return shards.select("split", *[c for c in shards.columns if c != "split"])


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) stating what the jobs above return.

#: Current valid annotation per pair_id, normalized.
CLEAN_PAIRS_PART = r"""
dpp AS (SELECT DISTINCT pair_id, prompt, chosen, rejected, annotator_id, source, created_at
        FROM pref_pairs),
mxp AS (SELECT pair_id, max(created_at) AS ts FROM dpp GROUP BY pair_id),
curp AS (SELECT dpp.* FROM dpp JOIN mxp ON dpp.pair_id = mxp.pair_id AND dpp.created_at = mxp.ts),
singlep AS (SELECT pair_id FROM curp GROUP BY pair_id HAVING count(*) = 1),
clean_pairs AS (
  SELECT pair_id, CASE WHEN prompt IS NOT NULL THEN 'explicit' ELSE 'implicit' END AS layout,
         CASE WHEN prompt IS NOT NULL THEN
           [{'role': lower(trim(m.role)), 'content': m.content} FOR m IN prompt] END AS prompt,
         [{'role': lower(trim(m.role)), 'content': m.content} FOR m IN chosen] AS chosen,
         [{'role': lower(trim(m.role)), 'content': m.content} FOR m IN rejected] AS rejected,
         annotator_id, source, created_at
  FROM curp JOIN singlep USING (pair_id)
  WHERE chosen IS NOT NULL AND rejected IS NOT NULL AND len(chosen) > 0 AND len(rejected) > 0
    AND NOT list_bool_or([m IS NULL OR m.role IS NULL OR m.content IS NULL FOR m IN chosen])
    AND NOT list_bool_or([m IS NULL OR m.role IS NULL OR m.content IS NULL FOR m IN rejected])
    AND (prompt IS NULL OR len(prompt) = 0 OR
         NOT list_bool_or([m IS NULL OR m.role IS NULL OR m.content IS NULL FOR m IN prompt])))
"""

#: Normalized, rendered and tokenized pairs, with truncation at 1,024.
PAIR_RECORDS_PART = CLEAN_PAIRS_PART + r""",
normalized AS (
  SELECT pair_id,
         CASE WHEN layout = 'explicit' THEN prompt ELSE chosen[1:len(chosen) - 1] END AS p,
         CASE WHEN layout = 'explicit' THEN list_concat(prompt, chosen) ELSE chosen END AS c,
         CASE WHEN layout = 'explicit' THEN list_concat(prompt, rejected) ELSE rejected END AS r
  FROM clean_pairs),
texts AS (
  SELECT pair_id,
         coalesce(list_aggr(['<|start_header_id|>' || m.role || '<|end_header_id|>' || chr(10) || chr(10)
                    || m.content || '<|eot_id|>' FOR m IN p], 'string_agg', ''), '') AS pt,
         list_aggr(['<|start_header_id|>' || m.role || '<|end_header_id|>' || chr(10) || chr(10)
                    || m.content || '<|eot_id|>' FOR m IN c], 'string_agg', '') AS ct,
         list_aggr(['<|start_header_id|>' || m.role || '<|end_header_id|>' || chr(10) || chr(10)
                    || m.content || '<|eot_id|>' FOR m IN r], 'string_agg', '') AS rt
  FROM normalized),
raw_ids AS (
  SELECT pair_id,
         list_concat([1], [('0x' || substr(md5(t), 1, 7))::INTEGER + 3
           FOR t IN regexp_extract_all(pt, '<\|[a-z_]+\|>|\n+|[^ \t\r\n<]+|<')]) AS pids,
         list_concat([1], [('0x' || substr(md5(t), 1, 7))::INTEGER + 3
           FOR t IN regexp_extract_all(ct, '<\|[a-z_]+\|>|\n+|[^ \t\r\n<]+|<')]) AS cids,
         list_concat([1], [('0x' || substr(md5(t), 1, 7))::INTEGER + 3
           FOR t IN regexp_extract_all(rt, '<\|[a-z_]+\|>|\n+|[^ \t\r\n<]+|<')]) AS rids
  FROM texts),
pair_records AS (
  SELECT pair_id, least(len(pids), 1024) AS p, least(len(cids), 1024) AS cn,
         least(len(rids), 1024) AS rn, len(cids) AS c_raw, len(rids) AS r_raw,
         cids[1:1024] AS cids, rids[1:1024] AS rids
  FROM raw_ids)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


CLEAN_PAIRS_SQL = _with(CLEAN_PAIRS_PART) + "SELECT * FROM clean_pairs"

PAIR_LAYOUT_AUDIT_SQL = _with(CLEAN_PAIRS_PART) + r"""
, flags AS (
  SELECT pair_id, layout,
         layout = 'implicit' AND chosen[1:len(chosen) - 1] IS DISTINCT FROM rejected[1:len(rejected) - 1]
           AS prompt_mismatch,
         CASE WHEN layout = 'implicit' THEN chosen[-1] IS NOT DISTINCT FROM rejected[-1]
              ELSE chosen IS NOT DISTINCT FROM rejected END AS tie
  FROM clean_pairs)
SELECT * FROM flags WHERE prompt_mismatch OR tie
"""

ANNOTATOR_FLIP_RATE_SQL = r"""
WITH d AS (SELECT DISTINCT pair_id, prompt, chosen, rejected, annotator_id, source, created_at
           FROM pref_pairs),
o AS (
  SELECT *, lag(chosen) OVER w AS pc, lag(rejected) OVER w AS pr, row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY pair_id ORDER BY created_at, chosen, rejected, annotator_id,
                      source, prompt)),
per_pair AS (
  SELECT pair_id, arg_min(annotator_id, rn) AS annotator_id, count(*) AS n_rows,
         bool_or(rn > 1 AND chosen IS NOT DISTINCT FROM pr AND rejected IS NOT DISTINCT FROM pc)
           AS flipped
  FROM o GROUP BY pair_id)
SELECT annotator_id, count(*)::BIGINT AS n_pairs,
       count(*) FILTER (WHERE n_rows >= 2)::BIGINT AS n_reannotated,
       count(*) FILTER (WHERE flipped)::BIGINT AS n_flipped
FROM per_pair GROUP BY annotator_id
"""

PAIR_SPLIT_SQL = _with(CLEAN_PAIRS_PART) + r"""
, kept AS (SELECT pair_id FROM clean_pairs ORDER BY pair_id LIMIT 1000),
ordered AS (SELECT pair_id, row_number() OVER (ORDER BY md5('42:' || pair_id::VARCHAR), pair_id) AS rn,
                   count(*) OVER () AS n_all FROM kept)
SELECT pair_id, CASE WHEN rn <= ceil(0.05 * n_all) THEN 'val' ELSE 'train' END AS split FROM ordered
"""

UPDATE_PLAN_SQL = PAIR_SPLIT_SQL.replace(r"""SELECT pair_id, CASE WHEN rn <= ceil(0.05 * n_all) THEN 'val' ELSE 'train' END AS split FROM ordered
""", r""", split AS (
  SELECT pair_id, CASE WHEN rn <= ceil(0.05 * n_all) THEN 'val' ELSE 'train' END AS split FROM ordered),
counts AS (SELECT split, count(*) AS n_pairs, ceil(count(*) / 64)::BIGINT AS bpe FROM split GROUP BY split)
SELECT split, n_pairs::BIGINT AS n_pairs, bpe AS batches_per_epoch, (bpe // 32)::BIGINT AS updates,
       (bpe % 32)::BIGINT AS leftover_batches
FROM counts
""")

DPO_TRUNCATION_REPORT_SQL = _with(PAIR_RECORDS_PART) + r"""
SELECT c.source, count(*)::BIGINT AS n_pairs,
       count(*) FILTER (WHERE r.p = 1024)::BIGINT AS prompt_fills_limit,
       count(*) FILTER (WHERE r.cn - least(r.p, r.cn) = 0 OR r.rn - least(r.p, r.rn) = 0)::BIGINT
         AS no_active_side,
       count(*) FILTER (WHERE r.c_raw > 1024 OR r.r_raw > 1024)::BIGINT AS side_truncated
FROM pair_records r JOIN clean_pairs c USING (pair_id) GROUP BY c.source
"""

PAIR_RECORDS_SQL = _with(PAIR_RECORDS_PART) + r"""
SELECT pair_id, cids AS chosen_input_ids, cids AS chosen_target_tokens,
       list_concat(list_resize([]::FLOAT[], least(p, cn), 0.0), list_resize([]::FLOAT[], cn - least(p, cn), 1.0))
         AS chosen_weights,
       rids AS rejected_input_ids, rids AS rejected_target_tokens,
       list_concat(list_resize([]::FLOAT[], least(p, rn), 0.0), list_resize([]::FLOAT[], rn - least(p, rn), 1.0))
         AS rejected_weights,
       p::INTEGER AS prompt_len, (cn - least(p, cn))::DOUBLE AS chosen_active,
       (rn - least(p, rn))::DOUBLE AS rejected_active
FROM pair_records
"""
