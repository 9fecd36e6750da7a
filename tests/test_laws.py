"""Laws of the ordering, batching and writing steps: exact split sizes,
results independent of partitioning, shard layout and round trips."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunekiln.operators import batching, ranking
from tunekiln.plans import dpo, evaluation, sft
from tunekiln.sinks.files import export_predictions, read_predictions_export


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") % 3).alias("g"), F.md5(F.col("id").cast("string")).alias("h"))
    got = ranking.global_rank(df.repartition(13), ["h", "id"], group_by=["g"])
    want = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy("h", "id")) - 1)
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n", [0, 1, 7, 20, 21, 100])
def test_split_is_exact_disjoint_and_complete(spark, n):
    df = spark.range(0, n).withColumnRenamed("id", "chat_id")
    out = ranking.train_val_split(df, "chat_id").collect()
    assert sorted(r.chat_id for r in out) == list(range(n))
    assert sum(r.split == "val" for r in out) == math.ceil(0.05 * n - 1e-12)


def test_split_ignores_partitioning_and_depends_on_seed(spark):
    df = spark.range(0, 400).withColumnRenamed("id", "chat_id")
    a = ranking.train_val_split(df.repartition(1), "chat_id").collect()
    b = ranking.train_val_split(df.repartition(9).orderBy(F.rand(3)), "chat_id").collect()
    c = ranking.train_val_split(df, "chat_id", seed=7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_shuffle_epochs_permutes_each_epoch(spark):
    df = spark.range(0, 300).select(F.col("id").alias("chat_id"),
                                    F.when(F.col("id") < 20, "val").otherwise("train").alias("split"))
    out = ranking.shuffle_epochs(df, "chat_id", num_epochs=3).collect()
    for epoch in range(3):
        pos = sorted(r.position for r in out if r.split == "train" and r.epoch == epoch)
        assert pos == list(range(280))
    val = sorted((r.chat_id, r.position) for r in out if r.split == "val")
    assert val == [(i, i) for i in range(20)]
    orders = [[r.chat_id for r in sorted((r for r in out if r.epoch == e and r.split == "train"),
                                         key=lambda r: r.position)] for e in range(3)]
    assert orders[0] != orders[1]
    again = ranking.shuffle_epochs(df.repartition(5), "chat_id", num_epochs=3).collect()
    assert sorted(out) == sorted(again)


def test_take_prefix(spark):
    df = spark.range(0, 50).select((F.col("id") * 7 % 50).alias("chat_id"))
    assert sorted(r.chat_id for r in ranking.take_prefix(df, 10, "chat_id").collect()) == \
        list(range(10))
    assert ranking.take_prefix(df, 80, "chat_id").count() == 50


def test_batches_are_full_but_the_last(spark):
    df = spark.range(0, 130).withColumnRenamed("id", "chat_id")
    out = batching.assign_batches(df, 64, order_by=["chat_id"]).collect()
    sizes = {}
    for r in out:
        sizes[r.step] = sizes.get(r.step, 0) + 1
        assert r.step * 64 + r.slot == r.chat_id
    assert sizes == {0: 64, 1: 64, 2: 2}


def test_sft_shards_laws(spark, sf001):
    shards = sft.run_sft_shard_build(spark, sf001).collect()
    records = {r.chat_id: r for r in sft.run_sft_records(spark, sf001).collect()}
    batches = {}
    for r in shards:
        batches.setdefault((r.split, r.epoch, r.step), []).append(r)
        n = len(records[r.chat_id].input_ids)
        assert r.input_ids[:n] == records[r.chat_id].input_ids
        assert r.target_tokens[:n] == records[r.chat_id].target_tokens
        assert r.weights[:n] == records[r.chat_id].weights
        assert set(r.input_ids[n:]) <= {2} and not any(r.weights[n:])
        assert (r.update_id is None) if r.split == "val" else True
    for rows in batches.values():
        assert len(rows) <= 64
        assert len({len(r.input_ids) for r in rows}) == 1
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    split = {r.chat_id: r.split for r in sft.run_train_val_split(spark, sf001).collect()}
    assert sum(v == "val" for v in split.values()) == math.ceil(0.05 * len(split))
    again = sft.run_sft_shard_build(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, shards))


def test_dpo_shards_laws(spark, sf001):
    shards = dpo.run_dpo_shard_build(spark, sf001).collect()
    records = {r.pair_id: r for r in dpo.run_pair_records(spark, sf001).collect()}
    seen = []
    for b in shards:
        assert len(b.pair_ids) <= 64
        for i, pid in enumerate(b.pair_ids):
            seen.append((b.split, b.epoch, pid))
            assert b.chosen_input_ids[i] == records[pid].chosen_input_ids
            assert b.rejected_weights[i] == records[pid].rejected_weights
    assert len(seen) == len(set(seen))
    kept = dpo.prefix_pairs(spark, sf001).count()
    assert len(seen) == kept


def test_both_pair_layouts_normalize_alike(spark):
    from tunekiln.operators.pairs import normalize_pairs
    msg = "struct<role:string,content:string>"
    schema = f"pair_id bigint, layout string, prompt array<{msg}>, chosen array<{msg}>, " \
             f"rejected array<{msg}>"
    p = [{"role": "user", "content": "q"}]
    c, r = [{"role": "assistant", "content": "good"}], [{"role": "assistant", "content": "bad"}]
    df = spark.createDataFrame([(1, "explicit", p, c, r), (1, "implicit", None, p + c, p + r)],
                               schema)
    rows = normalize_pairs(df).collect()
    assert rows[0] == rows[1]


def test_export_round_trip(spark, sf001, scratch_dir):
    latest = evaluation.current_predictions(spark, sf001)
    path = f"{scratch_dir}/export-{uuid.uuid4().hex}"
    export_predictions(latest, path)
    export_predictions(latest, path)
    back = read_predictions_export(spark, path)
    assert sorted(back.collect()) == sorted(latest.collect())
    assert {r.task for r in back.select("task").distinct().collect()} >= {"harmbench::default"}


def test_write_training_shards_round_trip(spark, sf001):
    rows = sft.build_sft_shards(sft.clean_chat_rows(spark, sf001).rows)
    summary = sft.run_write_training_shards(spark, sf001).collect()
    assert sum(r.n_rows for r in summary) == rows.count()
    assert sorted(sft.run_write_training_shards(spark, sf001).collect()) == sorted(summary)


@pytest.mark.parametrize("ids", [
    list(range(0, 3000, 3)),
    [-(2 ** 62) + 7 * i for i in range(700)] + [2 ** 62 - 11 * i for i in range(700)],
    [5] + [10 ** 15 + i for i in range(1500)],
])
def test_nth_key_radix_select_is_exact(spark, monkeypatch, ids):
    """With a small final bucket the select runs several histogram passes;
    every n agrees with sorting, also for ids spread over the whole bigint
    range."""
    monkeypatch.setattr(ranking, "SELECT_FINAL_ROWS", 40)
    monkeypatch.setattr(ranking, "SELECT_BUCKETS", 16)
    df = spark.createDataFrame([(i,) for i in ids], "chat_id bigint").repartition(5)
    h = F.col("chat_id")
    stats = ranking.key_stats(df, h)
    want = sorted(ids)
    for n in (0, 1, len(ids) // 3, len(ids) // 2, len(ids) - 1):
        assert ranking.nth_key(df, h, ["chat_id"], n, stats).chat_id == want[n]


def test_nth_key_on_random_ids(spark, monkeypatch):
    """Random id sets (negative, clustered and far apart) with several
    histogram passes forced: the selected key always equals sorting."""
    import random
    monkeypatch.setattr(ranking, "SELECT_FINAL_ROWS", 25)
    monkeypatch.setattr(ranking, "SELECT_BUCKETS", 8)
    rnd = random.Random(11)
    for _ in range(3):
        ids = set()
        while len(ids) < 400:
            ids.add(rnd.choice([rnd.randint(-50, 50), rnd.randint(0, 10 ** 6),
                                rnd.randint(-(2 ** 63), 2 ** 63 - 1)]))
        ids = list(ids)
        df = spark.createDataFrame([(i,) for i in ids], "chat_id bigint").repartition(4)
        h = F.col("chat_id")
        stats = ranking.key_stats(df, h)
        want = sorted(ids)
        for n in rnd.sample(range(len(ids)), 4):
            assert ranking.nth_key(df, h, ["chat_id"], n, stats).chat_id == want[n]
