"""Shards of the second model family, and pairs read from JSON, on made-up
chats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunekiln.functions.tokenizer import HashTokenizer
from tunekiln.plans import sft
from tunekiln.sources.pairs import clean_pairs, scan_pairs


def test_second_family_shards(spark):
    chats = [(k, [("user", f"q{k} a b"), ("assistant", "\nhidden" if k % 7 == 0 else "yes " * (k % 9 + 1))])
             for k in range(60)] + [(99, [("user", "w " * 2000), ("assistant", "ok")])]
    table = spark.createDataFrame(chats, "chat_id long, messages array<struct<role:string,content:string>>")
    rows = sft.build_shards(table, sft.SECOND_FAMILY).collect()
    end, newline = HashTokenizer().token_ids(["<|im_end|>", "\n"])
    epochs, batches = {}, {}
    for r in rows:
        epochs.setdefault(r.chat_id, []).append(r)
        batches.setdefault((r.split, r.epoch, r.step), []).append(r)
    assert 99 not in epochs
    for batch in batches.values():
        assert len({len(a) for r in batch for a in (r.input_ids, r.target_tokens, r.weights)}) == 1
        assert sorted(r.slot for r in batch) == list(range(len(batch))) and len(batch) <= 4
    for chat, copies in epochs.items():
        assert sorted(r.epoch for r in copies) == ([0] if copies[0].split == "val" else [0, 1, 2])
        assert len({(tuple(r.input_ids[:r.n_tokens]), tuple(r.weights[:r.n_tokens])) for r in copies}) == 1
        for r in copies:
            assert set(r.input_ids[r.n_tokens:]) <= {end} and sum(r.weights) == r.n_active
            assert all(w == 0 for x, w in zip(r.input_ids, r.weights) if x == end)
            # The reply's words and the newline after the end of the message.
            assert r.n_active == (0 if chat % 7 == 0 else chat % 9 + 2)
            assert r.input_ids[r.n_tokens - 1] == newline


def test_json_pairs(spark, scratch_dir):
    good = ('{"pair_id": 1, "prompt": [{"role": "user", "content": "q"}], "chosen": [{"role": "assistant", '
            '"content": "a"}], "rejected": [{"role": "assistant", "content": "b", "more": 1}], "annotator_id": 5, '
            '"source": "s", "created_at": "2026-01-02T03:04:05.000006Z"}')
    implicit = good.replace('"pair_id": 1, "prompt": [{"role": "user", "content": "q"}]', '"pair_id": 2, "prompt": null')
    missing = implicit.replace('"pair_id": 2, "prompt": null', '"pair_id": 3')
    string = good.replace('[{"role": "user", "content": "q"}]', '"[1]"')
    for name, lines in {"good": [good, implicit, missing], "bad": [good, string]}.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch_dir}/{name}")
    rows = scan_pairs(spark, f"{scratch_dir}/good", "json")
    assert {r.pair_id: r.layout for r in clean_pairs(rows).rows.collect()} == {
        1: "explicit", 2: "implicit", 3: "implicit"}
    first = rows.where("pair_id = 1").select("*", F.unix_micros("created_at").alias("at")).first()
    assert first.prompt[0].content == "q" and first.annotator_id == 5 and first.at % 1_000_000 == 6
    with pytest.raises(Exception, match="prompt must be a list"):
        clean_pairs(scan_pairs(spark, f"{scratch_dir}/bad", "json")).rows.collect()
