"""Reports that jobs write beside their result, and padding without a pad token."""

from __future__ import annotations

import datetime
import tempfile

from tunekiln.functions.tokenizer import FileTokenizer, HashTokenizer
from tunekiln.operators import sft
from tunekiln.plans import evaluation
from tunekiln.plans import sft as sft_jobs
from tunekiln.schemas import EVAL_PREDICTIONS, SFT_CHATS
from tunekiln.session import fingerprint, table_version, work_dir

NOON = datetime.datetime(2026, 3, 1, 12)


def tables(df, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="tunekiln-tables-", dir="/tmp")
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_conflicting_predictions_are_reported(spark):
    rows = [{"model": "m", "task": "gsm8k", "item_id": i, "sample": 0, "output": o, "created_at": NOON}
            for i, o in [(1, "4"), (2, "5"), (2, "6")]]
    folder = tables(spark.createDataFrame(rows, EVAL_PREDICTIONS), "eval_predictions")
    assert [r.item_id for r in evaluation.run_latest_predictions(spark, folder).collect()] == [1]
    out = work_dir(spark, "latest_predictions", table_version(spark, f"{folder}/eval_predictions.parquet"))
    assert [r.item_id for r in spark.read.parquet(f"{out}/conflicts").collect()] == [2]


def test_removed_chats_are_counted(spark):
    rows = [{"chat_id": i, "messages": [{"role": "user", "content": "word " * n}], "source": "s",
             "user_id": 1, "lang": "en", "ingested_at": NOON} for i, n in enumerate([1, 2, 90])]
    folder = tables(spark.createDataFrame(rows, SFT_CHATS), "sft_chats")
    kept = sft_jobs.run_filter_max_tokens(spark, folder, max_length=50)
    assert sorted(r.chat_id for r in kept.collect()) == [0, 1]
    out = work_dir(spark, "token_counts", fingerprint(
        table_version(spark, f"{folder}/sft_chats.parquet"), 50))
    assert tuple(spark.read.parquet(f"{out}/report").first()) == (2, 1)


def test_padding_falls_back_to_end_of_sequence():
    assert FileTokenizer("vocabulary.json", eos_id=7).pad_id == 7
    assert FileTokenizer("vocabulary.json", pad_id=0, eos_id=7).pad_id == 0


def test_without_a_pad_id_every_reply_token_is_supervised(spark):
    class NoPad(HashTokenizer):
        pad_id = None

    chats = spark.createDataFrame([(1, [("assistant", "yes")])],
                                  "chat_id long, messages array<struct<role:string,content:string>>")
    plain, no_pad = (sft.supervised_tokens(chats, t).first() for t in (HashTokenizer(), NoPad()))
    assert no_pad.n_supervised >= plain.n_supervised > 0
    marked = spark.createDataFrame([([5, 6, 0, 8],)], "ids array<int>")
    assert sft.completion_labels(marked, [5, 6], sft.NO_PAD).first().labels == [-100, -100, 0, 8]
