"""The supervised chain over one-row-per-turn conversations, against totals
worked out independently for those tables (limit 512)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunekiln.operators import ranking, sft
from tunekiln.plans.sft import split_stats
from tunekiln.sources.chats import chat_turns_to_conversations
from tunekiln.sources.tables import load

EXPECTED = {
    "sf0.001": {"train": (19, 15, 3724, 1733, 4), "val": (1, 0, 0, 0, 0)},
    "sf0.01": {"train": (95, 53, 17851, 8962, 2), "val": (5, 1, 277, 252, 0)},
    "sf0.1": {"train": (950, 572, 173411, 89727, 39), "val": (50, 30, 8802, 4242, 3)},
}
ALL = {"sf0.001": (20, 7038, 2811, 4, 927, 5), "sf0.01": (100, 50502, 19126, 2, 1029, 46),
       "sf0.1": (1000, 463498, 173485, 42, 1173, 398)}


@pytest.mark.parametrize("which", sorted(EXPECTED))
def test_split_stats_over_conversations(spark, data_root, which):
    convs = chat_turns_to_conversations(load(spark, f"{data_root}/{which}", "conversations")).rows
    split = ranking.train_val_split(convs, "conv_id")
    labelled = sft.supervised_tokens(split, id_col="conv_id", keep=("split",))
    got = {r.split: (r.before_filter, r.kept, r.tokens, r.supervised, r.fully_masked)
           for r in split_stats(labelled, 512).collect()}
    assert got["train"] == EXPECTED[which]["train"]
    assert got["val"] == EXPECTED[which]["val"]
    totals = labelled.agg(F.count(F.lit(1)), F.sum("n_tokens"), F.sum("n_supervised"),
                          F.count_if("fully_masked"), F.max("n_tokens"),
                          F.count_if(F.col("n_tokens") > 512)).first()
    assert tuple(totals) == ALL[which]
