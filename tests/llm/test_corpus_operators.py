"""Corpus operators against brute force, on small rows made up here that
include nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import defaultdict
from threading import Thread
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tunekiln.llm import (exact_dedup, fingerprints, jaccard_join, mixing, packing, quality,
                          substring_dedup, token_files, tokens, toxicity, warc)
from tunekiln.llm.graph import components
from tunekiln.llm.sieve import sieve_bits
from tunekiln.llm.tables import collect_saved, remove_saved, save
from tunekiln.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, source string, lang string, row string, kept string, node long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, copies, near copies, shared passages."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(3000)]
    passage = " ".join(draw.choices(words, k=70))
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 60, 200]))) for _ in range(40)]
    texts += [texts[1] + " more", texts[5].replace(" ", "  "), texts[5], texts[8] + "\n" + passage,
              passage + " " + texts[9], passage, "", None, " \t\n", "one", "One", "two words"]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "en", "x", "y", 1) for i, t in enumerate(texts)]
    return [*out, out[5], out[9], (None, texts[3], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packing_fills_sequences_without_gaps(docs, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.token_pieces(docs, tokenizer_file(), capacity=64)
    placed = packing.best_fit_pack(pieces, 64).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in placed:
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append((p.start, p.token_ids))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(p.length for p in placed)
    assert len(by_sequence) <= 1.1 * total / 64 + 1
    text = docs.where("doc_id = 7").first().text
    whole = [i for _, ids in sorted(by_doc[7]) for i in ids]
    assert whole == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    assert packing.best_fit_pack(packing.token_pieces(nothing, tokenizer_file())).count() == 0


def test_packing_plan_equals_one_by_one_best_fit():
    draw = random.Random(3)
    lengths = sorted((draw.randint(1, 100) for _ in range(500)), reverse=True)
    room = []
    for n in lengths:
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - n)
    plan = packing.plan_packing({n: lengths.count(n) for n in set(lengths)}, 100)
    bins = {b + k // e for (n, f, e, b, _) in plan.tolist() for k in range(
        min([g for m, g, *_ in plan.tolist() if m == n and g > f] or [lengths.count(n)]) - f)}
    assert len(bins) == len(room)


def test_exact_copies(docs, rows, nothing):
    groups = defaultdict(list)
    for r in rows:
        groups["".join(words_of(r[1]))].append((-len(r[1] or ""), r[0] is None, r[0] or 0))
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups["".join(words_of(r.text))]
        best = min(group)
        assert (r.group_size, r.keep_id) == (len(group), None if best[1] else best[2])
    left = exact_dedup.drop_copies(docs)
    assert left.count() == len(groups) and left.columns == docs.columns
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_similar_documents(docs, rows, nothing):
    sets = []
    for r in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(r[1])]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, r in zip(group, rows):
        ids[g].append((r[0] is None, r[0] or 0))
    want = sorted((r[0] is None, r[0] or 0, len(s), min(ids[g])) for r, s, g in zip(rows, sets, group))
    got = jaccard_join.link_documents(docs).collect()
    assert want == sorted((r.doc_id is None, r.doc_id or 0, r.n_shingles,
                           (r.component_id is None, r.component_id or 0)) for r in got)
    left = jaccard_join.drop_near_copies(docs)
    assert left.count() == len(ids) and left.columns == docs.columns
    assert jaccard_join.link_documents(nothing).count() == 0


def test_group_counts_of_very_long_documents_are_whole():
    grams = np.arange(100_000, dtype=np.uint64) * np.uint64(jaccard_join.GROUPS)
    point = jaccard_join._points(pa.array([jaccard_join.group_counts(grams)]))
    assert point[0, 0] == 100_000 and point.sum() == 100_000


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {n: 100 if n >= 100 else 0 for link in links for n in link}


def test_repeated_passages(docs, rows, nothing):
    last = 1 << 62
    first, want = {}, []
    ordered = sorted(rows, key=lambda r: last if r[0] is None else r[0])
    for r in ordered:
        w, doc = words_of(r[1]), last if r[0] is None else r[0]
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), doc) < doc:
                gone[k:k + 50] = [True] * 50
        want.append((doc, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = substring_dedup.drop_repeated_passages(docs).collect()
    assert sorted(want) == sorted((last if r.doc_id is None else r.doc_id, r.n_words, r.n_removed,
                                   r.kept_text) for r in got)
    assert substring_dedup.drop_repeated_passages(nothing).count() == 0


def test_a_copied_passage_is_one_factor(spark):
    """Made-up words; the second text copies the first, the third its middle."""
    words = [f"w{i}" for i in range(400)]
    other = [f"x{i}" for i in range(100)]
    texts = [words, words, other + words[100:300] + other[::-1]]
    rows = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)],
                                 "id long, text_code long, text string")
    spans = {r.id: sorted(map(tuple, r.spans)) for r in substring_dedup.repeated_spans(rows).collect()}
    assert spans[1] == [(0, 400)]
    assert len(spans[2]) <= 3 and spans[2][0][0] == 100 and spans[2][-1][1] == 300


def test_token_files_round_trip(spark, docs, rows, scratch_dir):
    path = os.path.join(scratch_dir, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file())
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert np.cumsum([0, *(r.n_tokens for r in got)]).tolist()[:-1] == [r.start for r in got]
    want = sorted([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows)
    assert sorted(r.token_ids for r in got) == want


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("abc").alias("text"),
        F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    mix = mixing.mix_sources(docs, {"a": 3.0, "b": 1.0}, epochs=1.0)
    counts = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(15000, rel=0.03) and counts["b"] == pytest.approx(5000, rel=0.05)
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(docs, {"a": 3.0, "b": 1.0}, epochs=1.0).collect())


def test_pipeline_mixes_as_many_epochs_as_the_operator(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"),
                                    F.lit("a").alias("source"))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.count() == pytest.approx(5000 * mixing.EPOCHS, rel=0.05)


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(400)]
    pairs = spark.createDataFrame([(" ".join(words), " ".join(words[:300] + ["x"] * 100)),
                                   ("", ""), ("", "a"), ("a b", "a b")], "a string, b string")
    bins = [fingerprints.minhash_bins(F.col(c)) for c in "ab"]
    got = [r[0] for r in pairs.select(fingerprints.likeness(*bins)).collect()]
    assert got[0] == pytest.approx(296 / 401, abs=0.15) and got[1:] == [1.0, 0.0, 1.0]


def test_toxicity_learns_a_word_and_skips_clean_documents(spark):
    rows = [(i, f"plain words number {'q' * (i % 9)} here {'vile' if i % 5 == 0 else 'nice'} end",
             int(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    weights = toxicity.fit_weights(toxicity.labelled_sample(docs, labels))
    scored = toxicity.score_texts(docs, weights).collect()
    assert all(r.predicted == int("vile" in (r.text or "")) for r in scored)
    assert toxicity.drop_toxic(docs, weights).count() == 1201


def test_documents_without_known_patterns_are_not_toxic(spark):
    """Made-up labels, half of them toxic, and none at all."""
    rows = [(i, f"plain words {'vile' if i % 2 else 'nice'} end", i % 2) for i in range(600)]
    unknown = [(1000, ""), (1001, None), (1002, "ganz andere Sprache"), (None, " ")]
    docs = spark.createDataFrame([*[r[:2] for r in rows], *unknown], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    weights = toxicity.fit_weights(toxicity.labelled_sample(docs, labels))
    left = toxicity.drop_toxic(docs, weights)
    assert sorted(r.text or "" for r in left.collect()) == sorted(
        [r[1] for r in rows if not r[2]] + [t or "" for _, t in unknown])
    for useless in (labels.limit(0), labels.withColumn("toxic", F.lit(None).cast("int")),
                    labels.withColumn("doc_id", F.col("doc_id") + 5000)):
        weights = toxicity.fit_weights(toxicity.labelled_sample(docs, useless))
        assert toxicity.drop_toxic(docs, weights).count() == docs.count()


def test_toxicity_training_keeps_no_features_in_memory():
    """Made-up texts of 600 random words."""
    draw = random.Random(3)
    texts = pa.array([" ".join(draw.choices("abcdefgh", k=600)) + draw.choice(["", " ij"]) for _ in range(50)]
                     + [None, ""])
    row, slot = toxicity.features(texts)
    tracemalloc.start()
    stored = toxicity.StoredFeatures()
    for _ in range(200):
        stored.add(texts, pa.array([1] * len(texts)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 200 * slot.nbytes / 4
    for _ in range(2):
        got = [slots.tolist() for slots, _ in stored]
        assert got == 200 * [slot[row == i].tolist() for i in range(len(texts))]


def test_toxicity_scoring_sends_texts_once(spark):
    docs = spark.createDataFrame([(1, "a vile text", 7), (2, None, 8)], "doc_id long, text string, number int")
    weights = {toxicity.DIMENSIONS: -1.0} | {int(s): 1.0 for s in toxicity.features(pa.array(["vile"]))[1]}
    for column, most in (("text", 1), ("number", 2)):
        scored = toxicity._scored(docs, weights, column)
        plan = scored._jdf.queryExecution().optimizedPlan().toString()
        sent = next(line for line in plan.splitlines() if "Project" in line)
        assert sent.count(f"{column}#") <= most
        assert [r.raised for r in scored.collect()] == [column == "text", False]


def test_idle_workers_let_their_tokenizer_go(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.2)
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = SimpleNamespace(value=f.read())
    with tokens.encoder(definition) as first:
        pass
    with tokens.encoder(definition) as second:
        time.sleep(0.5)
        assert first is second and tokens._ENCODERS
    time.sleep(0.5)
    assert not tokens._ENCODERS


def test_quality_tells_symbols_from_prose(spark):
    rows = [(i, "!!! ### $$$ " * 9 if i % 4 == 0 else f"some plain sentence about topic {i} " * 3, "s", "en")
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).where("doc_id is not null").collect()
    assert all(r.predicted == int(r.doc_id % 4 != 0) for r in got)


def test_quality_learns_from_all_unlabelled_documents(spark, monkeypatch):
    rows = [(i, "!!! ### $$$ " * 9 if i % 4 == 0 else "some plain sentence " * 3, "s", "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)], "doc_id long, quality int")
    sizes = {}

    def counted(df, name):
        saved = save(df, name)
        sizes[name] = saved.count()
        return saved

    monkeypatch.setattr(quality, "save", counted)
    monkeypatch.setattr(quality, "MAX_ROWS", 80)
    quality.score_quality(docs, labels)
    assert (sizes["labelled"], sizes["unlabelled"]) == (80, 200)


def test_archives_rejoin_segments_and_name_what_is_broken(spark, scratch_dir):
    texts = ["é" * 5000, "a", "a", None, "x" * 3000, "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, "http://e/" + "\r\n", t) for i, t in enumerate(texts)],
                                  "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, path, segment_bytes=1000)
    got = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, path).collect()}
    assert all(r.problem is None for r in got.values())
    assert got[2].type == "revisit" and got[2].refers_to == got[1].record_id
    assert {i: bytes(r.payload).decode() for i, r in got.items() if i != 2} == {
        i: t or "" for i, t in enumerate(texts) if i != 2}
    parts = [{"segment": 1, "total": None, "block": b"x"}, {"segment": 3, "total": 2, "block": b"y"}]
    assert warc.response_payload(parts, None) == (None, "missing segments")


def test_work_tables_belong_to_their_thread(spark):
    with collect_saved() as mine:
        save(spark.range(2), "mine")
        other = Thread(target=lambda: kept.append(save(spark.range(3), "other")))
        kept = []
        other.start()
        other.join()
    assert len(mine) == 1
    remove_saved(spark, mine)
    assert mine == [] and kept[0].count() == 3


def test_encoder_gives_the_tokenizers_ids():
    """Made-up words with punctuation, capitals, special tokens and odd
    characters, with a cache that is too small for them."""
    draw = random.Random(2)
    parts = ["Word", "word", "İ", "ß", "Ⅻ", "e\u0301", "a<\u0338", "'s", "'", ".", ",", "...", "。", "_", "<|endoftext|>",
             "<|ENDOFTEXT|>", "|>", "9", "x9", "É", "漢字", "\u200b", "²", "\x00", "<", ">", "(", "don't", "'LL"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", "", " ", "\n"]) for _ in range(30)) for _ in range(300)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts]
    with open(tokenizer_file(), encoding="utf-8") as f:
        words = tokens.WordEncoder(f.read(), cache_bytes=20_000)
    for start in range(0, 300, 50):
        ids, bounds = words.encode(pa.array(texts[start:start + 50]), 7)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want[start:start + 50]
        assert words.held < 2_000_000


def test_group_of_near_copies_gives_few_links(spark):
    """Made-up texts that differ from one another in more than a fifth of
    their runs, but all resemble a few in between."""
    draw = random.Random(4)
    base = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = []
    for k in range(120):
        words = list(base)
        for at in draw.sample(range(300), k % 12):
            words[at] = f"new{k}x{at}"
        texts.append(" ".join(words))
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(table).collect()}
    sets = [{tuple(t.split()[i:i + 5]) for i in range(296)} for t in texts]
    group = list(range(120))
    for a in range(120):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("labelled", [[], [(0, 1)], [(k, int(k == 1)) for k in range(6)]])
def test_quality_with_few_labels(spark, docs, labelled):
    labels = spark.createDataFrame(labelled, "doc_id long, quality int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == docs.count()
    assert all((r.score is None) == (len(labelled) < 2) for r in scored)


def test_simplified_words_keep_their_ids():
    """Made-up texts in which lower-casing or splitting off punctuation could
    change the ids: special tokens, combining marks, letters that lower-case to
    several, contractions, white space that is not ASCII."""
    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        words = tokens.WordEncoder(f.read())
    texts = ["A<|EndOfText|>, b", "x<|endoftext|>. Y.", "İ, i̇. É, é.", "DON'T. it's, dogs' 9. a9.",
             "ʹ, Σας. ΣΑΣ, ς.", "יִ. ª. ŉ. ǅ. ǆ, ﬁ.", "é. é́, a\x0b.b.\x0b c.",
             "a. b,  c. K. Å, ſ.", "", "...", 'a... b!?"', "'S. 'LL, x'll.", "Мир, мир. déjà-vu;"]
    ids, bounds = words.encode(pa.array(texts), 1)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 1], ascii(text)


def test_grams_of_equal_texts_do_not_count_as_repeated(spark):
    """Made-up texts of which each occurs three times, far apart."""
    rows = [(k, " ".join(f"w{k % 40}x{i}" for i in range(30))) for k in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    sets = save(jaccard_join.gram_sets(table, "doc_id", "text", ["doc_id"]).withColumn(
        "nth", F.monotonically_increasing_id()), "gram-sets")
    nodes = sets.groupBy("node").agg(F.min("nth").alias("nth"))
    assert jaccard_join.repeated_grams(*jaccard_join.first_rows(sets, nodes)).count() == 0
    assert {r.component_id for r in jaccard_join.link_documents(table).collect()} == set(range(40))


def test_sieves_grow_with_their_keys():
    assert sieve_bits(0) == 1 << 26
    assert all(sieve_bits(n) >= 4 * n for n in (10**7, 10**8, 2 * 10**8))
    assert sieve_bits(10**12) == 1 << 30
