"""The licence scan against direct searches for phrases and word runs."""

from __future__ import annotations

import random
import re

import pytest

from tunekiln.llm import licenses

SCHEMA = "doc_id long, text string, row string, labels string, score int"
MIT = licenses.NOTICES["mit"][1]
GPL = licenses.NOTICES["gpl-3.0"][1]


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def phrase_places(text):
    words, places, labels = words_of(text), [], set()
    for phrase, label in licenses.PHRASES.items():
        want = phrase.split()
        here = [k for k in range(len(words)) if words[k:k + len(want)] == want]
        places += here
        labels |= {label} if here else set()
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of licence words, other words and odd characters."""
    draw = random.Random(9)
    some = ["gnu", "general", "public", "license", "Apache", "LICENSE", "cc", "by", "mit", "the", "of", "é",
            " ", "tree", "İ", "v2", "\x7f", "-", "\x00", "\n"]
    texts = ["".join(draw.choice(some) + draw.choice([" ", " ", "-", "\t", "　", ""]) for _ in range(n))
             for n in [0, 1, 2, 3, 40, 400] * 12]
    texts += [None, "", " ", "CC-BY", "cc by cc by", "mit license", "the MIT", "license mit", "mit", "license",
              "gnu general public license" * 2, "x " * 200_000 + "apache license " + "y " * 100_000]
    out = [(k, t, "x", "y", 3) for k, t in enumerate(texts)]
    return [*out, out[5]]


def test_phrases(spark, rows):
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns[:3] == ["doc_id", "text", "row"]
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found.collect()]
    assert sorted(got) == sorted((r[0], *phrase_places(r[1])) for r in rows)


def test_matching_statistics():
    """Every run that the automaton reports, on made-up words, is in a notice
    and cannot be extended; none of the required length is missed."""
    draw = random.Random(1)
    notices = [[draw.randrange(4) for _ in range(n)] for n in (9, 14, 30)]
    automaton = licenses.NoticeAutomaton(notices, [[1, 2]])

    def places(words):
        return {(k, end) for k, n in enumerate(notices) for end in range(len(words), len(n) + 1)
                if n[end - len(words):end] == words}

    for _ in range(200):
        text = [draw.randrange(5) for _ in range(40)]
        longest = [max(n for n in range(end + 1) if n == 0 or places(text[end - n:end]))
                   for end in range(len(text) + 1)]
        want = [(end, n) for end, n in enumerate(longest)
                if n >= 3 and (end == len(text) or longest[end + 1] <= n)]
        runs, found = automaton.scan(text, 0, 3)
        assert [(r.end, r.length) for r in runs] == want
        assert all(automaton.places(r.state) == places(text[r.end - r.length:r.end]) for r in runs)
        assert found == [(k, 0) for k in range(len(text) - 1) if text[k:k + 2] == [1, 2]]


def test_edited_and_cut_notices(spark):
    words = MIT.split()
    edited = " ".join(w if k % 17 else "changed" for k, w in enumerate(words))
    texts = {"whole": (f"intro {MIT} outro", "mit"), "edited": (edited, "mit"),
             "half": (" ".join(words[:len(words) // 2]), ""), "both": (MIT + " filler " * 500 + GPL, "gpl,gpl-3.0,mit"),
             "torn": (" ".join(words[:50]) + " filler" * 500 + " ".join(words[50:]), ""),
             "shuffled": (" ".join(words[60:] + words[:60]), ""),
             "line": ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0")}
    table = spark.createDataFrame([(0, t, k, "", 0) for k, (t, _) in texts.items()], SCHEMA)
    got = {r.row: r for r in licenses.scan_licenses(table).collect()}
    assert {k: r.labels for k, r in got.items()} == {k: want for k, (_, want) in texts.items()}
    assert got["whole"].score == 1.0 and 0.75 <= got["edited"].score < 1 and 0.3 < got["half"].score < 0.6
    assert licenses.scan_licenses(table.limit(0)).count() == 0
