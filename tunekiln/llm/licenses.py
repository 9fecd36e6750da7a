"""Licence notices in texts, also where they are cut or edited.

All known notices form one suffix automaton over words. A text is streamed
through it, which gives for every word the longest run ending there that occurs
in some notice (matching statistics). Runs of at least ``MIN_RUN`` words that
cannot be extended are placed in the notices that hold them. Runs that follow
each other in text and notice are then chained, so that a notice with changed
words still counts as one. A notice is present when the chain covers enough of
it. Time is linear in the text, whatever the number of notices.

Short phrases are part of the same automaton. They count wherever their words
stand next to each other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.tables import read, whole_row
from tunekiln.llm.tokens import slices
from tunekiln.llm.words import word_codes

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as the licences' publishers recommend them, and one-line forms.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    ],
    "cc-by-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc-4.0": [
        """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International
        License.""",
        "Licensed under CC BY-NC 4.0.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
        more details.""",
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "mit": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ],
    "mpl-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ],
}
MIN_RUN = 5
MIN_COVER = 0.75
RESULTS = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("n_words", "n_base", "first_word", "last_word")),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType())])

# Bytes that belong to words: digits, lower-case letters and all of UTF-8
# beyond ASCII. A-Z becomes a-z, everything else a space.
WORD_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper()
                       else b + 32 if chr(b).isupper() else 0x20 for b in range(256)], np.uint8)


class Run(NamedTuple):
    """A run of words that a text shares with notices and that cannot be
    extended: where it ends in the text (exclusive), its length, and the
    automaton's state for it."""

    end: int
    length: int
    state: int


class NoticeAutomaton:
    """Generalised suffix automaton of word sequences.

    ``step``, ``link`` and ``longest`` are its transitions, suffix links and
    the length of each state's longest run. ``first_end`` is a place where the
    state's runs end in the joined notices."""

    def __init__(self, notices: Sequence[Sequence[int]], phrases: Sequence[Sequence[int]] = ()):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.longest, self.first_end = [-1], [0], [-1]
        self.starts = np.cumsum([0, *(len(n) + 1 for n in notices)]).tolist()
        self.sizes = [len(n) for n in notices]
        last = 0
        for k, words in enumerate([*notices, *phrases]):
            for word in [*words, -1 - k]:  # a closing mark that no text contains
                last = self._extend(last, word)
        self.copies = defaultdict(list)
        for state in range(1, len(self.link)):
            self.copies[self.link[state]].append(state)
        self._mark_phrases(phrases)

    def _add(self, step: dict[int, int], link: int, longest: int, end: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        self.first_end.append(end)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        length = self.longest[last] + 1
        new = self._add({}, 0, length, length)
        at = last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.step[at][word]
            if self.longest[target] > self.longest[at] + 1:
                shorter = self._add(dict(self.step[target]), self.link[target], self.longest[at] + 1,
                                    self.first_end[target])
                self.link[target] = shorter
                while at >= 0 and self.step[at].get(word) == target:
                    self.step[at][word] = shorter
                    at = self.link[at]
                target = shorter
            self.link[new] = target
        return new

    def _mark_phrases(self, phrases: Sequence[Sequence[int]]) -> None:
        """``phrases_at[state]``: (length, number) of every phrase that ends
        each run of the state that is long enough to hold it."""
        own = defaultdict(list)
        for k, words in enumerate(phrases):
            state = 0
            for word in words:
                state = self.step[state][word]
            own[state].append((len(words), k))
        self.phrases_at: list[list[tuple[int, int]]] = [[]] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.phrases_at[state] = own[state] + self.phrases_at[self.link[state]]

    def scan(self, words: Sequence[int], offset: int, min_run: int) -> tuple[list[Run], list[tuple[int, int]]]:
        """Stream words that stand at ``offset`` in a text. Returns the long
        runs, and (start, number) of every phrase."""
        runs, found = [], []
        state = length = 0
        for at, word in enumerate(words, offset):
            if word not in self.step[state]:
                if length >= min_run:
                    runs.append(Run(at, length, state))
                while state and word not in self.step[state]:
                    state = self.link[state]
                    length = self.longest[state]
            if word in self.step[state]:
                state = self.step[state][word]
                length += 1
            for size, phrase in self.phrases_at[state]:
                if size <= length:
                    found.append((at + 1 - size, phrase))
        if length >= min_run:
            runs.append(Run(offset + len(words), length, state))
        return runs, found

    def places(self, state: int) -> set[tuple[int, int]]:
        """(notice, end within it) of every occurrence of a state's runs."""
        ends, waiting = set(), [state]
        while waiting:
            state = waiting.pop()
            ends.add(self.first_end[state])
            waiting += self.copies[state]
        found = ((bisect_right(self.starts, end - 1) - 1, end) for end in ends)
        return {(k, end - self.starts[k]) for k, end in found if k < len(self.sizes)}

    def cover(self, runs: Sequence[Run]) -> dict[int, float]:
        """The largest share of each notice that one chain of runs covers.

        In a chain, runs follow each other without overlap in text and notice.
        It breaks where more words lie between two runs than the notice has."""
        best: dict[int, int] = defaultdict(int)
        chains: dict[int, tuple[int, list[int]]] = {}
        before = 0
        for run in runs:
            length = min(run.length, run.end - before)
            before = run.end
            ends = defaultdict(list)
            for notice, end in self.places(run.state):
                ends[notice].append(end)
            for notice, places in ends.items():
                size = self.sizes[notice]
                last, covered = chains.get(notice, (-size - 1, []))
                if run.end - length - last > size:
                    covered = [0] * (size + 1)  # most words covered up to each place in the notice
                for end in sorted(places, reverse=True):
                    words = covered[end - length] + length
                    for place in range(end, size + 1):
                        if covered[place] >= words:
                            break
                        covered[place] = words
                chains[notice] = run.end, covered
                best[notice] = max(best[notice], covered[size])
        return {notice: words / self.sizes[notice] for notice, words in best.items()}


def letters_and_digits(texts: pa.Array) -> pa.Array:
    """The texts in lower case (A-Z only), with a space for each ASCII
    character that is neither letter nor digit."""
    validity, offsets, data = texts.buffers()
    if data is None:
        return texts
    return pa.StringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(WORD_BYTES[np.frombuffer(data, np.uint8)]), validity,
        texts.null_count, texts.offset)


def _codes(text: str) -> list[int]:
    words = bytes(WORD_BYTES[np.frombuffer(text.encode(), np.uint8)]).split()
    return [xxhash.xxh3_64_intdigest(w) for w in words]


def _stretches(known: np.ndarray, bounds: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(text, begin, end) of every stretch of known words within a text that
    is long enough to hold a match. Texts lie between ``bounds``."""
    edge = np.concatenate([[False], known, [False]])
    inner = np.unique(bounds)
    inner = inner[(inner > 0) & (inner < len(known))]
    split = inner[edge[inner] & edge[inner + 1]]
    begin = np.sort(np.concatenate([np.flatnonzero(edge[1:] & ~edge[:-1]), split]))
    end = np.sort(np.concatenate([np.flatnonzero(edge[:-1] & ~edge[1:]), split]))
    long = end - begin >= shortest
    text = np.searchsorted(bounds, begin[long], "right") - 1
    return zip(text.tolist(), begin[long].tolist(), end[long].tolist())


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: Mapping[str, Sequence[str]] = NOTICES,
                  phrases: Mapping[str, str] = PHRASES, min_run: int = MIN_RUN,
                  min_cover: float = MIN_COVER) -> DataFrame:
    """Add the licences that each whole text names or quotes.

    Words are runs of digits, letters and characters beyond ASCII; A-Z is
    lower-cased. Adds ``n_words``; ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last of these places, null
    without any); ``base_labels`` (of the phrases) and ``labels`` (also of
    notices of which ``min_cover`` is there), sorted and joined by commas,
    empty without any; ``score`` (0 to 1), the largest share of a phrase or
    notice that was found. Input columns of these names are replaced. Null and
    empty texts have no words and score 0. Nothing is shuffled.
    """
    labels = [(label, _codes(text)) for label, texts in notices.items() for text in texts]
    named = [(label, _codes(text)) for text, label in phrases.items()]
    known = np.unique(np.array([c for _, codes in labels + named for c in codes], np.uint64))

    def numbered(entries: list[tuple[str, list[int]]]) -> list[list[int]]:
        return [np.searchsorted(known, np.array(codes, np.uint64)).tolist() for _, codes in entries]

    notice_words, phrase_words = numbered(labels), numbered(named)
    shortest = min([min_run, *map(len, phrase_words)])

    def describe(part: pa.RecordBatch, automaton: NoticeAutomaton) -> pa.RecordBatch:
        codes, bounds = word_codes(part["text"])
        number = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        runs, places = defaultdict(list), defaultdict(list)
        for k, a, b in _stretches(known[number] == codes, bounds, shortest):
            more, found = automaton.scan(number[a:b].tolist(), a - int(bounds[k]), min_run)
            runs[k] += more
            places[k] += found
        out = []
        for k in range(part.num_rows):
            starts = [start for start, _ in places.get(k, ())]
            base = {named[phrase][0] for _, phrase in places.get(k, ())}
            cover = automaton.cover(runs.get(k, ()))
            quoted = {labels[notice][0] for notice, share in cover.items() if share >= min_cover}
            out.append((len(starts), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | quoted)),
                        1.0 if starts else max(cover.values(), default=0.0)))
        types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()
        return pa.RecordBatch.from_arrays(
            [part["row"], pa.array(np.diff(bounds), pa.int64()),
             *(pa.array([row[c] for row in out], t) for c, t in enumerate(types))],
            ["row", *RESULTS.names])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = NoticeAutomaton(notice_words, phrase_words)
        for batch in batches:
            clean = pa.RecordBatch.from_arrays([batch["row"], letters_and_digits(batch["text"])],
                                               ["row", "text"])
            for part in slices([clean]):
                yield describe(part, automaton)

    rows = docs.select(whole_row(docs.drop(*RESULTS.names)).alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    scanned = rows.mapInArrow(scan, T.StructType([rows.schema["row"], *RESULTS]))
    return scanned.select("row.*", *RESULTS.names)


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
