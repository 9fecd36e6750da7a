"""Tokenizer-file encoding of whole texts in Arrow batches."""

from __future__ import annotations

import os
import re
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORD_BPE = "word_bpe_49k.json"
ROWS_AT_ONCE = 500
BYTES_AT_ONCE = 1 << 20
ENCODED_AT_ONCE = 4_000, 4 << 20  # rows and bytes; larger slices repeat fewer words
ENTRY_BYTES = 180  # what an entry of the word cache takes besides its strings
IDLE_SECONDS = 3  # how long a worker keeps its encoder without a task that needs it
_ENCODERS: dict[int, WordEncoder] = {}
#: Byte-level vocabularies write bytes as letters: printable Latin-1 characters
#: stand for themselves, the other bytes for the letters from 256 on.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def tokenizer_file(folder: str | None = None, name: str = WORD_BPE) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_plain(word: str) -> bool:
    """Whether a word holds only lower-case Latin, Greek or Cyrillic letters in
    composed form, which no tokenizer's normalization changes."""
    return word.isalpha() and word.islower() and (word.isascii() or (
        max(word) < "\u0530" and word == word.lower() and unicodedata.is_normalized("NFC", word)))


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the vocabulary file's content to the workers, which need not
    have the file. Its size does not depend on the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer never merges across white space, so the ids of a text
    are those of its words in a row. If it also keeps punctuation apart and
    ignores case, which a few test words show, texts are lower-cased and
    punctuation after a word becomes a word of its own, which leaves far fewer
    different words. Plain lower-case words go straight to the merge rules,
    without normalizing and splitting them first. Results are remembered in two
    generations of ``cache_bytes`` each: when the newer one is full, it takes
    the place of the older one, so that words in use stay and the others go.
    """

    def __init__(self, definition: str, cache_bytes: int = 64 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.cache_bytes = cache_bytes
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.end_of_use = Timer(IDLE_SECONDS, _ENCODERS.clear)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = "".join(c for c in string.punctuation if c not in "".join(self.special))
        self.after_word = rf"([\p{{Ll}}0-9])([{re.escape(marks)}]+)([\x09-\x0D ]|$)"
        self.simple = (all(self._ids(t + m) == self._ids(t) + self._ids(m) for t in ("a", "word", "9") for m in marks)
                       and all(self._ids(t) == self._ids(t.lower()) for t in ("A", "Word", "QZX")))
        self.direct = all(self._ids(t) == self._model_ids(t) for t in ("a", "word", "qzxdont", "straße", "déjà", "мир"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(word)]

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids and fewer different words. Texts with a
        special token, in any case, stay as they are."""
        if not self.simple:
            return texts
        lower = pc.ascii_lower(texts)
        simple = pc.replace_substring_regex(lower, self.after_word, r"\1 \2\3")
        for token in self.special:
            simple = pc.if_else(pc.match_substring(lower, token.lower()), texts, simple)
        return simple

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if self.held > self.cache_bytes:
            self.newer, self.older, self.held = {}, self.newer, 0
        newer, older = self.newer, self.older
        missing = [w for w in words if w not in newer]
        other = []
        for word in missing:
            if word in older:
                newer[word] = older[word]
            elif self.direct and is_plain(word):
                newer[word] = array("i", self._model_ids(word)).tobytes()
            else:
                other.append(word)
        for some in batched(other, 5_000):
            coded = self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
            newer.update((w, array("i", e.ids).tobytes()) for w, e in zip(some, coded))
        self.held += sum(ENTRY_BYTES + len(w) + len(newer[w]) for w in missing)
        return [newer[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the
        n + 1 bounds between texts. Null texts count as empty."""
        words = pc.ascii_split_whitespace(self._simplified(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        first = np.cumsum(size) - size
        which = coded.indices.to_numpy()
        length = size[which]
        ends = np.concatenate([[0], np.cumsum(length)])
        place = np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], length)
        word_bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        bounds = ends[word_bounds] + np.arange(len(texts) + 1)
        out = np.full(bounds[-1], end_id, np.int32)
        inner = np.ones(len(out), bool)
        inner[bounds[1:] - 1] = False
        out[inner] = flat[place]
        return out, bounds


@contextmanager
def encoder(definition: Broadcast) -> Iterator[WordEncoder]:
    """The worker's encoder for a shipped tokenizer. It stays for the next
    task, but without the older half of its cache and other spare memory. If no
    such task comes soon, it goes too, since workers outlive the job."""
    text = definition.value
    key = hash(text)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(text)
    words = _ENCODERS[key]
    words.end_of_use.cancel()
    yield words
    words.older = {}
    pa.default_memory_pool().release_unused()
    words.end_of_use = Timer(IDLE_SECONDS, _ENCODERS.clear)
    words.end_of_use.daemon = True
    words.end_of_use.start()


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE,
           size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows and about ``size``
    bytes; a longer row has a slice of its own."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.num_rows > 1 and part.nbytes > size:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows


def ids_crc32(lists: pa.ListArray) -> pa.Array:
    """Unsigned CRC-32 of each list's ids as little-endian 32-bit integers."""
    bounds = lists.offsets.to_numpy()
    raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])],
                    pa.int64())
