"""Word sequences of texts as arrays of 64-bit codes, for Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts in a row, and the n + 1 bounds between
    texts. Words are runs of anything but ASCII white space; ``lower``
    lower-cases A-Z. Null texts have no words."""
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = words.flatten().dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in
                         coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    codes = known[coded.indices.to_numpy()]
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    real = codes != 0
    return codes[real], np.concatenate([[0], np.cumsum(np.bincount(row[real], minlength=len(texts)))])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of every run of ``size`` words: one per start, so ``size`` - 1
    fewer than there are words."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * FACTOR + codes[k:k + n]
    return mix(total)
