"""A bounded broadcast filter for rows that may have one of many keys."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 1 << 26
MAX_SIEVE_BITS = 1 << 30


def sieve_bits(keys: int) -> int:
    """A size that leaves most of a sieve empty with up to this many keys, from
    8 MB to 128 MB."""
    return min(max(SIEVE_BITS, 1 << (4 * keys).bit_length()), MAX_SIEVE_BITS)


def build_sieve(keys: DataFrame, bits: int = SIEVE_BITS) -> Broadcast:
    """Bitmap of the keys' positions: 8 MB by default, whatever their number. The
    more keys there are, the more other rows pass ``may_hold``; none of the
    keys ever fails it. ``keys`` has one long column."""
    position = F.pmod(F.col(keys.columns[0]), F.lit(bits)) + 1
    parts = keys.select(position.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bitmap")).collect()
    table = np.zeros((bits >> 15, 4096), np.uint8)
    for part in parts:
        table[part["k"] - 1] = np.frombuffer(part["bitmap"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.ravel())


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & (8 * len(table) - 1)
    return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
