"""Array expressions for labels, training records and token scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunekiln.functions.tokenizer import IGNORE


def response_start(ids: Column, marker: Sequence[int]) -> Column:
    """Position just after the last contiguous occurrence of ``marker`` in
    ``ids``, or size(ids) when it never occurs."""
    k = len(marker)
    m = F.array(*[F.lit(v) for v in marker])
    hits = F.transform(ids, lambda x, i: F.when(
        (x == F.lit(marker[0])) & (F.slice(ids, i + 1, F.lit(k)) == m), i + F.lit(k)))
    return F.coalesce(F.array_max(hits), F.size(ids))


def completion_labels(ids: Column, start: Column, pad_id: int) -> Column:
    """-100 before ``start``; from there the id itself, except -100 for the
    pad id. ``start`` should be a materialized column (see response_start):
    an expression inlined into the lambda would be recomputed per element."""
    head = F.array_repeat(F.lit(IGNORE), start)
    tail = F.transform(F.slice(ids, start + 1, F.greatest(F.size(ids) - start, F.lit(0))),
                       lambda x: F.when(x == F.lit(pad_id), F.lit(IGNORE)).otherwise(x))
    return F.concat(head, tail)


def count_supervised(labels: Column) -> Column:
    return F.size(F.filter(labels, lambda x: x != F.lit(IGNORE)))


def targets_from_labels(labels: Column) -> Column:
    return F.transform(labels, lambda x: F.when(x == F.lit(IGNORE), F.lit(0)).otherwise(x))


def weights_from_labels(labels: Column) -> Column:
    return F.transform(labels, lambda x: F.when(x == F.lit(IGNORE), F.lit(0.0))
                       .otherwise(F.lit(1.0)).cast("float"))


def prompt_weights(prompt_len: Column, n: Column) -> Column:
    """min(p, n) zeros then max(n - p, 0) ones, as floats."""
    return F.concat(F.array_repeat(F.lit(0.0).cast("float"), F.least(prompt_len, n)),
                    F.array_repeat(F.lit(1.0).cast("float"), F.greatest(n - prompt_len, F.lit(0))))


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda s, x: s + x)


def tail(arr: Column) -> Column:
    """All elements but the first (empty for an empty array)."""
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def neg_log_sigmoid(x: Column) -> Column:
    """-log(sigmoid(x)) without overflow: max(-x, 0) + log1p(exp(-|x|)).
    NaN stays NaN."""
    return F.when(F.isnan(x), F.lit(float("nan"))).otherwise(
        F.greatest(-x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))))


def strictly_greater(a: Column, b: Column) -> Column:
    """a > b with IEEE semantics: false when either side is NaN (Spark orders
    NaN above every number)."""
    return ~F.isnan(a) & ~F.isnan(b) & (a > b)
