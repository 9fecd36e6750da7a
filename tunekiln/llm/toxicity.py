"""Toxicity scores from logistic regression over hashed word patterns.

Features are single words, word pairs and pairs that skip one word, hashed to
``DIMENSIONS`` slots; a text has a feature or has it not, so one insult in a
long page weighs as much as in a short one. Training is FTRL-proximal: every
coordinate has its own learning rate, and the L1 penalty keeps the weights of
uninformative patterns at exactly zero. What is left is a small table of
weights that is broadcast to score the whole corpus in one pass.

Training reads at most ``MAX_LABELLED`` labelled documents, so its one task
has bounded work whatever the size of the corpus. It keeps their features in a
temporary file, so its memory does not depend on the length of the texts.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.tables import read, whole_row
from tunekiln.llm.tokens import slices

DIMENSIONS = 1 << 20
MAX_LABELLED = 20_000
THRESHOLD = 0.3
RESULTS = ("score", "predicted")


def _spread(codes: np.ndarray) -> np.ndarray:
    """Feature slots of 64-bit codes (multiplicative hashing)."""
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - DIMENSIONS.bit_length() + 1)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature slot) of every distinct feature of each text,
    in order. Words are lower-cased and stripped of all but letters.
    ``wanted`` marks the slots to return (all by default)."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}]+", "")
    code = np.fromiter((zlib.crc32(w.encode()) for w in plain.to_pylist()), np.uint64, len(plain))
    code = code[coded.indices.to_numpy()] + np.uint64(1)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    slots, rows = [_spread(code)], [row]
    for gap, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        together = row[gap:] == row[:-gap]
        pair = code[:-gap] * np.uint64(factor) + code[gap:]
        slots.append(_spread(pair[together]))
        rows.append(row[gap:][together])
    row, slot = np.concatenate(rows), np.concatenate(slots)
    if wanted is not None:
        row, slot = row[wanted[slot]], slot[wanted[slot]]
    keys = np.unique(row.astype(np.uint64) * np.uint64(DIMENSIONS) + slot)
    return (keys // DIMENSIONS).astype(np.int64), (keys % DIMENSIONS).astype(np.int64)


class StoredFeatures:
    """Feature slots and label of each text, read back one text at a time from
    an unnamed temporary file."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()
        self.sizes: list[int] = []
        self.labels: list[int] = []

    def add(self, texts: pa.Array, labels: pa.Array) -> None:
        row, slot = features(texts)
        self.file.write(slot.astype(np.int32).tobytes())
        self.sizes += np.bincount(row, minlength=len(texts)).tolist()
        self.labels += labels.to_pylist()

    def __iter__(self) -> Iterator[tuple[np.ndarray, int]]:
        self.file.seek(0)
        for size, label in zip(self.sizes, self.labels):
            yield np.frombuffer(self.file.read(4 * size), np.int32), label


class FtrlProximal:
    """Online logistic regression over binary features (McMahan et al.,
    2013). The intercept is fixed to the log-odds of label 1, so a text without
    any known pattern gets the share of that label as its score."""

    def __init__(self, intercept: float = 0.0, alpha: float = 0.5, beta: float = 1.0, l1: float = 10.0, l2: float = 0.1):
        self.intercept, self.alpha, self.beta, self.l1, self.l2 = intercept, alpha, beta, l1, l2
        self.z = np.zeros(DIMENSIONS)
        self.n = np.zeros(DIMENSIONS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w, n = self.weights(at), self.n[at]
        error = 1 / (1 + np.exp(-np.clip(self.intercept + w.sum(), -35, 35))) - label
        grown = n + error * error
        self.z[at] += error - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[at] = grown


def fit_weights(labelled: DataFrame, epochs: int = 3, max_rows: int = MAX_LABELLED) -> dict[int, float]:
    """Fit on rows of (``order``, ``text``, ``label``), taken by ``order``;
    returns the non-zero weights by feature slot, with
    the intercept in slot ``DIMENSIONS``. The caller bounds the rows;
    rows past ``max_rows`` are not used. Without rows all scores are 0.5."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = StoredFeatures()
        for batch in slices(batches):
            batch = batch.slice(0, max_rows - len(rows.labels))
            rows.add(batch["text"], batch["label"])
            if len(rows.labels) >= max_rows:
                break
        share = (sum(rows.labels) + 1) / (len(rows.labels) + 2)
        model = FtrlProximal(float(np.log(share / (1 - share))))
        for _ in range(epochs):
            for slots, label in rows:
                model.learn(slots, label)
        w = np.append(model.weights(), model.intercept)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], ["slot", "weight"])

    fitted = (labelled.select("order", "text", F.col("label").cast("int").alias("label"))
              .repartition(1).sortWithinPartitions("order", "text", "label")
              .mapInArrow(fit, "slot long, weight double"))
    return {r["slot"]: r["weight"] for r in fitted.collect()}


def _scored(docs: DataFrame, weights: dict[int, float], text_col: str) -> DataFrame:
    """``row`` (all columns), ``score``, and ``raised``: whether the score is
    above that of a text without features."""
    dense = np.zeros(DIMENSIONS + 1, np.float32)
    dense[list(weights)] = list(weights.values())
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.flatnonzero(dense), dense[np.flatnonzero(dense)]))
    # A text column is read from the row itself, since sending it twice doubles the batches.
    in_row = text_col in docs.columns and docs.schema[text_col].dataType == T.StringType()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(DIMENSIONS + 1)
        table[shared.value[0]] = shared.value[1]
        for batch in slices(batches):
            texts = batch["row"].field(text_col) if in_row else batch["text"]
            row, slot = features(texts, table != 0)
            total = table[DIMENSIONS] + np.bincount(row, table[slot], batch.num_rows)
            p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(p), pa.array(total > table[DIMENSIONS])], ["row", "score", "raised"])

    text = [] if in_row else [F.col(text_col).cast("string").alias("text")]
    rows = docs.select(whole_row(docs).alias("row"), *text)
    return rows.mapInArrow(score, T.StructType([
        rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("raised", T.BooleanType())]))


def score_texts(docs: DataFrame, weights: dict[int, float], text_col: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to
    every row; input columns of these names are replaced. Null and empty
    texts get the score of a text without features."""
    return _scored(docs.drop(*RESULTS), weights, text_col).select(
        "row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, weights: dict[int, float], text_col: str = "text") -> DataFrame:
    """The documents without those whose text makes them toxic, columns
    unchanged.

    Where many labels are toxic, even a text without any known pattern scores
    above the threshold. That says nothing about the text, so a document goes
    only if its own patterns raise the score. Without usable labels there are
    no patterns, and all documents stay."""
    return _scored(docs, weights, text_col).where(
        ~((F.col("score") >= THRESHOLD) & F.col("raised"))).select("row.*")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never trained on; null ids are not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED,
                    id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """Up to ``max_rows`` labelled documents outside the held-out quarter, in
    hash order. Null labels are ignored; an id with several labels is toxic
    if any of them says so."""
    known = (labels.where(F.col(label_col).isNotNull() & ~held_out(F.col(id_col)))
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
             .withColumn("order", F.xxhash64(F.col("id"))).orderBy("order", "id").limit(max_rows))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(known), "id").select("order", "text", "label"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    weights = fit_weights(labelled_sample(docs, read(spark, tables_dir, "labels")))
    return score_texts(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
