"""A small neural language model that is trained on the cluster, kept in files
and loaded once per worker.

The model predicts an id from the one before it and from two decaying means of
everything earlier, so it knows the language and subject of a text and not only
its last word. Ids are predicted in two steps, first a class of ids and then the
id within it, which takes about the square root of the work over all ids.

Training is data-parallel. In each round every replica runs gradient descent
over its share of the sequences, and the replicas' weights are averaged by
Spark. A round is kept only if it lowers the loss on held-out sequences. The
model's size is bounded by its vocabulary, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.session import checkpoint_root

VOCABULARY = 32_768
SIZE = 48
DECAYS = np.array([[0.8], [0.97]], np.float32)
ROUNDS = 4
HELD_OUT = 20  # one sequence in this many
STEP_TOKENS = 2_048
SCORED_TOKENS = 8_192
REPLICA_TOKENS = 1_000_000
MAX_REPLICAS = 64
CHUNK = 1 << 16
CACHED = 1 << 14


class LanguageModel:
    """``ids``: the known ids, most frequent first. All others share one more
    place, the last. ``weights``: the model's arrays by name."""

    def __init__(self, ids: np.ndarray, weights: dict[str, np.ndarray]):
        self.ids, self.weights = ids, weights
        self.order = np.argsort(ids)
        self.width = weights["id_bias"].shape[1]

    @classmethod
    def untrained(cls, ids: np.ndarray, counts: np.ndarray, others: int, size: int = SIZE,
                  seed: int = 0) -> LanguageModel:
        """Predicts every id by its frequency, whatever came before."""
        share = np.append(counts, others) + 1.0
        width = int(np.ceil(np.sqrt(len(share))))
        classes = -(-len(share) // width)
        padded = np.zeros(classes * width)
        padded[:len(share)] = share
        padded = padded.reshape(classes, width)
        total = padded.sum(1, keepdims=True)
        draw = np.random.default_rng(seed)
        weights = {
            "embedding": draw.normal(0, 0.3, (len(share), size)),
            "mixing": np.concatenate([np.eye(size) * 0.1] + [np.eye(size)] * len(DECAYS)),
            "class_out": np.zeros((classes, size)), "class_bias": np.log(total[:, 0] / total.sum()),
            "id_out": np.zeros((classes, width, size)),
            "id_bias": np.log(np.maximum(padded / total, 1e-30))}
        return cls(ids, {name: w.astype(np.float32) for name, w in weights.items()})

    def places(self, ids: Sequence[int]) -> np.ndarray:
        ids = np.asarray(ids, np.int64)
        if not len(self.ids):
            return np.zeros(len(ids), np.int64)
        at = self.order[np.minimum(np.searchsorted(self.ids, ids, sorter=self.order), len(self.ids) - 1)]
        return np.where(self.ids[at] == ids, at, len(self.ids))

    def _contexts(self, sequences: list[np.ndarray], order: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """What the model sees before each id but every sequence's first."""
        seen = self.weights["embedding"][np.concatenate([s[:-1] for s in sequences])]
        rows = seen[order][:, None]
        found = np.empty((len(seen), len(DECAYS), seen.shape[1]), np.float32)
        total, n = np.zeros((len(sequences), *found.shape[1:]), np.float32), np.zeros_like(DECAYS)
        for start, end in zip(cuts[:-1], cuts[1:]):
            total = DECAYS * total[:end - start] + rows[start:end]
            n = DECAYS * n + 1
            np.divide(total, n, out=found[start:end], casting="same_kind")
        means = np.empty_like(found)
        means[order] = found
        return np.concatenate([seen, means.reshape(len(seen), -1)], 1)

    def _embedding_gradient(self, gradient: np.ndarray, sequences: list[np.ndarray], order: np.ndarray,
                            cuts: np.ndarray, out: np.ndarray) -> None:
        size = out.shape[1]
        steps = np.repeat(np.arange(1, len(cuts)), np.diff(cuts))[:, None, None]
        later = gradient[order, size:].reshape(len(gradient), len(DECAYS), size) * (1 - DECAYS) / (1 - DECAYS ** steps)
        for start, end, last in zip(cuts[-3::-1], cuts[-2:0:-1], cuts[:1:-1]):
            later[start:start + last - end] += DECAYS * later[end:last]
        own = gradient[:, :size].copy()
        own[order] += later.sum(1)
        np.add.at(out, np.concatenate([s[:-1] for s in sequences]), own)

    def evaluate(self, sequences: list[np.ndarray], learn: bool = False
                 ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log-probabilities of all ids but each sequence's first, in a row,
        and if ``learn`` the gradient of their mean loss."""
        w = self.weights
        order, cuts = _side_by_side(sequences)
        seen = self._contexts(sequences, order, cuts)
        group, place = np.divmod(np.concatenate([s[1:] for s in sequences]), self.width)
        hidden = np.tanh(seen @ w["mixing"])
        gradient = {name: np.zeros_like(x) for name, x in w.items()} if learn else {}
        back = np.zeros_like(hidden)

        def choose(rows: np.ndarray, right: np.ndarray, out: str, bias: str, part=...) -> np.ndarray:
            x = hidden[rows]
            score = x @ w[out][part].T + w[bias][part]
            score -= score.max(1, keepdims=True)
            p = np.exp(score)
            p /= p.sum(1, keepdims=True)
            at = np.arange(len(rows)), right
            found = np.log(np.maximum(p[at], 1e-30))
            if learn:
                p[at] -= 1
                gradient[out][part] += p.T @ x
                gradient[bias][part] += p.sum(0)
                back[rows] += p @ w[out][part]
            return found

        result = choose(np.arange(len(group)), group, "class_out", "class_bias")
        by_group = np.argsort(group, kind="stable")
        for rows in np.split(by_group, np.flatnonzero(np.diff(group[by_group])) + 1):
            if len(rows):
                result[rows] += choose(rows, place[rows], "id_out", "id_bias", group[rows[0]])
        if learn:
            back *= 1 - hidden ** 2
            gradient["mixing"] = seen.T @ back
            self._embedding_gradient(back @ w["mixing"].T, sequences, order, cuts, gradient["embedding"])
            for g in gradient.values():
                g /= max(len(result), 1)
        return result, gradient

    def train(self, sequences: Iterator[np.ndarray], rate: float) -> int:
        """One pass of gradient descent (Adam) over the sequences. Returns the
        number of ids learned from."""
        moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in self.weights.items()}
        learned = 0
        for step, part in enumerate(_steps(sequences), 1):
            found, gradient = self.evaluate(part, learn=True)
            learned += len(found)
            for name, whole in gradient.items():
                arrays = [x.reshape(-1) for x in (whole, *moments[name], self.weights[name])]
                for start in range(0, whole.size, CACHED):  # what fits a processor's cache
                    g, mean, square, w = (x[start:start + CACHED] for x in arrays)
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return learned

    def score(self, ids: list[list[int]]) -> list[list[float | None] | None]:
        """Per sequence one log-probability per position, the first null.
        Sequences are evaluated together, about ``SCORED_TOKENS`` ids at once."""
        out: list[list[float | None] | None] = [[None] if s else s for s in ids]
        part, held = [], 0
        for k, s in enumerate(ids):
            if s and len(s) > 1:
                part.append(k)
                held += len(s)
            if part and (held >= SCORED_TOKENS or k == len(ids) - 1):
                places = [self.places(ids[i]) for i in part]
                ends = np.cumsum([len(x) - 1 for x in places])
                for i, found in zip(part, np.split(self.evaluate(places)[0], ends[:-1])):
                    out[i] += found.tolist()
                part, held = [], 0
        return out


def _side_by_side(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows of all sequences, one per id to predict, ordered by place and
    then longest sequence first, and the bounds between places. So one step
    takes all sequences to their next place."""
    length = np.array([len(s) - 1 for s in sequences])
    place = np.concatenate([np.arange(n) for n in length])
    order = np.lexsort((np.repeat(np.argsort(np.argsort(-length, kind="stable")), length), place))
    return order, np.concatenate([[0], np.cumsum(np.bincount(place))])


def _steps(sequences: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Sequences in groups of about ``STEP_TOKENS`` ids; long ones are cut."""
    part, held = [], 0
    for whole in sequences:
        for start in range(0, len(whole) - 1, STEP_TOKENS):
            part.append(whole[start:start + STEP_TOKENS + 1])
            held += len(part[-1])
            if held >= STEP_TOKENS:
                yield part
                part, held = [], 0
    if part:
        yield part


class SharedModel:
    """A model that every worker process loads once; scores like the model."""

    name = "neural"

    def __init__(self, shared: Broadcast):
        self.shared = shared

    def score(self, ids: list[list[int]]) -> list[list[float | None] | None]:
        return self.shared.value.score(ids)


def share(spark: SparkSession, model: LanguageModel) -> SharedModel:
    return SharedModel(spark.sparkContext.broadcast(model))


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model's arrays to ``path``, on any storage Spark writes to."""
    arrays = {"ids": model.ids, **model.weights}
    rows = [(name, str(x.dtype), list(x.shape), bytearray(x.tobytes())) for name, x in arrays.items()]
    spark.createDataFrame(rows, "name string, dtype string, shape array<int>, data binary") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    arrays = {r["name"]: np.frombuffer(bytes(r["data"]), r["dtype"]).reshape(r["shape"]).copy()
              for r in spark.read.parquet(path).collect()}
    return LanguageModel(arrays.pop("ids"), arrays)


def mean_loss(sequences: DataFrame, model: SharedModel) -> float:
    """Mean loss per id of the column ``ids``; infinite without any."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for s in model.score(batch["ids"].to_pylist()) for x in s[1:]]
            yield pa.RecordBatch.from_pydict({"loss": [-float(np.sum(found))], "n": [len(found)]})

    total = sequences.select("ids").mapInArrow(add, "loss double, n long").groupBy().sum().first()
    return total[0] / total[1] if total[1] else float("inf")


def _average(parts: DataFrame) -> np.ndarray:
    """Mean of the replicas' weights by what each learned from, chunk by
    chunk: no task or message holds more than one chunk of each replica."""
    def mean(table: pa.Table) -> pa.Table:
        n = np.maximum(table["n"].to_numpy(), 1e-9)
        values = np.stack([np.frombuffer(x, np.float32) for x in table["data"].to_pylist()])
        merged = np.average(values[np.argsort(table["replica"].to_numpy())], axis=0,
                            weights=n[np.argsort(table["replica"].to_numpy())])
        return pa.table({"chunk": table["chunk"][:1], "data": pa.array([merged.astype(np.float32).tobytes()],
                                                                       pa.binary())})

    merged = parts.groupBy("chunk").applyInArrow(mean, "chunk int, data binary").orderBy("chunk").collect()
    return np.frombuffer(b"".join(bytes(r["data"]) for r in merged), np.float32)


def fit_language_model(sequences: DataFrame, ids_col: str = "input_ids", vocabulary: int = VOCABULARY,
                       size: int = SIZE, rounds: int = ROUNDS, rate: float = 0.005) -> LanguageModel:
    """Train a model on every id of ``ids_col``.

    The vocabulary holds the most frequent ids that occur more than once. One
    sequence in ``HELD_OUT``, chosen by hash, only decides when to stop. The
    order of learning follows the sequences' hashes, not the table's layout.
    """
    spark = sequences.sparkSession
    checkpoint_root(spark)
    turn = F.xxhash64("ids")
    rows = sequences.select(F.col(ids_col).alias("ids")).where(F.size("ids") > 1).withColumn("turn", turn)
    counts = rows.select(F.explode("ids").alias("id")).groupBy("id").count()
    top = counts.where("count > 1").orderBy(F.desc("count"), "id").limit(vocabulary - 1).collect()
    total = counts.agg(F.sum("count")).first()[0] or 0
    known = np.array([r["count"] for r in top], np.int64)
    model = LanguageModel.untrained(np.array([r["id"] for r in top], np.int64), known,
                                    total - int(known.sum()), size)
    replicas = min(MAX_REPLICAS, max(1, total // REPLICA_TOKENS))
    taught = (rows.where(turn % HELD_OUT != 0).repartition(replicas, "turn")
              .sortWithinPartitions("turn", "ids").checkpoint(eager=True))
    held = rows.where(turn % HELD_OUT == 0).checkpoint(eager=True)
    shared = share(spark, model)
    best = mean_loss(held, shared)

    for _ in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = shared.shared.value
            replica = LanguageModel(start.ids, {name: w.copy() for name, w in start.weights.items()})
            turns = []

            def places() -> Iterator[np.ndarray]:
                for batch in batches:
                    turns.append(batch["turn"][0].as_py())
                    yield from map(replica.places, batch["ids"].to_pylist())

            n = replica.train(places(), rate)
            flat = np.concatenate([w.ravel() for w in replica.weights.values()])
            for chunk in range(0, len(flat) if turns else 0, CHUNK):
                yield pa.RecordBatch.from_pydict({
                    "replica": [turns[0]], "chunk": pa.array([chunk // CHUNK], pa.int32()), "n": [n],
                    "data": [flat[chunk:chunk + CHUNK].tobytes()]})

        flat = _average(taught.mapInArrow(learn, "replica long, chunk int, n long, data binary"))
        if not len(flat):
            break
        ends = np.cumsum([w.size for w in model.weights.values()])
        weights = {name: part.reshape(w.shape) for (name, w), part in
                   zip(model.weights.items(), np.split(flat, ends[:-1]))}
        candidate = LanguageModel(model.ids, weights)
        shared = share(spark, candidate)
        loss = mean_loss(held, shared)
        if loss > best:
            break
        model, best = candidate, loss
        rate /= 2
    return model
