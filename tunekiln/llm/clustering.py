"""K-means over 64-component vectors with exact integer arithmetic.

Components become integers, and each of their bits over all 64 components (a
bit plane) is packed into one 64-bit word. The dot product of two vectors is
then a weighted sum of the bits that two planes share:

    x . c = sum over planes i, j of weight_i * weight_j * popcount(x_i & c_j)

No rounding is involved, so distances, ties and centroids are the same on any
number of machines. Vectors stay packed between rounds; a round reads them
once and returns one sum per cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.tables import read, save, whole_row

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
LIMIT = 1 << 27
ROWS_AT_ONCE = 4_096


def pack_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of an (n, 64) array of integers in two's complement: an
    (n, planes) array of 64-bit words, the sign's plane last."""
    largest = int(max(values.max(initial=0), -values.min(initial=0) - 1))
    planes = np.arange(largest.bit_length() + 1)
    bits = (values[:, None, :] >> planes[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(planes[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, _weights(planes.shape[1]), dtype=np.int64, casting="unsafe")


def _weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of packed vectors, whose planes are on the last axis. The
    other axes are matched as in NumPy arithmetic."""
    total = 0
    for i, x in enumerate(_weights(a.shape[-1])):
        for j, y in enumerate(_weights(b.shape[-1])):
            total = total + x * y * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of a tie) and the
    squared distance to it."""
    distance = (dot_products(planes, planes)[:, None] + dot_products(centroids, centroids)
                - 2 * dot_products(planes[:, None], centroids[None]))
    best = distance.argmin(1)
    return best, distance[np.arange(len(best)), best]


def _read_planes(column: pa.Array) -> np.ndarray:
    """Packed rows of one batch. Rows with fewer planes repeat their sign."""
    raw = column.to_pylist()
    width = max(map(len, raw))
    return np.frombuffer(b"".join(r + r[-8:] * ((width - len(r)) // 8) for r in raw),
                         np.uint64).reshape(len(raw), -1)


def pack_vectors(rows: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``row`` and ``planes`` of the usable vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = part["vector"].flatten().to_numpy().reshape(-1, COMPONENTS)
                planes = pack_planes(np.floor(values * scale).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array([p.tobytes() for p in planes], pa.binary())], ["row", "planes"])

    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) == COMPONENTS) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < LIMIT / scale, F.lit(False)))
    packed = rows.where(usable).select(whole_row(rows.drop(vector_col)).alias("row"), vector.alias("vector"))
    return packed.mapInArrow(pack, T.StructType([
        packed.schema["row"], T.StructField("planes", T.BinaryType())]))


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors per nearest centroid, and their componentwise sums. Tasks add
    up what they read; the driver gets one row per cluster."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            planes = _read_planes(batch["planes"])
            cluster, _ = nearest(planes, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, unpack_planes(planes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(sums.tolist())],
            ["cluster", "n", "sums"])

    totals = (vectors.select("planes").mapInArrow(add, "cluster long, n long, sums array<long>")
              .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
                  F.sum(F.col("sums")[k]) for k in range(COMPONENTS)]).alias("sums"))
              .orderBy("cluster").collect())
    return np.array([r["n"] for r in totals]), np.array([r["sums"] for r in totals])


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    A component x becomes floor(``scale`` * x). Rows whose vector is null, has
    not exactly 64 components, or has one that is null, not finite or
    2^27 / ``scale`` or more in size are left out. The first centroids are the
    vectors whose ids hash lowest with ``seed`` (null ids last, equal ids by
    their vectors); fewer vectors give fewer clusters. Each round moves every
    centroid to the floor of its vectors' mean; one without vectors stays.

    Returns the other columns with ``cluster``, ``distance`` (squared, in
    scaled units), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all rows) and ``centroid_sha256`` (of its components
    as decimal integers, joined by commas); input columns of these names are
    replaced. Repeated rows count as often as they occur.
    """
    results = {"cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"}
    rows = rows.drop(*results - {id_col, vector_col})
    spark = rows.sparkSession
    vectors = save(pack_vectors(rows, vector_col, scale), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"row.{id_col}").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    if not first:
        return vectors.select("row.*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    centroids = unpack_planes(_read_planes(pa.array([bytes(r["planes"]) for r in first])))
    for _ in range(rounds):
        counts, sums = cluster_sums(vectors, pack_planes(centroids))
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)

    packed = pack_planes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_read_planes(batch["planes"]), packed)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(cluster, pa.int32()), pa.array(distance)],
                ["row", "cluster", "distance"])

    placed = save(vectors.mapInArrow(assign, T.StructType([
        vectors.schema["row"], T.StructField("cluster", T.IntegerType()),
        T.StructField("distance", T.LongType())])), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in
               placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(k, total, sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        "row.*", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector in the embeddings table."""
    return cluster_vectors(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
