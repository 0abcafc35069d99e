"""K-means over whole-number vectors, exact and the same on every run.

Vectors are kept as codes. Each chunk of vectors has a dictionary of the different
subvectors that occur at each pair of dimensions, and a vector is the list of its
subvectors' places there. This loses nothing. In a round, the distance of every
subvector to every centroid is worked out once; a vector's distances are sums of
those, looked up by code. Dictionaries belong to chunks of bounded size, so they need no
shuffle, and tasks send only the sums of each cluster to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm.scratch import stored

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
CHUNK_ROWS = 10_000  # below 65,536, so that a code takes two bytes
LARGEST = 1 << 18  # of a whole-number component, so that the sums of a task fit 64 bits

_CHUNKS = "ids array<long>, codes binary, sizes array<int>, subvectors binary"


class Chunk(NamedTuple):
    ids: pa.Array
    codes: np.ndarray  # (pairs of dimensions, vectors): places in subvectors
    pairs: np.ndarray  # the pair of dimensions each subvector belongs to
    subvectors: np.ndarray  # (subvectors, 2)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, with a component 0 added where their number is odd."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"components times {scale} must lie within {LARGEST}")
    return np.pad(scaled.astype(np.int32), [(0, 0), (0, scaled.shape[1] % 2)])


def _encode(dims: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                both = whole_numbers(vectors, scale).view(np.int64)  # two components as one number
                found = [np.unique(column, return_inverse=True) for column in both.T]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                        pa.array([np.stack([code for _, code in found]).astype(np.uint16).tobytes()], pa.binary()),
                        pa.array([[len(distinct) for distinct, _ in found]], pa.list_(pa.int32())),
                        pa.array([np.concatenate([distinct for distinct, _ in found]).tobytes()], pa.binary()),
                    ],
                    names=["ids", "codes", "sizes", "subvectors"],
                )

    return run


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids, codes, sizes, subvectors = (column[k] for column in batch.columns)
            sizes = np.array(sizes.as_py())
            codes = np.frombuffer(codes.as_buffer(), dtype=np.uint16).reshape(len(sizes), -1) + (np.cumsum(sizes) - sizes)[:, None]
            subvectors = np.frombuffer(subvectors.as_buffer(), dtype=np.int32).reshape(-1, 2).astype(np.int64)
            yield Chunk(ids.values, codes, np.repeat(np.arange(len(sizes)), sizes), subvectors)


def nearest(chunk: Chunk, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one in a tie, and its squared distance."""
    places = centroids.reshape(len(centroids), -1, 2)[:, chunk.pairs]
    partial = ((chunk.subvectors - places) ** 2).sum(axis=2).T  # (subvectors, centroids)
    total = np.zeros((chunk.codes.shape[1], len(centroids)), dtype=np.int64)
    for code in chunk.codes:
        total += partial[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        sums, counts, distances = np.zeros((k, dims), np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64)
        for chunk in _chunks(batches):
            cluster, distance = nearest(chunk, centroids)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(distances, cluster, distance)
            n = len(chunk.subvectors)
            for pair, code in enumerate(chunk.codes):
                low, high = np.searchsorted(chunk.pairs, [pair, pair + 1])
                held = np.bincount(cluster * n + code, minlength=k * n).reshape(k, n)[:, low:high]
                sums[:, 2 * pair : 2 * pair + 2] += held @ chunk.subvectors[low:high]
        values = np.column_stack([sums, counts, distances])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(k)), "sums": pa.array(values.tolist(), pa.list_(pa.int64()))})

    return run


def _totals(chunks: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each centroid, the sums of its vectors' components, their number and the sum of their distances."""
    parts = chunks.mapInArrow(_sums(centroids), "cluster long, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "value"))
    totals = [[0] * (centroids.shape[1] + 2) for _ in centroids]
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect():
        totals[row["cluster"]][row["at"]] = int(row["total"])
    return totals


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            cluster, distance = nearest(chunk, centroids)
            yield pa.RecordBatch.from_arrays([chunk.ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, dims: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """K-means over vectors(vec_id, embedding) with components floor(scale * x).

    Vectors with another number of components than dims, or with a component that
    is null or not finite, are left out. The first centroids are the vectors with
    the smallest SHA-256 of 'seed:vec_id', so a run can be repeated. New centroids are rounded
    down to whole numbers; a cluster without vectors keeps its centroid. With fewer vectors than
    clusters, each vector starts one. A null vec_id is kept and chosen last; repeated rows
    count each time; other columns are ignored. Scaled components beyond 2 ** 18 fail the run.

    Returns two tables: vec_id, cluster, distance (squared) for every vector, and cluster,
    centroid, cluster_inertia, inertia (distances summed over the cluster and over all).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter((F.size("embedding") == dims) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).collect()
    centroids = whole_numbers(np.array([row["embedding"] for row in first], dtype=np.float64).reshape(-1, dims), scale).astype(np.int64)
    chunks = stored(spark, usable.mapInArrow(_encode(dims, scale), _CHUNKS), "vector-codes")
    for _ in range(rounds):
        for number, (*sums, count, _) in enumerate(_totals(chunks, centroids)):
            if count:
                centroids[number] = [total // count for total in sums]
    inertia = [total[-1] for total in _totals(chunks, centroids)]
    found = [(k, [int(x) for x in centroid[:dims]], inertia[k], sum(inertia)) for k, centroid in enumerate(centroids)]
    table = spark.createDataFrame(found, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return chunks.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), table
