"""Clusters of vectors around centroids, searched from coarse to fine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from haulwise.llm.tables import saved

#: Components of a vector.
SIZE = 64
#: Largest component in absolute value; up to here all sums below fit 64 bits.
LARGEST = 65_536.0
#: Coefficients looked at before centroids are eliminated, step by step.
STEPS = (4, 8, 16, 32, SIZE)
#: Vectors compared at a time.
STRETCH = 2_048


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """The transform of each row in exact integers, coarse coefficients first.

    The squared distance of two transformed rows is ``SIZE`` times that of the
    rows.  The transform is its own inverse but for the factor ``SIZE``.
    """
    out = values.astype(np.int64)
    half = 1
    while half < SIZE:
        pairs = out.reshape(-1, SIZE // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, SIZE)
        half *= 2
    return out[:, COARSE_FIRST]


def _coarse_first() -> np.ndarray:
    """The places of the coefficients, ordered by how often their pattern changes sign."""
    bits = np.arange(SIZE)
    odd = np.array([[bin(a & b).count("1") % 2 for a in bits] for b in bits])
    return np.argsort((np.diff(odd, axis=1) != 0).sum(axis=1))


COARSE_FIRST = _coarse_first()


def back_transformed(coefficients: np.ndarray) -> np.ndarray:
    """The rows whose transform ``coefficients`` is."""
    plain = np.empty_like(coefficients)
    plain[:, COARSE_FIRST] = coefficients
    twice = np.empty_like(plain)
    twice[:, COARSE_FIRST] = walsh_hadamard(plain)
    return twice // SIZE


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance; all rows are transforms.

    Squared differences are added up over ever more coefficients.  The full
    distance of the centroid that leads after the first step is a bound: a
    centroid whose partial sum exceeds it is strictly worse and drops out.
    Those left at the end have been compared in full.  Ties go to the smaller number.
    """
    n, k = len(vectors), len(centroids)
    row, number = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    partial, start = np.zeros(n * k, np.int64), 0
    for end in STEPS:
        apart = vectors[row, start:end] - centroids[number, start:end]
        partial += np.einsum("ij,ij->i", apart, apart)
        if start == 0:
            lead = vectors - centroids[partial.reshape(n, k).argmin(axis=1)]
            bound = np.einsum("ij,ij->i", lead, lead)
        alive = partial <= bound[row]
        row, number, partial, start = row[alive], number[alive], partial[alive], end
    least = np.minimum.reduceat(partial, np.searchsorted(row, np.arange(n)))
    hit = np.flatnonzero(partial == least[row])
    _, first = np.unique(row[hit], return_index=True)
    return number[hit[first]], least // SIZE


def _rows(column: pa.Array) -> np.ndarray:
    """Stored coefficients as an array with one row per vector."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, SIZE).astype(np.int64)


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, SIZE)
        found = walsh_hadamard(np.floor(256 * values)).astype("<i4")
        yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary())], ["vec_id", "coefficients"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, STRETCH):
            piece = batch.slice(at, STRETCH)
            vectors = _rows(piece.column("coefficients"))
            yield piece, vectors, *nearest(vectors, centroids)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size and summed coefficients of every cluster, over all vectors of a task."""
    n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, vectors, number, _ in _assigned(batches, centroids):
        n += np.bincount(number, minlength=len(n))
        np.add.at(sums, number, vectors)
    cluster, place = np.indices(sums.shape, np.int32)
    yield pa.record_batch([cluster.ravel(), place.ravel(), np.repeat(n, SIZE), sums.ravel()], ["cluster", "place", "n", "total"])


def _labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for piece, _, number, distance in _assigned(batches, centroids):
        yield pa.record_batch([piece.column("vec_id"), number.astype(np.int32), distance], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Assigns vectors to ``k`` centroids, moved to the mean of their vectors in each of ``rounds``.

    ``vectors`` has vec_id and embedding.  Components are scaled by 256 and
    floored, and all further work is in exact integers, so reruns agree.
    Vectors without exactly 64 components, or with one that is null, not
    finite or over 65,536 in absolute value, are left out.  The first centroids are the vectors
    with the lowest hashes of id and ``seed``.  A mean is floored.  A centroid
    without vectors stays where it is.

    Returns the assignments (vec_id, cluster, squared distance; one row per
    valid row, repeated ones included) and the centroids (cluster, centroid).
    Ties go to the lower cluster.  Fewer than ``k`` vectors are each a
    centroid; an empty table gives two empty results.
    """
    spark = vectors.sparkSession
    usable = F.col("embedding").isNotNull() & (F.size("embedding") == SIZE)
    usable &= F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    points = saved(
        vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .mapInArrow(_transformed, "vec_id long, coefficients binary"),
        "vector-transforms",
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "coefficients").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], "cluster int, centroid array<long>")
    centroids = np.stack([np.frombuffer(row["coefficients"], "<i4") for row in first]).astype(np.int64)
    for _ in range(rounds):
        sums = points.mapInArrow(lambda batches: _sums(batches, centroids), "cluster int, place int, n long, total long")
        found = sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()  # k times 64 rows
        n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for row in found:
            n[row["cluster"]], total[row["cluster"], row["place"]] = row["n"], row["total"]
        moved = n > 0
        centroids[moved] = walsh_hadamard(back_transformed(total[moved]) // n[moved, None])
    labels = points.mapInArrow(lambda batches: _labels(batches, centroids), "vec_id long, cluster int, distance long")
    plain = [(i, list(map(int, c))) for i, c in enumerate(back_transformed(centroids))]
    return labels, spark.createDataFrame(plain, "cluster int, centroid array<long>")
