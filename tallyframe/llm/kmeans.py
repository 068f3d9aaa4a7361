"""Spherical k-means: assign vectors to unit-norm centroids by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyframe.llm.columns import uniform
from tallyframe.session import checkpoint

_COSINES_PER_STEP = 2**21
_SAMPLE_ROWS_PER_TASK = 10_000


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to L2-normalized float64 matrix rows."""
    values = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's ``count`` nearest centroid indices, nearest first, and top cosine."""
    count = min(count, len(centroids))
    batch_size = max(1, _COSINES_PER_STEP // len(centroids))
    nearest_indices = np.empty((len(vectors), count), np.int32)
    max_cosines = np.empty(len(vectors))
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centroids.T
        max_cosines[start : start + batch_size] = cosines.max(axis=1)
        for rank in range(count):
            nearest_indices[start : start + batch_size, rank] = best_indices = (
                cosines.argmax(axis=1)
            )
            cosines[np.arange(len(cosines)), best_indices] = -np.inf
    return nearest_indices, max_cosines


def _prune_close_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids whose similarity to an earlier retained centroid exceeds ``max_cosine``."""
    keep_mask = np.ones(len(centroids), bool)
    batch_size = max(1, _COSINES_PER_STEP // len(centroids))
    for start in range(0, len(centroids), batch_size):
        is_close = (
            centroids[start : start + batch_size] @ centroids[: start + batch_size].T
            > max_cosine
        )
        for row, neighbours in enumerate(is_close, start):
            keep_mask[row] = not (neighbours[:row] & keep_mask[:row]).any()
    return centroids[keep_mask]


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration, setting each centroid to the mean direction of its vectors."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            vectors = to_unit_vectors(batch["vector"])
            np.add.at(sums, nearest_centroids(vectors, centroids, 1)[0][:, 0], vectors)
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": flat_indices, "part": sums.ravel()[flat_indices]}
        )

    partial_sums_df = sample_df.mapInArrow(
        compute_partial_sums, "place long, part double"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("place").agg(F.sum("part")).toArrow().columns
    )
    sums = np.zeros_like(centroids)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 1e-9)


def fit_centroids(
    vectors_df: DataFrame,
    num_rows: int,
    count: int,
    max_cosine: float,
    samples_per_centroid: int = 32,
    num_iterations: int = 3,
) -> np.ndarray:
    """Fit up to ``count`` centroids to ``vectors_df`` (``num_rows`` rows of ``id`` and ``vector``).

    Fitting runs in parallel on about ``samples_per_centroid`` vectors per centroid, sampled by id
    hash. Centroids with similarity above ``max_cosine`` are merged. A large group of
    near-duplicates would otherwise seed many centroids and be split across their clusters.
    """
    sample_size = min(num_rows, count * samples_per_centroid)
    sample_key = uniform(lit("centre"), "id")
    sample_df = (
        vectors_df.withColumn("draw", sample_key)
        .where(sample_key < sample_size / num_rows)
        .select("draw", "vector")
    )
    sample_df = checkpoint(
        sample_df.repartition(math.ceil(sample_size / _SAMPLE_ROWS_PER_TASK))
    )
    initial_centroids_df = (
        sample_df.where(col("draw") < (2 * count + 30) / num_rows)
        .orderBy("draw")
        .limit(count)
    )
    centroids = _prune_close_centroids(
        to_unit_vectors(initial_centroids_df.toArrow()["vector"]), max_cosine
    )
    for _ in range(num_iterations):
        centroids = _prune_close_centroids(
            _update_centroids(sample_df, centroids), max_cosine
        )
    return centroids
