"""Near-duplicate detection for embeddings, using k-means cells and blockwise cosine similarity.

Based on Abbas et al., "SemDeDup" (2023). Here each vector probes several of its nearest cells, so
pairs that span a cell boundary are also found.

Probing uses vectors quantized to one byte per component. The angular quantization error is bounded,
so dot products of quantized vectors can safely rule out cells where a vector has no match. The full
vector is shuffled only to the remaining cells (usually none) for a double-precision comparison.

A centroid's ball is the set of vectors within half the threshold angle of it. By the triangle
inequality, every pair in a ball matches. These links are counted without being computed, so the
cost of a large group of near-duplicates is linear in its size.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm.columns import with_struct_fields
from tallyframe.llm.components import min_reachable_nodes, with_components
from tallyframe.llm.groups import (
    ID_LIST_BYTES,
    has_duplicate_keys,
    group_by_block_pairs,
)
from tallyframe.llm.kmeans import fit_centroids, nearest_centroids, to_unit_vectors
from tallyframe.operators.joins import as_lookup
from tallyframe.session import stage

_NO_BALL = -1
_CELL_ASSIGNMENT_TYPE = pa.struct(
    {"cells": pa.list_(pa.int32()), "ball": pa.int32(), "code": pa.binary()}
)
_PROBE_COLUMNS = ["id", "cells", "ball", "cell", "settled"]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``vector`` per ``id``, shuffling vectors only if ids repeat."""
    df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector").dropna(
        subset="id"
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = df.where(is_finite & exists("vector", lambda x: x != 0))
    if has_duplicate_keys(df, "id"):
        return stage(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
    return valid_df


def _place(
    vectors: pa.Array, centroids: np.ndarray, probes: int, threshold: float
) -> pa.Array:
    """Compute each vector's nearest ``cells``, enclosing ``ball`` and quantized ``code``.

    For vectors of a different dimension, the centroids are tiled or truncated to match.
    """
    dims = pc.list_value_length(vectors).to_numpy()
    cells = np.empty((len(vectors), min(probes, len(centroids))), np.int32)
    balls = np.full(len(vectors), _NO_BALL, np.int32)
    codes = np.empty(len(vectors), object)
    ball_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        unit_vectors = to_unit_vectors(vectors.take(indices))
        resized_centroids = centroids.take(range(dim), axis=1, mode="wrap")
        cells[indices], max_cosine = nearest_centroids(
            unit_vectors, resized_centroids, probes
        )
        if dim == centroids.shape[1]:
            balls[indices] = np.where(
                max_cosine >= ball_cosine, cells[indices, 0], _NO_BALL
            )
        quantized = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        )
        codes[indices] = np.fromiter(map(bytes, quantized.astype(np.int8)), object)
    cell_lists = pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
        _CELL_ASSIGNMENT_TYPE[0].type
    )
    return pa.StructArray.from_arrays(
        [cell_lists, balls, codes], fields=list(_CELL_ASSIGNMENT_TYPE)
    )


def _find_similar_pairs(
    tile: pa.Table, vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that reach ``min_cosine`` and are counted in this tile."""
    balls = tile["ball"].to_numpy()
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_similar = vectors[low] @ vectors[high].T >= min_cosine
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if tile["low"][0] == tile["high"][0] else is_similar
    )
    left, right = low[rows], high[columns]

    # Count each pair only in its lowest shared cell. Pairs in the same ball are counted separately.
    should_count = (balls[left] == _NO_BALL) | (balls[left] != balls[right])
    cell = tile["cell"][0]["number"].as_py()
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1).T
    for left_cells, right_cells in product(cells, repeat=2):
        should_count &= (left_cells[left] != right_cells[right]) | (
            left_cells[left] >= cell
        )
    return left[should_count], right[should_count]


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the probe rows whose quantized vectors indicate a possible match in this tile."""
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.int8).reshape(
        len(tile), -1
    )
    dim = codes.shape[1]
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    # Allow for quantization error (at most 0.5 per component) and float32 rounding in each term.
    max_angle_error = math.asin(min(math.sqrt(dim) / 2 / norms.min(), 1))
    min_cosine = (
        math.cos(min(math.acos(threshold) + 2 * max_angle_error, math.pi))
        - (dim + 4) * 2**-23
    )
    pairs = _find_similar_pairs(tile, (codes / norms).astype(np.float32), min_cosine)
    return tile.select(_PROBE_COLUMNS).filter(
        np.bincount(np.concatenate(pairs), minlength=len(tile)) > 0
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and smallest reachable id for each vector with links in this tile."""
    tile = tile.sort_by("id")
    ids, (left, right) = tile["id"].to_numpy(), _find_similar_pairs(
        tile, to_unit_vectors(tile["vector"]), threshold
    )
    link_counts = np.bincount(np.concatenate([left, right]), minlength=len(ids))
    roots = ids[min_reachable_nodes(len(ids), left, right)]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _links(
    vectors: DataFrame, assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return rows of ``id``, a partial count of its ``links``, and a ``root`` it connects to."""
    # Both broadcast tables have at most one row per centroid.
    ball_members = assignments.where(col("ball") != _NO_BALL)
    link_count = (count("*") - 1).alias("links")
    balls = ball_members.groupBy("ball").agg(link_count, F.min("id").alias("root"))
    ball_links = ball_members.join(broadcast(balls), "ball").select(
        "id", "links", "root"
    )

    probe_rows = assignments.withColumn("number", explode("cells"))
    block_fraction = lit(1 / block_rows)
    largest_ball = mode("ball", deterministic=True).alias("largest")
    largest_ball_by_cell = (
        probe_rows.where(col("ball") != _NO_BALL).groupBy("number").agg(largest_ball)
    )
    members = probe_rows.join(broadcast(largest_ball_by_cell), "number", "left").select(
        *assignments.drop("length").columns,
        struct("length", "number").alias("cell"),
        col("ball").eqNullSafe(col("largest")).alias("settled"),
    )
    candidates = group_by_block_pairs(
        members, "cell", "id", block_fraction
    ).applyInArrow(
        lambda tile: _filter_candidates(tile, threshold),
        members.select(*_PROBE_COLUMNS).schema,
    )
    candidate_vectors = stage(
        vectors.join(as_lookup(candidates.distinct(), ID_LIST_BYTES), "id")
    )
    pairwise_links = group_by_block_pairs(
        candidate_vectors, "cell", "id", block_fraction
    ).applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "id long, links long, root long"
    )
    return stage(ball_links.union(pairwise_links))


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    probes: int | None = None,
    max_centre_bytes: int = 32 * 2**20,
    sample_per_centre: int = 32,
    block_rows: int = 2048,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity reaches ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other vectors it is linked
    to), ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that
    id). Other columns are ignored.

    For n vectors there are 2 sqrt(n) cells, capped so the centroids fit in ``max_centre_bytes``.
    Centroids are fitted on ``sample_per_centre`` vectors each, and every vector is then assigned to
    its ``probes`` nearest cells. There are no false positives, and a pair is missed only if its
    vectors share no cell. By default ``probes`` grows logarithmically with the number of cells,
    giving 97% recall for pairs at a similarity of exactly 0.9, even on unclustered data. Cells of
    any size are compared exhaustively, in tiles of ``block_rows`` by ``block_rows``. ``embeddings``
    is scanned several times rather than materialized, and must not change between scans.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Neither are rows with a null id, which are kept with a null component. Vectors of different
    dimensions are never linked to each other. Rows with the same id are deduplicated to their
    smallest valid vector. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ids = embeddings.select(col("vec_id").cast("long"))
    vectors = _select_valid_vectors(embeddings).withColumn("length", size("vector"))
    most_common = (
        vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        links = vectors.selectExpr("id", "0L AS links", "id AS root")
    else:
        dim, num_rows = most_common
        num_centroids = max(
            1, min(math.ceil(2 * math.sqrt(num_rows)), max_centre_bytes // (8 * dim))
        )
        training_vectors = vectors.where(col("length") == dim)
        centroids = fit_centroids(
            training_vectors, num_rows, num_centroids, threshold, sample_per_centre
        )
        probes = probes or max(5, math.ceil(math.log2(len(centroids)) / 2))

        def assign_cells(batch: pa.Array) -> pa.Array:
            return _place(batch, centroids, probes, threshold)

        assignments = with_struct_fields(
            vectors,
            arrow_udf(assign_cells, from_arrow_type(_CELL_ASSIGNMENT_TYPE))("vector"),
        )
        links = _links(
            vectors.drop("length"),
            stage(assignments.drop("vector")),
            threshold,
            block_rows,
        )

    link_counts = links.groupBy(col("id").alias("vec_id")).agg(
        F.sum("links").alias("n_links")
    )
    ids_with_counts = ids.join(link_counts, "vec_id", "left").fillna(0, "n_links")
    return with_components(ids_with_counts, "vec_id", links.select("id", "root"))
