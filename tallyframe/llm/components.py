"""Connected components of an edge list, computed by iterative graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). It takes a logarithmic number of iterations, even on long chains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, xxhash64

from tallyframe.llm.columns import record
from tallyframe.llm.groups import salted_join_groups, aggregate_groups
from tallyframe.operators.joins import join_many_to_one
from tallyframe.session import checkpoint, checkpoint_and_measure, stage

# Maximum number of edges to resolve in memory in a single task (4 MB of ids).
EDGES_PER_TASK = 250_000


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((next_root := root[root]) != root).any():
            root = next_root
        left, right = root[left], root[right]
    return root


def _resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["id"], batch["other"]]) for batch in batches]:
        ids, indices = np.unique(np.concatenate(edges), return_inverse=True)
        root = min_reachable_nodes(len(ids), *indices.reshape(-1, 2).T)
        yield pa.record_batch({"id": ids, "component_id": ids[root]})


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.select(least("id", "other"), greatest("id", "other")).toDF(
        "id", "other"
    )
    return checkpoint_and_measure(canonical.where("id < other").distinct(), count("*"))


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked among the node and its neighbours.

    The first iteration ranks by id, which immediately collapses the star graphs formed by
    duplicate groups. Later iterations rank by a hash that changes each time.
    """

    def rank(node_col: str) -> Column:
        return record(
            draw=xxhash64(lit(iteration), node_col) if iteration else lit(0),
            id=col(node_col),
        )

    symmetric_edges = edges.union(edges.select("other", "id"))
    return aggregate_groups(
        symmetric_edges, "id", leader=least(F.min(rank("other")), rank("id"))["id"]
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for _ in range(2):
        edges = salted_join_groups(edges, leaders, "id", "other").selectExpr(
            "other id", "leader other"
        )
    return edges


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` that has a neighbour to its ``component_id``, the smallest reachable id.

    ``edges`` has two id columns. Direction, duplicates, self-loops and nulls are ignored. Nodes
    are merged into their neighbours in parallel until at most ``edges_per_task`` edges remain.
    """
    edges, num_edges = _deduplicate_edges(edges.toDF("id", "other"))
    leader_history = []
    while num_edges > edges_per_task:
        leader_history.append(_select_leaders(edges, len(leader_history)))
        edges, num_edges = _deduplicate_edges(
            _contract_edges(edges, leader_history[-1])
        )
    components = stage(
        edges.coalesce(1).mapInArrow(_resolve, "id long, component_id long")
    )
    if not leader_history:
        return components

    for leaders in reversed(leader_history):
        joined = join_many_to_one(
            leaders, components.toDF("leader", "root"), "leader", "id"
        )
        components = checkpoint(
            joined.select("id", coalesce("root", "leader").alias("root"))
        )
    min_ids = aggregate_groups(components, "root", component_id=F.min("id"))
    return salted_join_groups(components, min_ids, "root", "id").select(
        "id", "component_id"
    )


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag that is true for each component's smallest id."""
    components = connected_components(edges).withColumnRenamed("id", id_column)
    return (
        df.join(components, id_column, "left")
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col("component_id").eqNullSafe(col(id_column)))
    )
