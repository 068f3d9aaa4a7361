"""Flatten a parent-child hierarchy into one name column per level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    col,
    concat,
    count,
    get,
    nullif,
    struct,
    trim,
    when,
)

from tallyframe.functions.records import (
    are_json_strings,
    is_well_formed,
    parse_json_object,
    json_integer,
)
from tallyframe.operators.joins import join_many_to_one, last_per_key
from tallyframe.operators.rows import with_columns_evaluated_once
from tallyframe.session import checkpoint, checkpoint_and_measure


def parse_nodes(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into ``node_id``, ``name``, ``type_id`` and ``parent_id``.

    Lines without an integer id and type, or with a non-string name, are skipped. Nodes are
    deduplicated by id, keeping the last occurrence.
    """
    schema = "id variant, name variant, type_id variant, parent_id variant"
    node = col("_node")
    is_valid = is_well_formed(node) & are_json_strings([node["name"]])
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(
            lines, _node=parse_json_object("line", schema)
        ).where(is_valid),
        node_id=json_integer(node["id"]),
        name=trim(node["name"].cast("string")),
        type_id=json_integer(node["type_id"]),
        parent_id=json_integer(node["parent_id"]),
    )
    valid_nodes = parsed.dropna(subset=["node_id", "type_id"]).drop("line", "_node")
    order_cols = ["file_path", "line_no"]
    return last_per_key(valid_nodes, ["node_id"], struct(*order_cols)).drop(*order_cols)


def flatten_tree(nodes: DataFrame, levels: Mapping[int, str]) -> DataFrame:
    """Return each node's ``depth`` and ancestor names, with one column per entry in ``levels``.

    An ancestor chain ends at a node whose parent is missing or is the node itself. A chain is not
    ``valid`` if it contains a duplicate type, which also catches every cycle.

    Pointer jumping doubles the chain length per iteration, so the number of joins is logarithmic
    in the depth. Only parents are iterated; leaves, usually most nodes, are joined once at the end.
    """
    chains = checkpoint(
        nodes.select(
            "node_id",
            array("type_id").alias("types"),
            array("name").alias("names"),
            nullif("parent_id", "node_id").alias("next_id"),
        )
    )
    parent_ids = chains.select(col("next_id").alias("node_id")).distinct()
    parents, unresolved_count = checkpoint_and_measure(
        chains.join(parent_ids, "node_id", "left_semi"), count("next_id")
    )
    while unresolved_count:
        parents, unresolved_count = checkpoint_and_measure(
            _extend_ancestor_chains(parents, parents), count("next_id")
        )

    def get_ancestor_name(type_id: int) -> Column:
        return get("names", (array_position("types", type_id) - 1).cast("int"))

    return _extend_ancestor_chains(chains, parents).select(
        "node_id",
        col("types").isNotNull().alias("valid"),
        array_size("types").alias("depth"),
        *[get_ancestor_name(type_id).alias(level) for type_id, level in levels.items()],
    )


def _extend_ancestor_chains(chains: DataFrame, parent_chains: DataFrame) -> DataFrame:
    """Extend each chain with the chain of its next ancestor. Invalid chains become null."""
    ancestors = parent_chains.select(
        col("node_id").alias("next_id"), struct("*").alias("above")
    )
    joined = join_many_to_one(chains, ancestors, "next_id", "node_id")
    types, names = (
        when(col("above").isNull(), col(column)).otherwise(
            concat(column, f"above.{column}")
        )
        for column in ("types", "names")
    )
    is_valid = array_size(array_distinct(types)) == array_size(types)
    return joined.select(
        "node_id",
        when(is_valid, types).alias("types"),
        when(is_valid, names).alias("names"),
        when(is_valid, col("above.next_id")).alias("next_id"),
    )
