"""A Merkle manifest of a corpus: one root hash for all rows and an inclusion proof for each.

Each source has a tree over its documents, and a tree over the sources' subroots gives the root.
Digests are SHA-256 in lower-case hex, and each node hashes its children's concatenated hex digests.

Proofs are built by pointer jumping. Every node starts with the proof segment (its siblings) that
leads to its parent. Joining each node to the ancestor reached so far and appending that ancestor's
segment doubles the distance, so a tree of height h takes log2(h) joins instead of h.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    equal_null,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tallyframe.functions.text import as_column
from tallyframe.llm.columns import record
from tallyframe.llm.groups import salted_join_groups
from tallyframe.operators.joins import null_safe_join
from tallyframe.operators.ordering import with_row_numbers
from tallyframe.session import stage

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level: the left and right siblings, as concatenated binary digests.
_PROOF_TYPE = "array<struct<before: binary, after: binary>>"


def _sha256(*texts: Column) -> Column:
    return sha2(concat_ws("", *texts), 256)


def _hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row, encoding each value as ``<byte length>:<text>``, or ``-`` if it is null."""
    values = (as_column(name).cast("string") for name in columns)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _sha256(*(coalesce(value, lit("-")) for value in encoded))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda acc, step: _sha256(_hex(step.before), acc, _hex(step.after))
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return _sha256(transform(proof, lambda step: _hex(concat(step.before, step.after))))


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class _MerkleForest:
    """Trees over rows of ``tree``, 0-based ``index``, ``digest`` and ``width`` (nodes per level).

    Work is partitioned into blocks of consecutive nodes that share an ancestor ``block_levels`` up.
    This bounds task size under skew, such as when one tree has a third of all leaves.
    """

    arity: int
    block_levels: int

    def height(self, num_leaves: int) -> int:
        """Return the number of levels above the leaves in a tree with ``num_leaves`` leaves."""
        return next(levels for levels in count() if self.arity**levels >= num_leaves)

    def build(self, leaves: DataFrame, height: int) -> DataFrame:
        """Build all nodes, each with its ``level`` and the single ``proof`` step to its parent."""
        tiers, nodes = [], leaves
        for base_level in range(0, max(height, 1), self.block_levels):
            levels = min(self.block_levels, height - base_level)
            tier = stage(self._fold_blocks(nodes, base_level, levels))
            is_frontier = (col("level") == base_level + levels) & (col("width") > 1)
            tiers.append(tier.where(~is_frontier))
            nodes = tier.where(is_frontier)
        return reduce(DataFrame.union, tiers)

    def _fold_blocks(self, nodes: DataFrame, base_level: int, levels: int) -> DataFrame:
        """Compute the nodes at ``base_level`` and the next ``levels`` levels in one shuffle."""
        sorted_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
        block = _div("index", self.arity**levels).alias("block")
        blocks = nodes.groupBy("tree", "width", block).agg(
            sorted_digests.alias("digests")
        )
        level_structs = []
        for offset in range(levels + 1):
            starts = sequence(lit(1), size("digests"), lit(self.arity))
            blocks = blocks.withColumn(
                f"runs{offset}",
                transform(starts, lambda i: F.slice("digests", i, self.arity)),
            ).withColumn(
                "digests",
                transform(f"runs{offset}", lambda siblings: _sha256(siblings)),
            )
            level = record(
                level=lit(base_level + offset),
                width=_div(col("width") - 1, self.arity**offset) + 1,
                first=col("block") * self.arity ** (levels - offset),
                runs=col(f"runs{offset}"),
            )
            level_structs.append(
                when(col("width") * self.arity > self.arity**offset, level)
            )

        position, siblings = col("place"), col("run")
        sides = F.slice(siblings, 1, position), F.slice(
            siblings, position + 2, self.arity
        )
        step = struct(*(unhex(concat_ws("", side)) for side in sides))
        level_columns = "tree", "level", "width"
        return (
            blocks.select("tree", inline(array_compact(array(*level_structs))))
            .select(*level_columns, "first", posexplode("runs").alias("number", "run"))
            .select("*", posexplode(siblings).alias("place", "digest"))
            .select(
                *level_columns,
                (col("first") + col("number") * self.arity + position).alias("index"),
                "digest",
                array_repeat(step, (col("width") > 1).cast("int"))
                .cast(_PROOF_TYPE)
                .alias("proof"),
            )
        )

    def proofs(self, nodes: DataFrame, leaves: DataFrame, height: int) -> DataFrame:
        """Return ``leaves`` with an added ``proof`` column leading to each tree's root."""
        steps = nodes.where("level = 0").select("tree", "index", "level", "proof")
        leaves = leaves.join(steps, ["tree", "index"])
        inner_nodes = nodes.where("level > 0 AND width > 1").drop("digest")
        distance = 1
        while distance < height:
            # Every other remaining level is a join target this round; only the rest jump further.
            is_target = col("level") % (2 * distance) == distance
            targets = inner_nodes.where(is_target)
            leaves = self._jump(leaves, targets, distance)
            if 2 * distance < height:
                inner_nodes = stage(
                    self._jump(inner_nodes.where(~is_target), targets, distance)
                )
            distance *= 2
        return leaves

    def _jump(self, nodes: DataFrame, ancestors: DataFrame, distance: int) -> DataFrame:
        """Append the proof segment of the ancestor at ``distance``, unless the root was reached.

        A distant ancestor has many descendants, so it is replicated per block to avoid join skew.
        """
        local_levels = min(distance, self.block_levels)
        num_blocks = self.arity ** (distance - local_levels)
        first_block = col("index") * num_blocks
        segments = ancestors.select(
            "tree",
            (col("level") - distance).alias("level"),
            explode(sequence(first_block, first_block + (num_blocks - 1))).alias(
                "block"
            ),
            col("proof").alias("further"),
        )
        return (
            nodes.withColumn("block", _div("index", self.arity**local_levels))
            .join(segments, ["tree", "level", "block"], "left")
            .withColumn("proof", coalesce(concat("proof", "further"), "proof"))
            .drop("block", "further")
        )


def build_manifest(
    documents: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    *,
    arity: int = 3,
    block_nodes: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per document.

    A leaf is the ``leaf_digest`` of ``columns``. Texts are never truncated, and nulls hash
    differently from empty strings. Within a source, leaves are sorted by id. Each group of
    ``arity`` consecutive nodes (the last may be smaller) is hashed into a parent until one node
    remains. These subroots, sorted bytewise by source, are combined into the root in the same way.
    ``proof`` has one step per level above the leaf, with the binary digests of the siblings
    ``before`` and ``after`` the node.

    Null ids and sources sort first. Rows with the same id are ordered by leaf digest, and duplicate
    rows produce duplicate leaves. Other columns are ignored, and empty input produces empty output.
    Texts are read once and never shuffled. ``block_nodes`` sets the approximate number of digests
    per block and doesn't affect the result.
    """
    if arity < 2:
        raise ValueError("A node must have room for at least two children")
    forest = _MerkleForest(
        arity, next(levels for levels in count(1) if arity**levels >= block_nodes)
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = record(source=col("source").cast("string")).alias("origin")
    hashed = stage(
        documents.select("doc_id", source_key, leaf_digest(columns).alias("digest"))
    )
    numbered = with_row_numbers(hashed, ["origin.source", "doc_id", "digest"])
    source_aggs = F.min("row_no").alias("first_row"), F.count("*").alias("group_size")
    sources = with_row_numbers(
        numbered.groupBy("origin").agg(*source_aggs), ["first_row"], "tree"
    )
    sources = stage(sources.withColumn("tree", col("tree") - 1))
    num_trees, max_leaves = sources.agg(F.count("*"), F.max("group_size")).first()

    leaves = salted_join_groups(numbered, sources, "origin", "row_no").selectExpr(
        "doc_id", "digest", "tree", "row_no - first_row AS index", "group_size AS width"
    )
    height = forest.height(max_leaves or 0)
    top_height = forest.height(num_trees)
    nodes = forest.build(leaves, height)
    subroots = nodes.where("width = 1").selectExpr(
        "0L AS tree", "tree AS index", f"{num_trees}L AS width", "digest"
    )
    top_nodes = forest.build(subroots, top_height)
    top_proofs = forest.proofs(top_nodes, subroots, top_height).select(
        col("index").alias("tree"),
        col("digest").alias("subroot"),
        col("proof").alias("further"),
        top_nodes.where("width = 1").select("digest").scalar().alias("root"),
    )
    top_proofs = stage(sources.join(top_proofs, "tree"))
    return salted_join_groups(
        forest.proofs(nodes, leaves, height), top_proofs, "tree", "index"
    ).selectExpr(
        "doc_id",
        "origin.source",
        "digest leaf",
        "subroot",
        "root",
        "concat(proof, further) proof",
    )


def verify_documents(
    documents: DataFrame, manifest: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Verify each entry of a stored manifest against the current document with the same id.

    Adds or replaces ``folded_root``, the root recomputed from the document and the entry's proof,
    and ``verified``, true if it equals ``root``. Entries with no matching document get null and
    false. If several documents share an id (including null), an unchanged one is preferred, then
    the one with the smallest leaf digest. Documents missing from the manifest are ignored.
    """
    current_leaves = stage(
        documents.select("doc_id", leaf_digest(columns).alias("leaf"))
    )
    distinct_leaves = current_leaves.selectExpr("leaf", "leaf AS same").distinct()
    by_id = current_leaves.groupBy("doc_id").agg(F.min("leaf").alias("other"))
    entries = (
        manifest.select("doc_id", "leaf")
        .distinct()
        .join(distinct_leaves, "leaf", "left")
    )
    matched = null_safe_join(entries, by_id, ["doc_id"]).selectExpr(
        "leaf", "nvl(same, other) folded_root"
    )
    computed_root = when(
        col("folded_root").isNotNull(), compute_root_from_proof("folded_root", "proof")
    )
    base_manifest = manifest.drop("folded_root", "verified")
    return (
        base_manifest.join(matched, "leaf")
        .select(
            *map(as_column, base_manifest.columns), computed_root.alias("folded_root")
        )
        .withColumn("verified", equal_null("folded_root", "root"))
    )
