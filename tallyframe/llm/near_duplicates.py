"""Near-duplicate detection using HyperMinHash LSH and exact Jaccard verification.

1. Sketch every text. Link texts with identical shingle sets and keep one representative.
2. Band the registers (LSH) so that similar texts share buckets.
3. Choose each bucket's best-connected member as its pivot, and merge buckets with the same pivot
   into a canopy. A text is then shuffled once per canopy instead of once per band or pair.
4. Within a canopy, verify pairs whose estimated similarity could reach the threshold, skipping
   those already connected. Each task emits only a spanning forest.
5. Split canopies too large for one task into blocks, replicating the pivot to each. Then compare
   members still outside the largest component with the rest, one pair of blocks at a time.

Shingles unique to one text can't be part of any intersection. Counting them gives each text its
``reach``, the size of the largest set that it could match. This bound is exact, and prunes most
pairs of texts that share a passage or were edited from the same original.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyframe.llm import hyperminhash
from tallyframe.llm.columns import make_text_udf, with_struct_fields
from tallyframe.llm.components import connected_components, with_components
from tallyframe.llm.groups import (
    ID_LIST_BYTES,
    has_duplicate_keys,
    salted_join_groups,
    aggregate_groups,
    group_by_block_pairs,
)
from tallyframe.operators.joins import as_lookup
from tallyframe.session import stage

# Minimum weight per text, in shingles. Bounds a block's row count as well as its total size.
_MIN_WEIGHT = 1000
_FOREST_SCHEMA = "doc_id long, root long"


def sketch_documents(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a shingle set ``digest`` and dense ``registers`` per row."""

    def sketch_text(text: str | None) -> tuple[int, bytes, bytes]:
        shingles = hyperminhash.shingle_set(text, shingle_words)
        registers = hyperminhash.densify(hyperminhash.sketch(shingles))
        return len(shingles), xxh3_128_digest(shingles), registers.tobytes()

    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "digest": pa.binary(), "registers": pa.binary()}
    )
    return with_struct_fields(
        _select_texts(documents),
        make_text_udf(lambda: sketch_text, sketch_type)("text"),
    ).drop("text")


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def _band_keys(width: int) -> Column:
    band_bytes = width * hyperminhash.REGISTER_TYPE.itemsize
    starts = [band * band_bytes + 1 for band in range(hyperminhash.BUCKETS // width)]
    return array(
        *[xxhash64(lit(pos), substring("registers", pos, band_bytes)) for pos in starts]
    )


def _build_canopies(sketches: DataFrame) -> DataFrame:
    """Return the ``pivot``, ``doc_id`` and ``n_shingles`` of every member of every canopy."""
    banded = sketches.select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_groups(banded, "bucket", count("*") > 1)
    members = stage(salted_join_groups(banded, shared_buckets, "bucket", "doc_id"))
    connectivity = members.groupBy("doc_id").agg(F.sum("group_size").alias("company"))
    most_connected = F.min(struct(-col("company"), "doc_id"))["doc_id"]
    pivots = aggregate_groups(
        members.join(connectivity, "doc_id"), "bucket", pivot=most_connected
    )
    assigned = salted_join_groups(
        members.drop("group_size"), pivots, "bucket", "doc_id"
    )
    return stage(assigned.select("pivot", "doc_id", "n_shingles").distinct())


@dataclass(frozen=True)
class _SimilarityLinker:
    """Finds near-duplicate pairs in a bounded batch of texts and returns a spanning forest."""

    threshold: Fraction
    shingle_words: int

    def within_block(self, block: pa.Table) -> pa.Table:
        """Link a block's texts, pivot first: most duplicates match it and need no more checks."""
        block = block.take(
            np.argsort(block["doc_id"].to_numpy() != block["pivot"].to_numpy())
        )
        return self._forest(block, np.arange(len(block)), len(block), 0)

    def within_tile(self, pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("block")
        split = np.count_nonzero(pair["block"].to_numpy() == pair["low"].to_numpy())
        _, labels = np.unique(pair["component_id"].to_numpy(), return_inverse=True)
        return self._forest(
            pair, labels, split, 0 if pair["low"][0] == pair["high"][0] else split
        )

    def _forest(
        self, rows: pa.Table, labels: np.ndarray, left_end: int, right_start: int
    ) -> pa.Table:
        """Compare each row before ``left_end`` with later rows from ``right_start`` onwards."""
        sets = [
            hyperminhash.shingle_set(t.as_py(), self.shingle_words)
            for t in rows["text"]
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = np.stack([hyperminhash.sketch(shingles) for shingles in sets])
        threshold = float(self.threshold)
        max_sizes = self._reach(sets, sizes)
        for row in np.flatnonzero(sizes[:left_end]):
            right = slice(max(row + 1, right_start), None)
            within_bound = (sizes[right] <= max_sizes[row]) & (
                sizes[row] <= max_sizes[right]
            )
            candidates = right.start + np.flatnonzero(
                within_bound & (labels[right] != labels[row])
            )
            if not len(candidates):
                continue
            estimates, buckets = hyperminhash.estimate_jaccard(
                sketches[row], sizes[row], sketches[candidates], sizes[candidates]
            )
            # A margin of four standard errors plus one bucket makes false negatives negligible.
            margin = 4 * np.sqrt(threshold * (1 - threshold) / buckets) + 1 / buckets
            if len(candidates := candidates[estimates >= threshold - margin]):
                matches = candidates[
                    self._verify(sets[row], [sets[idx] for idx in candidates])
                ]
                labels[np.isin(labels, labels[matches])] = labels[row]

        ids = rows["doc_id"].to_numpy()
        roots = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(roots, labels, ids)
        return pa.table({"doc_id": ids, "root": roots[labels]}).filter(
            ids != roots[labels]
        )

    def _reach(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that each set could match.

        Sets of sizes a and b need an overlap of (a + b) t / (1 + t) for a similarity of t.
        """
        _, inverse, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_indices = np.repeat(np.arange(len(sets)), sizes)
        shared = np.bincount(set_indices[doc_freqs[inverse] > 1], minlength=len(sets))
        return (
            shared * self.threshold.denominator // self.threshold.numerator
            + shared
            - sizes
        )

    def _verify(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of candidates that meet the Jaccard threshold, using integer arithmetic."""
        sizes = np.array([len(other) for other in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        union = len(shingles) + sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def _with_reach(members: DataFrame, linker: _SimilarityLinker) -> DataFrame:
    """Add ``reach``, each member's maximum match size, computed over all members in linear time."""

    def hash_shingles(text: str | None) -> np.ndarray:
        return hyperminhash.shingle_set(text, linker.shingle_words).view(np.int64)

    hashed = members.withColumn("owner", xxhash64("text"))
    shingle = explode(
        make_text_udf(lambda: hash_shingles, pa.list_(pa.int64()))("text")
    ).alias("shingle")
    unique_counts = (
        hashed.select("owner", "text")
        .distinct()
        .select("owner", shingle)
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("owner").alias("owner"))
        .where("holders = 1")
        .groupBy("owner")
        .count()
    )
    shared = "(n_shingles - coalesce(count, 0))"
    threshold = linker.threshold
    max_size = f"{shared} * {threshold.denominator} div {threshold.numerator} + {shared} - n_shingles"
    return hashed.join(unique_counts, "owner", "left").selectExpr(
        *members.columns, f"{max_size} AS reach"
    )


def _build_comparison_groups(members: DataFrame) -> DataFrame:
    """Assign members of large canopies to two ``comparison`` groups for ``group_by_block_pairs``.

    A member is ``strong`` if it could match a set of its own size. A ``weak`` member can only match
    a smaller, strong one. Strong members are compared with each other, except within the largest
    component. Weak members are compared with strong members that are small enough (often none).
    """
    size = col("n_shingles")
    max_size = col("reach")
    is_strong = max_size >= size
    bounds = aggregate_groups(
        members,
        "pivot",
        least=F.min(when(is_strong, size)),
        most=F.max(when(~is_strong, max_size)),
        largest=F.max(struct("component_size", "component_id"))["component_id"],
    )
    joined = salted_join_groups(members, bounds, "pivot", "doc_id")
    in_weak_group = when(is_strong, size <= col("most")).otherwise(
        max_size >= col("least")
    )
    kinds = array_compact(array(when(is_strong, "strong"), when(in_weak_group, "weak")))
    in_largest = col("component_id") == col("largest")
    is_settled = when(col("kind") == "strong", in_largest).otherwise(~is_strong)
    return joined.withColumn("kind", explode(kinds)).select(
        *members.columns,
        struct("pivot", "kind").alias("comparison"),
        is_settled.alias("settled"),
    )


def _find_verified_edges(
    texts: DataFrame,
    canopies: DataFrame,
    linker: _SimilarityLinker,
    block_shingles: int,
) -> DataFrame:
    """Return verified (``doc_id``, ``root``) edges connecting each canopy's near duplicates."""

    def with_texts(members: DataFrame) -> DataFrame:
        return texts.join(as_lookup(members, ID_LIST_BYTES), "doc_id")

    block_fraction = greatest("n_shingles", lit(_MIN_WEIGHT)) / block_shingles
    sizes = aggregate_groups(canopies, "pivot", blocks=ceil(F.sum(block_fraction)))
    members = salted_join_groups(canopies, sizes, "pivot", "doc_id").drop("group_size")
    is_pivot = col("doc_id") == col("pivot")
    hash_block = array(pmod(xxhash64("doc_id"), "blocks"))
    blocks = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(hash_block)
    forest = stage(
        with_texts(members.drop("n_shingles"))
        .select("pivot", "doc_id", "text", explode(blocks).alias("block"))
        .groupBy("pivot", "block")
        .applyInArrow(lambda block: linker.within_block(block), _FOREST_SCHEMA)
    )
    if not sizes.where("blocks > 1").isEmpty():
        components = connected_components(forest)
        components = salted_join_groups(
            components,
            aggregate_groups(components, "component_id"),
            "component_id",
            "id",
        )
        labels = components.withColumnsRenamed(
            {"id": "doc_id", "group_size": "component_size"}
        )
        labelled = (
            members.where("blocks > 1").drop("blocks").join(labels, "doc_id", "left")
        )
        labelled = labelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        with_bounds = stage(_with_reach(stage(with_texts(labelled)), linker))
        block_pairs = group_by_block_pairs(
            _build_comparison_groups(with_bounds),
            "comparison",
            "doc_id",
            block_fraction,
        )
        forest = forest.union(
            block_pairs.applyInArrow(
                lambda pair: linker.within_tile(pair), _FOREST_SCHEMA
            )
        )
    return forest


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-4,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component) and ``kept``, true for that id. Other columns are ignored.

    Shingles come from ``hyperminhash.shingle_set`` over the full text, and every match is verified
    on both full sets. LSH misses a pair exactly at the threshold with a probability of about
    ``false_negative_rate``, and more similar pairs far less often; bucket sizes are never capped.
    ``block_shingles`` bounds the data a task holds at once and doesn't affect the result.

    Null texts and texts without words never match. Neither do rows with a null id, which are kept
    with a null component. Rows with the same id are treated as one document and get the same
    component. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    buckets = _band_keys(hyperminhash.band_width(threshold, false_negative_rate))
    sketches = sketch_documents(documents, shingle_words)
    sketches = stage(sketches.withColumn("buckets", buckets).drop("registers"))

    valid = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    canonical = aggregate_groups(valid, "digest", count("*") > 1, root=F.min("doc_id"))
    exact_edges = salted_join_groups(valid, canonical, "digest", "doc_id").select(
        "doc_id", "root"
    )

    # A set of n shingles has a Jaccard similarity of at most n / (n + 1) with any different set.
    size = col("n_shingles")
    candidates = (
        valid.where(
            size * min_jaccard.denominator >= (size + 1) * min_jaccard.numerator
        )
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # Deduplicate to avoid skew: all copies of a row would hash to the same block by id.
    texts = (
        _select_texts(documents).distinct()
        if has_duplicate_keys(sketches, "doc_id")
        else _select_texts(documents)
    )
    near_edges = _find_verified_edges(
        texts,
        _build_canopies(candidates),
        _SimilarityLinker(min_jaccard, shingle_words),
        block_shingles,
    )
    return with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", exact_edges.union(near_edges)
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Among rows with the same id, keep the one whose text sorts first. Keep all rows with a null id.
    """
    components = find_near_duplicates(documents, threshold, **options).dropna(
        subset="doc_id"
    )
    id_counts = components.groupBy("doc_id", "kept").count()
    duplicates = stage(id_counts.where("NOT kept OR count > 1"))
    duplicate_ids = as_lookup(duplicates.select("doc_id"), ID_LIST_BYTES)
    full_rows = documents.select(
        col("doc_id").cast("long"), "text", struct("*").alias("row")
    )
    deduped = full_rows.join(duplicate_ids, "doc_id", "left_anti").select("row")
    if not (repeated_ids := duplicates.where("kept")).isEmpty():
        grouped = full_rows.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
        deduped = deduped.union(
            grouped.agg(min_by("row", struct("text"))).drop("doc_id")
        )
    return deduped.select("row.*")
