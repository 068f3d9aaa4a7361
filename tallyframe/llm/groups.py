"""Grouping and join helpers for skewed data, where one key may hold a third of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyframe.operators.joins import ROWS_PER_SALT_BUCKET, as_lookup
from tallyframe.operators.rows import spread
from tallyframe.session import stage

# Id lists grow with the corpus. Above this size, they fall back to a shuffle join.
ID_LIST_BYTES = 16 * 2**20
# Rows with more copies than this are split into chunks and replicated by several tasks.
COPIES_PER_CHUNK = 64


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any non-null key appears more than once. Only the keys are shuffled."""
    return df.groupBy(key).count().dropna().where("count > 1").count() > 0


def count_row_copies(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct rows with a ``copies`` count, and an upper bound on that count.

    If ``doc_id`` is unique, only the ids are shuffled.
    """
    max_copies = df.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    if max_copies == 1:
        return df.withColumn("copies", lit(1).cast("long")), max_copies
    return df.groupBy(*df.columns).agg(count("*").alias("copies")), max_copies


def with_copy_numbers(df: DataFrame, max_copies: float) -> DataFrame:
    """Replace the ``copies`` count with ``numbers``, an array of zero-based copy indices.

    ``copies`` must be at least 1 and should not significantly exceed ``max_copies``. A row with
    many copies is split into several rows across tasks, each holding a range of the indices.
    """
    copies, first = col("copies"), col("first")
    chunks = df.withColumn("first", lit(0).cast("long"))
    last = copies - 1
    if max_copies > COPIES_PER_CHUNK:
        starts = explode(sequence(first, last, lit(COPIES_PER_CHUNK)))
        distributed_chunks = spread(
            chunks.where(copies > COPIES_PER_CHUNK).withColumn("first", starts)
        )
        chunks = chunks.where(copies <= COPIES_PER_CHUNK).unionByName(
            distributed_chunks
        )
        last = least(last, first + COPIES_PER_CHUNK - 1)
    return chunks.withColumn("numbers", sequence(first, last)).drop("copies", "first")


def aggregate_groups(
    df: DataFrame, key: str, having: Column | None = None, **aggregations: Column
) -> DataFrame:
    """Compute and stage ``group_size`` and ``aggregations`` per key, filtered by any ``having``."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    predicate = (lit(True) if having is None else having).alias("is_wanted")
    groups = df.groupBy(key).agg(count("*").alias("group_size"), *agg_exprs, predicate)
    return stage(groups.where("is_wanted").drop("is_wanted"))


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    row_id: str,
    part_size: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join ``df`` with the result of ``aggregate_groups``, salting skewed keys.

    Groups larger than ``part_size`` are split into salt buckets by a hash of ``row_id``, and the
    group's aggregate row is replicated to every bucket.
    """
    num_buckets = ceil(col("group_size") / part_size)
    skewed_keys = groups.where(col("group_size") > part_size).select(
        key, num_buckets.alias("parts")
    )
    if skewed_keys.isEmpty():
        return df.join(groups, key)
    salt = pmod(xxhash64(row_id), coalesce("parts", lit(1)))
    salted_df = (
        df.join(as_lookup(skewed_keys), key, "left")
        .withColumn("part", salt)
        .drop("parts")
    )
    replicated_groups = groups.withColumn(
        "part", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_groups, [key, "part"]).drop("part")


def group_by_block_pairs(
    members: DataFrame, key: str, row_id: str, block_fraction: Column
) -> GroupedData:
    """Split each group into blocks, and group the rows by each pair of blocks to be compared.

    ``block_fraction`` is the fraction of a block that a row occupies. Rows where ``settled`` is
    true don't need to be compared with each other, so they go into separate blocks that are never
    paired together. This keeps the cost of a large group of known near-duplicates linear.

    Each output group (tile) holds the rows whose ``block`` is ``low`` or ``high``. Any two members
    of a group, unless both are settled, are compared in exactly one tile: across its two blocks,
    or within its single block if ``low`` equals ``high``.
    """
    is_settled = col("settled")
    block_counts = aggregate_groups(
        members,
        key,
        open_blocks=ceil(F.sum(when(~is_settled, block_fraction).otherwise(0))),
        settled_blocks=ceil(F.sum(when(is_settled, block_fraction).otherwise(0))),
    ).where("open_blocks > 0")
    num_open_blocks = col("open_blocks")
    row_hash = xxhash64(lit("block"), row_id)
    block = when(
        is_settled, num_open_blocks + pmod(row_hash, "settled_blocks")
    ).otherwise(pmod(row_hash, num_open_blocks))
    num_paired_blocks = num_open_blocks + when(is_settled, 0).otherwise(
        col("settled_blocks")
    )
    return (
        salted_join_groups(members, block_counts, key, row_id)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .groupBy(key, "low", "high")
    )
