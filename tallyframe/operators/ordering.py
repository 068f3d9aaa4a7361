"""Sort, number and rank rows without moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    ceil,
    col,
    desc_nulls_last,
    get,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from tallyframe.functions.text import as_column, natural_key
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.operators.rows import row_index_in_partition
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.session import checkpoint

SortOrder = Sequence[Column | str]


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort, adding a partition ID (``_slice``) and local index (``_place``).

    The result is checkpointed because the range boundaries come from random sampling, so a
    retried task could otherwise receive different rows.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return the cumulative weight of the preceding partitions and the total weight.

    Collects one value per partition to the driver.
    """
    weight_by_partition = dict(
        partitioned.groupBy("_slice").agg(F.sum(weight)).collect()
    )
    weights = (
        weight_by_partition.get(i, 0)
        for i in range(max(weight_by_partition, default=0) + 1)
    )
    offsets = list(accumulate(weights, initial=0))
    return get(lit(offsets).cast("array<long>"), "_slice"), offsets[-1]


def with_row_numbers_and_count(
    df: DataFrame, order: SortOrder, output_column: str
) -> tuple[DataFrame, int]:
    """Number rows as in ``with_row_numbers`` and also return the total row count."""
    partitioned = _range_partition(df, order)
    offset, count = _compute_partition_offsets(partitioned, lit(1))
    return (
        partitioned.withColumn(output_column, offset + col("_place") + 1).drop(
            "_slice", "_place"
        ),
        count,
    )


def with_row_numbers(
    df: DataFrame, order: SortOrder, output_column: str = "row_no"
) -> DataFrame:
    """Add global, 1-based row numbers. ``order`` must have no ties."""
    return with_row_numbers_and_count(df, order, output_column)[0]


def with_positions(
    df: DataFrame, group_columns: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add each group's exclusive running weight (``preceding``) and total weight (``group_size``).

    Large groups span multiple partitions. Each partition computes a local running sum and adds
    the group's weight from earlier partitions as an offset.
    """
    partitioned = _range_partition(df, [*group_columns, *order])
    keys = [*group_columns, "_slice"]
    running_sum = F.sum(weight).over(Window.partitionBy(*keys).orderBy("_place"))
    local_sums = partitioned.withColumn("preceding", running_sum - weight)
    if group_columns:
        # This window processes only one row per group and partition.
        group_window = Window.partitionBy(*group_columns)
        partition_weight = F.sum(weight)
        offsets = partitioned.groupBy(*keys).agg(
            (
                F.sum(partition_weight).over(group_window.orderBy("_slice"))
                - partition_weight
            ).alias("_offset"),
            F.sum(partition_weight).over(group_window).alias("group_size"),
        )
        local_sums = null_safe_join(local_sums, as_lookup(offsets), keys)
    else:
        offset, total = _compute_partition_offsets(partitioned, weight)
        local_sums = local_sums.withColumns(
            {"_offset": offset, "group_size": lit(total).cast("long")}
        )
    result = local_sums.withColumn("preceding", col("preceding") + col("_offset"))
    return result.drop("_slice", "_place", "_offset")


def top_rows(
    df: DataFrame, order: SortOrder, count: int | None, output_column: str
) -> DataFrame:
    """Return the top ``count`` rows (all if None), numbered from 1 in ``output_column``."""
    if count is None:
        return with_row_numbers(df, order, output_column)
    # Each task keeps only its local top N rows, and the limit merges them into one partition.
    top_n = df.orderBy(*order).limit(count).sortWithinPartitions(*order)
    return top_n.withColumn(output_column, row_index_in_partition().cast("int") + 1)


@dataclass(frozen=True)
class SortKey:
    """A result column to sort by."""

    column: str
    descending: bool = False


def _prepare_display_order(
    df: DataFrame, keys: Sequence[SortKey | str]
) -> tuple[DataFrame, SortOrder]:
    """Build the display order: natural sort for strings, nulls last, totals after their groups.

    Sort keys are precomputed as columns because a sort evaluates expressions on every comparison.
    """
    group_columns = (
        df.columns[: df.columns.index(DEPTH_COLUMN)]
        if DEPTH_COLUMN in df.columns
        else []
    )
    sort_specs = []
    for key in (SortKey(key) if isinstance(key, str) else key for key in keys):
        direction = desc_nulls_last if key.descending else asc_nulls_last
        if key.column in group_columns:
            sort_specs.append(
                (col(DEPTH_COLUMN) <= group_columns.index(key.column), asc)
            )
        if isinstance(df.schema[key.column].dataType, StringType):
            sort_specs.append((natural_key(as_column(key.column)), direction))
        sort_specs.append((as_column(key.column), direction))
    with_sort_keys = df.withColumns(
        {f"_sort{i}": expr for i, (expr, _) in enumerate(sort_specs)}
    )
    return with_sort_keys, [
        direction(f"_sort{i}") for i, (_, direction) in enumerate(sort_specs)
    ]


def paginate(df: DataFrame, keys: Sequence[SortKey | str], page_size: int) -> DataFrame:
    """Add 1-based ``row_no`` and ``page_no`` columns in display order."""
    page_no = ceil(col("row_no") / page_size).alias("page_no")
    numbered = with_row_numbers(*_prepare_display_order(df, keys))
    return numbered.select(*map(as_column, df.columns), "row_no", page_no)


def page(
    df: DataFrame, keys: Sequence[SortKey | str], page_size: int, page_no: int = 1
) -> DataFrame:
    """Return one page of results in display order."""
    page_rows = paginate(df, keys, page_size).where(col("page_no") == page_no)
    return page_rows.orderBy("row_no").drop("row_no", "page_no")
