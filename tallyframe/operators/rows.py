"""Row-level helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)
from pyspark.sql.types import StringType

from tallyframe.functions.text import quoted

_COPIES_PER_CHUNK = 100_000


def blanks_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null in ``columns``, skipping non-string columns."""
    string_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]
    return rows.withColumns(
        {name: expr(f"nullif({quoted(name)}, '')") for name in string_cols}
    )


def require_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select only ``columns``, raising ``ValueError`` if any are missing."""
    columns = list(columns)
    if missing := [name for name in columns if name not in rows.columns]:
        raise ValueError(f"The input lacks the columns {missing}")
    return rows.select(*map(quoted, columns))


def stack(*projections: Mapping[str, Column]) -> Column:
    """Return a generator for ``select`` that emits one row per projection, one column per key."""
    structs = [
        struct(*[value.alias(name) for name, value in row.items()])
        for row in projections
    ]
    return inline(array(*structs))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row to avoid repeated parsing.

    Spark inlines a regular column's expression into every downstream filter that references it.
    Emitting the columns from a generator prevents that.
    """
    passthrough_cols = [quoted(name) for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, stack(columns))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, which must be at least 1.

    Rows with very large counts are split into chunks across tasks. This scans ``rows`` twice.
    """
    count = col(count_col)
    chunk_offsets = explode(sequence(lit(0), count - 1, lit(_COPIES_PER_CHUNK)))
    chunks_df = (
        rows.where(count > _COPIES_PER_CHUNK)
        .withColumn("_start", chunk_offsets)
        .withColumn(count_col, least(count - col("_start"), lit(_COPIES_PER_CHUNK)))
    )
    bounded_df = rows.where(count <= _COPIES_PER_CHUNK).union(
        spread(chunks_df.drop("_start"))
    )
    return bounded_df.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition round-robin ahead of a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it allocates too few to a large fan-out.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def spread_by_range(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Like ``spread``, but repartition by range and sort within each partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lower 33 bits of Spark's row id."""
    return monotonically_increasing_id() % 2**33
