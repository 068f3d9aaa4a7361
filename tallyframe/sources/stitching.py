"""Reassemble multiline CSV records in parallel, without reading a whole file in one task.

Whether a line break ends a record depends on every quote before it. However, the end state of a
line, or a block of lines, can be computed independently for both possible start states: outside
and inside a quoted cell. A prefix scan over these state transitions then gives the actual start
state of each block, and then of each line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from tallyframe.functions.records import QUOTE
from tallyframe.operators.joins import as_lookup
from tallyframe.session import stage

LINES_PER_BLOCK = 2**16
BLOCKS_PER_TASK = 2

# A block is a range of consecutive lines within a file split. A compressed file is a single split.
_BLOCK_KEY = ["file_id", "split", "block"]


def _is_quote_open(rows: WindowSpec, start_state: Column) -> Column:
    """Return whether a quoted cell is open at the end of the window frame ``rows``.

    A row where ``opens`` equals ``stays_open`` sets the state regardless of earlier rows. Every
    other row either preserves or toggles it.
    """
    reset_state = when(
        col("opens") == col("stays_open"), col("opens") != col("flipped")
    )
    parity = coalesce(last("flipped").over(rows), lit(False))
    return (
        coalesce(last(reset_state, ignorenulls=True).over(rows), start_state) != parity
    )


def _with_quote_parity(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``flipped``, which is true if an odd number of rows so far toggle the quote state."""
    toggles = count_if(col("opens") & ~col("stays_open")).over(
        _cumulative_window(window, 0)
    )
    return rows.withColumn("flipped", toggles % 2 == 1)


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy("place")


def _block_start_states(lines: DataFrame) -> DataFrame:
    """Compute ``starts_open`` for each block without reading the ``text`` column."""
    end_states = {
        name: _is_quote_open(_cumulative_window(_block_window(), 0), lit(start_state))
        for name, start_state in {"opens": False, "stays_open": True}.items()
    }
    # Deduplicate lines that don't change the quote state into one row per block.
    position = when(col("opens") | ~col("stays_open"), col("place")).otherwise(-1)
    transitions_df = lines.select(
        *_BLOCK_KEY, position.alias("place"), *end_states
    ).distinct()
    states_df = _with_quote_parity(transitions_df, _block_window()).withColumns(
        end_states
    )
    blocks_df = states_df.groupBy(*_BLOCK_KEY).agg(
        *[max_by(name, "place").alias(name) for name in end_states]
    )
    file_window = Window.partitionBy("file_id").orderBy("split", "block")
    starts_open = _is_quote_open(_cumulative_window(file_window, -1), lit(False)).alias(
        "starts_open"
    )
    return _with_quote_parity(blocks_df, file_window).select(*_BLOCK_KEY, starts_open)


def _concat_lines(*order: str) -> Column:
    return array_join(sort_array(collect_list(struct(*order, "text")))["text"], "\n")


def _pieces(lines: DataFrame) -> DataFrame:
    """Group the lines of each block into record fragments.

    ``continued`` and ``goes_on`` flag fragments that start or end inside a quoted cell.
    """
    start_states_df = as_lookup(_block_start_states(lines))
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    # Each task sorts the text of all its blocks, so scale the partition count to bound task size.
    num_partitions = max(parallelism, start_states_df.count() // BLOCKS_PER_TASK)
    parity_df = _with_quote_parity(
        lines.repartition(num_partitions, *_BLOCK_KEY).join(
            start_states_df, _BLOCK_KEY
        ),
        _block_window(),
    )
    states = {
        name: _is_quote_open(
            _cumulative_window(_block_window(), offset), col("starts_open")
        )
        for name, offset in {"continued": -1, "goes_on": 0}.items()
    }
    fragment_index = count_if(~col("continued")).over(
        _cumulative_window(_block_window(), 0)
    )
    return (
        parity_df.withColumns(states)
        .withColumn("piece", fragment_index)
        .groupBy(*_BLOCK_KEY, "piece")
        .agg(
            min_by("continued", "place").alias("continued"),
            max_by("goes_on", "place").alias("goes_on"),
            _concat_lines("place").alias("text"),
        )
    )


def stitch_records(
    lines: DataFrame, ends_open: Callable[[Column], Column], max_record_bytes: int
) -> DataFrame:
    """Reassemble records from scanned lines with ``file_id``, ``split`` and ``text`` columns.

    ``ends_open`` tests whether a line that starts a record ends inside a quoted cell. Only records
    that cross a block boundary are shuffled a second time. An unclosed quote could make such a
    record as large as its file, so those over ``max_record_bytes`` are left as fragments and
    flagged. The result has the columns ``file_id``, ``text`` and that flag, ``is_torn``.
    """
    text = col("text")
    has_quote = col("text").contains(QUOTE)
    indexed_df = lines.withColumn("place", monotonically_increasing_id()).select(
        *(
            "file_id",
            "split",
            expr(f"place div {LINES_PER_BLOCK} AS block"),
            "place",
            "text",
        ),
        (has_quote & ends_open(text)).alias("opens"),
        (~has_quote | ends_open(concat(lit(QUOTE), text))).alias("stays_open"),
    )
    # Stage the results because a second scan may split the files at different offsets.
    fragments_df = stage(_pieces(stage(indexed_df)))

    is_partial = col("continued") | col("goes_on")
    file_window = Window.partitionBy("file_id").orderBy("split", "block", "piece")
    record_bytes = F.sum(octet_length(text)).over(
        Window.partitionBy("file_id", "record")
    )
    merged_df = (
        fragments_df.where(is_partial)
        .withColumn("record", count_if(~col("continued")).over(file_window))
        .withColumn("is_torn", record_bytes > max_record_bytes)
        .groupBy(
            "file_id", "record", "is_torn", when(col("is_torn"), struct(*_BLOCK_KEY))
        )
        .agg(_concat_lines("split", "block").alias("text"))
    )
    complete_df = fragments_df.where(~is_partial).select(
        "file_id", "text", lit(False).alias("is_torn")
    )
    return complete_df.union(merged_df.select(*complete_df.columns))
