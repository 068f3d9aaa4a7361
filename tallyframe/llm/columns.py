"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.functions.text import quoted

# Bytes of text a task processes at once. Intermediate arrays can use up to 20x as much memory.
BYTES_PER_BATCH = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, replacing any with the same names.

    The struct is evaluated once per row: Spark doesn't copy a generator's input into later filters.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    replaced_cols = [
        df[quoted(name)] for name in df.columns if name.lower() in field_names
    ]
    return df.select("*", fields).drop(*replaced_cols)


def record(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BYTES_PER_BATCH``, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and use several times that outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BYTES_PER_BATCH)


def to_valid_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(col(col_name).cast("string"))


def make_text_udf(
    func_factory: Callable[[], Callable[[str | None], Any]], return_type: pa.DataType
) -> Callable[[str], Column]:
    """Wrap a per-text function as an Arrow UDF. ``func_factory`` creates it once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], return_type)

    use_small_batches(SparkSession.active())
    return lambda col_name: arrow_udf(process_batches, from_arrow_type(return_type))(
        to_valid_utf8(col_name)
    )


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Split an array into one or more slices of about ``max_size``, keeping each value intact."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in zip(bounds, bounds[1:]))


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Batch whole texts into one or more slices of about ``max_bytes``. Nulls become empty."""
    texts = texts.fill_null("")
    return slice_by_size(texts, pc.binary_length(texts).to_numpy(), max_bytes)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
