"""Union, compare and merge datasets."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    isnull,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from tallyframe.functions.text import quoted
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.joins import null_safe_join
from tallyframe.operators.rows import blanks_to_null, repeat_rows
from tallyframe.session import checkpoint


def union_sources(
    tables: Sequence[DataFrame], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Union tables with schema drift. Pass them oldest first; the newest sets the column order."""
    newest_first = [
        table.withColumnsRenamed(dict(renames or {})) for table in reversed(tables)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), newest_first)


def union_distinct(tables: Sequence[DataFrame]) -> DataFrame:
    """Union and deduplicate tables from several shards or sources, such as their field lists."""
    return union_sources(tables).distinct()


def _hash64(columns: Sequence[str]) -> Column:
    names = list(map(quoted, columns))
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    return xxhash64(*names, *map(isnull, names))


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns to a decimal wide enough to sum across rows without overflow."""
    return _hash64(columns).cast("decimal(38, 0)")


def fingerprint(df: DataFrame) -> str:
    """Compute a content digest that is independent of row order and file layout."""
    # Sum ``row_hash`` in 16-bit slices, since summing longs is much faster than summing decimals.
    shifts = range(0, 64, 16)
    *lower, top = (shiftright("hash", shift) for shift in shifts)
    slices = [*(bits.bitwiseAND(0xFFFF) for bits in lower), top]
    hashes = df.select(_hash64(df.columns).alias("hash"))
    count, *sums = hashes.agg(F.count("*"), *map(F.sum, slices)).first()
    total = (
        sum(slice_sum << shift for slice_sum, shift in zip(sums, shifts))
        if count
        else None
    )
    return f"{count}:{total}"


def file_digest(spark: SparkSession, pattern: str) -> str:
    """Compute a digest of file paths, sizes and modification times without opening the files."""
    files = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    return fingerprint(files.drop("content"))


def new_rows(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows of ``current`` that are not in ``previous``, preserving duplicates.

    The comparison is null-safe and uses only the shared columns. Duplicates are counted before
    the shuffle and expanded in chunks after it, so heavily duplicated rows do not cause skew.
    """
    shared_cols = [name for name in current.columns if name in previous.columns]
    columns = list(map(quoted, current.columns))
    existing = previous.select(*map(quoted, shared_cols))
    if shared_cols == current.columns:
        # A single aggregation over the union replaces the anti join.
        combined = existing.selectExpr("*", "0 AS _current").union(
            current.selectExpr("*", "1")
        )
        counts = combined.groupBy(*columns).agg(
            (F.min("_current") * F.count("*")).alias("_copies")
        )
    else:
        counts = current.groupBy(*columns).agg(F.count("*").alias("_copies"))
        counts = null_safe_join(counts, existing.distinct(), shared_cols, "left_anti")
    return repeat_rows(checkpoint(counts.where("_copies > 0")), "_copies")


def field_sources(facts: DataFrame) -> DataFrame:
    """Return each field's sorted, distinct ``sources`` and its row count in ``facts``."""
    source_counts = facts.groupBy("field", "source").count()
    return source_counts.groupBy("field").agg(
        sort_array(collect_list("source")).alias("sources"),
        F.sum("count").alias("facts"),
    )


def shared_fields(facts: DataFrame) -> DataFrame:
    """Return the fields reported by more than one source."""
    return field_sources(facts).where(size("sources") > 1)


def sum_by_source(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum values by ``keys``, field and source, producing the input for ``merge_sources``."""
    grouped = blanks_to_null(facts, keys).groupBy(*keys, "field", "source")
    return grouped.agg(F.sum("val").alias("val"))


def merge_sources(
    dated: DataFrame,
    undated: DataFrame,
    location_cols: Sequence[str] = LOCATION_LEVELS,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Merge sources into one value per location, date and field, with a ``source_count``.

    ``dated`` is ``sum_by_source`` output per location and date. ``undated`` is per location only,
    and is replicated to every date of that location. ``agg_func`` combines a shared field's values.
    """
    replicated = null_safe_join(
        dated.select(*location_cols, "real_date").distinct(),
        undated,
        location_cols,
        "inner",
    )
    return (
        dated.unionByName(replicated)
        .groupBy(*location_cols, "real_date", "field")
        .agg(agg_func("val").alias("val"), F.count("*").alias("source_count"))
    )


def places_without_dates(
    dated: DataFrame, undated: DataFrame, location_cols: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Return locations found only in ``undated``, whose values ``merge_sources`` drops."""
    undated_keys, dated_keys = (
        df.select(*location_cols).distinct() for df in (undated, dated)
    )
    return null_safe_join(undated_keys, dated_keys, location_cols, "left_anti")
