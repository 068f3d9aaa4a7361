"""Readers and writers for CSV and plain text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType

from tallyframe.functions.records import format_csv_line
from tallyframe.functions.text import as_column
from tallyframe.operators.rows import row_index_in_partition, require_columns
from tallyframe.session import checkpoint
from tallyframe.sources.deliveries import Delivery
from tallyframe.sources.versions import path_exists

# Keeps each file small enough to open in a spreadsheet and to read in a single task.
ROWS_PER_FILE = 1_000_000

# RFC 4180 escapes quotes by doubling them and preserves whitespace around values.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    delimiter: str = ",",
    encoding: str = "UTF-8",
    line_breaks_in_cells: bool = False,
) -> DataFrame:
    """Read plain, gzip or bzip2 CSV paths or globs. Without a ``schema``, all columns are strings.

    A header that doesn't match the schema raises an error instead of being mapped by position.
    With ``line_breaks_in_cells``, files are not splittable, so each is read by a single task.
    """
    return spark.read.csv(
        [paths] if isinstance(paths, str) else list(paths),
        schema=schema,
        sep=delimiter,
        encoding=encoding,
        multiLine=line_breaks_in_cells,
        enforceSchema=False,
        **DIALECT,
    )


def read_csv_shards(
    spark: SparkSession, pattern: str, columns: Sequence[str], **csv_options
) -> DataFrame:
    """Read ``columns`` as strings from the shards of a ``Delivery``, dropping extra cells.

    Malformed records raise an error. Use ``jobs.deliveries.load_delivery`` to quarantine them.
    """
    delivery = Delivery(spark, pattern, **csv_options)
    delivery.require(columns)
    parse_error = raise_error(
        concat_ws(" ", lit("A record is"), "reason", lit("in"), "file_path")
    )
    validated_row = when(isnull("reason"), col("row")).otherwise(parse_error)
    return delivery.read(columns).select(inline(array(validated_row)))


def is_csv(pattern: str) -> bool:
    """Return whether to read ``pattern`` as CSV, i.e. it doesn't end in ``.parquet``."""
    return not pattern.endswith(".parquet")


def read_delivery(
    spark: SparkSession, pattern: str, columns: Sequence[str], **csv_options
) -> DataFrame:
    """Read ``columns`` from a source's files as Parquet or CSV, depending on the extension."""
    if is_csv(pattern):
        return read_csv_shards(spark, pattern, columns, **csv_options)
    return require_columns(spark.read.parquet(pattern), columns)


def _text(spark: SparkSession, pattern: str) -> DataFrame:
    """Read text files, returning an empty DataFrame if nothing matches ``pattern``."""
    return spark.read.text([pattern] if path_exists(spark, pattern) else [])


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read plain or compressed text files, such as JSON shards, as ``file_path`` and ``line``."""
    return _text(spark, pattern).select(
        "_metadata.file_path", col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read text as ``file_path``, 1-based ``line_no`` and ``line``, regardless of input splits."""
    lines = checkpoint(
        _text(spark, pattern).select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias("_id"),
            col("value").alias("line"),
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("_block")
    )
    block_offsets = lines.groupBy("file_path", "_block").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    return lines.join(block_offsets, ["file_path", "_block"]).select(
        "file_path", (col("_id") + col("_shift")).alias("line_no"), "line"
    )


def flatten_for_csv(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON, since CSV doesn't support nested types."""
    nested = [
        column.name
        for column in rows.schema
        if not isinstance(column.dataType, AtomicType)
    ]
    return rows.withColumns({name: to_json(as_column(name)) for name in nested})


def write_csv(
    rows: DataFrame,
    path: str,
    delimiter: str = ",",
    compression: str | None = None,
    folder_by: Sequence[str] = (),
) -> None:
    """Write CSV files, each with a header and a row limit, that round-trip through ``read_csv``."""
    writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *folder_by
    )
    writer.csv(path, sep=delimiter, compression=compression, emptyValue="", **DIALECT)


def write_cells(
    rows: DataFrame,
    path: str,
    names: Column,
    delimiter: str = ";",
    compression: str = "gzip",
) -> None:
    """Write the ``cells`` array column as CSV, allowing header names that differ only in case."""
    header = when(row_index_in_partition() == 0, format_csv_line("names", delimiter))
    lines = rows.withColumn("names", names).select(
        concat_ws("\n", header, format_csv_line("cells", delimiter))
    )
    lines.write.option("maxRecordsPerFile", 0).text(path, compression=compression)
