"""Read lines from compressed or uncompressed text files, preserving their raw bytes."""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from tallyframe.operators.rows import spread
from tallyframe.sources.files import file_id

BYTES_PER_READ = 2**20

_LZ4_SUFFIX = ".lz4"
_FILE_METADATA_COLUMNS = "_metadata.file_path", "_metadata.file_size"


def make_line_reader(
    spark: SparkSession, pattern: str | Sequence[str], separator: str
) -> Callable[[Column], DataFrame]:
    """List files once and return a function that reads those matching a ``file_id`` predicate.

    Other files are not opened. Each row has a line's ``text``, ``file_id``, ``file_path``,
    ``file_size`` and the start offset of its ``split``. Each split is read in order by one task,
    and a compressed file is a single split. The byte order mark (BOM) is stripped; ``has_mark``
    records whether the file had one, and is null when Spark's built-in reader hides that.
    """
    paths = [pattern] if isinstance(pattern, str) else list(pattern)
    text_df = spark.read.text(paths, lineSep=separator).select(
        file_id(),
        *_FILE_METADATA_COLUMNS,
        col("_metadata.file_block_start").alias("split"),
        lit(None).cast("boolean").alias("has_mark"),
        col("value").alias("text"),
    )
    binary_df = spark.read.format("binaryFile").load(
        paths, pathGlobFilter=f"*{_LZ4_SUFFIX}"
    )
    lz4_files = binary_df.select(file_id(), *_FILE_METADATA_COLUMNS)
    if lz4_files.isEmpty():
        return text_df.where
    non_lz4_df = text_df.where(~col("file_path").endswith(_LZ4_SUFFIX))
    return lambda predicate: non_lz4_df.where(predicate).union(
        _read_lz4_lines(lz4_files.where(predicate), separator)
    )


def _read_lz4_lines(files: DataFrame, separator: str) -> DataFrame:
    """Stream LZ4 files through Arrow, since Hadoop's codec can't read ``lz4`` CLI output.

    The helpers are nested so they are pickled by value and run on executors without this package.
    """
    line_sep = separator.encode()
    bom = codecs.BOM_UTF8

    def iter_line_batches(stream, prefix: bytes) -> Iterator[list[bytes]]:
        buffer = [prefix]
        while chunk := stream.read(BYTES_PER_READ):
            complete_lines, found_sep, remainder = chunk.rpartition(line_sep)
            if found_sep:
                yield b"".join([*buffer, complete_lines]).split(line_sep)
                buffer = []
            buffer.append(remainder)
        if tail := b"".join(buffer):
            yield tail.removesuffix(line_sep).split(line_sep)

    def read_files(batches: Iterator) -> Iterator:
        from pyarrow import RecordBatch, fs

        for file in (file for batch in batches for file in batch.to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(
                file["file_path"].replace("s3a://", "s3://")
            )
            with filesystem.open_input_stream(path, compression="lz4") as stream:
                prefix = stream.read(len(bom))
                for lines in iter_line_batches(stream, prefix.removeprefix(bom)):
                    row = file | {"has_mark": prefix == bom, "lines": lines}
                    yield RecordBatch.from_pylist([row])

    schema = "file_id long, file_path string, file_size long, has_mark boolean, lines array<binary>"
    return (
        spread(files)
        .mapInArrow(read_files, schema)
        .select(
            *files.columns, expr("0L split"), "has_mark", explode("lines").alias("text")
        )
        .withColumn("text", col("text").cast("string"))
    )
