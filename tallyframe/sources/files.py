"""Helpers to identify, filter and inspect the input files of a scan."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64


def file_id(uri: str = "_metadata.file_path") -> Column:
    """Hash a file's URI into a numeric ``file_id`` column, which is more compact than the URI."""
    return xxhash64(uri).alias("file_id")


def is_in_ids(expression: str, ids: Collection[int]) -> Column:
    """Test whether a SQL expression is in ``ids``, without the per-value overhead of ``isin``."""
    return expr(f"{expression} IN ({', '.join(map(str, ids))})") if ids else lit(False)


def filter_by_file_ids(scan_df: DataFrame, ids: Collection[int]) -> DataFrame:
    """Filter a scan to the given file IDs. Spark prunes the other files without opening them."""
    return scan_df.where(is_in_ids("xxhash64(_metadata.file_path)", ids))


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List ``file_path``, ``file_size`` and ``file_modification_time`` without opening files."""
    files_df = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    return files_df.select(
        *[f"_metadata.file_{name}" for name in ("path", "size", "modification_time")]
    )


def first_bytes(spark: SparkSession, uri: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it based on its extension."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    ).getCodec(path)
    raw_stream = path.getFileSystem(hadoop_conf).open(path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(count))
