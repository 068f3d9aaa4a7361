"""Atomic commits to a folder using versioned manifests.

Data is always written to new paths and becomes visible only once a manifest references it. Readers
never see partial results, interrupted jobs are safe to rerun, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a version of the same folder first."""


@dataclass(frozen=True)
class Version:
    """A manifest and its version number. Version 0 means the folder has no commits."""

    number: int = 0
    manifest: dict[str, Any] = field(default_factory=dict)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return a Hadoop ``Path`` and its ``FileSystem``, to support any storage Spark can access."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _manifest_path(folder: str, number: int | None) -> str:
    return (
        f"{folder}/_versions/{'*' if number is None else format(number, '010d')}.json"
    )


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    path, fs = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly inside ``folder``."""
    path, fs = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None for a folder."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return None if status.isDirectory() else status.getLen()


def read_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Version:
    """Read the given version, or the latest if ``number`` is None."""
    path, fs = _resolve_hadoop_path(spark, _manifest_path(folder, number))
    if number is None:
        sorted_statuses = fs.globStatus(path)
        if not sorted_statuses:
            return Version()
        path = sorted_statuses[len(sorted_statuses) - 1].getPath()
    with closing(fs.open(path)) as stream:
        return Version(
            int(path.getName().removesuffix(".json")), json.loads(stream.readAllBytes())
        )


def commit_version(
    spark: SparkSession, folder: str, base_version: Version, manifest: dict[str, Any]
) -> Version:
    """Commit ``manifest`` as the version after ``base_version`` by renaming a temporary file."""
    version = Version(base_version.number + 1, manifest)
    temp_path, fs = _resolve_hadoop_path(
        spark, f"{folder}/_versions/{uuid.uuid4().hex}.pending"
    )
    target_path, _ = _resolve_hadoop_path(spark, _manifest_path(folder, version.number))
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(manifest, indent=1).encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise ConcurrentWriteError(
            f"Version {version.number} of {folder} exists already"
        )
    return version
