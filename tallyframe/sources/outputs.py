"""Versioned job output folders, whose named tables are published in one atomic commit."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tallyframe.sources.versions import commit_version, list_names, read_version

Writer = Callable[[DataFrame, str], None]

_PARALLEL_WRITES = 6
_PARTITION_COLUMN = "part"


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write a table as Parquet, the default output format."""
    rows.write.parquet(path)


def _parse_partition_value(path: str) -> str | None:
    """Return the partition value in a folder path, or None if the table is unpartitioned."""
    column, _, value = path.rpartition("/")[2].partition("=")
    return value if column == _PARTITION_COLUMN else None


class Output:
    """The latest committed version of an output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.version = read_version(spark, folder)
        self._tables: dict[str, dict[str, Any]] = self.version.manifest.get(
            "tables", {}
        )
        self.notes: dict[str, Any] = self.version.manifest.get("notes", {})

    @property
    def exists(self) -> bool:
        """Whether this folder has a committed version."""
        return self.version.number > 0

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return a table's data folders. Only partitioned or appended tables have several."""
        return [f"{self.folder}/{part}" for part in self._tables[name]["parts"]]

    def schema(self, name: str) -> str:
        """Return the schema a table was written with, as a DDL string."""
        return self._tables[name]["schema"]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a Parquet table, optionally pruned to the folders that may hold ``partitions``."""
        paths = self.paths(name)
        if partitions is not None:
            paths = [
                path
                for path in paths
                if _parse_partition_value(path) in (None, *partitions)
            ]
        return self.spark.read.schema(self.schema(name)).parquet(*paths)


class Run(Output):
    """The next version of an output folder, committed when the ``with`` block succeeds.

    Tables are written concurrently, so the cluster doesn't sit idle between small reports.
    """

    def __init__(self, spark: SparkSession, folder: str, **notes: Any) -> None:
        super().__init__(spark, folder)
        self._earlier = self._tables
        self._tables = {}
        self.notes = notes
        self._name = f"run-{self.version.number + 1}-{uuid.uuid4().hex[:12]}"
        self._pool = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._pending: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._pending:
                future.result()
            manifest = {"tables": self._tables, "notes": self.notes}
            self.version = commit_version(
                self.spark, self.folder, self.version, manifest
            )

    def meanwhile(self, step: Callable[[], object]) -> None:
        """Submit a background step that must succeed before the run is committed."""
        self._pending.append(
            self._pool.submit(inheritable_thread_target(self.spark)(step))
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table synchronously and read it back to avoid recomputing it later."""
        self._store(name, rows, write_parquet, [])
        return self.read(name)

    def write(self, name: str, rows: DataFrame, writer: Writer = write_parquet) -> None:
        """Write a table asynchronously."""
        self.meanwhile(lambda: self._store(name, rows, writer, []))

    def append(self, name: str, rows: DataFrame) -> None:
        """Asynchronously append rows to the table from the previous version."""
        previous_parts = self._earlier.get(name, {}).get("parts", [])
        self.meanwhile(lambda: self._store(name, rows, write_parquet, previous_parts))

    def write_partitions(
        self, name: str, rows: DataFrame, partition: Column, keep_others: bool = False
    ) -> None:
        """Asynchronously write a table partitioned by ``partition``, a plain, non-null string.

        With ``keep_others``, the previous version's partitions that get no new rows are retained.
        """

        def write_table() -> None:
            table_dir = f"{self._name}/{name}"
            df = rows.withColumn(_PARTITION_COLUMN, partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            df.write.partitionBy(_PARTITION_COLUMN).parquet(
                path := f"{self.folder}/{table_dir}"
            )
            new_parts = [
                f"{table_dir}/{entry}" for entry in list_names(self.spark, path)
            ]
            previous_parts = (
                self._earlier.get(name, {}).get("parts", []) if keep_others else []
            )
            latest_parts = {
                value: part
                for part in [*previous_parts, *new_parts]
                if (value := _parse_partition_value(part))
            }
            self._note(name, rows, list(latest_parts.values()))

        self.meanwhile(write_table)

    def _store(
        self, name: str, rows: DataFrame, writer: Writer, previous_parts: list[str]
    ) -> None:
        part = f"{self._name}/{name}"
        writer(rows, f"{self.folder}/{part}")
        self._note(name, rows, [*previous_parts, part])

    def _note(self, name: str, rows: DataFrame, parts: list[str]) -> None:
        self._tables[name] = {
            "parts": parts,
            "schema": rows.schema.toNullable().toDDL(),
        }


def publish_notes(spark: SparkSession, folder: str, **notes: Any) -> None:
    """Commit a metadata-only version with no tables."""
    commit_version(spark, folder, read_version(spark, folder), {"notes": notes})
