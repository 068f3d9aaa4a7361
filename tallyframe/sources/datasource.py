"""Versioned Parquet datasources, partitioned by month."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tallyframe.model import FACT_KEY, MONTH_COLUMN
from tallyframe.operators.rollup import (
    VALUE_MEASURES,
    Measures,
    as_stored_rows,
    combine,
    estimate_key_counts,
    roll_up,
)
from tallyframe.operators.rows import blanks_to_null
from tallyframe.plans.filters import ALL_TIME, Interval
from tallyframe.sources.versions import commit_version, list_names, read_version

# Target number of facts for each task to roll up, sort and write.
FACTS_PER_TASK = 400_000
_MIN_FACTS_PER_TASK = 20_000

# Maps each month's start date to the IDs of the builds that contain its rows.
_Months = dict[str, list[str]]


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH_COLUMN, trunc("real_date", "month"))


class Datasource:
    """A datasource at the given ``version``, or at the latest committed version by default.

    Each write puts the affected month partitions in a new build directory,
    ``data/build=<id>/month=<first day>``, and leaves the other partitions in place.
    Keyword arguments to the write methods are saved in the version manifest as ``notes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        measures: Measures = VALUE_MEASURES,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.measures = measures
        self.version = read_version(spark, folder, version)

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded by this version's writer, such as an input fingerprint."""
        return self.version.manifest.get("notes", {})

    @property
    def months(self) -> _Months:
        """The non-empty month partitions, mapped to their build IDs."""
        return self.version.manifest.get("months", {})

    def read(self) -> DataFrame:
        """Read all stored rows, including the month column so date filters can prune partitions."""
        return self._read(self.months)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Publish a version containing only ``rows``."""
        self._publish(rows, {}, notes)

    def replace_with_facts(
        self, facts: DataFrame, by: Sequence[str], **notes: Any
    ) -> None:
        """Publish a version containing only ``facts``, rolled up to one row per ``by`` key.

        If the rollup would barely reduce the row count, the facts are range-partitioned by month
        and location so that a single shuffle serves both the aggregation and the write.
        """
        key_counts = estimate_key_counts(facts, by)
        if key_counts.repeat_often:
            self._publish(roll_up(facts, by, self.measures), {}, notes)
            return
        parallelism = self.spark.sparkContext.defaultParallelism
        min_partitions = min(parallelism, 1 + key_counts.facts // _MIN_FACTS_PER_TASK)
        num_partitions = max(
            min_partitions, math.ceil(key_counts.facts / FACTS_PER_TASK)
        )
        # Order by dimensions first: colocating their long, repeated values improves compression.
        range_keys = [MONTH_COLUMN, *sorted(by, key=lambda name: name in FACT_KEY)]
        df = _with_month(blanks_to_null(facts, by)).repartitionByRange(
            num_partitions, *range_keys
        )
        self._write(
            combine(as_stored_rows(df), [MONTH_COLUMN, *by], self.measures), {}, notes
        )

    def replace_except(
        self, kept: Collection[str], rows: DataFrame, **notes: Any
    ) -> None:
        """Publish a version containing ``rows`` plus the existing month partitions in ``kept``."""
        self._publish(rows, {month: self.months[month] for month in kept}, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without merging. This is cheap, but keys may repeat until ``compact``."""
        self._publish(rows, self.months, notes)

    def compact(self, dates: Interval = ALL_TIME, fewest_builds: int = 1) -> None:
        """Compact month partitions to one row per key.

        Only months that overlap ``dates`` and have at least ``fewest_builds`` builds are rewritten.
        """
        first = (dates.start or date.min).replace(day=1)
        last = dates.last or date.max
        to_compact = [
            month
            for month, builds in self.months.items()
            if first <= date.fromisoformat(month) <= last
            and len(builds) >= fewest_builds
        ]
        if to_compact:
            retained = {
                month: ids
                for month, ids in self.months.items()
                if month not in to_compact
            }
            self._publish(
                self._combined(to_compact).drop(MONTH_COLUMN), retained, self.notes
            )

    def _read(self, months: Collection[str]) -> DataFrame:
        if not self.version.number:
            raise FileNotFoundError(f"No version has been published in {self.folder}")
        root = f"{self.folder}/data"
        schema = f"{self.version.manifest['schema']}, build string, {MONTH_COLUMN} date"
        paths = [
            f"{root}/build={build_id}/{MONTH_COLUMN}={month}"
            for month in months
            for build_id in self.months.get(month, [])
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0).drop("build")
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*paths)
            .drop("build")
        )

    def _combined(self, months: Collection[str]) -> DataFrame:
        rows = self._read(months)
        key_columns = [name for name in rows.columns if name not in self.measures]
        return combine(rows, key_columns, self.measures).select(*rows.columns)

    def _publish(self, rows: DataFrame, kept: _Months, notes: dict[str, Any]) -> None:
        # Rebalancing splits large months across tasks and coalesces small ones.
        self._write(_with_month(rows).hint("rebalance", MONTH_COLUMN), kept, notes)

    def _write(self, rows: DataFrame, kept: _Months, notes: dict[str, Any]) -> None:
        """Write and commit rows that already have the month column and are clustered by it."""
        build_id = f"v{self.version.number + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/data/build={build_id}"
        # Sorting by field lets a query skip the row groups of all other fields.
        sorted_df = rows.sortWithinPartitions(MONTH_COLUMN, "field", "real_date")
        sorted_df.write.partitionBy(MONTH_COLUMN).parquet(path)
        months = dict(kept)
        for name in list_names(self.spark, path):
            column, _, month = name.partition("=")
            if column == MONTH_COLUMN:
                months[month] = [*kept.get(month, []), build_id]
        schema = rows.drop(MONTH_COLUMN).schema.toNullable().toDDL()
        manifest = {"schema": schema, "months": months, "notes": notes}
        self.version = commit_version(self.spark, self.folder, self.version, manifest)


class LiveDatasource(Datasource):
    """A merge-on-read datasource for frequent batches. Reads return one row per key.

    Each batch writes only its own rows, even if late-arriving facts span many months. They are
    merged with earlier rows at read time until a month reaches ``most_builds`` and is compacted.
    """

    most_builds = 30

    def merge(self, rows: DataFrame, **notes: Any) -> None:
        """Append a batch with unique keys, then compact any months that reach the build limit."""
        self.append(rows, **notes)
        self.compact(fewest_builds=self.most_builds)

    def read(self) -> DataFrame:
        """Return one row per key. Months with a single build are read without a shuffle."""
        to_merge = [month for month, builds in self.months.items() if len(builds) > 1]
        single_build_df = self._read(
            [month for month in self.months if month not in to_merge]
        )
        return (
            single_build_df.union(self._combined(to_merge))
            if to_merge
            else single_build_df
        )
