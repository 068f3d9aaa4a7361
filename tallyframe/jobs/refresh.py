"""Incrementally refresh a datasource from a folder of fact files, rebuilding only changed months.

Changes are detected with fingerprints: the row count and sum of row hashes for each file and month.
These are summed into file-level and month-level fingerprints, so neither depends on row order, and
a month's fingerprint doesn't depend on how its facts are distributed across files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, count, trunc

from tallyframe.model import MONTH_COLUMN, STORED_KEY
from tallyframe.operators.datasets import row_hash
from tallyframe.operators.rollup import roll_up
from tallyframe.operators.rows import blanks_to_null
from tallyframe.plans.filters import ALL_TIME, Interval, union
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.files import file_id, list_files, filter_by_file_ids
from tallyframe.sources.outputs import Output, Run
from tallyframe.sources.tables import SCHEMAS

_LISTING_COLUMNS = ["file_path", "file_size", "file_modification_time"]
# A file with no facts in the datasource's date range gets one row with a null month and null stats.
_FILE_STATS_SCHEMA = f"""file_path string, file_size bigint, file_modification_time timestamp,
    {MONTH_COLUMN} date, facts bigint, hashes decimal(38, 0)"""


@dataclass(frozen=True)
class RefreshResult:
    """The months a refresh rebuilt, reused or dropped, each identified by its first day."""

    published: bool
    rebuilt: list[str]
    reused: list[str]
    dropped: list[str]

    def as_table(self) -> pa.Table:
        """Return an Arrow table with the ``action`` taken for each ``month``."""
        actions = {
            "rebuilt": self.rebuilt,
            "reused": self.reused,
            "dropped": self.dropped,
        }
        rows = [
            (date.fromisoformat(month), action)
            for action in actions
            for month in actions[action]
        ]
        row_type = pa.struct({MONTH_COLUMN: pa.date32(), "action": pa.string()})
        return pa.Table.from_struct_array(pa.array(rows, row_type))


def read_refresh_report(datasource: Datasource) -> Output:
    """Return the last refresh's ``files``, ``months`` and ``fingerprints``, even for a no-op."""
    return Output(datasource.spark, f"{datasource.folder}/refreshes")


def read_version_fingerprints(datasource: Datasource) -> DataFrame:
    """Read the fingerprint of each file and month that this version was built from."""
    paths = [datasource.folder + path for path in datasource.notes.get("leaves", [])]
    return datasource.spark.read.schema(_FILE_STATS_SCHEMA).parquet(*paths)


def _ids(files: DataFrame) -> list[int]:
    """Collect the distinct file IDs. This is safe as the driver already holds each file's status."""
    return files.agg(collect_set(file_id("file_path"))).first()[0]


def _fingerprint() -> Column:
    return concat_ws(":", F.sum("facts"), F.sum("hashes")).alias("fingerprint")


def _compute_file_stats(
    facts: DataFrame,
    listing: DataFrame,
    cached_stats: DataFrame,
    dates: Interval,
    key: Sequence[str],
) -> DataFrame:
    """Return stats per file and month, scanning only files missing or stale in ``cached_stats``."""
    files_to_scan = listing.join(cached_stats, _LISTING_COLUMNS, "left_anti")
    rows = dates.apply(filter_by_file_ids(facts, _ids(files_to_scan))).select(
        "_metadata.file_path", *key, "val"
    )
    new_stats = (
        blanks_to_null(rows, key)
        .groupBy("file_path", trunc("real_date", "month").alias(MONTH_COLUMN))
        .agg(count("*").alias("facts"), F.sum(row_hash([*key, "val"])).alias("hashes"))
    )
    unchanged_stats = cached_stats.join(listing, _LISTING_COLUMNS, "left_semi")
    return files_to_scan.join(new_stats, "file_path", "left").union(unchanged_stats)


def _detect_file_changes(
    previous_stats: DataFrame, current_stats: DataFrame
) -> DataFrame:
    """Classify the ``change`` to each ``file_path``. The same content at a new path is ``moved``."""
    old, new = (
        stats.groupBy("file_path")
        .agg(_fingerprint())
        .withColumnRenamed("fingerprint", name)
        for name, stats in {"old": previous_stats, "new": current_stats}.items()
    )
    fingerprint_window = "OVER (PARTITION BY nvl(old, new))"
    change_expr = f"""CASE
        WHEN old = new THEN 'unchanged'
        WHEN old != new THEN 'changed'
        WHEN bool_or(old IS NULL) {fingerprint_window} AND bool_or(new IS NULL) {fingerprint_window} THEN 'moved'
        WHEN old IS NULL THEN 'added'
        ELSE 'withdrawn' END AS change"""
    return old.join(new, "file_path", "full").selectExpr("file_path", change_expr)


def _read_facts_for_months(
    facts: DataFrame, file_stats: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Read the facts for ``months``, pruning files that have no rows in those months."""
    month_starts = list(map(date.fromisoformat, months))
    intervals = [
        Interval(start, (start + timedelta(days=31)).replace(day=1))
        for start in month_starts
    ]
    return union(intervals).apply(
        filter_by_file_ids(
            facts, _ids(file_stats.where(col(MONTH_COLUMN).isin(month_starts)))
        )
    )


def refresh_datasource(
    path: str,
    datasource: Datasource,
    dates: Interval = ALL_TIME,
    key: Sequence[str] = STORED_KEY,
    reread: bool = False,
) -> RefreshResult:
    """Incrementally update the datasource to match a full build of the Parquet files in ``path``.

    Files may have been added, modified, renamed, split or deleted. A month is rebuilt if the stored
    columns of its facts changed; the new version references the existing folders of other months.
    If no month changed, nothing is published. Earlier versions stay readable, and an interrupted
    refresh leaves the current version intact.

    A file's fingerprint is reused if its path, size and modification time match the last refresh;
    ``reread`` forces a rescan of all files. See ``read_refresh_report`` for the report tables.
    """
    spark = datasource.spark
    last_report = read_refresh_report(datasource)
    settings = {"dates": f"{dates.start}/{dates.end}", "key": list(key)}
    listing = list_files(spark, path)
    facts = spark.read.schema(SCHEMAS["indicator_facts"]).parquet(
        path, recursiveFileLookup=True
    )
    previous_stats = read_version_fingerprints(datasource)
    cached_stats = (
        last_report.read("fingerprints")
        if last_report.notes == settings and not reread
        else previous_stats.limit(0)
    )

    with Run(spark, last_report.folder, **settings) as run:
        file_stats = run.save(
            "fingerprints",
            _compute_file_stats(facts, listing, cached_stats, dates, key),
        )
        run.write("files", _detect_file_changes(previous_stats, file_stats))
        monthly_stats = (
            file_stats.dropna()
            .groupBy(col(MONTH_COLUMN).cast("string"))
            .agg(_fingerprint())
        )
        fingerprints = dict(sorted(monthly_stats.collect()))

        metadata = datasource.notes if datasource.notes.get("key") == list(key) else {}
        reused = [
            month
            for month in fingerprints
            if metadata.get("months", {}).get(month) == fingerprints[month]
        ]
        rebuilt = sorted(fingerprints.keys() - reused)
        dropped = sorted(datasource.months.keys() - fingerprints)
        result = RefreshResult(
            bool(rebuilt or dropped or not metadata), rebuilt, reused, dropped
        )
        run.write("months", spark.createDataFrame(result.as_table()).coalesce(1))
        if result.published:
            rolled_up = roll_up(
                dates.apply(_read_facts_for_months(facts, file_stats, rebuilt)), key
            )
            fingerprint_paths = [
                full_path.removeprefix(datasource.folder)
                for full_path in run.paths("fingerprints")
            ]
            datasource.replace_except(
                reused,
                rolled_up,
                months=fingerprints,
                leaves=fingerprint_paths,
                **settings,
            )
    return result
