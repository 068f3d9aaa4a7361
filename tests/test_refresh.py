"""Tests for incrementally refreshing a datasource when its source files change."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from tallyframe.jobs.refresh import (
    RefreshResult,
    refresh_datasource,
    read_refresh_report,
    read_version_fingerprints,
)
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.filters import Interval
from tallyframe.sources import datasource as datasource_module
from tallyframe.sources.datasource import Datasource
from tests.helpers import assert_rows, make_fact, table

DATE_RANGE = Interval(date(2020, 1, 1), date(2020, 12, 1))
JANUARY, FEBRUARY, MARCH, APRIL = (f"2020-0{month}-01" for month in range(1, 5))


@pytest.fixture
def landing(tmp_path):
    (folder := tmp_path / "land ing").mkdir()
    return folder


@pytest.fixture
def deliver(spark, landing):
    def write_facts(file_name, *records):
        rows = [make_fact(date(2020, month, 9), "f", val) for month, val in records]
        pq.write_table(
            table(spark, "indicator_facts", *rows).toArrow(), landing / file_name
        )

    return write_facts


@pytest.fixture
def refresh(spark, landing, folder):
    return lambda **options: refresh_datasource(
        str(landing), Datasource(spark, folder), DATE_RANGE, **options
    )


def test_refresh_rebuilds_only_changed_months_and_matches_full_build(
    spark, landing, folder, deliver, refresh
):
    deliver("kept", (1, 1), (2, 2))
    deliver("corrected", (1, 4), (2, 8))
    deliver("withdrawn", (3, 16))
    deliver("renamed", (1, 32))
    assert refresh() == RefreshResult(True, [JANUARY, FEBRUARY, MARCH], [], [])
    old_snapshot = Datasource(spark, folder)

    deliver("corrected", (2, 9), (1, 4))
    deliver("added", (4, 64), (12, 128))
    (landing / "withdrawn").unlink()
    (landing / "renamed").rename(landing / "new name")
    assert refresh() == RefreshResult(True, [FEBRUARY, APRIL], [JANUARY], [MARCH])
    new_snapshot = Datasource(spark, folder)
    full_build_df = roll_up(DATE_RANGE.apply(spark.read.parquet(str(landing))))
    assert_rows(new_snapshot.read().drop("month"), full_build_df.collect())
    assert new_snapshot.months[JANUARY] == old_snapshot.months[JANUARY]
    assert_rows(old_snapshot.read().select("val_sum"), [(37,), (10,), (16,)])
    assert [
        read_version_fingerprints(snapshot).count()
        for snapshot in (old_snapshot, new_snapshot)
    ] == [6, 6]

    report = read_refresh_report(new_snapshot)
    changes_df = report.read("files").select(
        substring_index("file_path", "/", -1), "change"
    )
    assert dict(changes_df.collect()) == {
        "kept": "unchanged",
        "corrected": "changed",
        "withdrawn": "withdrawn",
        "added": "added",
        "renamed": "moved",
        "new%20name": "moved",
    }
    actions_df = report.read("months").select(F.month("month"), "action")
    assert_rows(
        actions_df, [(1, "reused"), (2, "rebuilt"), (3, "dropped"), (4, "rebuilt")]
    )


def test_facts_moved_between_files_are_read_once_and_not_republished(
    spark, folder, deliver, refresh, executed_steps
):
    deliver("a", (1, 1), (2, 2))
    refresh()
    deliver("a", (2, 2), (12, 5))
    deliver("b", (1, 1))
    noop_result = RefreshResult(False, [], [JANUARY, FEBRUARY], [])
    executed_steps()
    assert refresh() == noop_result and any(
        "val:double" in s or "val#" in s for s in executed_steps()
    )
    assert refresh() == noop_result and not any(
        "val#" in step for step in executed_steps()
    )
    assert Datasource(spark, folder).version.number == 1
    assert refresh(key=["real_date", "field"]).rebuilt == [JANUARY, FEBRUARY]


def test_failed_refresh_leaves_datasource_unchanged_and_can_be_retried(
    spark, landing, folder, deliver, refresh, monkeypatch
):
    assert refresh() == RefreshResult(True, [], [], [])
    deliver("a", (1, 1))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(datasource_module, "commit_version", lambda *_: 1 / 0)
        refresh()
    assert Datasource(spark, folder).read().isEmpty()
    assert refresh().rebuilt == [JANUARY]
    assert_rows(Datasource(spark, folder).read().select("val_sum"), [(1,)])
