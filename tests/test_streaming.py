"""Tests for streaming with late-arriving facts, restarts and replayed micro-batches."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.feeds import FeedConfig
from tallyframe.plans.filters import Interval
from tallyframe.sources import datasource, outputs
from tallyframe.sources.tables import SCHEMAS, text_columns
from tallyframe.streaming import alerts, ingest
from tallyframe.streaming.batches import read_file_stream
from tests.helpers import make_alert, assert_rows, make_catalog, make_fact, table


class LandingZone:
    """A landing directory of Parquet fact files, read as a streaming source."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        folder.mkdir()
        self.stream = read_file_stream(spark, self.folder, SCHEMAS["indicator_facts"])

    def deliver(self, *facts):
        table(self.spark, "indicator_facts", *facts).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def fail_after_commit(module, start_query, monkeypatch):
    """Fail a streaming query after its first table commit so that a restart replays the batch."""
    original_commit = module.commit_version

    def commit_and_fail(*args):
        original_commit(*args)
        raise ConnectionError("The cluster is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(module, "commit_version", commit_and_fail)
        start_query().awaitTermination()


def test_replayed_batch_is_not_double_counted(spark, landing, folder, monkeypatch):
    def start_query():
        return ingest.upsert_facts(
            landing.stream, folder, Interval(date(2000, 1, 1)), ["real_date", "field"]
        )

    landing.deliver(
        make_fact("2020-01-01", "f", 1),
        make_fact("2020-06-01", "f", 2),
        make_fact("1970-01-01", "f", 9),
    )
    start_query().awaitTermination()
    landing.deliver(make_fact("2020-01-01", "f", 4), make_fact("1970-01-01", "f", 9))
    fail_after_commit(datasource, start_query, monkeypatch)
    start_query().awaitTermination()
    sink = ingest.upserted_datasource(spark, folder)
    assert_rows(sink.read().select("val_count", "val_sum"), [(2, 5), (1, 2)])
    assert sink.notes["out_of_range"] == 2


@pytest.mark.parametrize("failing", [datasource, outputs])
def test_csv_feed_recovers_from_failure_between_table_commits(
    spark, tmp_path, folder, monkeypatch, failing
):
    columns = [*LOCATION_LEVELS, "date", "field", "val"]
    mapping_df = table(
        spark,
        "location_mapping",
        {"entry_no": 1, "clean_region": "n", "canonical_region": "N"},
    )
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text(
            ",".join(columns) + "\nn,,,,2020,f,2\nx,,,,2020,f,1\nn,,,,soon,f,1\n"
        )
    stream_df = read_file_stream(
        spark, f"{tmp_path}/*.csv", text_columns(*columns), "csv", files_per_batch=1
    )

    def start_query():
        return ingest.ingest_feed(stream_df, mapping_df, folder, FeedConfig(source="s"))

    fail_after_commit(failing, start_query, monkeypatch)
    start_query().awaitTermination()
    assert_rows(
        ingest.daily_sums(spark, folder).read().select("region", "val", "input_rows"),
        [("N", 4, 2)],
    )
    rejected_df = outputs.Output(spark, f"{folder}/quarantine").read("rejected")
    assert_rows(
        rejected_df.select("region", "reason"),
        [("x", "unmatched"), ("n", "bad_date")] * 2,
    )


def test_late_facts_create_update_and_retract_notifications(
    spark, landing, folder, monkeypatch
):
    definitions_df = table(
        spark, "alert_definitions", make_alert(1, "month", dimension_name="state")
    )

    def start_query():
        return alerts.watch_alerts(landing.stream, definitions_df, folder)

    def write_facts(real_date, **values_by_state):
        landing.deliver(
            *[
                make_fact(real_date, "a", value, state=state)
                for state, value in values_by_state.items()
            ]
        )

    write_facts("2020-03-20", revised=1, withdrawn=1, raised=0)
    start_query().awaitTermination()
    write_facts("2020-03-02", revised=2, withdrawn=-1, raised=5)
    fail_after_commit(datasource, start_query, monkeypatch)
    start_query().awaitTermination()
    assert_rows(
        alerts.notifications(spark, folder).select(
            "dimension_value", "reported_val", "live"
        ),
        [("revised", 3, True), ("withdrawn", 1, False), ("raised", 5, True)],
    )


def test_late_facts_update_averages_and_formulas(spark, landing, folder, monkeypatch):
    catalog = make_catalog(spark, a={"kind": "AVERAGE"}, ratio="a / b")
    ratio_alert = make_alert(
        2, "month", left_field="ratio", checks=[("THRESHOLD", ">", 1)]
    )
    definitions_df = table(
        spark, "alert_definitions", make_alert(1, "month"), ratio_alert
    )

    def start_query():
        return alerts.watch_alerts(
            landing.stream, definitions_df, folder, catalog=catalog
        )

    def read_notifications():
        return alerts.notifications(spark, folder).select(
            "alert_id", "reported_val", "live"
        )

    landing.deliver(make_fact("2020-03-20", "a", 10), make_fact("2020-03-20", "b", 5))
    start_query().awaitTermination()
    assert_rows(read_notifications(), [(1, 10, True), (2, 2, True)])
    landing.deliver(make_fact("2020-03-20", "a", 1), make_fact("2020-03-02", "a", 1))
    fail_after_commit(datasource, start_query, monkeypatch)
    start_query().awaitTermination()
    assert_rows(read_notifications(), [(1, 4, True), (2, 2, False)])


def test_one_late_fact_per_month_does_not_rewrite_existing_partitions(
    spark, landing, folder
):
    def ingest_and_count_rows(days):
        landing.deliver(
            *[
                make_fact(date(2020, month, day), "f", 1)
                for month in months
                for day in days
            ]
        )
        ingest.upsert_facts(
            landing.stream, folder, key=["real_date", "field"]
        ).awaitTermination()
        return spark.read.parquet(f"{folder}/datasource/data").count()

    months = range(1, 13)
    assert ingest_and_count_rows(range(1, 21)) == 240
    assert ingest_and_count_rows([1]) == 240 + 12
    stored_df = ingest.upserted_datasource(spark, folder).read()
    assert_rows(stored_df.groupBy("val_count").count(), [(1, 228), (2, 12)])


def test_months_without_live_notifications_are_not_rewritten(spark, landing, folder):
    definitions_df = table(spark, "alert_definitions", make_alert(1, "month"))
    paths_by_run = []
    for month in (1, 2, 3):
        landing.deliver(make_fact(date(2020, month, 5), "a", month))
        alerts.watch_alerts(landing.stream, definitions_df, folder).awaitTermination()
        paths_by_run.append(
            set(outputs.Output(spark, f"{folder}/state").paths("notifications"))
        )
    assert [path[-7:] for path in paths_by_run[1] & paths_by_run[2]] == ["2020-01"]
    actual_df = alerts.notifications(spark, folder).select("reported_val", "live")
    assert_rows(actual_df, [(1, False), (2, False), (3, True)])


@pytest.mark.parametrize("facilities, stored_rows", [(99, 100), (2, 2)])
def test_batch_is_rolled_up_only_if_row_count_drops_enough(
    spark, landing, folder, facilities, stored_rows
):
    definitions_df = table(
        spark, "alert_definitions", make_alert(1, "month", dimension_name="facility")
    )
    names = [str(n % facilities) for n in range(100)]
    landing.deliver(*[make_fact("2020-01-05", "a", 1, facility=name) for name in names])
    alerts.watch_alerts(landing.stream, definitions_df, folder).awaitTermination()
    assert datasource.Datasource(spark, f"{folder}/facts").read().count() == stored_rows
    actual_df = alerts.notifications(spark, folder).select(
        "dimension_value", "reported_val"
    )
    assert_rows(actual_df, [(name, names.count(name)) for name in set(names)])
