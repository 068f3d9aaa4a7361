"""Tests for the query plan properties required to scale to a large cluster."""

import os
import re
from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyframe import session
from tallyframe.jobs.indexing import publish_files
from tallyframe.operators import causes
from tallyframe.operators import joins as joins_module
from tallyframe.operators.joins import (
    make_key_filter,
    as_lookup,
    join_many_to_one,
    with_lookup_values,
)
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.filters import Interval
from tallyframe.plans.query import query, sums
from tallyframe.queries import all_queries
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.tables import read_table
from tests.helpers import assert_rows, make_fact, physical_plan, table


def get_query_plan(spark, data_dir, query_name):
    return physical_plan(all_queries()[query_name](spark, str(data_dir / "sf0.001")))


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def test_core_query_pushes_down_filters_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(spark, data_dir, "indicator_table")
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert "GreaterThanOrEqual(real_date,2020-01-01)" in pushed_filters
    assert "doses_second" in pushed_filters
    assert "facility" not in read_schema and "risk_blob" not in read_schema


def test_field_filter_is_pushed_down_despite_non_pushable_predicate(spark, data_dir):
    assert "In(field, [cases,deaths])" in get_query_plan(
        spark, data_dir, "risk_factor_breakdown"
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("indicator_table", 1),
        ("pivot_by_age_group", 1),
        ("deaths_by_cause_chapter", 1),
        ("resolve_death_causes", 1),
        ("distinct_patients", 2),
        ("risk_factor_breakdown", 2),
        ("calendar_buckets", 2),
        ("last_value_stock", 3),
        ("subtotal_table", 3),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, data_dir, name, shuffles
):
    plan = get_query_plan(spark, data_dir, name)
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, shuffles)


def test_date_filter_prunes_month_partitions(spark, folder):
    facts_df = table(
        spark,
        "indicator_facts",
        *[make_fact(date(2020, month, 20), "f", month) for month in range(1, 7)],
    )
    datasource = Datasource(spark, folder)
    datasource.replace(roll_up(facts_df))
    date_filter = Interval(date(2020, 2, 15), date(2020, 3, 2)) | Interval(
        date(2020, 6, 20)
    )
    result_df = query(datasource.read(), sums("f"), where=date_filter)
    assert re.search(
        r"PartitionFilters: \[.*month#\d+ >= 2020-02-01", physical_plan(result_df)
    )
    assert_rows(result_df, [(8,)])
    assert_rows(query(datasource.read(), sums("f"), where=~date_filter), [(13,)])


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    large_df = spark.range(10**9)
    lookup_df = as_lookup(spark.range(10**7).where(F.hash("id") % 10**5 == 0), limit)
    assert count(physical_plan(large_df.join(lookup_df, "id", "left")), join) == 1


def test_skewed_join_key_is_spread_across_partitions(
    spark, configure, many_small_tasks
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3000).selectExpr(
        "id", "array(7, NULL, id)[int(id % 3)] AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS found")
    joined_df = join_many_to_one(skewed_df, lookup_df, "key", "id", part_size=20)
    assert_rows(
        joined_df, map(tuple, skewed_df.join(lookup_df, "key", "left").collect())
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


@pytest.mark.parametrize(("keys", "joins"), [(10, 0), (60_000, 1)])
def test_large_key_filter_uses_join_without_truncating_keys(spark, keys, joins):
    filtered_df = spark.range(100_000).transform(make_key_filter(spark.range(keys)))
    assert (filtered_df.count(), count(physical_plan(filtered_df), r"\w+Join")) == (
        keys,
        joins,
    )


@pytest.mark.parametrize(("limit", "joins"), [(10**6, 0), (100, 3)])
def test_small_lookup_resolves_array_keys_without_join(
    spark, monkeypatch, limit, joins
):
    monkeypatch.setattr(joins_module, "_CONSTANT_LIMIT_BYTES", limit)
    lookup_df = spark.range(500).selectExpr("string(id)", "-id")
    input_df = spark.range(2).selectExpr(
        "array(string(id + 499), NULL, string(id + 7)) AS keys"
    )
    result_df = with_lookup_values(
        session.checkpoint(input_df), lookup_df, "keys", 3, "found"
    )
    assert count(physical_plan(result_df), r"\w+Join") == joins
    assert_rows(result_df.select("found"), [([-499, None, -7],), ([None, None, -8],)])


def test_with_causes_adds_no_join_or_shuffle(spark, data_dir):
    certificates_df, code_lists_df = (
        read_table(spark, str(data_dir / "sf0.001"), name)
        for name in ("death_records", "code_lists")
    )
    lookup = causes.cause_lookup(causes.cause_entries(code_lists_df))
    plan = physical_plan(causes.with_causes(certificates_df, lookup))
    assert count(plan, r"(\w+Join|Exchange)") == 0


def get_shuffle_keys(steps):
    """Return the hash partitioning keys of each shuffle of unaggregated rows.

    Shuffles of partial aggregates are skipped because they cannot be skewed.
    """
    steps_with_inputs = zip(steps, steps[1:], steps[2:])
    unaggregated_steps = (
        step for step, *inputs in steps_with_inputs if "partial_" not in str(inputs)
    )
    matches = (
        re.match(r"Exchange hashpartitioning\((.*), \d+\)", step)
        for step in unaggregated_steps
    )
    return [set(re.findall(r"(\w+)#", match[1])) for match in matches if match]


@pytest.mark.parametrize(
    ("name", "hot_key"),
    [("scorecard", "stockout_days"), ("running_calculations", "month_start")],
)
def test_results_are_not_shuffled_by_low_cardinality_key(
    spark, data_dir, configure, executed_steps, name, hot_key
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    all_queries()[name](spark, str(data_dir / "sf0.001")).collect()
    shuffle_keys = get_shuffle_keys(executed_steps())
    assert shuffle_keys and {hot_key} not in shuffle_keys


def test_facts_are_aggregated_before_joining_alerts(spark, data_dir, executed_steps):
    all_queries()["check_alerts"](spark, str(data_dir / "sf0.001"))
    steps = [
        step
        for step in executed_steps()
        if re.match(r"\w+(Join|Aggregate)|FileScan", step)
    ]
    scan_parents = [
        parent for parent, step in pairwise(steps) if "indicator_facts" in step
    ]
    assert [step.partition("(")[0] for step in scan_parents] == ["HashAggregate"] * 2


def test_unchanged_files_are_not_rescanned(spark, tmp_path, folder, executed_steps):
    def append_fact(value):
        facts_df = table(spark, "indicator_facts", make_fact("2020-01-01", "f", value))
        facts_df.write.mode("append").parquet(f"{tmp_path}/facts")

    def publish(**options):
        return publish_files(f"{tmp_path}/facts", Datasource(spark, folder), **options)

    append_fact(1)
    assert publish() and any("FileScan parquet" in step for step in executed_steps())
    assert not publish() and not any(
        "FileScan parquet" in step for step in executed_steps()
    )
    for path in (tmp_path / "facts").glob("part-*"):
        os.utime(path, (0, 0))
    assert not publish() and any(
        "FileScan parquet" in step for step in executed_steps()
    )
    assert not publish() and not any(
        "FileScan parquet" in step for step in executed_steps()
    )
    assert publish(force=True)
    append_fact(2)
    assert publish()
    assert_rows(Datasource(spark, folder).read().select("val_sum"), [(3,)])


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
