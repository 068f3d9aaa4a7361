"""Tests for location lookup table filters and distinct counts by location path."""

import random

from pyspark.sql import functions as F

from tallyframe.operators import lists
from tallyframe.operators.joins import as_lookup
from tallyframe.plans.calculations import Sum
from tallyframe.plans.entities import CountDistinct
from tallyframe.plans.filters import InLookupTable, equals, field, on_paths
from tallyframe.plans.groups import Dimension
from tallyframe.plans.query import query
from tallyframe.sources.tables import read_facts
from tests.helpers import assert_rows, make_fact, make_df, physical_plan, table

LEVELS = ("region", "state", "district")
ENTRIES_SCHEMA = "region string, state string, district string"


def test_nested_lookup_filters_match_brute_force(spark, either_join):
    rng = random.Random(4)

    def generate_paths(count):
        return [tuple(rng.choices([*"abcdefgh", "", None], k=3)) for _ in range(count)]

    def matches_any(entries, path):
        return any(
            any(e) and all(not a or a == b for a, b in zip(e, path)) for e in entries
        )

    fact_paths, first_entries, second_entries = (
        generate_paths(400),
        [*generate_paths(25) * 2, (None, "", None)],
        generate_paths(25),
    )
    rows = [
        make_fact("2020-01-01", "ab"[n % 2], n, **dict(zip(LEVELS, p)))
        for n, p in enumerate(fact_paths)
    ]
    facts_df = table(spark, "indicator_facts", *rows)
    first_filter = InLookupTable(make_df(spark, ENTRIES_SCHEMA, first_entries))
    second_filter = InLookupTable(
        make_df(spark, ENTRIES_SCHEMA, second_entries).select("district", "region")
    )
    second_entries = [
        (region, None, district) for region, _, district in second_entries
    ]
    combined_filter = ~(second_filter & field("b")) & (
        first_filter | equals("state", "a")
    )
    expected_values = [
        n
        for n, path in enumerate(fact_paths)
        if not (matches_any(second_entries, path) and n % 2)
        and (matches_any(first_entries, path) or path[1] == "a")
    ]
    assert 0 < len(expected_values) < 300
    filtered_df = combined_filter.apply(facts_df)
    assert filtered_df.columns == facts_df.columns
    assert_rows(filtered_df.select("val"), zip(expected_values))
    unmatched_sum = sum(
        n for n in expected_values if not matches_any(second_entries, fact_paths[n])
    )
    empty_lookup_filter = InLookupTable(make_df(spark, ENTRIES_SCHEMA, []))
    fields = {
        "all": Sum(~empty_lookup_filter),
        "off": Sum(~second_filter),
        "none": Sum(empty_lookup_filter),
    }
    assert_rows(
        query(facts_df, fields, where=combined_filter),
        [(sum(expected_values), unmatched_sum, None)],
    )


def test_plan_size_is_independent_of_path_count(spark):
    facts_df = spark.range(300_000).selectExpr(
        "string(id div 2) region", "string(id % 2) state"
    )
    plan_sizes = set()
    for path_count in (200, 100_000):
        paths = [
            {"region": str(n)} | ({"state": "1"} if n % 2 else {})
            for n in range(path_count)
        ]
        unmatched_df = (~on_paths(*paths, {"region": "149999", "state": None})).apply(
            facts_df
        )
        assert unmatched_df.count() == 300_000 - 1.5 * path_count
        plan_sizes.add(physical_plan(unmatched_df).count("\n"))
    assert len(plan_sizes) == 1


def test_lookup_filter_preserves_predicate_pushdown_to_both_scans(
    spark, data_dir, executed_steps
):
    lookup_filter = InLookupTable(make_df(spark, "region string", [("Corvanda",)]))
    facts_df = read_facts(spark, str(data_dir / "sf0.001"))
    actual = query(
        facts_df, {"total": Sum()}, where=lookup_filter & field("tests")
    ).first()
    scans = [step for step in executed_steps() if step.startswith("FileScan")]
    assert len(scans) == 2 and all("EqualTo(field,tests)" in scan for scan in scans)
    assert (
        actual
        == facts_df.where("region = 'Corvanda' AND field = 'tests'")
        .agg(F.sum("val"))
        .first()
    )


def test_same_name_under_different_parents_counts_as_distinct_locations(spark):
    locations = [
        ("N", "Lima"),
        ("S", "Lima"),
        ("S", "Lima"),
        ("", "Lima"),
        (None, "Lima"),
        ("W", ""),
    ]
    rows = [
        make_fact("2020-01-01", "f", 1, state=state, municipality=name)
        for state, name in locations
    ]
    fields = {
        "places": CountDistinct("municipality"),
        "names": CountDistinct("municipality", within=()),
        "states": CountDistinct("state"),
    }
    result_df = query(
        table(spark, "indicator_facts", *rows), fields, [Dimension("state", total=True)]
    )
    assert_rows(
        result_df,
        [
            (None, 0, 3, 1, 3),
            (None, 1, 1, 1, 0),
            ("N", 1, 1, 1, 1),
            ("S", 1, 1, 1, 1),
            ("W", 1, 0, 0, 1),
        ],
    )


def test_lookup_size_is_independent_of_descendant_count(spark, monkeypatch):
    lookup_sizes = []
    monkeypatch.setattr(
        lists, "as_lookup", lambda df: lookup_sizes.append(df.count()) or as_lookup(df)
    )
    input_df = spark.range(3000).selectExpr(
        "string(id % 3) region", "'s' state", "string(id) district"
    )
    entries = [("0", None, None), ("1", "s", "1"), ("2", None, "5"), ("2", None, "4")]
    filtered_df = InLookupTable(make_df(spark, ENTRIES_SCHEMA, entries)).apply(input_df)
    assert_rows(
        filtered_df.select("district"), zip(map(str, [1, 5, *range(0, 3000, 3)]))
    )
    assert max(lookup_sizes) <= len(entries)
