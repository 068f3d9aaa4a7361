"""Tests for catalog indicators and their formulas."""

import re

import duckdb
import pytest

from tallyframe.jobs import catalog as jobs
from tallyframe.operators.dependencies import indicator_dependencies
from tallyframe.plans.catalog import Catalog
from tallyframe.plans.filters import equals
from tallyframe.plans.formulas import FormulaError
from tallyframe.plans.query import query
from tallyframe.queries.catalog import calculated_indicators
from tallyframe.sources.tables import read_facts, read_table
from tests.helpers import assert_rows, make_catalog, make_fact, table


@pytest.fixture(scope="module")
def facts(spark):
    return table(
        spark,
        "indicator_facts",
        make_fact("2020-01-01", "a", 6, state="x", sex="male"),
        make_fact("2020-02-01", "a", 2, state="x"),
        make_fact("2020-01-01", "b", 4, state="x"),
        make_fact("2020-01-01", "b", 1, state="y"),
    )


def indicator_to_sql(name, entries):
    """Expand an indicator into SQL over a map of sums. Cyclic definitions raise RecursionError."""
    entry = entries.get(name)
    if entry and entry["kind"] == "COMPOSITE":
        children = {
            child["field"]
            for child in entry["children"] or []
            if child and child["field"]
        }
        return (
            "("
            + " + ".join(
                ["0", *[indicator_to_sql(child, entries) for child in children]]
            )
            + ")"
        )
    if entry and entry["kind"] == "FORMULA":
        formula = (
            entry["formula"]
            if re.fullmatch(r"[\w .+*/()-]+", entry["formula"] or "")
            else "!"
        )
        return (
            "("
            + re.sub(
                r"[A-Za-z_]\w*",
                lambda match: indicator_to_sql(match[0], entries),
                formula,
            )
            + ")"
        )
    return f"coalesce(sums['{name}'], 0)"


SUMS_PER_GROUP_SQL = """
    SELECT state, district, year, map(list(field), list(total)) AS sums
    FROM (SELECT nullif(state, '') AS state, nullif(district, '') AS district,
                 year(real_date) AS year, field, sum(val) AS total FROM facts GROUP BY ALL)
    GROUP BY ALL"""


def values_by_brute_force(connection, name, entries):
    try:
        expression = indicator_to_sql(name, entries)
        sql = f"SELECT ?, state, district, year, try({expression}) FROM totals"
        input_fields = re.findall(r"'(\w+)'", expression)
        connection.execute(
            f"{sql} WHERE list_has_any(map_keys(sums), ?)", [name, input_fields]
        )
    except (RecursionError, duckdb.ParserException):
        return []
    return connection.fetchall()


def test_catalog_formulas_match_expanded_sql(spark, tables):
    entries = {
        row[0]: row for row in read_table(spark, tables, "indicator_catalog").collect()
    }
    expected = []
    with duckdb.connect() as connection:
        connection.register("facts", read_facts(spark, tables).toArrow())
        connection.execute("SET ieee_floating_point_ops = false")
        connection.execute(f"CREATE TABLE totals AS {SUMS_PER_GROUP_SQL}")
        for name, entry in entries.items():
            if entry["kind"] == "FORMULA":
                expected += values_by_brute_force(connection, name, entries)
    assert expected
    assert_rows(calculated_indicators(spark, tables), expected)


def test_invalid_formulas_are_skipped_with_reason(spark, facts, folder):
    entries = make_catalog(
        spark,
        spread="1 + ratio",
        ratio="both / a",
        both=["a", "b", "a"],
        constant="2",
        loop="loop",
        after_loop="loop + a",
        cut="(a",
        blank=None,
        after_cut="a + cut",
    )
    output = jobs.compute_formulas(facts, entries, ["state"], folder)
    expected = [
        ("ratio", "x", 1.5),
        ("spread", "x", 2.5),
        ("ratio", "y", None),
        ("spread", "y", None),
    ]
    assert_rows(output.read("values"), expected)
    skipped = dict(output.read("skipped").collect())
    assert skipped.keys() == {"loop", "after_loop", "cut", "blank", "after_cut"}
    assert "'cut'" in skipped["after_cut"]


def test_deeply_nested_formulas_avoid_exponential_expansion(spark, facts, folder):
    entries = make_catalog(
        spark, f0="a", **{f"f{n + 1}": f"f{n} + f{n}" for n in range(40)}
    )
    values = jobs.compute_formulas(facts, entries, ["state"], folder).read("values")
    assert_rows(values.where("indicator_id = 'f40'"), [("f40", "x", 8 * 2**40)])
    assert_rows(
        indicator_dependencies(entries),
        [(f"f{n}", ["a"], False, n + 1) for n in range(41)],
    )


def test_depth_is_longest_dependency_path(spark):
    entries = make_catalog(
        spark,
        top="mid + low + 2x",
        mid=["low", None],
        low="B * a",
        blank=None,
        p="q + c",
        q="p",
        r="p",
    )
    assert_rows(
        indicator_dependencies(entries),
        [
            (name, ["B", "a"], False, depth)
            for depth, name in enumerate(["low", "mid", "top"], 1)
        ]
        + [(name, ["c"], True, None) for name in "pqr"]
        + [("blank", [], False, 1)],
    )


def test_query_respects_indicator_kind(spark, facts):
    catalog = Catalog(
        make_catalog(
            spark,
            a={"kind": "STOCK"},
            b={"kind": "NEW"},
            ratio="a / b",
            both=["a", "b"],
            sums=["b", "c"],
            c={"kind": "WEIGHTED_AVG", "weight_field": "b"},
            loop="1 + loop",
        )
    )
    fields = {name: catalog[name] for name in ("ratio", "both", "sums", "c")}
    fields["male"] = catalog["both"].where(equals("sex", "male"))
    assert_rows(query(facts, fields), [(2 / 5, 7, 5, 0, 6)])
    with pytest.raises(FormulaError, match="loop -> loop"):
        catalog["loop"]


def test_unknown_kinds_and_incomplete_children_are_reported(spark, facts, folder):
    children = [
        {"field": "b", "sex": ""},
        {"field": "a", "sex": "female"},
        {"field": "a", "sex": "other"},
    ]
    entries = make_catalog(
        spark,
        a={"kind": "NEW"},
        all={"kind": "COMPOSITE", "children": children, "required_dimensions": ["sex"]},
    )
    assert_rows(
        jobs.compute_indicators(facts, entries, [], folder).read("unknown_kinds"),
        [("a", "NEW")],
    )
    output = jobs.emit_composites(facts, entries, ["sex"], folder)
    assert_rows(output.read("incomplete_children"), [("all", "b", "sex")])
    assert_rows(
        output.read("facts").select("sex", "val"), [("female", 6), ("female", 2)]
    )


def test_sync_leaves_existing_fields_unchanged(spark, facts, folder):
    jobs.sync_field_catalog(facts, make_catalog(spark, b={}), folder)
    for _ in range(2):
        output = jobs.sync_field_catalog(
            facts.union(facts), make_catalog(spark), folder
        )
    assert output.version.number == 2
    assert_rows(
        output.read("unpublished").select("field", "facts"), [("a", 2), ("b", 4)]
    )
    assert_rows(output.read("field_sources"), [("a", "s"), ("b", "s")])
