"""Test catalog indicators in queries, alerts and quality scores against a brute-force reference."""

import operator
import re
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, explode, expr, lit

from tallyframe.jobs import alerts as alert_jobs
from tallyframe.operators.formula_sets import Indicators
from tallyframe.operators.indicators import composite_rows
from tallyframe.plans.catalog import Catalog
from tallyframe.plans.filters import NO_FILTER, equals
from tallyframe.plans.groups import Dimension
from tallyframe.plans.query import query
from tallyframe.queries import alerts, quality
from tallyframe.queries.catalog import catalog_query
from tallyframe.sources.tables import read_facts, read_table
from tests.helpers import (
    make_alert,
    assert_rows,
    make_catalog,
    connect_duckdb,
    make_fact,
    table,
)

IDENTIFIER_PATTERN = r"[A-Za-z_]\w*"
COMPARISON_OPERATORS = {
    "<": "lt",
    ">": "gt",
    "=": "eq",
    "<=": "le",
    ">=": "ge",
    "!=": "ne",
}


class BruteForceEvaluator:
    """Evaluate catalog indicators over lists of facts in pure Python. Nulls propagate as NaN."""

    def __init__(self, spark, tables):
        custom = (
            read_table(spark, tables, "custom_indicators").orderBy("entry_no").collect()
        )
        standard = read_table(spark, tables, "indicator_catalog").collect()
        self.entries = {entry.indicator_id: entry for entry in [*standard, *custom]}
        self.facts = read_facts(spark, tables).toArrow().to_pylist()
        self.text, self.fields = cache(self._text), cache(self._fields)
        self.usable = {name for name in self.entries if self.is_usable(name)}

    def _text(self, name):
        entry = self.entries.get(name)
        if entry and entry.kind == "COMPOSITE":
            children = dict.fromkeys(
                c.field for c in entry.children or [] if c and c.field
            )
            return " + ".join(["0", *children])
        if entry and entry.kind == "FORMULA":
            operand = r"[- (]*(?:[A-Za-z_]\w*|\d+\.?\d*|\.\d+)[ )]*"
            if not re.fullmatch(
                f"{operand}(?:[-+*/]{operand})*", entry.formula or "", re.ASCII
            ):
                raise SyntaxError(name)
            compile(entry.formula.strip(), name, "eval")
            return entry.formula.strip()
        return None

    def _fields(self, name):
        if formula := self.text(name):
            return {
                field
                for ref in re.findall(IDENTIFIER_PATTERN, formula)
                for field in self.fields(ref)
            }
        entry = self.entries.get(name)
        return (
            {name, entry.weight_field}
            if entry and entry.kind == "WEIGHTED_AVG"
            else {name}
        )

    def is_usable(self, name):
        try:
            self.fields(name)
        except (SyntaxError, RecursionError):
            return False
        return True

    def values(self, facts):
        """Return a function that evaluates any indicator over the given facts."""
        by_field, nan = defaultdict(list), float("nan")
        for row in facts:
            by_field[row["field"]].append((row["real_date"], row["val"]))

        @cache
        def evaluate(name):
            entry = self.entries.get(name)
            series = by_field.get(name, [])
            kind = entry and entry.kind
            total = sum(val for _, val in series)
            try:
                if formula := self.text(name):
                    return float(
                        eval(
                            formula,
                            {
                                ref: evaluate(ref)
                                for ref in re.findall(IDENTIFIER_PATTERN, formula)
                            },
                        )
                    )
                if kind == "WEIGHTED_AVG":
                    return total / sum(
                        val for _, val in by_field.get(entry.weight_field, [])
                    )
                if kind == "AVERAGE":
                    return total / len(series)
            except ZeroDivisionError:
                return nan
            if kind == "MAX":
                return max((val for _, val in series), default=nan)
            if kind == "TIME_AVERAGE":
                return (
                    total / ((max(series)[0] - min(series)[0]).days + 1)
                    if series
                    else nan
                )
            latest = max(series, default=[None])[0]
            return float(
                sum(val for day, val in series if kind != "STOCK" or day == latest)
            )

        def evaluate_or_null(name):
            has_facts = not by_field.keys().isdisjoint(self.fields(name))
            return (
                evaluate(name)
                if has_facts and evaluate(name) == evaluate(name)
                else None
            )

        return evaluate_or_null


@pytest.fixture(scope="module")
def brute_force(spark, tables):
    return BruteForceEvaluator(spark, tables)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        ("2020-01-01", "a", 6, "x"),
        ("2020-02-01", "a", 2, "x"),
        ("2020-01-01", "b", 4, "y"),
    ]
    return table(
        spark,
        "indicator_facts",
        *[make_fact(*row, state=state) for *row, state in rows],
    )


def test_all_indicator_values_match_brute_force(spark, tables, brute_force):
    groups, expected = defaultdict(list), []
    for row in brute_force.facts:
        if (day := row["real_date"]).year in (2020, 2021):
            quarter = date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
            groups[row["state"] or None, quarter].append(row)
    for key, rows in groups.items():
        non_porto_rows = [
            row for row in rows if "Porto" not in (row["municipality"] or "")
        ]
        filtered_rows = [row for row in non_porto_rows if row["sex"] != "male"]
        evaluate_all, evaluate_filtered = brute_force.values(rows), brute_force.values(
            filtered_rows
        )
        present_fields = {row["field"] for row in rows}
        names = [
            name
            for name in brute_force.usable
            if present_fields & brute_force.fields(name)
        ]
        expected += [
            (name, *key, evaluate_all(name), evaluate_filtered(name)) for name in names
        ]
    assert_rows(catalog_query(spark, tables), expected)


def fired_by_brute_force(alert, brute_force):
    def get_string(row, column):
        return row[column] if isinstance(row.get(column), str) else ""

    def is_in_scope(row):
        matches = (
            (get_string(row, f.dimension) in (f.members or [])) != bool(f.invert)
            for f in filters
        )
        return all(matches) and (
            get_string(row, dimension)
            or dimension in (None, *[f.dimension for f in filters])
        )

    dimension = alert.dimension_name
    granularity = alert.time_granularity
    filters = alert.filters
    names = [alert.left_field, *[alert.right_field] * (alert.right_field is not None)]
    if granularity not in ("day", "week", "month") or not all(
        map(brute_force.is_usable, names)
    ):
        return
    field_sets = list(map(brute_force.fields, names))
    rows = [
        r
        for r in brute_force.facts
        if any(r["field"] in f for f in field_sets) and is_in_scope(r)
    ]
    latest_dates = [
        max((r["real_date"] for r in rows if r["field"] in f), default=None)
        for f in field_sets
    ]
    if None in latest_dates:
        return
    day, one_day = min(latest_dates), timedelta(1)
    week_start = day - day.weekday() * one_day
    month_start = day.replace(day=1)
    periods = {
        "day": [(day, day + one_day), (day - one_day, day)],
        "week": [(week_start, week_start + 7 * one_day)],
        "month": [(month_start, (month_start + 31 * one_day).replace(day=1))],
    }
    for start, end in periods[granularity]:
        end = min(end, max(latest_dates) + one_day)
        groups = defaultdict(list)
        for row in rows:
            if start <= row["real_date"] < end:
                groups[get_string(row, dimension)].append(row)
        for key, group_rows in groups.items():
            values = list(map(brute_force.values(group_rows), names))
            reported, compared = [*values, None][:2]
            for check_no, (kind, op, threshold) in enumerate(alert.checks, 1):
                rhs = {"THRESHOLD": threshold, "COMPARATIVE": compared}.get(kind)
                if None not in (*values, rhs, COMPARISON_OPERATORS.get(op)):
                    if getattr(operator, COMPARISON_OPERATORS[op])(reported, rhs):
                        yield alert.alert_id, key, start, check_no, end, reported, compared


def test_indicator_alerts_match_brute_force(spark, tables, brute_force):
    definitions = read_table(spark, tables, "alert_definitions").collect()
    expected = [
        row for alert in definitions for row in fired_by_brute_force(alert, brute_force)
    ]
    assert expected
    assert_rows(alerts.indicator_alerts(spark, tables), expected)


@pytest.mark.parametrize("batch_size", [500, 2], ids=["one batch", "several batches"])
def test_input_aggregation_types_are_preserved_with_filters_and_totals(
    spark, facts, batch_size
):
    entries = make_catalog(
        spark,
        a={"kind": "STOCK"},
        b={"kind": "AVERAGE"},
        both=["a", "b"],
        half="a / 2",
        bad="bad",
    )
    requested = spark.sql(
        "SELECT explode(array('both', 'half', 'half', 'bad', 'unknown', NULL))"
    )
    indicators = Indicators(entries, requested, batch_size)
    value_filters = {"all": NO_FILTER, "early": equals("real_date", date(2020, 1, 1))}
    assert_rows(
        indicators.query(facts, [Dimension("state", total=True)], values=value_filters),
        [
            *(
                ("both", "x", 1, None, None),
                ("both", "y", 1, 4, 4),
                ("both", None, 0, 6, 10),
            ),
            *(("half", "x", 1, 1, 3), ("half", None, 0, 1, 3)),
        ],
    )
    assert_rows(indicators.skipped, [("bad", "Lies on a cycle or depends on one")])


def test_catalog_and_indicators_evaluate_long_and_deeply_nested_formulas(spark, facts):
    chain = {f"f{n + 1}": f"f{n} + f{n}" for n in range(30)}
    long_formula = " + ".join(["a - b / 2"] * 600)
    entries = make_catalog(
        spark, f0="a", **chain, long=long_formula, odd="-" * 901 + "b"
    )
    expected = {"f30": 8 * 2**30, "long": 3600, "odd": -4}
    catalog = Catalog(entries)
    assert_rows(
        query(facts, {n: catalog[n] for n in expected}), [tuple(expected.values())]
    )
    values = Indicators(entries).query(facts)
    assert_rows(values.where(col("indicator_id").isin(*expected)), expected.items())


def test_empty_catalog_returns_no_rows(spark, facts):
    assert Indicators(make_catalog(spark)).query(facts, ["state"]).isEmpty()


def test_alerts_on_invalid_indicators_are_reported_as_skipped(spark, facts, folder):
    entries = make_catalog(
        spark, a={"kind": "STOCK"}, twice="2 * a", bad="a +", constant="1"
    )
    names = ["twice", "bad", "constant", None]
    definitions = [
        make_alert(n, "month", left_field=name) for n, name in enumerate(names)
    ]
    definitions_df = table(spark, "alert_definitions", *definitions)
    output = alert_jobs.check_alerts(facts, definitions_df, folder, entries)
    assert_rows(output.read("fired").select("alert_id", "reported_val"), [(0, 4)])
    reasons = [(1, "broken_indicator"), (2, "no_data"), (3, "no_data")]
    assert_rows(output.read("skipped").drop("title"), reasons)


def test_composite_rows_handles_many_distinct_children(spark, facts):
    numbered = make_catalog(spark, all=["a"]).withColumn(
        "n", explode(expr("sequence(0, 50000)"))
    )
    child = col("children")[0].withField("field", concat(lit("child"), "n"))
    entries = numbered.withColumns(
        {
            "indicator_id": col("n").cast("string"),
            "children": array_append("children", child),
        }
    )
    assert_rows(composite_rows(facts, entries, []).agg(F.sum("val")), [(8 * 50_001,)])
