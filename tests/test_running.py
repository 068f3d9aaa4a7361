"""Tests for running calculations over full result sets and formulas with running or rolling fields."""

import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lag, lit, nvl

from tallyframe.functions.calendars import MONTH
from tallyframe.operators.results import with_custom_fields
from tallyframe.operators.running import (
    RUNNING_FUNCTIONS,
    WindowFrame,
    RunningCalculation,
    with_running,
)
from tallyframe.operators.timeseries import SeriesWindow
from tallyframe.plans.calculations import Count, Formula, Rolling, RollingCalculation
from tallyframe.plans.filters import field
from tallyframe.plans.formulas import Expression, FormulaError
from tallyframe.plans.groups import Period
from tallyframe.plans.query import query
from tests.helpers import assert_rows, make_fact, make_df, table


@pytest.mark.parametrize("by", [[], ["place"]])
def test_with_running_matches_native_window_without_shuffling_rows_to_one_partition(
    spark, executed_steps, by
):
    rng = random.Random(3)
    places = ["hot"] * 5 + [None, "a", "b"]
    values = [None, -2, 0, 1, 7]
    rows = [(rng.choice(places), number, rng.choice(values)) for number in range(203)]
    result_df = make_df(
        spark, "place string, number int, val int", [*rows, ("lone", 203, 5)]
    )
    calculations = {
        "sum": RunningCalculation("cumulative_sum", "val"),
        "all": RunningCalculation("total", "val"),
        "change": RunningCalculation("difference_from_previous", "val"),
        "short": RunningCalculation("moving_average", "val", 3),
    }
    actual = with_running(result_df, WindowFrame([desc("number")], by), calculations)
    long_moving_average = {"long": RunningCalculation("moving_average", "val", 70)}
    actual = with_running(
        actual, WindowFrame([desc("number")], by), long_moving_average
    ).collect()
    steps = executed_steps()
    single_partition_inputs = (
        child for step, child in zip(steps, steps[2:]) if "SinglePartition" in step
    )
    assert all("partial_sum" in child for child in single_partition_inputs)

    window = Window.partitionBy(*by).orderBy(desc("number"))
    val = nvl("val", lit(0))
    expected_df = result_df.select(
        "*",
        F.sum(val).over(window),
        F.sum(val).over(Window.partitionBy(*by)),
        val - lag(val, default=0).over(window),
        *[avg(val).over(window.rowsBetween(-preceding, 0)) for preceding in (2, 69)],
    )
    assert_rows(actual, expected_df.collect())


def test_series_window_requires_partition_columns(spark):
    with pytest.raises(ValueError, match="with_running"):
        SeriesWindow([], ["month"]).cumulative_sum("val")


def test_running_functions_and_arithmetic_compose_in_any_order(spark):
    result_df = make_df(
        spark, "month int, a int, b int", [(1, 3, 1), (2, None, None), (3, 9, 3)]
    )
    formulas = {
        "swing": "difference_from_previous(100 * share)",
        "share": "cumulative_sum(gap) / total(gap)",
        "twice": "cumulative_sum(cumulative_sum(gap)) - moving_average(-(a + b), 2)",
        "gap": "a - b",
    }
    actual_df = with_custom_fields(result_df, formulas, frame=WindowFrame(["month"]))
    assert set(actual_df.columns) == {*result_df.columns, *formulas}
    assert_rows(
        actual_df.select("month", *formulas),
        [(1, 25, 0.25, 6, 2), (2, 0, 0.25, 6, None), (3, 75, 1, 18, 6)],
    )
    assert with_custom_fields(
        result_df.limit(0), formulas, frame=WindowFrame(["month"])
    ).isEmpty()
    with pytest.raises(FormulaError, match="cycle"):
        with_custom_fields(result_df, {"x": "total(x)"}, frame=WindowFrame(["month"]))


@pytest.mark.parametrize(
    "text",
    [
        "total()",
        "total(a, 2)",
        "moving_average(a)",
        "moving_average(a, 0)",
        "(a, 2)",
        "a)",
        "f(a)",
    ],
)
def test_rejects_invalid_function_calls(text):
    with pytest.raises(FormulaError):
        Expression(text, RUNNING_FUNCTIONS)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*"a2+-*/()"]), max_size=9))
def test_formula_is_well_formed_if_it_reduces_to_one_operand(tokens):
    reductions = {"2": "a", "(a)": "a"} | {f"a{symbol}a": "a" for symbol in "+-*/"}
    reductions |= {f"{symbol}-a": f"{symbol}a" for symbol in "(+-*/"}
    reduced = f"<({''.join(tokens)})"
    for _ in range(len(reduced)):
        for pattern, replacement in reductions.items():
            reduced = reduced.replace(pattern, replacement)
    is_balanced = all(tokens[:n].count("(") >= tokens[:n].count(")") for n in range(10))
    try:
        Expression(" ".join(tokens))
    except FormulaError:
        assert reduced != "<a" or not is_balanced
    else:
        assert reduced == "<a" and is_balanced


@pytest.mark.parametrize(
    ("text", "value"),
    [
        (" + ".join(["a"] * 10_000), 60_000),
        ("(" * 5000 + "a" + ")" * 5000, 6),
        ("1 - (" * 1001 + "a / 2" + ")" * 1001, -2),
        ("-" * 999 + "a * 2 - 1 / (a - 6)", None),
    ],
    ids=["long", "enclosed", "deep", "divides by zero"],
)
def test_evaluates_long_and_deeply_nested_formulas(spark, text, value):
    assert (
        spark.range(6, 7)
        .select(Expression(text).column(lambda _: col("id")))
        .first()[0]
        == value
    )


def test_formulas_and_rolling_calculations_can_be_nested(spark):
    reports = {1: (10, 1), 2: (10, 3), 3: (30, 5), 4: (10, None), 6: (5, 5)}
    rows = [
        make_fact(date(2020, month, 9), name, val)
        for month, values in reports.items()
        for name, val in zip(["tests", "positives"], values)
        if val
    ]
    rolling_fields = {
        name: Rolling(field(name), size=2) for name in ("tests", "positives")
    }
    positivity = Formula("positives / tests", rolling_fields)
    fields = {
        "positivity": positivity,
        "peak": Formula(
            "100 * peak", {"peak": RollingCalculation(positivity, F.max, 2)}
        ),
        "reports": RollingCalculation(Count(), F.sum, 2),
    }
    result_df = query(
        table(spark, "indicator_facts", *rows),
        fields,
        [Period("start", MONTH, total=True)],
    )
    assert_rows(
        result_df.select(F.month("start"), *fields),
        [
            *[(month, None, None, None) for month in (1, 5, 6)],
            *[
                (2, 0.2, None, 4),
                (3, 0.2, 20, 4),
                (4, None, None, 3),
                (None, 14 / 65, 1400 / 65, 9),
            ],
        ],
    )
