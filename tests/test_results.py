"""Tests for time series, result filter rules, ordering and chart transformations."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyframe.functions.calendars import ETHIOPIAN_MONTH, MONTH
from tallyframe.operators import charts, ordering, results, rules, timeseries
from tallyframe.plans.calculations import Average, Sum
from tallyframe.plans.formulas import FormulaError
from tallyframe.plans.groups import Dimension, Period
from tallyframe.plans.query import query
from tests.helpers import assert_rows, day, make_fact, make_df, table

MONTHLY = Period("month", MONTH)
JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def test_running_calculations_treat_missing_periods_as_zero(spark):
    result_df = make_df(
        spark,
        "place string, month date, v double",
        [(None, JANUARY, 5), (None, MARCH, 4)],
    )
    window = timeseries.SeriesWindow(["place"], ["month"])
    running_df = timeseries.fill_missing_periods(result_df, ["place"], MONTHLY).select(
        "month",
        "v",
        window.cumulative_sum("v"),
        window.moving_average("v", 2),
        window.change("v"),
    )
    assert_rows(
        running_df,
        [(JANUARY, 5, 5, 5, 5), (FEBRUARY, None, 5, 2.5, -5), (MARCH, 4, 9, 2, 4)],
    )


def test_fill_missing_periods_supports_ethiopian_calendar(spark):
    starts = [day("2019-08-07"), day("2019-09-06"), day("2019-09-12")]
    result_df = make_df(
        spark,
        "place string, start date, v int",
        [("a", starts[0], 1), ("b", starts[2], 2)],
    )
    filled_df = timeseries.fill_missing_periods(
        result_df, ["place"], Period("start", ETHIOPIAN_MONTH)
    )
    assert_rows(
        filled_df.drop("v"), [(place, start) for place in "ab" for start in starts]
    )


def test_resample_daily_stops_at_closing_date_and_is_idempotent(spark):
    facts_df = table(
        spark,
        "indicator_facts",
        make_fact("2020-01-01", "beds", 10, facility="open"),
        make_fact("2020-01-03", "beds", 20, facility="open"),
        make_fact("2020-01-09", "beds", 30, facility="open"),
        make_fact("2020-01-01", "beds", 5, facility="closed"),
        make_fact("2020-01-01", "staff", 1, facility="open"),
    )
    closures_df = make_df(
        spark, "facility string, closed_on date", [("closed", "2020-01-02")]
    )
    expected = [(1, 10), (2, 10), (3, 20), (4, 20), (9, 30), (1, 5), (2, 5), (1, 1)]
    for _ in range(2):
        facts_df = timeseries.resample_daily(
            facts_df, ["beds"], ["facility"], day("2020-01-04"), closures_df
        )
        assert_rows(facts_df.select(F.day("real_date"), "val"), expected)


def test_count_line_list_supports_weighted_rows(spark):
    rows = [("a", "2020-01-01", 2), ("a", "2020-01-01", 3), ("", "2020-01-02", 1)]
    cases_df = make_df(spark, "place string, real_date date, val long", rows)
    counts_df = timeseries.count_line_list(cases_df, ["place"], "new", "all")
    assert_rows(
        counts_df.withColumn("real_date", F.day("real_date")),
        [
            ("a", 1, "new", 5),
            ("a", 1, "all", 5),
            ("a", 2, "all", 5),
            (None, 2, "new", 1),
            (None, 2, "all", 1),
        ],
    )


@pytest.mark.parametrize(
    ("rule", "values", "kept"),
    [
        (rules.above_average, [4, 5, None], [4, 5]),
        (rules.below_average, [1, 2, 3], [1]),
        (rules.above_average, [None], []),
        (rules.top(2), [9, 7, 7, 1, None], [9, 7, 7]),
        (rules.top(9), [1, None, float("nan")], [1]),
        (rules.bottom(1), [None, 2, 2, 3], [2, 2]),
        (rules.in_quantile(2, of=4), [1, 2, 3, 4, 5], [3]),
        (rules.in_quantile(1, of=4), [None], []),
        (rules.between(1, 2), [0, 1, 2, 3], [1, 2]),
        (rules.below(1), [0, 1, None], [0]),
        (rules.is_true, [-1, 0, 2], [2]),
        (rules.is_false, [-1, 0, None], [0]),
        (rules.is_null, [0, None], [None]),
    ],
)
def test_value_rules(spark, rule, values, kept):
    result_df = make_df(spark, "v double", zip(values))
    assert_rows(rules.filter_results(result_df, [rules.Keep("v", rule)]), zip(kept))


def test_filter_rules_are_applied_sequentially(spark):
    result_df = make_df(spark, "v double", zip([1, 2, 3, 100, None]))
    steps = [rules.Remove("v", rules.top(1)), rules.Keep("v", rules.above_average)]
    assert_rows(rules.filter_results(result_df, steps), [(2,), (3,)])


def test_row_numbers_are_consecutive_across_partitions(spark, many_small_tasks):
    values = random.Random(2).sample(range(10_000), 500)
    numbered_df = ordering.with_row_numbers(
        make_df(spark, "v int", zip(values)), [desc("v")]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(numbered_df, zip(sorted(values, reverse=True), range(1, 501)))


def test_total_row_sorts_last_in_both_directions(spark):
    names = ["post 10", None, "Post 9"]
    facts_df = table(
        spark,
        "indicator_facts",
        *[make_fact(JANUARY, "f", 1, facility=name) for name in names],
    )
    result_df = query(facts_df, {"v": Sum()}, [Dimension("facility", total=True)])

    def collect_page(sort_key, page_size=9, page_number=1):
        return [
            (row["facility"], row["v"])
            for row in ordering.page(
                result_df, [sort_key], page_size, page_number
            ).collect()
        ]

    assert collect_page("facility") == [
        ("Post 9", 1),
        ("post 10", 1),
        (None, 1),
        (None, 3),
    ]
    assert collect_page(ordering.SortKey("facility", True)) == [
        ("post 10", 1),
        ("Post 9", 1),
        (None, 1),
        (None, 3),
    ]
    assert collect_page("facility", page_size=3, page_number=2) == [(None, 3)]


def test_label_totals_distinguishes_totals_from_nulls(spark):
    facts_df = table(spark, "indicator_facts", make_fact(JANUARY, "f", 1))
    groups = [Period("month", MONTH, total=True), Dimension("sex", total=True)]
    assert_rows(
        results.label_totals(query(facts_df, {"v": Sum()}, groups)),
        [("2020-01-01", None, 1), ("2020-01-01", "TOTAL", 1), ("TOTAL", None, 1)],
    )


def test_custom_fields_are_evaluated_in_dependency_order(spark):
    result_df = make_df(spark, "a double, b long", [(6, 2), (None, 2), (None, None)])
    formulas = {"ratio": "gap / a", "gap": "a - b", "twice": col("a") * 2}
    assert_rows(
        results.with_custom_fields(result_df, formulas).select("gap", "ratio", "twice"),
        [(4, 4 / 6, 12), (-2, None, None), (None, None, None)],
    )
    assert_rows(
        results.with_custom_fields(result_df, formulas, no_data_as_zero=True).select(
            "gap"
        ),
        zip([4, -2, 0]),
    )
    with pytest.raises(FormulaError, match="cycle"):
        results.with_custom_fields(result_df, {"x": "y", "y": "x"})


def test_total_row_is_omitted_for_single_row_result(spark):
    result_df = make_df(
        spark, "name string, a double, b double", [(None, 1, None), ("x", 2, None)]
    )
    expected = [(None, False, 1, None), ("x", False, 2, None), (None, True, 3, 0)]
    assert_rows(results.with_total_row(result_df, ["name"]), expected)
    assert_rows(
        results.with_total_row(result_df.where("a = 1"), ["name"]), expected[:1]
    )


def test_series_labels_are_disambiguated_only_on_collision(spark):
    rows = [("N", "a", 1), (None, "a", 1), ("N", "b", 1), ("N", "b", 2)]
    result_df = make_df(spark, "region string, town string, month int", rows)
    labelled_df = results.with_series_label(result_df, ["region", "town"], ["town"])
    assert_rows(labelled_df.select("label"), zip(["a (N)", "a (null)", "b", "b"]))


def test_pivot_and_nest(spark):
    result_df = make_df(
        spark,
        "month int, sex string, v double",
        [(1, "f.", 1), (1, "m", 2), (2, "m", 4)],
    )
    pivoted_df = charts.pivot_result(result_df, ["month"], "sex", ["f.", "m"], "v")
    assert pivoted_df.columns == ["month", "f.", "m", "total"]
    assert_rows(pivoted_df, [(1, 1, 2, 3), (2, None, 4, 4)])
    assert_rows(
        results.nest_result(result_df.where("month = 2"), ["month", "sex"]),
        [((2, "m"), (4,))],
    )


def test_bump_ranks_break_ties_by_previous_rank(spark):
    rows = [
        ("b", JANUARY, 2),
        ("a", JANUARY, 1),
        ("c", JANUARY, 0),
        ("a", MARCH, 9),
        ("c", MARCH, 99),
    ]
    result_df = make_df(spark, "name string, month date, v double", rows)
    ranks_df = charts.bump_ranks(result_df, ["name"], MONTHLY, "v", count=2).where(
        "rank_no = 0"
    )
    assert_rows(
        ranks_df.select("month", "name"),
        [(JANUARY, "b"), (FEBRUARY, "b"), (MARCH, "a")],
    )


def test_line_series_totals_are_aggregated_from_raw_facts(spark):
    rows = [(JANUARY, 1, "a"), (JANUARY, 3, "a"), (MARCH, 8, "a"), (FEBRUARY, 9, "b")]
    facts_df = table(
        spark,
        "indicator_facts",
        *[make_fact(month, "f", v, state=state) for month, v, state in rows],
    )
    series_df = charts.line_series(
        facts_df, {"mean": Average()}, ["state"], MONTHLY, descending=False
    )
    assert_rows(
        series_df.where("series_no = 1").select("state", "month", "mean", "total_mean"),
        [("a", JANUARY, 2, 4), ("a", FEBRUARY, None, 4), ("a", MARCH, 8, 4)],
    )


def test_pie_omits_other_segment_when_all_segments_fit_limit(spark):
    result_df = make_df(
        spark, "name string, v double", [("a", 1), ("b", -1), (None, None)]
    )
    pie_df = charts.pie_with_other(result_df, "name", 3).select(
        "segment_no", "segment", "share"
    )
    assert_rows(pie_df, [(1, "a", None), (2, None, None), (3, "b", None)])


def test_hierarchy_shares_are_computed_per_level(spark):
    rows = [("N", "a", 1), ("N", "", 1), ("S", "a", 2)]
    facts_df = table(
        spark,
        "indicator_facts",
        *[make_fact(MARCH, "f", v, region=r, state=s) for r, s, v in rows],
    )
    tree_df = charts.hierarchy_tree(facts_df, {"v": Sum()}, ["region", "state"])
    assert_rows(
        timeseries.with_share(tree_df, "share", "v", ["depth"]).select(
            "name", "children", "share"
        ),
        [
            ("Overall", 2, 1),
            ("N", 2, 0.5),
            ("S", 1, 0.5),
            ("a", 0, 0.25),
            (None, 0, 0.25),
            ("a", 0, 0.5),
        ],
    )
