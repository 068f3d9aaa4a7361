"""Tests for distribution statistics and data quality scores against directly computed values."""

import random
from datetime import date

import numpy as np
import pytest

from tallyframe.operators import quality, statistics
from tallyframe.plans.filters import Interval, equals
from tests.helpers import assert_rows, make_fact, make_df, table


def points(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, "name string, v double", rows)


def test_series_stats_are_exact_when_group_spans_partitions(spark, many_small_tasks):
    rng = random.Random(3)
    groups = {
        "hot": [rng.gauss(1e6, 5) for _ in range(900)],
        "ties": [rng.choice([0, 0, 1, 7]) for _ in range(200)],
        None: [0.1] * 3,
        "single": [-2],
    }
    expected = [
        (
            name,
            len(values),
            np.count_nonzero(values),
            np.mean(values),
            np.var(values),
            *np.quantile(values, [0.25, 0.5, 0.75]),
        )
        for name, values in groups.items()
    ]
    stats_df = statistics.series_stats(
        points(spark, groups | {"empty": [None]}), "v", ["name"]
    )
    assert_rows(
        stats_df.select(
            "name", "points", "nonzero", "mean", "variance", *statistics.QUARTILES
        ),
        expected,
    )


def test_global_quantile_is_exact_across_partitions(spark, many_small_tasks):
    values = random.Random(4).choices(range(300), k=700)
    distribution_df = statistics.distribution(points(spark, {"x": values}), "v")
    actual_df = distribution_df.agg(statistics.quantile(0.37))
    assert_rows(actual_df, [(np.quantile(values, 0.37),)])


def test_box_plot_uses_observed_values_without_interpolation(spark):
    points_df = points(
        spark, {"eight": [1, 2, 3, 4, 5, 6, 7, 100], "three": [5, 1, 90], "one": [4]}
    )
    assert_rows(
        statistics.box_plot(points_df, "v", ["name"]),
        [
            ("eight", 8, 1, 3, 5, 7, 7, 1),
            ("three", 3, 1, 1, 5, 90, 90, 0),
            ("one", 1, 4, 4, 4, 4, 4, 0),
        ],
    )
    assert_rows(
        statistics.box_plot_outliers(points_df, "v", ["name"]),
        [("eight", 100, 3, 5, 7)],
    )


def test_violin_bins_skip_constant_and_small_groups(spark):
    points_df = points(
        spark, {"eight": [1, 2, 3, 4, 5, 6, 7, 100], "flat": [2] * 9, "tiny": [1, 2, 3]}
    )
    bins_df = statistics.violin_bins(points_df, "v", ["name"])
    assert_rows(bins_df, [("eight", 0, 0, 1), ("eight", 1, 6, 4), ("eight", 2, 1, 7)])


def test_linear_fit_is_null_for_constant_x_and_r2_is_null_for_constant_y(spark):
    rows = [
        ("upright", 1, 1),
        ("upright", 1, 2),
        ("level", 1, 5),
        ("level", 2, 5),
        ("level", 3, None),
    ]
    fit_df = statistics.linear_fit(
        make_df(spark, "name string, x double, y double", rows), "x", "y", ["name"]
    )
    expected = [
        ("upright", False, 2, None, None, None),
        ("level", False, 2, 0, 5, None),
    ]
    assert_rows(fit_df.where("NOT is_total"), expected)


@pytest.mark.parametrize("base", [0, 0.1, 1e12])
def test_outlier_thresholds_are_inclusive(spark, base):
    groups = {
        "two": [base] * 4 + [base + 1],
        "three": [base] * 9 + [base - 1],
        "flat": [base] * 7,
    }
    counts_df = statistics.count_outliers(points(spark, groups), "v", ["name"])
    assert_rows(
        counts_df.select("name", "moderate", "extreme"),
        [("two", 1, 0), ("three", 0, 1), ("flat", 0, 0)],
    )


def create_monthly_report_facts(spark, counts_by_state):
    facts = [
        make_fact(date(2020, month, 1), "f", 0, state=state)
        for state, counts in counts_by_state.items()
        for month, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    return table(spark, "indicator_facts", *facts)


FIVE_MONTHS = Interval(date(2020, 1, 1), date(2020, 6, 1))


def test_quality_scores_for_declining_report_counts(spark):
    facts_df = create_monthly_report_facts(spark, {"a": [10, 10, 8, 8, 4]})
    characteristics = quality.indicator_characteristics(
        facts_df, "state", FIVE_MONTHS
    ).first()
    assert (characteristics["period_days"], characteristics["period_name"]) == (
        30.5,
        "monthly",
    )
    assert characteristics[-3:] == pytest.approx((0.1799, 0.6016, -1.4 / 8), abs=1e-4)
    scores_df = quality.completeness_scores(facts_df, "state", FIVE_MONTHS)
    assert_rows(
        scores_df, [("f", "a", 5, 40, 8, 4, 10, 8, np.std([10, 10, 8, 8, 4]), 3, True)]
    )
    report_df = quality.quality_report(facts_df, "state", FIVE_MONTHS)
    assert_rows(
        report_df, [("f", state, True, 1, 3, 4, "high") for state in ("a", None)]
    )


def test_reporting_periods_are_derived_from_unfiltered_facts(spark):
    facts_df = create_monthly_report_facts(
        spark, {"a": [2, 0, 0, 2, 1], None: [0, 1, 0, 0, 0], "b": [0, 0, 1, 0, 0]}
    )
    scores_df = quality.completeness_scores(
        facts_df, "state", FIVE_MONTHS, equals("state", "a")
    )
    assert_rows(
        scores_df, [("f", "a", 5, 5, 1, 0, 2, 0, np.std([2, 0, 0, 2, 1]), 0, True)]
    )


def test_quality_score_is_zero_with_too_few_periods(spark):
    report_df = quality.quality_report(
        create_monthly_report_facts(spark, {"": [3]}), "state", FIVE_MONTHS
    )
    assert_rows(report_df, [("f", None, False, 0, 0, 0, "very_low")])


def test_open_ended_interval_requires_as_of_date(spark):
    rows = [make_fact(date(2020, month, 1), "f", 1) for month in range(1, 13)]
    facts_df = table(spark, "indicator_facts", *rows)
    interval = Interval(date(2020, 1, 1))
    for report_fn in (quality.quality_report, quality.indicator_characteristics):
        with pytest.raises(ValueError, match="as_of"):
            report_fn(facts_df, "state", interval)
    report_df = quality.quality_report(
        facts_df, "state", interval, as_of=date(2020, 12, 2)
    )
    assert_rows(report_df.select("grade"), [("very_high",)])
