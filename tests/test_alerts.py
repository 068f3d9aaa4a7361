"""Tests for alerts and notifications."""

from datetime import date

from pyspark.sql.functions import col, explode, lit, sequence

from tallyframe.functions.calendars import MONTH
from tallyframe.jobs import alerts as jobs
from tallyframe.operators.alerts import Alerts, check_calculations
from tallyframe.operators.notifications import get_latest_notifications
from tallyframe.plans.calculations import Formula
from tallyframe.plans.query import sums
from tallyframe.sources.outputs import Output
from tests.helpers import make_alert, assert_rows, day, make_fact, table

TODAY = date(2020, 3, 10)


def check(spark, folder, facts, *alerts):
    return jobs.check_alerts(
        table(spark, "indicator_facts", *facts),
        table(spark, "alert_definitions", *alerts),
        folder,
    )


def test_weekly_period_ends_at_later_field_date_and_can_span_months(spark, folder):
    facts = [
        make_fact("2020-02-23", "a", 99),
        make_fact("2020-01-31", "b", 1),
        make_fact("2020-01-30", "a", 2),
        make_fact("2020-02-01", "a", 3),
    ]
    comparative_alert = make_alert(
        1,
        "week",
        right_field="b",
        checks=[("COMPARATIVE", "<", None), ("COMPARATIVE", ">", None)],
    )
    assert_rows(
        check(spark, folder, facts, comparative_alert).read("fired"),
        [(1, "", day("2020-01-27"), 2, day("2020-02-03"), 5, 1)],
    )
    assert_rows(
        check(spark, folder, facts[1:], comparative_alert)
        .read("fired")
        .select("period_end"),
        [(day("2020-02-02"),)],
    )


def test_blank_values_are_included_only_when_dimension_is_filtered(spark, folder):
    facts = [
        make_fact(f"2020-03-0{n}", "a", n, state=state)
        for n, state in enumerate(["x", "x", "x", None], 1)
    ]
    state_alert = make_alert(1, "day", dimension_name="state")
    filtered_alert = make_alert(
        2, "day", dimension_name="state", filters=[("state", ["y"], True)]
    )
    fired = check(spark, folder, facts, state_alert, filtered_alert).read("fired")
    assert_rows(
        fired.select("alert_id", "dimension_value", "reported_val"),
        [(1, "x", 2), (1, "x", 3), (2, "x", 3), (2, "", 4)],
    )


def test_facts_must_match_all_filters(spark, folder):
    facts = [
        make_fact(TODAY, "a", 2**n, state=state)
        for n, state in enumerate(["x", "y", "z", None])
    ]
    filters_by_total = {
        2: [("state", ["x", "y", None], None), ("state", ["y", "z"], False)],
        9: [("state", ["y"], True), ("state", ["z"], True), ("sex", None, True)],
        15: [("unknown", [""], False), ("val", ["1"], True)],
        0: [("unknown", ["x"], False)],
    }
    alerts = [
        make_alert(total, "month", filters=filters)
        for total, filters in filters_by_total.items()
    ]
    fired = check(spark, folder, facts, *alerts).read("fired")
    assert_rows(fired.select("alert_id", "reported_val"), [(2, 2), (9, 9), (15, 15)])


def test_alert_fires_on_formula_result(spark):
    reports = [
        ("2020-02-01", "a", 9, "x"),
        ("2020-03-01", "a", 3, "x"),
        ("2020-03-09", "b", 4, "x"),
        ("2020-03-09", "b", 4, "y"),
        ("2020-04-01", "b", 1, None),
    ]
    facts = table(
        spark,
        "indicator_facts",
        *[make_fact(*report, state=state) for *report, state in reports],
    )
    fields = {"share": Formula("a / b")}
    exceeds_threshold = col("share") > 0.5
    fired = check_calculations(facts, fields, exceeds_threshold, MONTH, ["state"])
    assert_rows(fired, [(day("2020-03-01"), "x", 0.75)])
    assert_rows(
        check_calculations(
            facts, fields | sums("unreported"), exceeds_threshold, MONTH
        ),
        [],
    )


def test_skipped_alerts_are_reported(spark, folder):
    alerts = [
        make_alert(1, "quarter"),
        make_alert(2, "day", right_field="b"),
        make_alert(3, "day", dimension_name="val"),
    ]
    output = check(spark, folder, [make_fact(TODAY, "a", 1)], *alerts)
    assert_rows(
        output.read("skipped").drop("title"),
        [(1, "unsupported_granularity"), (2, "no_data"), (3, "no_data")],
    )
    assert_rows(output.read("fired"), [])


def test_reconcile_notifications_is_idempotent(spark, folder):
    march = "2020-03-01/2020-03-11"
    stored = [
        (1, 1, "same", march, "2020-03-09", "9", None),
        (2, 1, "same", march, "2020-03-09", "2", None),
        (3, 1, "revised", march, "2020-03-09", "nan", None),
        (4, 1, "gone", "other interval", "2020-03-10", "5", None),
        (5, 1, "gone earlier", march, "2020-03-09", "5", None),
        (9, None, None, None, "2020-03-10", None, None),
    ]
    facts = [
        make_fact(TODAY, "a", v, state=state)
        for state, v in {"same": 2, "revised": 1e10 / 3, "new": 1e-5}.items()
    ]
    state_alert = make_alert(1, "month", dimension_name="state")
    fired = check(spark, f"{folder}/check", facts, state_alert).read("fired")
    jobs.import_notifications(table(spark, "alert_notifications", *stored), folder)

    changes = jobs.reconcile_notifications(spark, fired, folder, TODAY)
    statuses = changes.select("status", "stored_id")
    assert_rows(
        statuses, [("unchanged", 2), ("revised", 3), ("stale", 4), ("new", None)]
    )
    stored[2] = (3, 1, "revised", march, "2020-03-09", str(1e10 / 3), None)
    stored[3] = (4, 1, "gone", "other interval", "2020-03-10.deleted", "5", None)
    stored.append((10, 1, "new", march, "2020-03-10", "0.00001", None))
    assert_rows(Output(spark, folder).read("notifications"), stored)

    assert_rows(
        jobs.reconcile_notifications(spark, fired, folder, TODAY).select("status"),
        [("unchanged",)] * 3,
    )
    assert Output(spark, folder).version.number == 2


def test_date_with_only_stale_notifications_counts_as_latest(spark):
    dates = ["2020-03-09", "2020-03-10.deleted", "2020-13-01", None]
    stored = table(
        spark,
        "alert_notifications",
        *[
            {"notification_id": n, "alert_id": 1, "generation_date": d}
            for n, d in enumerate(dates)
        ],
    )
    definitions = table(spark, "alert_definitions", make_alert(1, "day"))
    assert get_latest_notifications(stored, definitions).count() == 0
    assert get_latest_notifications(stored, definitions, date(2020, 3, 9)).count() == 1
    assert (
        get_latest_notifications(
            stored, definitions, date(2020, 3, 9), alert_ids=[2]
        ).count()
        == 0
    )


def test_changed_notification_rewrites_only_its_month_partition(spark, folder):
    intervals = ["2020-01-01/2020-02-01", "2020-03-01/2020-03-11", None]
    stored = [
        (n, 1, "", interval, "2020-03-09", "1", None)
        for n, interval in enumerate(intervals)
    ]
    before = jobs.import_notifications(
        table(spark, "alert_notifications", *stored), folder
    )
    fired = check(
        spark, f"{folder}/check", [make_fact(TODAY, "a", 2)], make_alert(1, "month")
    ).read("fired")
    jobs.reconcile_notifications(spark, fired, folder, TODAY)
    after = Output(spark, folder)
    (new_path,) = set(after.paths("notifications")) - set(before.paths("notifications"))
    assert_rows(spark.read.parquet(new_path).select("notification_id"), [(1,)])
    assert_rows(
        after.read("notifications").selectExpr("double(reported_val)"),
        [(1,), (2,), (1,)],
    )


def test_inserts_first_notification_into_empty_table(spark, folder):
    jobs.import_notifications(table(spark, "alert_notifications"), folder)
    fired = check(
        spark, f"{folder}/check", [make_fact(TODAY, "a", 2)], make_alert(1, "month")
    ).read("fired")
    jobs.reconcile_notifications(spark, fired, folder, TODAY)
    assert_rows(
        Output(spark, folder).read("notifications").select("notification_id"), [(1,)]
    )


def test_scales_to_many_alerts_and_fields(spark, folder):
    ids = explode(sequence(lit(0), lit(50_000)))
    facts = table(spark, "indicator_facts", make_fact(TODAY, "a", 1)).withColumn(
        "n", ids
    )
    definitions = table(spark, "alert_definitions", make_alert(0, "month"))
    definitions = definitions.withColumn("alert_id", ids)
    output = jobs.check_alerts(
        facts.withColumn("field", col("n").cast("string")),
        definitions.withColumn("left_field", col("alert_id").cast("string")),
        folder,
    )
    assert output.read("fired").count() == 50_001


def test_large_filter_is_split_into_small_buckets(spark):
    filter_values = [str(n) for n in range(0, 1200, 2)]
    definitions = [
        make_alert(
            alert_id,
            "month",
            dimension_name="state",
            filters=[("state", filter_values, bool(alert_id))],
        )
        for alert_id in (0, 1)
    ]
    rows = [make_fact("2020-03-01", "a", 1, state=str(n)) for n in range(200)]
    facts = table(spark, "indicator_facts", *rows)
    alerts = Alerts(table(spark, "alert_definitions", *definitions), facts.schema)
    periods = alerts.periods(alerts.latest_dates(facts))
    fired = alerts.fired(facts, periods).select("alert_id", "dimension_value")
    assert_rows(fired, [(n % 2, str(n)) for n in range(200)])
    include_row, exclude_row = periods.orderBy("alert_id").collect()
    for buckets in (include_row.only_state, exclude_row.not_state):
        assert sorted(value for bucket in buckets for value in bucket) == sorted(
            filter_values
        )
        assert max(map(len, buckets)) < 40
