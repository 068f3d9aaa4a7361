"""Tests for ingesting feeds, uploads and line lists. All records and data errors are synthetic."""

import csv
import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import upper

from tallyframe.jobs import deaths, feeds, uploads
from tallyframe.jobs.common import BadInputError
from tallyframe.operators.feeds import (
    FeedConfig,
    aggregate_accepted_facts,
    validate_cells,
    distinct_fields,
)
from tallyframe.operators.uploads import validate_files
from tallyframe.sources.delimited import read_numbered_lines
from tallyframe.sources.tables import text_columns
from tests.helpers import assert_rows, day, make_df, make_lines_df, read_output_lines

FEED = FeedConfig(source="lab", prefix="lab", dimensions=["state"], value_noise="[,%]")
LONG_SCHEMA = text_columns("state", "date", "field", "val")


def read_json_table(output, name):
    return [json.loads(line) for line in read_output_lines(*output.paths(name))]


def test_ingest_feed_publishes_facts_lookups_and_rejected_rows(spark, folder):
    valid = [
        (" São\u200b", "2020-01", "Rapid tests", "1,200"),
        ("São", "01/01/2020", "RAPID-TESTS", "3%"),
    ]
    invalid = {
        "empty_date": ("x", " ", "f", "n/a"),
        "bad_date": ("x", "2021-02-30", "f", "1"),
        "bad_value": ("x", "2020", "???", "n/a"),
        "bad_field": ("x", "2020", "???", None),
        "no_data": ("x", "2020", "f", " % "),
    }
    output = feeds.ingest_feed(
        make_df(spark, LONG_SCHEMA, [*valid, *invalid.values()]), folder, FEED
    )
    assert read_json_table(output, "base_rows") == [
        {
            "key": {"state": "São"},
            "data": {"lab_rapid_tests": 1203},
            "Real_Date": "2020-01-01",
            "source": "lab",
        }
    ]
    assert_rows(
        output.read("rejected"), [(*row, reason) for reason, row in invalid.items()]
    )
    assert_rows(output.read("rejected_counts"), [(reason, 1) for reason in invalid])
    assert_rows(output.read("fields"), [("lab_rapid_tests", "Rapid tests")])
    assert_rows(
        output.read("locations"), [(" São\u200b", "São"), ("São", "São"), ("x", "x")]
    )


def test_distinct_fields_does_not_sort_facts(spark, executed_steps):
    pairs = [
        ("lab_beds", "ward"),
        ("lab_beds", "lab"),
        ("lab_beds", None),
        (None, "lab"),
    ]
    facts = make_df(spark, text_columns("field", "source"), pairs * 50)
    assert_rows(distinct_fields(facts), [("lab_beds", "Beds"), (None, None)])
    *_, first_step = (
        step for step in executed_steps() if "Aggregate" in step or "Sort" in step
    )
    assert first_step.startswith("HashAggregate")


def test_ingest_feed_raises_only_for_stop_on_reasons(spark, folder):
    df = make_df(
        spark, LONG_SCHEMA, [("x", "2020", "f", "1"), ("x", "2020", "f", "n/a")]
    )
    with pytest.raises(BadInputError, match="1 rows were rejected as bad_value"):
        feeds.ingest_feed(df, folder, FEED, stop_on=["bad_value"])
    assert feeds.ingest_feed(df, folder, FEED, stop_on=["bad_date"]).version.number == 1


def get_accepted_facts(df, feed):
    return aggregate_accepted_facts(validate_cells(df, feed), feed).drop(
        "real_date", "source", "input_rows"
    )


def test_wide_feed_with_wildcards_categories_and_multi_valued_dimension(spark):
    schema = text_columns(
        "state", "date", "*field_No. of beds", "*field_Water", "first", "second"
    )
    df = make_df(
        spark,
        schema,
        [("a", "2020", "0", "Well", "x", ""), ("a", "2020", "4", " ", "x", None)],
    )
    feed = replace(
        FEED, count_categories=True, multi_valued={"risks": ["first", "second"]}
    )
    assert_rows(
        get_accepted_facts(df, feed),
        [("a", ["x"], "lab_no_of_beds", 4), ("a", ["x"], "lab_water_well", 1)],
    )


def test_wide_row_is_rejected_only_when_all_values_are_missing(spark, folder):
    schema = text_columns("state", "date", "*field_a", "*field_b")
    df = make_df(
        spark, schema, [("x", "2020", None, "2")] * 2 + [("y", "2020", " ", None)]
    )
    output = feeds.ingest_feed(df, folder, replace(FEED, roll_up=False))
    assert_rows(output.read("rejected"), [("y", "2020", " ", None, "no_data")])
    assert [row["data"] for row in read_json_table(output, "base_rows")] == [
        {"lab_b": 2}
    ] * 2


@pytest.mark.parametrize(("roll_up", "values"), [(True, [0]), (False, [2, -2])])
def test_feed_applies_hooks_excludes_zeros_and_adds_tracer_field(
    spark, roll_up, values
):
    df = make_df(
        spark,
        text_columns("uf", "beds"),
        [("a", "2"), ("a", "-2"), ("b", "0"), ("test", "1")],
    )
    feed = replace(
        FEED,
        field_columns=["beds"],
        constants={"date": "2020"},
        row_hooks=[lambda feed_df: feed_df.where("uf <> 'test'")],
        column_hooks={"uf": upper},
        rename={"uf": "state"},
        exclude_zeros=True,
        tracer_field="seen",
        roll_up=roll_up,
    )
    assert_rows(
        get_accepted_facts(df, feed),
        [("A", "seen", 1), *[("A", "lab_beds", v) for v in values]],
    )


UPLOADS = {
    "2020.csv": [
        "\ufeffdate, state ,*field_Beds,*field_Beds,,Date",
        "2020-01-01,a,3,99",
        '2020-01-01,"cut',
        "soon,a,1,,,,",
    ],
    "2021.csv": ["state;date;*field_Water, source", 'a;2020-01-01;"Rain; ""stored"""'],
    "2019.csv": ["note"],
}


def test_ingest_uploads_uses_per_file_headers(spark, folder):
    output = uploads.ingest_uploads(
        make_lines_df(spark, UPLOADS), folder, dimensions=["state"]
    )
    assert read_json_table(output, "base_rows")[0]["data"] == {
        "upload_beds": 3,
        "upload_water_source_rain_stored": 1,
    }
    assert_rows(
        output.read("rejected").drop("line"),
        [("2020.csv", 3, "broken_quoting"), ("2020.csv", 4, "bad_date")],
    )
    assert_rows(
        output.read("files_without_fields").select("file_path"), [("2019.csv",)]
    )


def test_ingest_uploads_without_files_writes_empty_outputs(spark, tmp_path, folder):
    output = uploads.ingest_uploads(
        read_numbered_lines(spark, f"{tmp_path}/*.csv"), folder
    )
    assert [output.read(name).count() for name in ("facts", "fields", "locations")] == [
        0,
        0,
        0,
    ]
    assert read_json_table(output, "base_rows") == []


def test_merged_csv_column_names_are_case_sensitive(spark, folder):
    output = uploads.merge_files(make_lines_df(spark, UPLOADS), folder)
    assert set(
        map(tuple, csv.reader(read_output_lines(*output.paths("csv")), delimiter=";"))
    ) == {
        ("state", "date", "*field_Water, source", "*field_Beds", "Date", "note"),
        ("a", "2020-01-01", 'Rain; "stored"', "", "", ""),
        ("a", "2020-01-01", "", "3", "", ""),
        ("a", "soon", "", "1", "", ""),
    }
    assert_rows(
        output.read("files"),
        [("2019.csv", 0, 0), ("2020.csv", 3, 1), ("2021.csv", 1, 0)],
    )


def test_validate_files_reports_issues_per_file(spark):
    assert_rows(
        validate_files(
            make_lines_df(spark, UPLOADS | {"broken.csv": ['"date', "x"]}),
            ["date", "state"],
        ),
        [
            ("2019.csv", ["date", "state"], ["note"], 0, 0, 0, 0, 0),
            ("2020.csv", [], ["*field_Beds", "*field_Beds", "Date"], 1, 3, 1, 2, 1),
            ("2021.csv", [], ["*field_Water, source"], 0, 1, 0, 0, 0),
            ("broken.csv", ["date", "state"], [], 0, 1, 0, 1, 0),
        ],
    )


def test_header_is_joined_to_every_line_of_large_file(spark, either_join):
    lines = make_lines_df(
        spark, {"long.csv": ["date", *["2020-01-01", "soon"] * 12_500]}
    )
    assert_rows(
        validate_files(lines, ["date"]), [("long.csv", [], [], 0, 25_000, 0, 0, 12_500)]
    )


def test_death_dates_are_parsed_at_best_available_precision(spark, folder):
    columns = "dtobito dataobito codmunres munires codmunocor muniocor idade sexo lococor idademae"
    rows = [
        {"dtobito": "05032020", "codmunres": "1", "codmunocor": "2"},
        {"dtobito": "00042020"},
        {"dtobito": "00002021"},
        {"dtobito": "01011850", "dataobito": "791300"},
        {"dtobito": "ignorado"},
    ]
    certificates = make_df(spark, text_columns(*columns.split()), rows)
    output = deaths.ingest_death_records(certificates, folder)
    dates = ["2020-03-05", "2020-04-01", "2021-01-01", "1979-01-01"]
    assert_rows(output.read("counts").select("real_date"), zip(map(day, dates * 2)))
    assert_rows(output.read("locations_occurrence"), [("2",), (None,)])
    assert_rows(output.read("rejected").select("dtobito"), [("ignorado",)])
    with pytest.raises(BadInputError):
        deaths.ingest_death_records(certificates.limit(0), folder)
