"""Tests for the text, number, date, age and record functions. Malformed inputs are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import lit, parse_json, timestamp_seconds

from tallyframe.functions import ages, numbers, records, text
from tallyframe.functions.dates import parse_date, utc_date
from tests.helpers import assert_column_function, day, evaluate


def test_slugify_strips_precomposed_and_combining_accents(spark):
    cases = {
        "Óbitos": "feed_obitos",
        "O\u0301bitos": "feed_obitos",
        "_Testes (rápidos) 2_": "feed_testes_rapidos_2",
        "CASOS-NOVOS ": "feed_casos_novos",
        "???": None,
        "": None,
        None: None,
    }
    assert_column_function(spark, lambda name: text.slugify(name, "feed"), cases)


def test_clean_text_removes_invisible_characters_and_keeps_inner_spaces(spark):
    cases = {
        "\ufeff São\u200b  Paulo\u00a0\t": "São  Paulo",
        " Αθήνα ": "Αθήνα",
        "\n": "",
        None: None,
    }
    assert_column_function(spark, text.clean_text, cases)


def test_field_label_strips_source_only_as_prefix(spark):
    cases = {
        "lab_rapid_TESTS": "Rapid tests",
        "labour_lab_x": "Labour lab x",
        "lab_": "",
    }
    assert_column_function(
        spark, lambda field: text.field_label(field, lit("lab")), cases
    )


def test_natural_key_sorts_digits_numerically(spark):
    names = [
        "post 2",
        "Post 9",
        "post 10",
        "post 10 b3",
        "post 10 b20",
        "post " + "9" * 25,
    ]
    keys = evaluate(spark, text.natural_key, names)
    assert keys == sorted(keys)
    assert keys[0] == "post " + "2".zfill(20)
    assert keys[-1] == names[-1]


def test_search_terms_are_literal_and_ignore_case_and_accents(spark):
    values = ["CLINICA São 1", "Sao (x)", "other", None]

    def found(terms, match_all=False):
        return evaluate(
            spark, lambda value: text.contains_terms([value], terms, match_all), values
        )

    assert found(["são", "clínica"]) == [True, True, False, False]
    assert found(["são", "clínica"], match_all=True) == [True, False, False, False]
    assert found(["(x"]) == [False, True, False, False]


def test_recode_preserves_unknown_codes_unless_default_is_set(spark):
    labels = {"1": "male", "9": None}
    assert_column_function(
        spark,
        lambda code: text.recode(code, labels),
        {"1": "male", "9": None, "7": "7"},
    )
    assert_column_function(
        spark,
        lambda code: text.recode(code, labels, "other"),
        {"7": "other", None: "other"},
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_inputs = ["1e3", "+1", "1.", ".5", "NaN", "12\n", " 1", "٣", "", None]
    assert_column_function(
        spark,
        numbers.parse_number,
        {"-12.50": -12.5, "007": 7.0} | dict.fromkeys(invalid_inputs),
    )


def test_format_plain_decimal_round_trips_exactly(spark):
    values = [0.0, -2.0, 0.1 + 0.2, 12345678.25, 1e22, 1.7e308, 3e-12, None]
    parsed = evaluate(
        spark,
        lambda v: numbers.parse_number(numbers.format_plain_decimal(v)),
        values,
        "double",
    )
    assert parsed == values


def test_finite_or_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, numbers.finite_or_null, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_requires_valid_date_and_exact_format_match(spark):
    valid_inputs = {
        "2020-02-29": "2020-02-29",
        "03/04/2021": "2021-03-04",
        "2021": "2021-01-01",
    }
    invalid_inputs = [
        "2021-02-29",
        "2021-1-01",
        "2021-01-01\n",
        "13/01/2021",
        "0000",
        "21",
        "",
        None,
    ]
    cases = {raw: day(iso) for raw, iso in valid_inputs.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_column_function(
        spark,
        lambda value: parse_date(value, "yyyy-MM-dd", "MM/dd/yyyy", "yyyy"),
        cases,
    )


def test_parse_date_expands_two_digit_years_and_restricts_centuries(spark):
    cases = {
        "790305": day("1979-03-05"),
        "2005": day("2005-01-01"),
        "1899": None,
        "2100": None,
    }
    assert_column_function(
        spark,
        lambda value: parse_date(value, "yyMMdd", "yyyy", centuries=[19, 20]),
        cases,
    )
    with pytest.raises(ValueError, match="century"):
        parse_date("x", "yyMMdd")


def test_utc_date(spark):
    cases = {
        -1: day("1969-12-31"),
        86_399: day("1970-01-01"),
        86_400: day("1970-01-02"),
    }
    assert_column_function(
        spark, lambda seconds: utc_date(timestamp_seconds(seconds)), cases, "long"
    )


def test_age_bands(spark):
    cases = {
        -3.0: "0-9",
        9.0: "0-9",
        10.0: "10-19",
        79.0: "70-79",
        1e30: "80+",
        None: None,
    }
    assert_column_function(spark, ages.age_band, cases, "double")


def test_coded_ages_round_half_to_even(spark):
    hours = {"130": 0, "190": 2, "223": 23, "301": 730, "401": 8766, "500": 876582}
    assert_column_function(
        spark,
        ages.coded_age_hours,
        hours | dict.fromkeys(["600", "40", "4a1", "", None]),
    )
    assert_column_function(
        spark, ages.coded_age_years, {"399": 0, "435": 35, "503": 103, "999": None}
    )


def test_age_ranges(spark):
    infant = ages.AgeRange(0, ages.age_hours(years=1))
    assert ages.age_hours(months=12) == ages.age_hours(years=1) == 8766
    assert_column_function(
        spark, infant.holds, {0: True, 8765: True, 8766: False}, "long"
    )
    assert_column_function(
        spark,
        lambda upper: infant.covers(lit(24), upper),
        {8766: True, 8767: False},
        "long",
    )
    with pytest.raises(ValueError, match="negative"):
        ages.age_hours(days=-1)
    with pytest.raises(ValueError, match="lower bound"):
        ages.AgeRange(5, 5)


def test_csv_parsing_and_formatting_match_standard_library(spark):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('ab ;,"é\\', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    rows.append(['x"' * 50_000, "after a very long cell"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(rows)
    parsed_rows = evaluate(
        spark,
        lambda line: records.parse_csv_line(line, ";"),
        buffer.getvalue().splitlines(),
    )
    assert parsed_rows == [[cell.strip(" ") for cell in row] for row in rows]
    lines = evaluate(
        spark, lambda row: records.format_csv_line(row, ";"), rows, "array<string>"
    )
    assert [row or [""] for row in csv.reader(lines, delimiter=";")] == rows


def test_parse_csv_line_returns_null_for_malformed_quoting(spark):
    malformed = ['a,"cut off', 'a"b,c', '"a"b,c', ' "a",c']
    assert_column_function(
        spark, lambda line: records.parse_csv_line(line, ","), dict.fromkeys(malformed)
    )


def test_json_must_be_single_object_matching_schema(spark):
    malformed = [
        '{"a": 1',
        '{"a": "1"}',
        "{'a': 1}",
        '{"a": 1} x',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    malformed += [
        '{"a": 1}' + suffix
        for suffix in ('{"a": 2}', " junk }", ",{}", "]}", ",0]}", ",")
    ]
    cases = {'{"a": 1, "b": []} ': True, "{}": True} | dict.fromkeys(malformed, False)
    assert_column_function(
        spark,
        lambda line: records.is_well_formed(
            records.parse_json_object(line, "a double")
        ),
        cases,
    )


def test_json_number_parsing_rejects_strings_and_booleans(spark):
    cases = {
        "2": 2.0,
        "-1.5e2": -150.0,
        '"2"': None,
        "true": None,
        "null": None,
        "[2]": None,
    }
    assert_column_function(
        spark, lambda value: records.json_number(parse_json(value)), cases
    )
    integer_cases = {"9007199254740993": 9007199254740993, "2.5": None, '"2"': None}
    assert_column_function(
        spark, lambda value: records.json_integer(parse_json(value)), integer_cases
    )
