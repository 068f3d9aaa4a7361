"""Tests for publishing, comparing, merging and the nightly run. The feed rows are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.jobs import derive, indexing, nightly, runs
from tallyframe.jobs.common import BadInputError
from tallyframe.operators import datasets, reshape
from tallyframe.plans.filters import Interval
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.outputs import Output
from tests.helpers import (
    assert_rows,
    make_fact,
    make_df,
    make_lines_df,
    table,
    read_output_lines,
)

FEED = """region,state,district,municipality,sex,age_group,report_date,field,val
n,,,,,,2020-01-05,Cases,1
n,,,,,,2020-01-05,Cases,2
north,,,,,,2020-01-05,Cases,4
nowhere,,,,,,2020-01-05,Cases,8
n,,,,,,soon,Cases,16
"""


@pytest.fixture
def mapping(spark):
    entries = [
        {"entry_no": n, "clean_region": name, "canonical_region": "N"}
        for n, name in enumerate(["n", "north"])
    ]
    return table(spark, "location_mapping", *entries)


def test_nightly_run_resumes_after_failed_stage(
    spark, tmp_path, folder, mapping, monkeypatch
):
    def refresh(input_path):
        return nightly.nightly_refresh(
            spark, input_path, mapping, folder, date(2020, 2, 1)
        )

    def raise_connection_error(*args):
        raise ConnectionError("The cluster is gone")

    (tmp_path / "feed.csv").write_text(FEED)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(nightly, "publish_facts", raise_connection_error)
        refresh(f"{tmp_path}/feed.csv")
    assert Datasource(spark, f"{folder}/datasource").version.number == 0

    for _ in range(2):
        datasource = refresh("finished stages don't read their input again")
        assert datasource.version.number == 1
        assert_rows(
            datasource.read().select("region", "val_count", "val_sum", "val_min"),
            [("N", 2, 7, 3)],
        )
    run_dir = f"{folder}/runs/2020-02-01"
    assert_rows(
        Output(spark, f"{run_dir}/canonicalize").read("unmatched").select("region"),
        [("nowhere",)],
    )
    assert_rows(
        Output(spark, f"{run_dir}/publish").read("fields"), [("feed_cases", "Cases")]
    )


def test_unchanged_input_is_republished_only_if_forced(spark, folder):
    rows = [
        make_fact("2020-01-01", "f", 1, region="x"),
        make_fact("2020-01-02", "f", 2),
    ]
    changed_rows = [make_fact("2020-01-01", "f", 1, state="x"), rows[1]]

    def publish(facts, **options):
        return indexing.publish_facts(
            table(spark, "indicator_facts", *facts),
            Datasource(spark, folder),
            **options,
        )

    assert publish(rows)
    assert not publish(reversed(rows))
    assert publish(rows, force=True)
    assert publish(changed_rows)
    assert publish(changed_rows, dates=Interval(date(2020, 1, 2)))
    assert Datasource(spark, folder).read().count() == 1


def test_indexes_all_fact_formats_and_rejects_invalid_rows(spark, folder):
    variants = [
        {"field": "a", "val": 1, "data": {"ignored": 1}},
        {"field": ["a", "b", "b", None], "val": 0},
        {"field": "", "data": {"a": 2, "text": "3", "none": None}},
        {"field": "a", "val": "4"},
        {"field": "a", "val": 8, "Real_Date": "1970-01-01"},
    ]
    rows = [{"Real_Date": "2020-01-01"} | variant for variant in variants]
    duplicate_key_json = '{"Real_Date": "2020-01-01", "data": {"b": 1, "b": 5}}'
    lines = make_lines_df(spark, {"facts": [*rows, '{"Real_Da', duplicate_key_json]})
    datasource = indexing.index_fact_files(
        lines, folder, [], Interval(date(1979, 1, 1))
    )
    assert_rows(
        datasource.read().select("field", "val_count", "val_sum"),
        [("a", 3, 3), ("b", 2, 5)],
    )
    rejected = (
        Output(spark, f"{folder}/report").read("rejected").select("line_no", "reason")
    )
    assert_rows(rejected, [(4, "no_data"), (5, "out_of_range"), (6, "malformed")])


def test_record_run_is_idempotent(spark, folder, mapping):
    row = {
        "key": {"region": "n"},
        "data": {"a": 1},
        "Real_Date": "2020-01-01",
        "source": "s",
    }
    for day_of_month in (1, 2, 2):
        run_time = datetime(2020, 1, day_of_month, tzinfo=UTC)
        assert (
            runs.record_run(
                make_lines_df(spark, {"rows": [row]}), mapping, folder, run_time
            ).count()
            == 2
        )
    assert Output(spark, folder).read("history").count() == 4


def test_new_rows_preserves_duplicates(spark, folder):
    schema = "name string, tags array<string>, val double"
    previous = make_df(spark, schema, [(None, ["a", "b"], 1)])
    added = [("", ["a", "b"], 1), (None, ["b", "a"], 1), *[("hot", None, 2)] * 100_001]
    current = make_df(spark, schema, [(None, ["a", "b"], 1)] * 3 + added)
    output = runs.compare_runs(previous, current, folder)
    assert_rows(output.read("new_rows"), added)
    assert output.read("summary").where("summary = 'count'").first()["val"] == "100003"
    assert len(read_output_lines(*output.paths("sample"))) == 101
    assert "summary" not in runs.compare_runs(previous.limit(0), previous, folder)


def test_union_handles_schema_drift_using_latest_column_order(spark):
    old = make_df(spark, "uf string, gone int", [("a", 1)])
    new = make_df(spark, "n int, state string", [(2, "b")])
    assert_rows(
        datasets.union_sources([old, new], {"uf": "state"}),
        [(2, "b", None), (None, "a", 1)],
    )
    assert_rows(datasets.union_distinct([new, new]), [(2, "b")])


def test_merge_rejects_shared_fields_unless_allowed(spark, folder):
    dated = table(
        spark,
        "indicator_facts",
        make_fact("2020-01-01", "f", 1, "a"),
        make_fact("2020-01-01", "f", 2, "b", state=""),
    )
    undated = table(
        spark,
        "indicator_facts",
        make_fact("1999-01-01", "g", 5),
        make_fact("1999-01-01", "g", 7, state="x"),
    )
    with pytest.raises(BadInputError, match="Field f"):
        derive.merge_sources(dated, undated, folder, ["state"])
    output = derive.merge_sources(
        dated, undated, folder, ["state"], allow_shared_fields=True
    )
    assert_rows(
        output.read("merged").select("field", "val", "source_count"),
        [("f", 3, 2), ("g", 5, 1)],
    )
    assert_rows(output.read("shared_fields"), [("f", ["a", "b"])])
    assert_rows(output.read("places_without_dates"), [("x",)])


def test_resampling_in_place_preserves_reported_facts(spark, folder):
    facts = table(spark, "indicator_facts", make_fact("2020-01-01", "beds", 3))
    for _ in range(2):
        output = derive.resample_source(
            facts, folder, ["beds"], ["state"], date(2020, 1, 10)
        )
        facts = output.read("facts")
        assert (
            output.read("reported").count(),
            facts.agg(F.sum("val")).first()[0],
        ) == (1, 30)


def test_explode_risk_factors_requires_unambiguous_numeric_json(spark):
    valid_json = '{"a": -0.5, "a__MEAN": 0.0625, "b": 0, "b__VALUE": 3, "c__MEAN": 1}'
    rows = [
        (1, valid_json),
        (1, valid_json),
        (1, ""),
        (2, valid_json),
        (2, "{}"),
        (3, '{"a": "1"}'),
        (4, '{"a": 1, "b'),
        (None, valid_json),
    ]
    factors = reshape.explode_risk_factors(
        make_df(spark, "id int, blob string", rows), "id", "blob"
    )
    assert_rows(
        factors, [(1, "a", 0.5, "Negative", None, 0.062), (1, "b", 0, "None", 3, None)]
    )


def test_new_rows_preserves_added_columns(spark):
    previous = make_df(spark, "a int, gone int", [(1, 0), (None, 0)])
    current = make_df(
        spark, "added int, a int", [(5, 1), (6, None), (7, 2), (7, 2), (8, 2)]
    )
    assert_rows(datasets.new_rows(previous, current), [(7, 2), (7, 2), (8, 2)])


def make_facility_facts(spark, num_facts, num_facilities):
    rows = [
        (date(2020, 1, 5), "a", str(n % num_facilities), float(n))
        for n in range(num_facts)
    ]
    return make_df(
        spark, "real_date date, field string, facility string, val double", rows
    )


def test_high_cardinality_facts_are_shuffled_once(
    spark, folder, executed_steps, monkeypatch
):
    monkeypatch.setattr(
        "tallyframe.sources.datasource.FACTS_PER_TASK", 250, raising=False
    )
    facts = make_facility_facts(spark, 1000, 990)
    datasource = Datasource(spark, folder)
    indexing.publish_facts(facts, datasource, key=["real_date", "field", "facility"])
    shuffles = [step for step in executed_steps() if step.startswith("Exchange")]
    assert (
        len([step for step in shuffles if "facility" in step or "month" in step]) == 1
    )
    assert len(datasource.read().inputFiles()) == 4
    values_by_facility = {str(n): range(n, 1000, 990) for n in range(990)}
    assert_rows(
        datasource.read().drop("real_date", "field", "month"),
        [
            (name, len(values), sum(values), min(values), max(values))
            for name, values in values_by_facility.items()
        ],
    )


def test_low_cardinality_facts_are_aggregated_before_shuffle(
    spark, folder, executed_steps
):
    facts = make_facility_facts(spark, 1000, 1)
    datasource = Datasource(spark, folder)
    indexing.publish_facts(facts, datasource, key=["real_date", "field", "facility"])
    assert not [step for step in executed_steps() if "rangepartitioning" in step]
    assert_rows(datasource.read().select("val_count", "val_max"), [(1000, 999)])
