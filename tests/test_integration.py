"""Tests for multi-source integration and death record enrichment. Inline inputs are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tallyframe.jobs import deaths, integration
from tallyframe.jobs.feeds import NATIONAL_FEED_COLUMNS
from tallyframe.operators.datasets import row_hash
from tallyframe.queries import all_queries, equivalent_sql, mortality
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.outputs import Output
from tallyframe.sources.tables import text_columns
from tests.helpers import (
    assert_rows,
    connect_duckdb,
    make_fact,
    make_df,
    table,
    read_output_lines,
)

PATH_COLUMNS_SQL = "region, state, district, municipality"


def get_query_sql(name):
    return equivalent_sql(all_queries()[name])


def test_source_reruns_independently_and_failed_run_leaves_datasource_unchanged(
    spark, folder
):
    def make_census_source(population):
        facts = table(
            spark, "indicator_facts", make_fact("2020-01-30", "population", population)
        )
        return integration.census_source(facts)

    def integrate(*sources, day=31):
        run_date = date(2020, 1, day)
        integration.integrate_sources(
            spark, sources, folder, run_date, downloads=["feed"]
        )
        return (
            Datasource(spark, f"{folder}/datasource")
            .read()
            .groupBy("source")
            .sum("val_sum")
        )

    def raise_connection_error(facts):
        raise ConnectionError("The gazetteer is gone")

    reports = [("n", "2020-01-05"), ("nowhere", "2020-01-05"), ("n", "soon")]
    rows = [
        {"region": region, "report_date": report_date, "field": "f", "val": "3"}
        for region, report_date in reports
    ]
    mapping = {"entry_no": 1, "clean_region": "n", "canonical_region": "N"}
    feed = integration.feed_source(
        make_df(spark, text_columns(*NATIONAL_FEED_COLUMNS), rows),
        table(spark, "location_mapping", mapping),
    )
    assert_rows(
        integrate(feed, make_census_source(10), day=30), [("feed", 3), ("census", 10)]
    )
    assert_rows(integrate(make_census_source(20)), [("feed", 3), ("census", 40)])
    with pytest.raises(ConnectionError):
        integrate(make_census_source(99), replace(feed, locate=raise_connection_error))
    assert_rows(integrate(), [("feed", 3), ("census", 40)])

    output = Output(spark, f"{folder}/runs/2020-01-30/feed")
    assert output.version.number == 1
    assert_rows(output.read("unmatched").select("region", "facts"), [("nowhere", 1)])
    assert_rows(output.read("digest").select("field", "facts"), [("feed_f", 1)])
    converted = Output(spark, f"{output.folder}/converted")
    assert_rows(converted.read("rejected_counts"), [("bad_date", 1)])
    assert list(map(json.loads, read_output_lines(*output.paths("download")))) == [
        {
            "source": "feed",
            "field": "feed_f",
            "Real_Date": "2020-01-05",
            "region": "N",
            "val": 3,
        }
    ]
    assert "download" not in Output(spark, f"{folder}/runs/2020-01-30/census")


def causes_by_brute_force(cells, lookup):
    cause_arrays, unmatched_count = [], 0
    for cell, max_codes in zip(cells, (4, 4, 6)):
        raw_codes = (
            (cell or "")
            .replace("*", "", 1)
            .replace(".", "")
            .upper()
            .split("*")[:max_codes]
        )
        codes = [code.strip(" ") for code in raw_codes if code.strip(" ")]
        matches = [
            row for code in codes if (row := lookup.get(code) or lookup.get(code[:3]))
        ]
        unmatched_count += len(codes) - len(matches)
        cause_arrays += [
            [row[i] for row in matches if row[i] is not None] for i in (0, 1)
        ]
        cause_arrays.append([category for row in matches for category in row[2][:4]])
    return (*cause_arrays, unmatched_count)


def test_enriched_records_match_reference_counts_and_cause_lookup(spark, tables):
    ctes, _, _ = get_query_sql("ingest_death_records").partition("\nSELECT axis")
    records = mortality.enrich_death_records(spark, tables)
    with connect_duckdb(tables) as connection:

        def fetch_rows(columns, name, clauses=""):
            return connection.execute(
                f"SELECT {columns} FROM ({get_query_sql(name)}) {clauses}"
            ).fetchall()

        connection.execute(f"""
            CREATE TABLE accepted AS {ctes}
            SELECT * EXCLUDE (real_date) FROM dated WHERE real_date IS NOT NULL;
            CREATE OR REPLACE VIEW death_records AS FROM accepted""")
        lookup_rows = fetch_rows(
            "code, title, parent, categories",
            "build_cause_lookup",
            "ORDER BY list_name",
        )
        lookup = {code: attributes for code, *attributes in reversed(lookup_rows)}
        cause_columns = "coalesce(nullif(linhaa, ''), causabas), linhab, linhaii"
        certificates = connection.execute(
            f"SELECT record_id, {cause_columns} FROM accepted"
        ).fetchall()
        assert_rows(
            records.select("record_id", *records.columns[9:]),
            [
                (record_id, *causes_by_brute_force(cells, lookup))
                for record_id, *cells in certificates
            ],
        )
        for columns, count_column, name, predicate in [
            (
                "real_date, age_group, sex",
                "deaths",
                "ingest_death_records",
                "axis = 'residence'",
            ),
            (
                PATH_COLUMNS_SQL,
                "records",
                "match_municipality_codes",
                "source = 'deaths'",
            ),
            ("occupation", "deaths", "deaths_by_occupation", "true"),
        ]:
            expected = fetch_rows(
                f"{columns}, sum({count_column})",
                name,
                f"WHERE {predicate} GROUP BY ALL",
            )
            assert_rows(records.groupBy(*columns.split(", ")).count(), expected)


def test_enrichment_reports_rejected_records_and_unmatched_codes(spark, tables, folder):
    rows = [
        (1, "01022020", "000000", "999999999", "*???*"),
        (2, "never", None, None, "*!!!"),
    ]
    schema = f"record_id long, {text_columns('dtobito', 'codmunres', 'ocup', 'linhab')}"
    certificates = deaths.union_layouts(make_df(spark, schema, rows))
    lookups = table(spark, "code_lists"), table(spark, "gazetteer")
    output = deaths.enrich_death_records(certificates, *lookups, folder)
    assert_rows(
        output.read("rejected").select("record_id", "reason"), [(2, "bad_date")]
    )
    assert_rows(
        output.read("unmatched_codes"),
        [
            ("cause", "???", 1),
            ("occupation", "999999999", 1),
            ("municipality", "000000", 1),
        ],
    )


def test_facts_are_written_once_and_clustered_by_location(
    spark, folder, executed_steps
):
    reports = [
        make_fact("2020-01-01", "population", 1, region=f"r{n % 16}", facility=str(n))
        for n in range(320)
    ]
    census = integration.census_source(table(spark, "indicator_facts", *reports))
    datasource = integration.integrate_sources(
        spark, [census], folder, date(2020, 1, 10)
    )
    assert not [step for step in executed_steps() if "staged-" in step]
    assert_rows(
        datasource.read().groupBy("val_count", "val_sum").count(), [(20, 20, 160)]
    )
    output = Output(spark, f"{folder}/runs/2020-01-10/census")
    facts = output.read("facts")
    assert facts.select("region", "_metadata.file_path").distinct().count() < 2 * 16
    hashes = [
        hash_value for (hash_value,) in facts.select(row_hash(facts.columns)).collect()
    ]
    assert output.notes["fingerprint"] == f"3200:{sum(map(int, hashes))}"
