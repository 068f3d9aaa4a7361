"""End-to-end CLI tests, from raw files to a datasource. All file contents are synthetic."""

from tallyframe.cli import main
from tallyframe.jobs.deliveries import read_merged
from tallyframe.jobs.feeds import NATIONAL_FEED_COLUMNS
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.outputs import Output
from tallyframe.sources.tables import table_path
from tests.helpers import make_alert, assert_rows, make_fact, table


def test_each_command_reads_previous_command_output(spark, tmp_path):
    entry = {
        "entry_no": 1,
        "clean_state": "a",
        "canonical_region": "N",
        "canonical_state": "A",
    }
    table(spark, "location_mapping", entry).write.parquet(
        table_path(tmp_path, "location_mapping")
    )
    table(spark, "gazetteer").write.parquet(table_path(tmp_path, "gazetteer"))
    (tmp_path / "one.csv").write_text(
        "date,state,facility,*field_Beds\n2020-01-01,a,Post 1,3\n"
    )
    (tmp_path / "two.csv").write_text(
        "*field_beds;facility;state;date\n4;Post 1;a;2020-01-01\n"
    )

    def get_output_path(stage, name):
        return Output(spark, f"{tmp_path}/{stage}").paths(name)[0]

    main(["uploads", f"{tmp_path}/*.csv", f"{tmp_path}/base"])
    main(
        [
            "canonicalize",
            get_output_path("base", "base_rows"),
            str(tmp_path),
            f"{tmp_path}/facts",
        ]
    )
    main(
        [
            "index",
            get_output_path("facts", "shards"),
            f"{tmp_path}/index",
            "--dates",
            "2020-01-01/2020-01-01",
        ]
    )
    main(["compact", f"{tmp_path}/index/datasource"])
    stored = Datasource(spark, f"{tmp_path}/index/datasource").read()
    assert_rows(
        stored.select("region", "facility", "field", "val_sum"),
        [("N", "Post 1", "upload_beds", 7)],
    )


def test_nightly_feed_triggers_alert(spark, tmp_path, folder):
    rows_by_table = {
        "location_mapping": [
            {"entry_no": 1, "clean_state": "a", "canonical_state": "A"}
        ],
        "alert_definitions": [
            make_alert(1, "week", left_field="feed_fever", dimension_name="state")
        ],
        "alert_notifications": [],
    }
    for name, rows in rows_by_table.items():
        table(spark, name, *rows).write.parquet(table_path(tmp_path, name))
    (tmp_path / "feed.csv").write_text(
        ",".join(NATIONAL_FEED_COLUMNS) + "\n,a,,,,,2020-01-01,Fever,3"
    )
    run_date_args = ["--run-date", "2020-01-02"]
    main(["nightly", f"{tmp_path}/feed.csv", str(tmp_path), folder, *run_date_args])
    main(
        [
            "alerts",
            f"{folder}/datasource",
            str(tmp_path),
            f"{folder}/alerts",
            *run_date_args,
        ]
    )
    stored = Output(spark, f"{folder}/alerts/notifications").read("notifications")
    assert_rows(
        stored, [(1, 1, "A", "2019-12-30/2020-01-02", "2020-01-02", "3.0", None)]
    )


def test_deaths_are_aggregated_across_old_and_new_schemas(spark, tmp_path, folder):
    (tmp_path / "old.csv").write_text("dataobito,munires,sexo\n960102,530010,1\n")
    (tmp_path / "new.csv").write_text("sexo,dtobito,codmunres\n1,02011996,530010\n")
    main(["deaths", f"{tmp_path}/old.csv", f"{tmp_path}/new.csv", folder])
    counts = (
        Output(spark, folder)
        .read("counts")
        .select("axis", "municipality_code", "deaths")
    )
    assert_rows(counts, [("residence", "530010", 2), ("occurrence", None, 2)])


def test_integrates_only_selected_source(spark, data_dir, folder):
    tables_dir = str(data_dir / "sf0.001")
    main(
        ["integrate", tables_dir, folder, "--run-date", "2021-12-31", "--only", "feed"]
    )
    stored = Datasource(spark, f"{folder}/datasource").read()
    assert_rows(stored.select("source").distinct(), [("feed",)])


def test_files_are_merged_and_facts_refreshed(spark, tmp_path, folder):
    (tmp_path / "old.csv").write_bytes("a;b\nSão;1\n".encode("latin-1"))
    (tmp_path / "very new.csv").write_text("b,a\n2,São\n")
    main(["merge", f"{tmp_path}/*.csv", folder])
    assert_rows(
        read_merged(Output(spark, folder)).select("a", "b"),
        [("São", "1"), ("São", "2")],
    )

    table(spark, "indicator_facts", make_fact("2020-01-01", "f", 3)).write.parquet(
        f"{tmp_path}/facts"
    )
    main(["refresh", f"{tmp_path}/facts", f"{tmp_path}/datasource"])
    assert_rows(
        Datasource(spark, f"{tmp_path}/datasource").read().select("val_sum"), [(3,)]
    )
