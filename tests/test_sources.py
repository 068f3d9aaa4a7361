"""Tests for file I/O, outputs and datasources. The edge-case inputs are synthetic."""

import gzip
import json
from datetime import date

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, month, raise_error, spark_partition_id
from tallyframe.operators.reshape import explode_risk_factors
from tallyframe.operators.rollup import roll_up
from tallyframe.operators.trees import parse_nodes
from tallyframe.plans.filters import Interval
from tallyframe.sources import delimited, json_rows
from tallyframe.sources.datasource import Datasource, LiveDatasource
from tallyframe.sources.outputs import Output, Run
from tallyframe.sources.versions import ConcurrentWriteError
from tests.helpers import (
    assert_rows,
    day,
    make_fact,
    make_df,
    make_lines_df,
    table,
    read_output_lines,
)

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def failing(df):
    return df.where(raise_error(concat(lit("lost "), "field")).isNull())


def test_plain_gzip_and_lz4_shards_yield_same_rows(spark, tmp_path):
    content = '\ufeffa,b,unused\n"x, ""y""", São ,1\n,007,2\n'.encode()
    (tmp_path / "feed.0.csv").write_bytes(content)
    (tmp_path / "feed.1.csv.gz").write_bytes(gzip.compress(content))
    with pa.output_stream(tmp_path / "more feed.csv.lz4") as stream:
        stream.write(content)
    expected = [(" São ", 'x, "y"'), ("007", None)]
    assert_rows(
        delimited.read_delivery(spark, f"{tmp_path}/feed.*", ["b", "a"]), expected * 2
    )
    assert_rows(
        delimited.read_delivery(spark, f"{tmp_path}/*.lz4", ["b", "a"]), expected
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        delimited.read_delivery(spark, f"{tmp_path}/feed.*", ["a", "c"])


def test_reads_shards_with_different_headers_and_multiline_values(
    spark, tmp_path, configure
):
    (tmp_path / "plain.csv").write_text("a,b\n" + "1,2\n" * 3000)
    (tmp_path / "re ordered [1]%20.csv").write_text("\nextra,b,a\nab,4,3\n")
    (tmp_path / "breaks.csv.gz").write_bytes(
        gzip.compress(b'a,b\r\n"x\ny",5\r\n6,7\r\n')
    )
    (tmp_path / "empty.csv").write_text("")
    configure("spark.sql.files.maxPartitionBytes", "2000")
    df = delimited.read_delivery(spark, f"{tmp_path}/*", ["a", "b"])
    assert_rows(df, [*[("1", "2")] * 3000, ("3", "4"), ("x\ny", "5"), ("6", "7")])
    assert df.where("a = '1'").select(spark_partition_id()).distinct().count() > 3


def test_read_csv_supports_custom_delimiter_and_encoding(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("a;b\nSão;1,5\n".encode("latin-1"))
    df = delimited.read_csv(spark, str(tmp_path), delimiter=";", encoding="ISO-8859-1")
    assert_rows(df, [("São", "1,5")])


def test_read_csv_fails_when_header_order_differs_from_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SPARK_ERRORS):
        delimited.read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    for name, line_count in {"long": 3000, "short": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, line_count + 1))
        )
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = delimited.read_numbered_lines(spark, str(tmp_path))
    assert_rows(
        lines_df.select("line_no", "line"),
        [(n, str(n)) for n in [*range(1, 3001), 1, 2]],
    )


@pytest.mark.parametrize("nested", [False, True])
def test_facts_round_trip_through_both_json_formats(spark, tmp_path, nested):
    facts = [
        ("São", day("2020-01-02"), "s", name, value)
        for name, value in {"a": 0, "b": 0, "c": 2.5}.items()
    ]
    facts.append((None, day("2020-01-03"), "s", "a", -1))
    facts_df = make_df(
        spark,
        "state string, real_date date, source string, field string, val double",
        facts,
    )
    json_rows.write_json_lines(
        json_rows.to_base_rows(facts_df, ["state"]), f"{tmp_path}/base"
    )
    base_df = json_rows.parse_base_rows(
        delimited.read_lines(spark, f"{tmp_path}/base"), ["state"]
    )
    json_rows.write_json_lines(
        json_rows.to_fact_rows(base_df, ["state"], nested), f"{tmp_path}/facts", 1
    )
    parsed_df = json_rows.parse_fact_rows(
        delimited.read_lines(spark, f"{tmp_path}/facts"), ["state"]
    )
    assert_rows(json_rows.explode_data_map(parsed_df).select(*facts_df.columns), facts)
    fields = [
        json.loads(line).get("field") for line in read_output_lines(f"{tmp_path}/facts")
    ]
    assert (["a", "b"] in fields) != nested


@pytest.mark.parametrize(
    "parse", [json_rows.parse_base_rows, json_rows.parse_fact_rows]
)
def test_concatenated_records_and_non_string_dimensions_are_malformed(spark, parse):
    def make_line(state="x", **overrides):
        row = {
            "key": {"state": state},
            "state": state,
            "data": {"a": 1},
            "Real_Date": "2020-01-01",
        }
        return json.dumps(row | overrides)

    valid_lines = [make_line(), make_line(None, source=None), make_line("]}")]
    malformed_lines = [
        make_line() * 2,
        f"{make_line()} junk }}",
        make_line({"x": 1}),
        make_line(7),
        make_line(source=[1]),
    ]
    malformed_lines.append(make_line(field="a", val=1) * 2)
    lines_df = make_lines_df(spark, {"shard": valid_lines + malformed_lines})
    parsed = parse(lines_df, ["state"]).orderBy("line_no").collect()
    assert [row.reason for row in parsed] == [None] * len(valid_lines) + [
        "malformed"
    ] * len(malformed_lines)
    assert [row.state for row in parsed[: len(valid_lines)]] == ["x", None, "]}"]


def test_ignores_non_string_field_names(spark):
    row = {"field": [7, True, "a", ["b"]], "val": 1, "Real_Date": "2020-01-01"}
    assert json_rows.parse_fact_rows(
        make_lines_df(spark, {"shard": [row]}), []
    ).first().data == {"a": 1}


def test_nodes_and_blobs_require_single_valid_json_object(spark):
    node_template = '{"id": %d, "type_id": 1, "name": %s}'
    lines = [
        node_template % (1, '"a"'),
        node_template % (2, '"b"') * 2,
        node_template % (3, "[3]"),
    ]
    assert_rows(
        parse_nodes(make_lines_df(spark, {"nodes": lines})).select("name"), [("a",)]
    )
    blobs_df = make_df(
        spark,
        "id int, blob string",
        enumerate(['{"a":1}', '{"a":1} junk', '{"a":1}{}']),
    )
    assert_rows(explode_risk_factors(blobs_df, "id", "blob").select("id"), [(0,)])


def test_failed_run_keeps_previous_output_current(spark, folder):
    df = make_df(spark, "field string", [("first",)])
    with Run(spark, folder) as run:
        run.write("rows", df)
    with pytest.raises(SPARK_ERRORS), Run(spark, folder) as run:
        run.write("rows", df.union(df))
        run.write("report", failing(df))
    assert_rows(Output(spark, folder).read("rows"), [("first",)])


def test_only_first_concurrent_run_to_commit_is_published(spark, folder):
    with (
        pytest.raises(ConcurrentWriteError),
        Run(spark, folder, by="slow"),
        Run(spark, folder, by="quick"),
    ):
        pass
    assert Output(spark, folder).notes == {"by": "quick"}


def create_rolled_up_facts(spark, *dated_values):
    facts_df = table(
        spark,
        "indicator_facts",
        *[make_fact(real_date, "f", value) for real_date, value in dated_values],
    )
    return roll_up(facts_df, ["real_date", "field"])


def totals(datasource):
    return datasource.read().select(
        month("month"), "val_count", "val_sum", "val_min", "val_max"
    )


def test_merge_yields_one_row_per_key_and_compacts_periodically(spark, folder):
    datasource = LiveDatasource(spark, folder)
    datasource.most_builds = 3
    datasource.merge(
        create_rolled_up_facts(spark, ("2020-01-05", 1), ("2020-02-05", 2))
    )
    initial_partitions = datasource.months
    datasource.merge(
        create_rolled_up_facts(spark, ("2020-02-05", 5), ("2020-03-05", 3))
    )
    assert_rows(
        totals(LiveDatasource(spark, folder)),
        [(1, 1, 1, 1, 1), (2, 2, 7, 2, 5), (3, 1, 3, 3, 3)],
    )
    assert_rows(
        totals(Datasource(spark, folder, version=1)), [(1, 1, 1, 1, 1), (2, 1, 2, 2, 2)]
    )
    datasource.merge(create_rolled_up_facts(spark, ("2020-02-05", 1)))
    assert datasource.months["2020-01-01"] == initial_partitions["2020-01-01"]
    assert_rows(
        totals(Datasource(spark, folder)).where("val_count > 1"), [(2, 3, 8, 1, 5)]
    )


def test_compaction_preserves_totals_and_is_idempotent(spark, folder):
    datasource = Datasource(spark, folder)
    for value in (1, 4):
        datasource.append(
            create_rolled_up_facts(spark, ("2020-01-05", value), ("2020-02-05", value))
        )
    datasource.compact(Interval(date(2020, 2, 20)))
    assert_rows(totals(datasource), [(1, 1, 1, 1, 1), (1, 1, 4, 4, 4), (2, 2, 5, 1, 4)])
    compacted_partition = datasource.months["2020-02-01"]
    datasource.compact(fewest_builds=2)
    assert datasource.months["2020-02-01"] == compacted_partition
    for _ in range(2):
        datasource.compact()
        assert_rows(totals(datasource), [(1, 2, 5, 1, 4), (2, 2, 5, 1, 4)])


def test_failed_build_keeps_previous_version_current(spark, folder):
    with pytest.raises(FileNotFoundError):
        Datasource(spark, folder).read()
    Datasource(spark, folder).replace(create_rolled_up_facts(spark, ("2020-01-05", 1)))
    with pytest.raises(SPARK_ERRORS):
        Datasource(spark, folder).replace(
            failing(create_rolled_up_facts(spark, ("2020-01-05", 2)))
        )
    assert_rows(totals(Datasource(spark, folder)), [(1, 1, 1, 1, 1)])
    Datasource(spark, folder).replace(create_rolled_up_facts(spark))
    assert_rows(totals(Datasource(spark, folder)), [])
