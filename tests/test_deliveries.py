"""Tests for CSV deliveries. All edge-case and corrupt inputs are synthetic."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, substring_index, xxhash64

from tallyframe.functions.records import ends_open
from tallyframe.jobs.common import BadInputError
from tallyframe.jobs.deliveries import merge_deliveries, read_merged, load_delivery
from tallyframe.sources import lines, stitching
from tallyframe.sources.delimited import read_csv, read_delivery
from tallyframe.sources.deliveries import LATIN_1, UTF_8, Delivery
from tallyframe.sources.outputs import Output
from tests.helpers import assert_rows, read_output_lines

UTF8_BOM = "\ufeff".encode()


def land(folder, files):
    (folder := folder / "landing").mkdir(exist_ok=True)
    for name, content in files.items():
        if name.endswith(".lz4"):
            content = pa.compress(content, "lz4", asbytes=True)
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return f"{folder}/*"


def with_file_basename(df):
    return df.withColumn("file_path", substring_index("file_path", "/", -1))


def test_detects_encoding_delimiter_and_columns_per_file(spark, tmp_path, folder):
    header = ' dose ,name,"a;b;c;d"'
    files = {
        "1 old.csv": "name;dose\r\nSão;1,5\r\n \r\nplain;2".encode("latin-1"),
        "2.csv": f'{header}\n3," Ü; ""q"" "\n4,5" nail,,x,\n{header}\n'.encode(),
        "3.csv": UTF8_BOM + b'name\tdose\ncaf\xc3\xa9\t6\nbad\xff\t7\n"a"b\t8',
        "4.csv.gz": UTF8_BOM + b'name|dose\n"two\nbad\xff"|9\n\xc3\xa9|10\n',
        "5.csv.gz": "name\nné, 11\n".encode("latin-1"),
        "6.csv": b'"wrapped\ntitle",name\nx,y\n',
        "7.csv": b"name,dose\n",
        "8.csv": b"\n\n",
    }
    output = merge_deliveries(spark, land(tmp_path, files), folder)
    assert_rows(
        with_file_basename(output.read("files")).drop("columns"),
        [
            ("1%20old.csv", LATIN_1, ";", 2, 0, 0),
            ("2.csv", UTF_8, ",", 2, 0, 1),
            ("3.csv", UTF_8, "\t", 3, 2, 0),
            ("4.csv.gz", UTF_8, "|", 2, 1, 0),
            ("5.csv.gz", LATIN_1, ";", 1, 0, 0),
            ("6.csv", UTF_8, ",", 1, 0, 0),
            ("7.csv", UTF_8, ",", 0, 0, 0),
        ],
    )
    assert_rows(
        read_merged(output).select("name", "dose", "surplus"),
        [
            *[("São", "1,5", False), ("plain", "2", False), (' Ü; "q" ', "3", False)],
            *[('5" nail', "4", True), ("café", "6", False), ("é", "10", False)],
            *[("né, 11", None, False), ("y", None, False)],
        ],
    )
    assert_rows(
        with_file_basename(output.read("rejected")),
        [
            ("3.csv", b"bad\xff\t7", "undecodable"),
            ("3.csv", b'"a"b\t8', "broken_quoting"),
            ("4.csv.gz", b'"two\nbad\xff"|9', "undecodable"),
        ],
    )
    assert read_output_lines(*output.paths("merged"))[0].startswith(
        "file_path;name;dose;"
    )


def make_edge_case_csv(num_rows):
    rng = random.Random(7)
    fragments = ['"', '""', "\n", "\r\n", ";", '";"', "é", "x", "\n\n", " "]

    def random_cell():
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 9]))) or None

    rows = [(str(i), random_cell(), random_cell()) for i in range(num_rows)]
    rows[num_rows // 2] = ("long", "a line\n" * 2000, 'ends in "\r')
    csv.writer(buffer := io.StringIO(), delimiter=";").writerows(
        [("id", "a", "b"), *rows]
    )
    return rows, buffer.getvalue().encode()


def test_reads_multiline_csv_across_partitions(
    spark, tmp_path, configure, executed_steps
):
    rows, content = make_edge_case_csv(3000)
    pattern = land(tmp_path, {"large.csv": content})
    configure("spark.sql.files.maxPartitionBytes", "3000")
    assert spark.read.text(pattern).rdd.getNumPartitions() > 20
    assert_rows(read_delivery(spark, pattern, ["id", "a", "b"]), rows)
    assert any(
        step.startswith("Window") and "block#" in step for step in executed_steps()
    )
    assert_rows(
        read_csv(spark, pattern, delimiter=";", line_breaks_in_cells=True).select("id"),
        [row[:1] for row in rows],
    )


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_block_boundaries_do_not_affect_records(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr(stitching, "LINES_PER_BLOCK", lines_per_block)
    rows, content = make_edge_case_csv(200)
    bare_quotes = b'a;5" nail;\nb;6" nail;"x\ny"\nc;;\n'
    df = read_delivery(
        spark, land(tmp_path, {"a.csv.gz": content + bare_quotes}), ["id", "a", "b"]
    )
    assert_rows(
        df, [*rows, ("a", '5" nail', None), ("b", '6" nail', "x\ny"), ("c", None, None)]
    )


@pytest.mark.parametrize("blocks", [20, 100])
def test_blocks_per_task_are_bounded_regardless_of_file_size(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(stitching, "LINES_PER_BLOCK", 2)
    lines_df = spark.range(2 * blocks, numPartitions=1).selectExpr(
        "1L AS file_id", "0L AS split", """if(id % 2 = 0, id || ',"a', 'b"') AS text"""
    )
    records = stitching.stitch_records(lines_df, lambda line: ends_open(line, ","), 100)
    assert_rows(records.select("text"), [(f'{2 * n},"a\nb"',) for n in range(blocks)])
    staged_df = spark.read.parquet(*records.inputFiles())
    per_task = [
        count for _, count in staged_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(per_task) == blocks and max(per_task) <= 10


@pytest.mark.parametrize("bytes_per_read", [7, 2**20])
def test_detects_dialects_of_mixed_lz4_and_uncompressed_files(
    spark, tmp_path, folder, monkeypatch, bytes_per_read
):
    monkeypatch.setattr(lines, "BYTES_PER_READ", bytes_per_read)
    rows, content = make_edge_case_csv(100)
    files = {
        "1.csv.lz4": content,
        "2.csv.lz4": "id,a\r\nold,São,surplus".encode("latin-1"),
        "3.csv.lz4": UTF8_BOM + b"a|id\ncaf\xc3\xa9|marked\n\xff|bad\n",
        "4.csv.lz4": b"id\tb\rreturns\tx\r",
        "5.csv.lz4": b"",
        "6.csv.lz4": b"id\n",
        "7.csv": b"b;id\ny;plain\n",
    }
    output = merge_deliveries(spark, land(tmp_path, files), folder)
    assert_rows(
        with_file_basename(output.read("files")).drop("columns"),
        [
            ("1.csv.lz4", UTF_8, ";", 100, 0, 0),
            ("2.csv.lz4", LATIN_1, ",", 1, 0, 1),
            ("3.csv.lz4", UTF_8, "|", 2, 1, 0),
            ("4.csv.lz4", UTF_8, "\t", 1, 0, 0),
            ("6.csv.lz4", UTF_8, ",", 0, 0, 0),
            ("7.csv", UTF_8, ";", 1, 0, 0),
        ],
    )
    assert_rows(
        with_file_basename(output.read("rejected")),
        [("3.csv.lz4", b"\xff|bad", "undecodable")],
    )
    partial_rows = [
        ("old", "São", None),
        ("marked", "café", None),
        ("returns", None, "x"),
    ]
    records = Delivery(spark, f"{tmp_path}/landing").read(["id", "a", "b"])
    assert_rows(
        records.where("reason IS NULL").select("row.*"),
        [*rows, *partial_rows, ("plain", None, "y")],
    )


def test_opens_only_selected_lz4_files_and_raises_on_truncation(spark, tmp_path):
    pattern = land(
        tmp_path, {"whole.lz4": b"a\nb", "cut.lz4": make_edge_case_csv(100)[1]}
    )
    truncated_path = tmp_path / "landing" / "cut.lz4"
    truncated_path.write_bytes(truncated_path.read_bytes()[:200])
    read_lines = lines.make_line_reader(spark, pattern, "\n")
    is_truncated = col("file_id") == xxhash64(lit(f"file:{truncated_path}"))
    assert_rows(read_lines(~is_truncated).select("text"), [("a",), ("b",)])
    with pytest.raises(PySparkException, match="Truncated"):
        read_lines(is_truncated).collect()


def test_record_with_unclosed_quote_is_quarantined_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stitching, "LINES_PER_BLOCK", 100)
    bad_lines = ['1,"open', *(f"{i},x" for i in range(2, 1000))]
    pattern = land(
        tmp_path, {"a.csv": "\n".join(["a,b", "0,fine", *bad_lines]).encode()}
    )
    records = Delivery(spark, pattern, max_record_bytes=2000).read(["b"]).collect()
    assert [row.row.b for row in records if not row.reason] == ["fine"]
    chunks = [
        row.raw.decode().split("\n") for row in records if row.reason == "too_long"
    ]
    assert max(map(len, chunks)) == 100 and sorted(sum(chunks, [])) == sorted(bad_lines)


def test_undecodable_record_raises_or_is_quarantined(spark, tmp_path, folder):
    pattern = land(tmp_path, {"a.csv": UTF8_BOM + b"a,b\n1,\xff\n2,y,surplus\n"})
    with pytest.raises((Py4JJavaError, PySparkException), match="undecodable"):
        read_delivery(spark, pattern, ["a"]).collect()
    with pytest.raises(BadInputError, match="undecodable"):
        load_delivery(spark, pattern, ["a"], folder, stop_on=["undecodable"])
    assert not Output(spark, folder).exists
    assert_rows(load_delivery(spark, pattern, ["a"], folder), [("2",)])
    assert_rows(
        Output(spark, folder).read("files").select("rejected", "with_surplus"), [(1, 1)]
    )


def test_rerun_with_dialect_overrides_replaces_output(spark, tmp_path, folder):
    pattern = land(tmp_path, {"a.csv": "a,b:c\né,1:2\n".encode()})
    merge_deliveries(spark, pattern, folder)
    merge_deliveries(spark, pattern, folder, delimiter=":", encoding=LATIN_1)
    assert_rows(
        read_merged(Output(spark, folder)).drop("file_path"), [("Ã©,1", "2", False)]
    )


def test_handles_cr_line_endings_and_quarantines_utf16(spark, tmp_path, folder):
    files = {
        "a.csv": b'NAME;Dose\rx;1\r"y\rz";2\r',
        "b.csv": b"dose,name\n3,lone\rreturn\n",
        "c.csv": "name,dose\nw,4".encode("utf-16"),
    }
    output = merge_deliveries(spark, land(tmp_path, files), folder)
    merged = read_merged(output).drop("file_path", "surplus")
    assert merged.columns == ["dose", "name"]
    assert_rows(merged, [("1", "x"), ("2", "y\nz"), ("3", "lone\rreturn")])
    assert_rows(output.read("rejected_counts"), [("broken_header", 1)])
