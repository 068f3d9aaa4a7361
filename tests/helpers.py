"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import gzip
import io
import json
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sources.tables import SCHEMAS

day = date.fromisoformat


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing keys become null; dates may be ISO strings."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if struct_type[name].dataType.typeName() == "date" and isinstance(
                value, str
            ):
                record[name] = day(value)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark: SparkSession, name: str, *rows: tuple | Mapping) -> DataFrame:
    """Build a DataFrame with the schema of the named deployment table."""
    return make_df(spark, SCHEMAS[name], rows)


def make_fact(
    real_date: str | date, field: str, val: float, source: str = "s", **dimensions
) -> dict:
    """Build an ``indicator_facts`` row."""
    return {
        "real_date": real_date,
        "field": field,
        "val": val,
        "source": source,
        **dimensions,
    }


def make_alert(alert_id: int, time_granularity: str, **overrides) -> dict:
    """Build an ``alert_definitions`` row that by default fires when field ``a`` is above 0."""
    defaults = {
        "user_id": 1,
        "title": "",
        "left_field": "a",
        "checks": [("THRESHOLD", ">", 0)],
        "filters": [],
    }
    return (
        {"alert_id": alert_id, "time_granularity": time_granularity}
        | defaults
        | overrides
    )


def make_catalog(spark: SparkSession, **definitions) -> DataFrame:
    """Build a catalog from strings (formulas), field lists (composites) or dicts (any entry)."""

    def to_entry(definition):
        if isinstance(definition, list):
            return {
                "kind": "COMPOSITE",
                "children": [{"field": name} for name in definition],
            }
        return (
            definition
            if isinstance(definition, dict)
            else {"kind": "FORMULA", "formula": definition}
        )

    return table(
        spark,
        "indicator_catalog",
        *[{"indicator_id": n} | to_entry(d) for n, d in definitions.items()],
    )


def make_lines_df(spark: SparkSession, files: Mapping[str, list]) -> DataFrame:
    """Build a DataFrame of numbered file lines, serializing non-string lines as JSON."""
    rows = [
        (path, line_no, line if isinstance(line, str) else json.dumps(line))
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(spark, "file_path string, line_no bigint, line string", rows)


def _sort_key(value: object) -> tuple:
    if isinstance(value, Mapping):
        value = sorted(value.items())
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = (
        map(tuple, actual.collect()) if isinstance(actual, DataFrame) else actual
    )
    actual_rows = sorted(actual_rows, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected):
        assert left == right or _values_match(
            left, right
        ), f"Found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(
        *(
            zip(*(column.to_pylist() for column in t.columns))
            for t in (actual, expected)
        )
    )


def _column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            (
                f"list<{column.type.value_type}>"
                if pa.types.is_list(column.type)
                else str(column.type)
            ),
        )
        for column in arrow_table.schema
    ]


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"position int, x {data_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("position", function(col("x"))).collect())
    ]


def assert_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    cases: Mapping,
    data_type: str = "string",
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_output_lines(*folders: str) -> list[str]:
    """Read all lines from the plain or gzipped part files that Spark wrote to these folders."""
    files = sorted(path for folder in folders for path in Path(folder).glob("part-*"))
    contents = (
        gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        for p in files
    )
    return [line for content in contents for line in content.decode().splitlines()]
