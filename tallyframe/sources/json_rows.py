"""Parse and write the two JSON Lines formats used to exchange facts.

A base row holds all values from one source for a key and date, before locations are canonicalized:
``{"key": {...}, "data": {field: value}, "Real_Date": ..., "source": ...}``.

A fact row has its dimensions at the top level, plus either the same ``data`` map or a ``val``
with a ``field``, which is a single name or a list of names that share the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyframe.functions.dates import parse_date
from tallyframe.functions.records import (
    are_json_strings,
    is_well_formed,
    json_number,
    parse_json_object,
    json_text,
    deduplicate_map_keys,
)
from tallyframe.functions.text import blank_to_null, first_matching_rule, quoted
from tallyframe.operators.rows import with_columns_evaluated_once
from tallyframe.plans.filters import ALL_TIME, Interval

LINES_PER_SHARD = 150_000


def _date_as_string() -> Column:
    return col("real_date").cast("string").alias("Real_Date")


def _aggregate_data_map(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build one ``data`` map per key, date and source. Fields must be unique within each group."""
    data = map_from_entries(sort_array(collect_list(struct("field", "val"))))
    return facts.groupBy(*dimensions, "real_date", "source").agg(data.alias("data"))


def to_base_rows(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Convert aggregated facts, or rows that already have a ``data`` map, to base rows."""
    rows = facts if "data" in facts.columns else _aggregate_data_map(facts, dimensions)
    return rows.select(
        struct(*dimensions).alias("key"), "data", _date_as_string(), "source"
    )


def to_fact_rows(
    rows: DataFrame, dimensions: Sequence[str], nested: bool = False
) -> DataFrame:
    """Convert rows with a ``data`` map to fact rows.

    In the flat format, a row's zero-valued fields are combined into one output line.
    """
    key_columns = [*dimensions, _date_as_string(), "source"]
    if nested:
        return rows.select(*key_columns, "data")

    def make_fact(field: Column, value: Column) -> Column:
        return struct(field.alias("field"), value.alias("val"))

    zero_fields = map_keys(map_filter("data", lambda _, value: value == 0))
    nonzero = map_entries(map_filter("data", lambda _, value: value != 0))
    facts = transform(
        nonzero, lambda entry: make_fact(entry["key"].cast("variant"), entry["value"])
    )
    with_zeros = array_append(
        facts, make_fact(to_variant_object(zero_fields), lit(0.0))
    )
    return rows.select(
        *key_columns, inline(when(size(zero_fields) > 0, with_zeros).otherwise(facts))
    )


def write_json_lines(
    rows: DataFrame, path: str, lines_per_shard: int = LINES_PER_SHARD
) -> None:
    """Write gzipped JSON Lines shards of at most ``lines_per_shard`` lines.

    Gzip is not splittable, so readers need multiple files for parallelism.
    """
    rows.write.option("maxRecordsPerFile", lines_per_shard).json(
        path, compression="gzip"
    )


def _variant_schema(*names: str) -> str:
    return ", ".join(f"{quoted(name)} variant" for name in names)


def parse_base_rows(lines: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Parse the ``line`` column into the dimensions, ``real_date``, ``source`` and ``data``.

    Rejected lines have a ``reason``: ``malformed``, ``bad_date`` or ``no_data``.
    """
    schema = f"""key struct<{_variant_schema(*dimensions)}>, data map<string, double>,
        Real_Date string, source variant"""
    row = col("_row")
    text_fields = {name: row["key"][name] for name in dimensions}
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _row=parse_json_object("line", schema)),
        **{
            name: blank_to_null(text.cast("string"))
            for name, text in text_fields.items()
        },
        real_date=parse_date(row["Real_Date"]),
        source=blank_to_null(row["source"].cast("string")),
        data=map_filter(
            deduplicate_map_keys(row["data"]), lambda _, value: value.isNotNull()
        ),
    )
    is_valid = is_well_formed(row) & are_json_strings(
        [*text_fields.values(), row["source"]]
    )
    return _with_reject_reason(parsed_df, ~is_valid, ALL_TIME)


def parse_fact_rows(
    lines: DataFrame, dimensions: Sequence[str], dates: Interval = ALL_TIME
) -> DataFrame:
    """Parse flat or nested fact rows into the same columns as ``parse_base_rows``.

    Lines dated outside ``dates`` are rejected with the reason ``out_of_range``.
    """
    schema = f"""{_variant_schema(*dimensions, "source")}, Real_Date string,
        field variant, val variant, data map<string, variant>"""
    row = col("_row")
    text_fields = {name: row[name] for name in [*dimensions, "source"]}
    field_list = transform(
        try_variant_get(row["field"], "$", "array<variant>"), json_text
    )
    names = when(size(field_list) > 0, array_distinct(array_compact(field_list))).when(
        json_text(row["field"]) != "", array(row["field"].cast("string"))
    )
    flat_data = map_from_arrays(
        names, array_repeat(json_number(row["val"]), size(names))
    )
    nested_data = transform_values(
        deduplicate_map_keys(row["data"]), lambda _, v: json_number(v)
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _row=parse_json_object("line", schema)),
        **{
            name: blank_to_null(text.cast("string"))
            for name, text in text_fields.items()
        },
        real_date=parse_date(row["Real_Date"]),
        data=map_filter(
            coalesce(flat_data, nested_data), lambda _, value: value.isNotNull()
        ),
    )
    # Tolerate a type mismatch in an unused JSON field, such as a list for ``data``.
    is_malformed = ~is_well_formed(row) & (
        row["field"].isNull() | try_parse_json("line").isNull()
    )
    return _with_reject_reason(
        parsed_df, is_malformed | ~are_json_strings(text_fields.values()), dates
    )


def _with_reject_reason(
    parsed_df: DataFrame, is_malformed: Column, dates: Interval
) -> DataFrame:
    reason = first_matching_rule(
        {
            "malformed": is_malformed,
            "bad_date": col("real_date").isNull(),
            "out_of_range": ~dates.holds(col("real_date")),
            "no_data": col("data").isNull() | (size("data") == 0),
        }
    )
    return parsed_df.withColumn("reason", reason).drop("_row")


def explode_data_map(rows: DataFrame) -> DataFrame:
    """Explode the ``data`` map into one fact per entry, with ``field`` and ``val`` columns."""
    return rows.select("*", explode("data").alias("field", "val")).drop("data")
