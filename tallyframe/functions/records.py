"""Column expressions for parsing a CSV record or JSON object from a line of text."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    concat,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    substr,
    transform,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallyframe.functions.text import as_column

CORRUPT_RECORD_COLUMN = "_malformed"
QUOTE = '"'

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_OPEN_QUOTED_CELL_PATTERN = '"(?:[^"]++|"")*+'

# Randomized so that input records cannot collide with or spoof this key.
_ENVELOPE_KEY = f"_{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_csv_line(line: Column | str, delimiter: str) -> Column:
    """Split an RFC 4180 record into space-trimmed cells; null if its quoting is malformed.

    Unlike ``from_csv``, this needs no schema, so files of any layout can be read in one scan.
    """
    line = as_column(line)
    separator = re.escape(delimiter)
    cell_regex = f'(?:{_OPEN_QUOTED_CELL_PATTERN}"|[^"{separator}]*+)'
    raw_cells = regexp_extract_all(
        concat(line, lit(delimiter)), lit(f"({cell_regex}){separator}")
    )
    return when(
        ~line.contains('"'), transform(split(line, separator), lambda text: trim(text))
    ).when(
        line.rlike(rf"\A{cell_regex}(?:{separator}{cell_regex})*+\z"),
        transform(raw_cells, lambda text: trim(_unquote(text))),
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def exact_cells(record: Column, delimiter: str) -> Column:
    """Split a record into untrimmed cells; null if a quoted cell doesn't end at its closing quote.

    Quotes inside an unquoted cell are treated as literal characters.
    """
    separator = re.escape(delimiter)
    cell_regex = f'(?:{_OPEN_QUOTED_CELL_PATTERN}"|(?!")[^{separator}]*+)'
    raw_cells = regexp_extract_all(
        concat(record, lit(delimiter)), lit(f"({cell_regex}){separator}")
    )
    return when(~record.contains(QUOTE), split(record, separator)).when(
        record.rlike(rf"\A{cell_regex}(?:{separator}{cell_regex})*+\z"),
        transform(raw_cells, _unquote),
    )


def ends_open(line: Column, delimiter: str) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted cell."""
    separator = re.escape(delimiter)
    cell_regex = f'(?:{_OPEN_QUOTED_CELL_PATTERN}"|(?!"))[^{separator}]*+'
    return line.rlike(rf"\A(?:{cell_regex}{separator})*+{_OPEN_QUOTED_CELL_PATTERN}\z")


def may_have_unclosed_quote(line: Column | str, delimiters: Iterable[str]) -> Column:
    """Check whether ``ends_open`` may be true for any of the delimiters.

    False positives are rare, and there are no false negatives.
    """
    line = as_column(line)
    separators = "".join(map(re.escape, delimiters))
    return line.contains(QUOTE) & line.rlike(
        rf"(?<![^{separators}]){_OPEN_QUOTED_CELL_PATTERN}\z"
    )


def format_csv_line(cells: Column | str, delimiter: str) -> Column:
    """Serialize an array of cells as an RFC 4180 record."""

    def quote_if_needed(cell: Column) -> Column:
        quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(
            cell.rlike(rf'["\r\n{re.escape(delimiter)}]'), quoted_cell
        ).otherwise(cell)

    return array_join(transform(cells, quote_if_needed), delimiter, "")


def _single_json_value_or_null(text: Column | str) -> Column:
    """Return the text if it is exactly one JSON value, otherwise null.

    ``from_json`` ignores trailing content, so the text is validated as the first element of a
    two-element array. Input that closes the array early could spoof that length, but would then
    have the same length without the sentinel element.
    """
    text = as_column(text)
    length_with_sentinel, length_without_sentinel = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in (",0]", "]")
    )
    return when(
        (length_with_sentinel == 2)
        & (~text.contains("]") | (length_without_sentinel == 1)),
        text,
    )


def parse_json_object(line: Column | str, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct with ``schema_ddl``; validate it with ``is_well_formed``.

    Spark coerces any JSON value into a string field. To accept only JSON strings, declare the field
    as a variant and read it with ``json_text``.

    ``from_json`` ignores trailing content, so the line is wrapped in an array and followed by a
    sentinel. The line is a single JSON value if the sentinel is parsed as the second element.
    """
    envelope = concat(
        lit(f'{{"{_ENVELOPE_KEY}":['),
        as_column(line),
        lit(f',{{"{_ENVELOPE_KEY}":1}}]}}'),
    )
    element_schema = StructType.fromDDL(f"{schema_ddl}, {_ENVELOPE_KEY} int")
    schema = (
        StructType()
        .add(_ENVELOPE_KEY, ArrayType(element_schema))
        .add(CORRUPT_RECORD_COLUMN, "string")
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_ENVELOPE_KEY]
        is_single_value = (size(values) == 2) & get(values, 1)[
            _ENVELOPE_KEY
        ].isNotNull()
        return when(
            is_single_value,
            get(values, 0).withField(
                CORRUPT_RECORD_COLUMN, parsed[CORRUPT_RECORD_COLUMN]
            ),
        )

    return transform(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap_envelope
    )[0]


def is_well_formed(parsed: Column) -> Column:
    """Check whether a ``parse_json_object`` result came from valid JSON matching the schema."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def parse_json_map(text: Column | str) -> Column:
    """Parse a JSON object into a map of variants; null for any other input."""
    return from_json(
        _single_json_value_or_null(text), "map<string, variant>", _STRICT_JSON_OPTIONS
    )


def deduplicate_map_keys(json_map: Column) -> Column:
    """Deduplicate the keys of a map parsed from JSON, keeping the last value for each key."""
    keys = map_keys(json_map)
    deduplicated_entries = F.filter(
        map_entries(json_map),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(deduplicated_entries)).otherwise(
        json_map
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; null otherwise, even for numeric strings."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        try_variant_get(value, "$", "double"),
    )


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is an integral JSON number; null otherwise."""
    integer_value = try_variant_get(value, "$", "bigint")
    return when(json_number(value) == integer_value, integer_value)


def json_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; null otherwise."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def are_json_strings(values: Iterable[Column]) -> Column:
    """Check whether every variant is a JSON string, null or missing."""
    conditions = (
        value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
        for value in values
    )
    return reduce(and_, conditions)
