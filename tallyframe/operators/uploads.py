"""Parse and validate uploaded CSV files, each with its own header and delimiter.

All files are processed as a single DataFrame of ``file_path``, ``line_no`` and ``line``, so
task size and query plan size do not depend on file length or the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    floor,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tallyframe.functions.dates import parse_date
from tallyframe.functions.records import parse_csv_line
from tallyframe.functions.text import first_matching_rule, null_to_blank
from tallyframe.operators.feeds import WILDCARD
from tallyframe.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    first_per_key,
    fits_broadcast,
)
from tallyframe.operators.rows import with_columns_evaluated_once
from tallyframe.session import checkpoint

DATE_COLUMN = "date"


def _parse_csv_line(line: Column) -> Column:
    return when(col("delimiter") == ";", parse_csv_line(line, ";")).otherwise(
        parse_csv_line(line, ",")
    )


def _position(name: Column | str) -> Column:
    """Return the zero-based index of the first column with this name, or -1 if not found."""
    return (array_position("names", name) - 1).cast("int")


def cell(name: str) -> Column:
    """Return a record's value for the named column, or null if the file or line lacks it."""
    return get("cells", _position(name))


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    header = regexp_replace("line", r"\A\uFEFF", "")
    wildcards = array_distinct(
        F.filter("names", lambda name: name.startswith(WILDCARD))
    )
    return (
        first_lines.select("file_path", col("line_no").alias("header_no"), "line")
        .withColumn("delimiter", when(header.contains(";"), ";").otherwise(","))
        .withColumn("names", coalesce(_parse_csv_line(header), array()))
        .withColumn("wildcards", wildcards)
        .drop("line")
    )


def read_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines of all files into headers and records.

    A header has its file's ``delimiter``, column ``names`` and distinct ``wildcards``; ``names`` is
    empty if its quoting is malformed. A record is a subsequent line joined to its header and
    parsed into ``cells``, which is null if the line's quoting is malformed.
    """
    block_keys = ["file_path", "_block"]
    lines = lines.withColumn("_block", floor(col("line_no") / ROWS_PER_SALT_BUCKET))
    block_starts = checkpoint(first_per_key(lines, block_keys, "line_no"))
    headers = checkpoint(
        _parse_headers(first_per_key(block_starts, ["file_path"], "line_no"))
    )
    if fits_broadcast(headers):
        joined = lines.join(broadcast(headers), "file_path")
    else:
        # Salt the join key with the block number so that a long file does not cause skew.
        joined = lines.join(
            block_starts.select(*block_keys).join(headers, "file_path"), block_keys
        )
    data_lines = joined.where(col("line_no") > col("header_no"))
    return headers, with_columns_evaluated_once(
        data_lines, cells=_parse_csv_line(col("line"))
    )


def line_rejection_reason() -> Column:
    """Return a record's rejection reason (``broken_quoting`` or ``bad_date``), or null if valid."""
    return first_matching_rule(
        {
            "broken_quoting": col("cells").isNull(),
            "bad_date": parse_date(cell(DATE_COLUMN)).isNull(),
        }
    )


def unpivot_wildcard_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row of ``columns``, ``field`` and ``val`` per non-empty wildcard cell.

    A record with a ``line_rejection_reason`` instead produces a single row with the reason in
    ``problem`` and the source ``line``.
    """
    wide = with_columns_evaluated_once(
        records,
        problem=line_rejection_reason(),
        **{name: cell(name) for name in columns},
    )
    is_valid = col("problem").isNull()
    return (
        wide.withColumn("_name", explode_outer(when(is_valid, col("wildcards"))))
        .select(
            *columns,
            substr("_name", lit(len(WILDCARD) + 1)).alias("field"),
            get("cells", _position(col("_name"))).alias("val"),
            "problem",
            when(~is_valid, struct("file_path", "line_no", "line")).alias("line"),
        )
        .where(~is_valid | (col("val") != ""))
    )


def merge_column_names(headers: DataFrame) -> DataFrame:
    """Return one row of distinct column ``names`` in first-seen order, by descending file path."""
    columns = headers.select("file_path", posexplode("names").alias("position", "name"))
    first_seen = F.max(struct("file_path", -col("position"))).alias("seen")
    names = columns.where(col("name") != "").groupBy("name").agg(first_seen)
    sorted_columns = sort_array(collect_list(struct("seen", "name")), asc=False)
    return names.agg(sorted_columns["name"].alias("names"))


def align_records(records: DataFrame, names: DataFrame) -> DataFrame:
    """Reorder ``cells`` to match ``merge_column_names``; missing cells become empty strings."""
    aligned = transform(
        "_merged", lambda name: null_to_blank(get("cells", _position(name)))
    )
    cells = when(col("cells").isNotNull(), aligned).alias("cells")
    return records.withColumn("_merged", names.scalar()).select(
        "file_path", "line_no", cells
    )


def count_lines(
    records: DataFrame, headers: DataFrame, **conditions: Column
) -> DataFrame:
    """Add line counts to each header: ``data_lines``, ``broken_lines`` and one per condition."""
    conditions = {
        "data_lines": lit(True),
        "broken_lines": col("cells").isNull(),
        **conditions,
    }
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    per_file = records.groupBy("file_path").agg(*counts)
    return headers.join(per_file, "file_path", "left").fillna(0, list(conditions))


def validate_files(lines: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Report each file's ``missing``, ``extra`` and ``unnamed`` columns and invalid line counts."""

    def is_extra(name: Column, position: Column) -> Column:
        return (name != "") & ~(
            name.isin(*required_cols) & (_position(name) == position)
        )

    headers, records = read_uploads(lines)
    counts = count_lines(
        records,
        headers,
        ragged_lines=array_size("cells") != array_size("names"),
        bad_dates=(_position(DATE_COLUMN) >= 0)
        & (line_rejection_reason() == "bad_date"),
    )
    return counts.select(
        "file_path",
        array_except(lit(list(required_cols)), "names").alias("missing"),
        F.filter("names", is_extra).alias("extra"),
        size(F.filter("names", lambda name: name == "")).cast("long").alias("unnamed"),
        *counts.drop(*headers.columns).columns,
    )
