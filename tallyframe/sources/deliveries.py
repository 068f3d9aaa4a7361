"""Read delivered CSV files, each with its own encoding, delimiter and columns."""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count_if,
    expr,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    nvl,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    startswith,
    struct,
    substr,
    transform,
    trim,
    try_validate_utf8,
    when,
)

from tallyframe.functions import records
from tallyframe.functions.text import blank_to_null, first_matching_rule
from tallyframe.operators.joins import as_lookup
from tallyframe.operators.rows import with_columns_evaluated_once
from tallyframe.session import checkpoint
from tallyframe.sources.files import file_id, first_bytes, is_in_ids
from tallyframe.sources.lines import make_line_reader
from tallyframe.sources.stitching import stitch_records

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
DELIMITERS = (",", ";", "\t", "|")
MAX_RECORD_BYTES = 2**26

_BYTE_ORDER_MARK = codecs.BOM_UTF8
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|zst|zstd|deflate|snappy|lz4)$"
_PARALLEL_OPENS = 16


def _strip_carriage_return(text: Column) -> Column:
    """Return a line or record as bytes, with a trailing carriage return removed."""
    data = text.cast("binary")
    return substr(data, lit(1), length(data) - text.endswith("\r").cast("int"))


def _remove_quoted_text(column_name: str) -> Column:
    return regexp_replace(column_name, '"[^"]*+"?', "")


def _place(name: Column) -> Column:
    """Return the zero-based index of the first match for ``name`` in ``columns``, or null."""
    lowercase_names = transform("columns", lambda column: lower(column))
    return nullif(array_position(lowercase_names, lower(name)), lit(0)) - 1


def _summarize(files_df: DataFrame) -> Row:
    """Collect the metadata needed to build the plan. Only special-case files are listed."""

    def collect_files(condition: Column, *extra_columns: str) -> Column:
        return collect_list(when(condition, struct("file_id", *extra_columns)))

    return files_df.agg(
        collect_set("delimiter").alias("delimiters"),
        bool_or(records.may_have_unclosed_quote("header", DELIMITERS)).alias(
            "has_long_header"
        ),
        collect_files(col("spans_lines"))["file_id"].alias("spanning"),
        collect_files(_remove_quoted_text("header").contains("\r"))["file_id"].alias(
            "with_returns"
        ),
        collect_files(isnull("is_utf8"), "file_path").alias("unsure"),
    ).first()


class Delivery:
    """A reader for the CSV files, compressed or not, that match a path or glob pattern.

    Each file's format is inferred in one pass, unless the caller overrides it:

    - The encoding is UTF-8 if the file has a BOM or is entirely valid UTF-8, otherwise Latin-1.
    - The header is the first non-blank record.
    - The delimiter is the entry of ``DELIMITERS`` that occurs most often outside quotes in the
      header. Ties go to the one found on more lines. Single-column files use the one found on the
      fewest lines.

    Column names are trimmed and matched case-insensitively. Line endings may be LF or CRLF, or CR
    throughout, in which case CR becomes LF within a cell. Uncompressed files are split across
    tasks, even if they have multiline cells. All files and layouts share a single query plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str | Sequence[str],
        delimiter: str | None = None,
        encoding: str | None = None,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> None:
        self._spark = spark
        self._max_record_bytes = max_record_bytes
        delimiters = [delimiter] if delimiter else DELIMITERS
        self._lines = read_lf_lines = make_line_reader(spark, pattern, "\n")
        files_df = checkpoint(self._survey(delimiters))
        self._summary = _summarize(files_df)
        if self._summary.with_returns:
            has_cr_endings = is_in_ids("file_id", self._summary.with_returns)
            read_cr_lines = make_line_reader(spark, pattern, "\r")
            self._lines = lambda predicate: read_lf_lines(
                predicate & ~has_cr_endings
            ).union(read_cr_lines(predicate & has_cr_endings))
            files_df = checkpoint(self._survey(delimiters))
            self._summary = _summarize(files_df)
        if encoding:
            self._files = files_df.withColumn("encoding", lit(encoding.upper()))
        else:
            is_utf8 = coalesce(
                "is_utf8", is_in_ids("file_id", self._marked(self._summary.unsure))
            )
            self._files = files_df.withColumn(
                "encoding", when(is_utf8, UTF_8).otherwise(LATIN_1)
            )

    def _survey(self, delimiters: Sequence[str]) -> DataFrame:
        """Profile each non-blank file. ``is_utf8`` is null if its lines are inconclusive."""
        line = col("text")
        is_header_candidate = (col("split") == 0) & ~trim(line).isin("", "\r")
        position = when(is_header_candidate, monotonically_increasing_id()).alias(
            "place"
        )
        stats_df = (
            self._lines(lit(True))
            .select("file_path", "file_size", "has_mark", line, position)
            .groupBy("file_path", "file_size", "has_mark")
            .agg(
                min_by(line, "place").alias("header"),
                # collect_set makes Spark use hash aggregation instead of sorting the lines.
                collect_set(is_valid_utf8(line)).alias("validity"),
                F.sum(octet_length(line) + 1).alias("bytes_seen"),
                bool_or(records.may_have_unclosed_quote(line, delimiters)).alias(
                    "spans_lines"
                ),
                array(*[count_if(line.contains(sep)) for sep in delimiters]).alias(
                    "lines"
                ),
            )
        )
        unquoted = _remove_quoted_text("header")

        def score_delimiter(index: int, delimiter: str) -> Column:
            count = length(unquoted) - length(replace(unquoted, lit(delimiter)))
            may_be_multicolumn = (count > 0) | records.may_have_unclosed_quote(
                "header", delimiters
            )
            line_score = col("lines")[index] * when(may_be_multicolumn, 1).otherwise(-1)
            fields = {
                "uses": count,
                "lines": line_score,
                "order": -index,
                "delimiter": delimiter,
            }
            return struct(*[lit(value).alias(name) for name, value in fields.items()])

        # Spark silently strips the BOM, so missing bytes mean that an uncompressed file has one.
        is_uncompressed = ~col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN)
        has_bom = nvl(
            "has_mark", when(is_uncompressed, col("file_size") > col("bytes_seen"))
        )
        best = array_max(
            array(*[score_delimiter(*pair) for pair in enumerate(delimiters)])
        )
        return stats_df.dropna(subset="header").select(
            file_id("file_path"),
            "file_path",
            _strip_carriage_return(col("header")).cast("string").alias("header"),
            best["delimiter"].alias("delimiter"),
            (array_min("validity") | has_bom).alias("is_utf8"),
            "spans_lines",
        )

    def _marked(self, files: Sequence[tuple[int, str]]) -> list[int]:
        """Return the IDs of the given compressed files that start with a BOM."""
        read_prefix = partial(first_bytes, self._spark, count=len(_BYTE_ORDER_MARK))
        with ThreadPoolExecutor(_PARALLEL_OPENS) as pool:
            prefixes = pool.map(read_prefix, [uri for _, uri in files])
        return [
            id_
            for (id_, _), prefix in zip(files, prefixes)
            if prefix == _BYTE_ORDER_MARK
        ]

    def _by_delimiter(
        self, function: Callable[[Column, str], Column], text: Column
    ) -> Column:
        """Apply ``function`` with each row's delimiter, as a literal so it is compiled once."""
        first, *others = sorted(self._summary.delimiters) or DELIMITERS[:1]
        result = function(text, first)
        for sep in others:
            result = when(col("delimiter") == sep, function(text, sep)).otherwise(
                result
            )
        return result

    @cached_property
    def _records(self) -> DataFrame:
        """The ``file_id`` and ``raw`` bytes of every non-blank record, including headers."""
        is_multiline = is_in_ids("file_id", self._summary.spanning)
        df = self._lines(~is_multiline).selectExpr(
            "file_id", "text", "false AS is_torn"
        )
        if self._summary.spanning:
            # Broadcast because a shuffle would lose the line order. The lookup is only a few bytes
            # per file ID, and those IDs were already collected to the driver.
            lookup_df = broadcast(
                self._files.where(is_multiline).select("file_id", "delimiter")
            )
            lines = self._lines(is_multiline).join(lookup_df, "file_id")
            ends_open = partial(self._by_delimiter, records.ends_open)
            df = df.union(stitch_records(lines, ends_open, self._max_record_bytes))
        non_blank_df = df.where(~trim("text").isin("", "\r"))
        return non_blank_df.select(
            "file_id", _strip_carriage_return(col("text")).alias("raw"), "is_torn"
        )

    def _decoded(self, data: Column) -> Column:
        is_utf8 = col("encoding") == UTF_8
        decoded = call_function("decode", data, col("encoding"))
        return when(is_utf8, try_validate_utf8(data.cast("string"))).otherwise(decoded)

    @cached_property
    def _layouts(self) -> DataFrame:
        df = self._files.withColumn("header", col("header").cast("binary"))
        if self._summary.has_long_header:
            joined_df = self._records.join(
                as_lookup(df.select("file_id", "header")), "file_id"
            )
            is_header = startswith("raw", "header") & contains("raw", lit(b"\n"))
            headers_df = (
                joined_df.where(is_header)
                .groupBy("file_id")
                .agg(F.min("raw").alias("whole"))
            )
            df = df.join(headers_df, "file_id", "left").withColumn(
                "header", nvl("whole", "header")
            )
        text = nvl(
            self._decoded(col("header")), make_valid_utf8(expr("string(header)"))
        )
        names = transform(
            self._by_delimiter(records.exact_cells, text), lambda name: trim(name)
        )
        metadata = "file_id", "file_path", "encoding", "delimiter", "header"
        # Null bytes indicate a wider encoding, such as UTF-16, or a binary file.
        return as_lookup(
            df.select(*metadata, when(~text.contains("\0"), names).alias("columns"))
        )

    @property
    def files(self) -> DataFrame:
        """The ``file_path``, ``encoding``, ``delimiter`` and ``columns`` of each file."""
        return self._layouts.drop("file_id", "header")

    def all_columns(self) -> list[str]:
        """Return all non-empty column names, ordered as in the last file by path that has each."""
        df = self.files.select(
            "file_path", posexplode("columns").alias("place", "name")
        )
        last_occurrence = F.max(struct("file_path", -col("place"), "name"))
        rows = (
            df.where("name != ''").groupBy(lower("name")).agg(last_occurrence).collect()
        )
        return [
            name
            for *_, name in sorted((occurrence for _, occurrence in rows), reverse=True)
        ]

    def require(self, columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if any file is missing one of the given columns."""
        required = lit(list(columns)).cast("array<string>")
        missing = F.filter(required, lambda name: _place(name).isNull()).alias(
            "missing"
        )
        if (
            invalid := self.files.select("file_path", missing)
            .where("size(missing) > 0")
            .first()
        ):
            raise ValueError(f"{invalid.file_path} lacks the columns {invalid.missing}")

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per record, with its ``file_path`` and ``columns`` in a ``row`` struct.

        Cells are read as strings without trimming; empty and missing cells are null.
        ``surplus_cells`` holds any cells beyond the header's last column. Blank lines and repeated
        headers are skipped.

        Rejected records have their ``raw`` bytes and a ``reason``: ``too_long``, ``undecodable``,
        ``broken_quoting`` or ``broken_header``. Both columns are null for valid records.
        """
        if not columns:
            raise ValueError("There is no column to read; has any file a header?")
        indices = [_place(lit(name)) for name in columns]
        layouts_df = self._layouts.withColumns(
            {
                "places": array(*indices).cast("array<int>"),
                "width": array_size("columns"),
            }
        ).drop("columns")
        df = self._records.join(layouts_df, "file_id").where("raw != header")
        is_too_long = col("is_torn") | (length("raw") > self._max_record_bytes)
        df = with_columns_evaluated_once(
            df, text=when(~is_too_long, self._decoded(col("raw")))
        )
        df = with_columns_evaluated_once(
            df, cells=self._by_delimiter(records.exact_cells, col("text"))
        )
        reject_rules = {
            "too_long": is_too_long,
            "undecodable": isnull("text"),
            "broken_quoting": isnull("cells"),
            "broken_header": isnull("width"),
        }
        cells = [
            blank_to_null(get("cells", col("places")[index])).alias(name)
            for index, name in enumerate(columns)
        ]
        return df.withColumn("reason", first_matching_rule(reject_rules)).select(
            "file_path",
            struct(*cells).alias("row"),
            F.slice("cells", col("width") + 1, size("cells")).alias("surplus_cells"),
            "reason",
            when(isnotnull("reason"), col("raw")).alias("raw"),
        )
