"""Ingest and merge uploaded CSV files, provided as numbered lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, trim

from tallyframe.functions.dates import ISO_DATE
from tallyframe.jobs.common import quarantine, write_base_rows
from tallyframe.operators import uploads
from tallyframe.operators.feeds import (
    FeedConfig,
    aggregate_accepted_facts,
    validate_cells,
    with_clean_dimensions,
)
from tallyframe.operators.rejects import aggregate_and_stage, rejected
from tallyframe.sources.delimited import write_cells
from tallyframe.sources.outputs import Output, Run

UPLOAD_DIMENSIONS = ("state", "municipality", "facility")


def ingest_uploads(
    lines: DataFrame,
    folder: str,
    source: str = "upload",
    dimensions: Sequence[str] = UPLOAD_DIMENSIONS,
    stop_on: Collection[str] = (),
) -> Output:
    """Unpivot wildcard columns into ``facts`` and ``base_rows``, counting text values as categories.

    Also publishes the ``rejected`` lines, ``files_without_fields``, and the distinct ``fields`` and
    ``locations`` across all files.
    """
    feed = FeedConfig(
        source=source,
        dimensions=dimensions,
        date_column=uploads.DATE_COLUMN,
        date_layouts=[ISO_DATE],
        # Add the prefix before slugifying, so a column name with no letters is still a valid field.
        column_hooks={"field": lambda name: concat(lit(f"{source}_"), name)},
        cleaners=dict.fromkeys(dimensions, trim),
        count_categories=True,
    )
    headers, records = uploads.read_uploads(lines)
    cells = validate_cells(
        uploads.unpivot_wildcard_cells(records, [feed.date_column, *dimensions]), feed
    )
    # Reject whole lines rather than individual cells.
    with_line_errors = cells.withColumns(
        {"reason": col("raw.problem"), "raw": col("raw.line")}
    )
    cells = aggregate_and_stage(
        with_clean_dimensions(with_line_errors, feed), {"val": F.sum}
    )
    with Run(lines.sparkSession, folder) as run:
        quarantine(run, rejected(cells), stop_on)
        run.write("files_without_fields", headers.where(size("wildcards") == 0))
        facts = run.save("facts", aggregate_accepted_facts(cells, feed))
        write_base_rows(run, facts, dimensions)
        run.write("locations", facts.select(*dimensions).distinct())
    return run


def merge_files(lines: DataFrame, folder: str) -> Output:
    """Publish files with schema drift under one merged schema, with the newest file's columns first.

    ``rows`` holds every data line, with null cells for malformed ones. Valid rows are also written
    as compressed ``csv``, ``files`` holds the line counts per file, and ``names`` is a single row
    listing the merged columns.
    """
    headers, records = uploads.read_uploads(lines)
    with Run(lines.sparkSession, folder) as run:
        column_names = run.save("names", uploads.merge_column_names(headers))
        rows = run.save("rows", uploads.align_records(records, column_names))
        run.write(
            "csv",
            rows.dropna(subset="cells"),
            partial(write_cells, names=column_names.scalar()),
        )
        run.write("files", uploads.count_lines(rows, headers.select("file_path")))
    return run
